"""Long plans are parsed a few at a time, so their number doesn't set a task's memory."""

import datetime as dt

from fleetlens.plans.statements import plan_operator_counts, plan_subtree_cost
from fleetlens.plans.tuning import statement_plan_costs
from fleetlens.sources.tables import SCHEMAS

PLAN = '<P><StmtSimple StatementSubTreeCost="2"/><QueryPlan CachedPlanSize="8"/><RelOp NodeId="0" PhysicalOp="Sort"/></P>'


def parsing_steps(df) -> list[str]:
    return [line.split("[")[0].split()[-1] for line in df._jdf.queryExecution().toString().split("== Physical Plan ==")[1].splitlines()
            if "EvalPython" in line]


def test_plan_reports_parse_each_plan_once(spark):
    at = dt.datetime(2026, 11, 2)
    plans = spark.createDataFrame([(1, at, "a", PLAN), (1, at, "b", "<open>"), (1, at, "c", None)], SCHEMAS["query_plans"])
    assert [tuple(r) for r in plan_subtree_cost(plans).collect()] == [(1, "a", 1, 2.0, 1, 8)]
    assert [tuple(r) for r in plan_operator_counts(plans).collect()] == [(1, "a", "Sort", 1)]
    assert parsing_steps(plan_subtree_cost(plans)) == ["BatchEvalPython"]


def test_statement_costs_parse_few_plans_at_a_time(spark):
    at = dt.datetime(2026, 11, 2)
    plan = '<P><RelOp NodeId="0" EstimatedTotalSubtreeCost="4"/><RelOp NodeId="1"/></P>'
    plans = spark.createDataFrame([(1, at, "a", plan), (1, at, "b", "<open>")], SCHEMAS["query_plans"])
    ranges = spark.createDataFrame([(1, at, p, 0, -1, 0, 1) for p in "ab"], SCHEMAS["plan_statements"])
    stats = spark.createDataFrame([(1, at, "s", p, 0, -1, at, at, 2, 16, *[0] * 9) for p in "ab"], SCHEMAS["query_stats"])
    out = statement_plan_costs(stats, plans, ranges)
    assert sorted(tuple(r)[2:] for r in out.collect()) == [
        ("a", 0, -1, 8.0, 4.0, 2, 2.0, 1.0), ("b", 0, -1, 8.0, None, None, None, None)]
    assert set(parsing_steps(out)) == {"BatchEvalPython"}
