"""What to change on the servers: slow moments explained, misjudged statements, and indexes worth creating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import latest_text, newest_first, not_idle_wait, once, top_k_distinct
from fleetlens.functions.plan_xml import plan_nodes
from fleetlens.operators.delimited import split_tokens
from fleetlens.plans.statements import fleet_missing_index_rollup, unbracketed
from fleetlens.plans.workload import STATEMENT
from fleetlens.sources.tables import SNAPSHOT


def explain_slow_moments(requests: DataFrame, sessions: DataFrame, sql_text: DataFrame, factor: int = 10) -> DataFrame:
    """Snapshots whose requests waited ``factor`` times the server's median or more, with what contributed most.

    Snapshots without waits count as 0 in the median. Wait type, statement and login are each found on their own: the one
    with the largest sum of waits, ties going to the smallest value. Only the slow snapshots' rows are looked at for this.
    """
    req = once(requests, [*SNAPSHOT, "session_id", "request_id", "wait_type", "wait_time", "sql_handle"])
    waits = (F.col("wait_time") > 0) & not_idle_wait("wait_type")
    moments = req.groupBy(*SNAPSHOT).agg(
        F.count_if(waits).alias("waiting"), F.coalesce(F.sum(F.when(waits, F.col("wait_time"))), F.lit(0)).alias("waited_ms"))
    usual = moments.groupBy("server_id").agg(F.median("waited_ms").alias("usual_ms"))
    slow = moments.join(usual, "server_id").where(
        (F.col("waited_ms") > 0) & (F.col("waited_ms") >= factor * F.col("usual_ms")))

    logins = once(sessions, [*SNAPSHOT, "session_id", "login_name"])
    rows = req.where(waits).join(slow.select(*SNAPSHOT), SNAPSHOT, "left_semi").join(
        logins, [*SNAPSHOT, "session_id"], "left")
    causes = {"top_wait_type": "wait_type", "top_sql_handle": "sql_handle", "top_login": "login_name"}
    named = F.explode(F.array(*(F.struct(F.lit(name).alias("kind"), F.col(c).alias("value")) for name, c in causes.items())))
    sums = rows.select(*SNAPSHOT, "wait_time", named.alias("cause")).where("cause.value IS NOT NULL").groupBy(
        *SNAPSHOT, "cause").agg(F.sum("wait_time").alias("ms"))
    best = {name: F.min(F.when(F.col("cause.kind") == name, F.struct(-F.col("ms"), "cause.value"))) for name in causes}
    top = sums.groupBy(*SNAPSHOT).agg(*(b["value"].alias(name) for name, b in best.items()))
    found = slow.join(top, SNAPSHOT, "left")
    text = latest_text(sql_text, "handle", "text", wanted=found.select("server_id", F.col("top_sql_handle").alias("handle")),
                       out_key="top_sql_handle", out_value="top_statement")
    return found.join(text, ["server_id", "top_sql_handle"], "left").select(
        *SNAPSHOT, "waiting", "waited_ms", "usual_ms", "top_wait_type", "top_sql_handle", "top_statement", "top_login")


def statement_plan_costs(query_stats: DataFrame, query_plans: DataFrame, plan_statements: DataFrame) -> DataFrame:
    """Each cached statement's real CPU per execution beside the cost its plan was estimated at.

    ``misjudged`` compares their ratio with the server's median ratio; above 1 the statement is dearer than estimated.
    Plans are parsed once per plan handle, and each statement takes the operators in its range of node ids.
    """
    latest = top_k_distinct(query_stats.select(*STATEMENT, "captured_at", "total_worker_time", "execution_count"), STATEMENT,
                            [F.desc("captured_at"), F.col("total_worker_time"), F.col("execution_count")], 1)
    known = query_plans.where(F.col("query_plan").isNotNull())
    chosen = known.groupBy("server_id", "plan_handle").agg(
        F.min(F.struct(newest_first("captured_at"), "query_plan", "captured_at")).alias("p")).select(
        "server_id", "plan_handle", "p.captured_at", plan_nodes("p.query_plan").alias("nodes"))
    ranges = once(plan_statements).join(chosen, ["server_id", "plan_handle", "captured_at"])
    known_ids = F.col("first_node_id").isNotNull() & F.col("last_node_id").isNotNull()
    costs = ranges.where(known_ids).select(
        "server_id", "plan_handle", "statement_start_offset", "statement_end_offset",
        F.expr("get(filter(nodes, n -> n.id = first_node_id), 0).cost").alias("estimated_cost"),
        F.expr("cast(array_size(filter(nodes, n -> n.id BETWEEN first_node_id AND last_node_id)) AS bigint)").alias("operators"))
    out = latest.join(costs, ["server_id", "plan_handle", "statement_start_offset", "statement_end_offset"], "left").select(
        *STATEMENT, F.try_divide("total_worker_time", "execution_count").alias("cpu_per_exec"), "estimated_cost", "operators")
    out = out.withColumn("cpu_per_cost", F.try_divide("cpu_per_exec", "estimated_cost"))
    usual = out.groupBy("server_id").agg(F.median("cpu_per_cost").alias("usual"))
    return out.join(usual, "server_id").select(
        *STATEMENT, "cpu_per_exec", "estimated_cost", "operators", "cpu_per_cost",
        F.try_divide("cpu_per_cost", "usual").alias("misjudged"))


def _columns(listed: str) -> Column:
    """The column names of a delimited, bracketed list; none for NULL."""
    return F.coalesce(F.transform(split_tokens(listed), unbracketed), F.array().cast("array<string>"))


def consolidate_missing_indexes(missing_index_stats: DataFrame, missing_index_details: DataFrame) -> DataFrame:
    """The fewest indexes that serve all missing-index suggestions of the fleet, key columns first.

    A suggestion is served by any index whose keys begin with its own. Every key list is entered under each of its
    beginnings, so a suggestion finds the longest list that continues it by one equality join.
    """
    keys = F.array_distinct(F.concat(_columns("equality_columns"), _columns("inequality_columns")))
    wanted = fleet_missing_index_rollup(missing_index_stats, missing_index_details).select(
        "statement", keys.alias("keys"), _columns("included_columns").alias("included"), "total_severity").where(
        F.size("keys") > 0)
    lists = wanted.select("statement", "keys").distinct()
    longest = lists.select("statement", "keys", F.explode(F.sequence(F.lit(1), F.size("keys"))).alias("n")).groupBy(
        "statement", F.slice("keys", F.lit(1), F.col("n")).alias("start")).agg(
        F.min(F.struct(-F.size("keys"), "keys")).alias("best"))
    served = wanted.withColumnRenamed("keys", "start").join(longest, ["statement", "start"]).select(
        "statement", F.col("best.keys").alias("keys"), F.concat("start", "included").alias("columns"), "total_severity")
    merged = served.groupBy("statement", "keys").agg(
        F.flatten(F.collect_set("columns")).alias("columns"), F.count("*").alias("suggestions"),
        F.sum("total_severity").alias("total_severity"))
    others = F.array_sort(F.array_except("columns", "keys"))
    return merged.select("statement", F.array_join("keys", ",").alias("key_columns"),
                         F.array_join(others, ",").alias("included_columns"), "suggestions", "total_severity")
