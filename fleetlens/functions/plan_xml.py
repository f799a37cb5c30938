"""Reading cached execution plans (XML) inside tasks.

Plans are opaque XML documents of up to tens of kilobytes, and some are not
well formed. Spark's built-in ``xpath`` functions fail the job on a malformed
document, so plans are parsed with the standard library. Spark hands plans to
plain Python functions a hundred at a time, so a task never holds more than
that; Arrow batches hold ten thousand, which is gigabytes of long plans.
"""

from __future__ import annotations

import sys
from xml.parsers import expat

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLAN_FACTS = T.StructType([
    T.StructField("operators", T.ArrayType(T.StructType([
        T.StructField("physical_op", T.StringType()), T.StructField("n", T.LongType())]))),
    T.StructField("statements", T.LongType()),
    T.StructField("total_cost", T.DoubleType()),
    T.StructField("relops", T.LongType()),
    T.StructField("cached_plan_kb", T.LongType()),
])


def _local(name: str) -> str:
    return name.rsplit(":", 1)[-1]


def _number(value: str) -> float | None:
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def elements(xml_text: str | None) -> list[tuple[str, dict[str, str]]] | None:
    """Names and attributes of all elements in document order, without prefixes, which need no declaration.

    None if the text is missing or not well formed.
    """
    if xml_text is None:
        return None
    found: list[tuple[str, dict[str, str]]] = []
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda tag, attrs: found.append((_local(tag), {_local(k): v for k, v in attrs.items()}))
    try:
        parser.Parse(xml_text, True)
    except (expat.ExpatError, UnicodeEncodeError):
        return None
    return found


NODES = T.ArrayType(T.StructType([T.StructField("id", T.LongType()), T.StructField("cost", T.DoubleType())]))


@F.udf(NODES, useArrow=False)
def plan_nodes(xml_text: str | None) -> list[tuple[int, float | None]] | None:
    """Node id and estimated subtree cost of every operator; NULL for a missing or malformed plan."""
    found = elements(xml_text)
    return None if found is None else [
        (int(attrs["NodeId"]), _number(attrs.get("EstimatedTotalSubtreeCost")))
        for tag, attrs in found if tag == "RelOp" and attrs.get("NodeId", "").isdecimal()]


def plan_facts(xml_text: str | None) -> dict | None:
    """Operator counts, statement count and cost, RelOp count and cached size of one plan; None if malformed."""
    found = elements(xml_text)
    if found is None:
        return None
    ops: dict[str, int] = {}
    statements = relops = 0
    costs = []
    cached = None
    for tag, attrs in found:
        if tag == "RelOp":
            relops += 1
            if "PhysicalOp" in attrs:
                ops[attrs["PhysicalOp"]] = ops.get(attrs["PhysicalOp"], 0) + 1
        elif tag == "StmtSimple":
            statements += 1
            cost = _number(attrs.get("StatementSubTreeCost"))
            if cost is not None:
                costs.append(cost)
        elif tag == "QueryPlan":
            size = _number(attrs.get("CachedPlanSize"))
            if size is not None:
                cached = int(size) if cached is None else max(cached, int(size))
    return {"operators": [{"physical_op": k, "n": v} for k, v in sorted(ops.items())],
            "statements": statements, "total_cost": sum(costs) if costs else None,
            "relops": relops, "cached_plan_kb": cached}


@F.udf(T.ArrayType(PLAN_FACTS), useArrow=False)
def parse_plan(xml_text: str | None) -> list[dict]:
    """A plan's facts as a list of one, or an empty list for a missing or malformed plan."""
    facts = plan_facts(xml_text)
    return [] if facts is None else [facts]
