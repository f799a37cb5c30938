"""Statement texts, execution plans and missing-index suggestions.

Texts and plans are long, so each query first reduces to the distinct keys it
needs and attaches the text or plan once per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import latest_text, once
from fleetlens.functions.plan_xml import parse_plan
from fleetlens.functions.text import fingerprint, utf16_slice
from fleetlens.operators.delimited import split_tokens
from fleetlens.plans.quality import latest_per_server
from fleetlens.plans.reports import severity

OFFSETS = ["statement_start_offset", "statement_end_offset"]


def statement_text_extract(query_stats: DataFrame, sql_text: DataFrame) -> DataFrame:
    """Each cached statement's own text, cut out of its batch text by UTF-16 byte offsets."""
    stmts = query_stats.select("server_id", "sql_handle", *OFFSETS).distinct()
    batch = latest_text(sql_text, "handle", "text",
                        wanted=stmts.select("server_id", F.col("sql_handle").alias("handle")), out_key="sql_handle")
    return (stmts.join(batch, ["server_id", "sql_handle"], "left")
            .select("server_id", "sql_handle", *OFFSETS,
                    utf16_slice(F.col("text"), F.col("statement_start_offset"), F.col("statement_end_offset"))
                    .alias("statement_text")))


def statement_fingerprints(sql_text: DataFrame) -> DataFrame:
    """Statements grouped by normal form (literals, numbers, case and spacing ignored), with handle counts."""
    texts = latest_text(sql_text, "handle", "text").where(F.col("text").isNotNull())
    return (texts.select("server_id", fingerprint(F.col("text")).alias("normalized"))
            .groupBy("normalized")
            .agg(F.count(F.lit(1)).alias("handles"), F.count_distinct("server_id").alias("servers")))


def _plans(query_plans: DataFrame) -> DataFrame:
    plans = latest_text(query_plans, "plan_handle", "query_plan").where(F.col("query_plan").isNotNull())
    return plans.select("server_id", "plan_handle", F.explode(parse_plan("query_plan")).alias("f"))


def plan_operator_counts(query_plans: DataFrame) -> DataFrame:
    """Per cached plan, the number of operators of each physical kind."""
    return (_plans(query_plans).select("server_id", "plan_handle", F.explode("f.operators").alias("o"))
            .select("server_id", "plan_handle", F.col("o.physical_op").alias("physical_op"), F.col("o.n").alias("n")))


def plan_subtree_cost(query_plans: DataFrame) -> DataFrame:
    """Per cached plan: statements, their total estimated cost, operators and cached size."""
    return _plans(query_plans).select("server_id", "plan_handle", F.col("f.statements").alias("statements"),
                                      F.col("f.total_cost").alias("total_cost"),
                                      F.col("f.relops").alias("operators"),
                                      F.col("f.cached_plan_kb").alias("cached_plan_kb"))


# Roles of the three column lists of a missing-index suggestion.
COLUMN_USAGES = [("equality_columns", "EQUALITY"), ("inequality_columns", "INEQUALITY"),
                 ("included_columns", "INCLUDE")]


def unbracketed(token: F.Column) -> F.Column:
    """A column name without the one pair of brackets around it."""
    bracketed = token.startswith("[") & token.endswith("]") & (F.length(token) >= 2)
    return F.when(bracketed, F.substring(token, F.lit(2), F.length(token) - 2)).otherwise(token)


def missing_index_column_rows(missing_index_details: DataFrame) -> DataFrame:
    """One row per column of each suggestion's lists, with its role and 1-based position."""
    keys = ["server_id", "captured_at", "index_handle"]
    details = once(missing_index_details, [*keys, *[c for c, _ in COLUMN_USAGES]])
    lists = F.array(*[F.struct(F.lit(u).alias("usage"), split_tokens(c).alias("tokens")) for c, u in COLUMN_USAGES])
    per_list = details.select(*keys, F.explode(lists).alias("l"))
    rows = per_list.select(*keys, F.col("l.usage").alias("usage"),
                           F.posexplode("l.tokens").alias("__pos", "token"))
    return rows.select(*keys, "usage", (F.col("__pos") + 1).cast("bigint").alias("pos"), unbracketed(F.col("token")).alias("column_name"))


def missing_index_ddl(missing_index_details: DataFrame) -> DataFrame:
    """A CREATE INDEX statement per suggestion: equality, then inequality key columns, then included ones."""
    keys = ["server_id", "captured_at", "index_handle"]
    details = once(missing_index_details, [*keys, "statement", "equality_columns", "inequality_columns",
                                           "included_columns"])
    key_list = F.concat_ws(", ", "equality_columns", "inequality_columns")
    include = F.when(F.col("included_columns").isNotNull(),
                     F.concat(F.lit(" INCLUDE ("), F.col("included_columns"), F.lit(")"))).otherwise(F.lit(""))
    ddl = F.concat(F.lit("CREATE INDEX [ix_missing_"), F.col("index_handle").cast("string"), F.lit("] ON "),
                   F.col("statement"), F.lit(" ("), key_list, F.lit(")"), include)
    none = F.col("equality_columns").isNull() & F.col("inequality_columns").isNull()
    return details.select(*keys, F.when(~none, ddl).alias("ddl"))


SUGGESTION = ["statement", "equality_columns", "inequality_columns", "included_columns"]


def fleet_missing_index_rollup(missing_index_stats: DataFrame, missing_index_details: DataFrame) -> DataFrame:
    """The same suggestion across servers (each server's latest capture), ranked by total severity."""
    stats = once(latest_per_server(missing_index_stats),
                 ["server_id", "captured_at", "group_handle", severity().alias("severity")])
    details = once(missing_index_details, ["server_id", "captured_at", "index_handle",
                                           F.col("index_group_handle").alias("group_handle"), *SUGGESTION])
    return (stats.join(details, ["server_id", "captured_at", "group_handle"])
            .groupBy(*SUGGESTION)
            .agg(F.count_distinct("server_id").alias("servers"), F.sum("severity").alias("total_severity"),
                 F.max("severity").alias("max_severity")))


def statement_cpu_by_fingerprint(query_stats: DataFrame, sql_text: DataFrame) -> DataFrame:
    """CPU and executions over the period per normalised statement shape, across handles and servers.

    Ad hoc workloads spread one query shape over many handles; cutting each
    statement out of its batch, normalising it and summing its counter deltas
    shows the shapes that cost the most. Statements without captured text are
    left out.
    """
    from fleetlens.plans.workload import query_stats_deltas

    keys = ["server_id", "sql_handle", *OFFSETS]
    cpu = (query_stats_deltas(query_stats).groupBy(*keys)
           .agg(F.sum("worker_time").alias("worker_time"), F.sum("executions").alias("executions")))
    shapes = (statement_text_extract(query_stats, sql_text).where(F.col("statement_text").isNotNull())
              .select(*keys, fingerprint(F.col("statement_text")).alias("normalized")))
    return (cpu.join(shapes, keys)
            .groupBy("normalized")
            .agg(F.count(F.lit(1)).alias("statements"), F.count_distinct("server_id").alias("servers"),
                 F.sum("worker_time").alias("worker_time"), F.sum("executions").alias("executions"))
            .withColumn("cpu_per_execution",
                        F.when(F.col("executions") > 0, F.col("worker_time") / F.col("executions"))))
