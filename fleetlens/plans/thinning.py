"""Shrink the stored history of statement counters to the captures that daily totals and recent reports need."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.plans.workload import STATEMENT
from fleetlens.sources.tables import SCHEMAS
from fleetlens.sources.versions import VersionedTables

TABLE = "query_stats"


def captures_to_keep(query_stats: DataFrame, recent_hours: int = 72) -> DataFrame:
    """The rows to keep, each once: a statement's amounts per day stay the same without the others.

    These are a statement's first capture, its last one of every day, the captures on both sides of a restart of its
    counters, and all of each server's last ``recent_hours``.
    """
    rows = query_stats.dropDuplicates()
    newest = query_stats.groupBy("server_id").agg(F.max("captured_at").alias("__newest"))
    order = Window.partitionBy(*STATEMENT).orderBy("captured_at")

    def restarts(later, earlier):
        return (later("creation_time") != earlier("creation_time")) | (later("execution_count") < earlier("execution_count"))

    before = lambda name: F.lag(name).over(order)
    after = lambda name: F.lead(name).over(order)
    next_at = after("captured_at")
    marked = rows.withColumn("__keep", before("captured_at").isNull() | next_at.isNull()
                             | (F.to_date(next_at) != F.to_date("captured_at"))
                             | restarts(F.col, before) | restarts(after, F.col))
    recent = F.col("captured_at") >= F.col("__newest") - F.make_dt_interval(F.lit(0), F.lit(recent_hours))
    return marked.join(F.broadcast(newest), "server_id").where(F.col("__keep") | recent).select(*query_stats.columns)


def thin_history(store: VersionedTables, recent_hours: int = 72) -> DataFrame:
    """Replace the stored history by the rows to keep, in one step, and return it.

    A run that dies before that step leaves the history as it was.
    """
    rows = captures_to_keep(store.read(TABLE, SCHEMAS[TABLE]), recent_hours)
    store.publish({TABLE: store.write(TABLE, rows, "server_id")})
    return store.read(TABLE, SCHEMAS[TABLE])
