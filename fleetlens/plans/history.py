"""A lasting daily history of the fleet, loaded window by window.

Each run merges the captures of its window into the stored captures of the same days and publishes everything it changed
in one step. Amounts between two captures of a day come from that day alone. Amounts that cross days need only each
counter's first and last capture of every day (its edges), so a run reads the full captures of its own days and the edges
of all others. The result doesn't depend on how the period is cut into windows or on their order.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.common import not_idle_wait, ntz_literal
from fleetlens.plans.workload import STATEMENT, query_stats_deltas, wait_stats_deltas
from fleetlens.sources.tables import SCHEMAS, read_table
from fleetlens.sources.versions import VersionedTables

DAY = "day"
MEASURES = ["requests", "blocked", "wait_ms", "worker_time"]
HISTORY = T.StructType([T.StructField("server_id", T.LongType()), T.StructField(DAY, T.DateType()),
                        *(T.StructField(name, T.LongType()) for name in MEASURES)])

# What is kept of each table's captures, and the columns that tell its counters apart.
KEPT = {
    "requests": ["server_id", "captured_at", "session_id", "request_id", "blocking_session_id"],
    "wait_stats": ["server_id", "wait_type", "captured_at", "server_start_time", "waiting_tasks_count", "wait_time_ms",
                   "signal_wait_time_ms"],
    "query_stats": [*STATEMENT, "captured_at", "creation_time", "execution_count", "total_worker_time",
                    "total_logical_reads", "total_physical_reads", "total_elapsed_time"],
}
COUNTERS = {"wait_stats": ["server_id", "wait_type"], "query_stats": STATEMENT}
DELTAS = {
    "wait_stats": lambda rows: wait_stats_deltas(rows.where(not_idle_wait("wait_type"))).withColumnRenamed("wait_ms", "n"),
    "query_stats": lambda rows: query_stats_deltas(rows).withColumnRenamed("worker_time", "n"),
}
AMOUNTS = {"wait_stats": "wait_ms", "query_stats": "worker_time"}


def _schema(table: str) -> T.StructType:
    return T.StructType([SCHEMAS[table][name] for name in KEPT[table]])


def _edges(rows: DataFrame, table: str) -> DataFrame:
    """Every counter's first and last capture of each day."""
    per = Window.partitionBy(*COUNTERS[table], DAY)
    return rows.select("*", F.min("captured_at").over(per).alias("_first"), F.max("captured_at").over(per).alias("_last")).where(
        "captured_at IN (_first, _last)").drop("_first", "_last")


def _per_day(table: str, rows: DataFrame, across: bool) -> DataFrame:
    """Amounts per server and day from the intervals that cross midnight, or from those that don't."""
    end, start = F.to_date("interval_end"), F.to_date("interval_start")
    return DELTAS[table](rows).where(start != end if across else start == end).groupBy("server_id", end.alias(DAY)).agg(
        F.sum("n").alias(AMOUNTS[table]))


def _summed(parts: list[DataFrame]) -> DataFrame:
    """Rows of server, day and some of the amounts, added up; amounts that no row has are 0."""
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEASURES]
    return whole.groupBy("server_id", DAY).agg(*sums)


def maintain_history(spark: SparkSession, source: str, target: str, start: dt.datetime, end: dt.datetime) -> None:
    """Load what `source` has captured from `start` up to, not including, `end` into the history at `target`.

    Loading a window again takes in only rows that are new. A run that fails leaves the history as it was.
    """
    if start >= end:
        return
    last = (end - dt.timedelta(microseconds=1)).date()
    days = {str(start.date() + dt.timedelta(n)) for n in range((last - start.date()).days + 1)}
    store = VersionedTables(spark, target)
    window = (F.col("captured_at") >= ntz_literal(start)) & (F.col("captured_at") < ntz_literal(end))

    def merge(table: str) -> dict[str, str]:
        new = read_table(spark, source, table).where(window).select(*KEPT[table])
        rows = new.union(store.read(table, _schema(table), days)).distinct()
        return store.write(table, rows.withColumn(DAY, F.to_date("captured_at")), DAY)

    with ThreadPoolExecutor(len(KEPT)) as pool:
        changes = dict(zip(KEPT, pool.map(merge, KEPT)))
    current = store.seen_as(changes)
    stored = {table: current.read(table, _schema(table)).withColumn(DAY, F.to_date("captured_at")) for table in KEPT}

    within = _summed([
        stored["requests"].groupBy("server_id", DAY).agg(
            F.count("*").alias("requests"), F.count_if(F.col("blocking_session_id") > 0).alias("blocked")),
        *(rows.select("server_id", DAY).distinct() for rows in stored.values()),
        *(_per_day(table, stored[table], across=False) for table in COUNTERS)])
    jobs = {"within": within, **{f"{table}_edges": _edges(stored[table], table) for table in COUNTERS}}
    with ThreadPoolExecutor(len(jobs)) as pool:
        changes |= dict(zip(jobs, pool.map(lambda name: store.write(name, jobs[name], DAY), jobs)))

    current = store.seen_as({table: {**store.parts.get(table, {}), **changes[table]} for table in jobs})
    across = [_per_day(table, current.read(f"{table}_edges", _schema(table)), across=True) for table in COUNTERS]
    changes["history"] = store.write("history", _summed([current.read("within", HISTORY), *across]).select(*HISTORY.names))
    store.publish(changes)


def fleet_history(spark: SparkSession, target: str) -> DataFrame:
    """The daily table at `target`: one row per server and day with a capture, empty before the first run."""
    return VersionedTables(spark, target).read("history", HISTORY)
