"""Scheduled run of all per-snapshot monitoring reports over a capture window.

Snapshot inputs are filtered to the window (the filter reaches the Parquet
scans); lookup tables (texts, plans, object catalog) are read whole, since a
text or name may have been captured outside the window. Each report is
written to its own folder, partitioned by window, server and capture day;
rerunning a window replaces exactly what that window wrote. Windows that do not
overlap add up to one run over all of them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.common import ntz_literal
from fleetlens.plans import blocking, reports
from fleetlens.session import join_path
from fleetlens.sources.sinks import CAPTURE_DATE, with_capture_date, write_partitioned
from fleetlens.sources.tables import Tables

SNAPSHOT_TABLES = ("requests", "sessions", "connections", "lock_requests", "query_stats", "wait_stats",
                   "index_stats", "missing_index_stats", "missing_index_details")


class WindowedTables(Tables):
    """Tables of a folder with snapshot tables restricted to ``start <= captured_at < end``."""

    def __init__(self, spark: SparkSession, folder: str, start: dt.datetime | None, end: dt.datetime | None):
        super().__init__(spark, folder)
        self.start, self.end = start, end

    def __getattr__(self, name: str) -> DataFrame:
        df = super().__getattr__(name)
        if name in SNAPSHOT_TABLES:
            if self.start is not None:
                df = df.where(F.col("captured_at") >= ntz_literal(self.start))
            if self.end is not None:
                df = df.where(F.col("captured_at") < ntz_literal(self.end))
        return df


def report_plans(t) -> dict[str, DataFrame]:
    """Every per-snapshot report over the tables ``t`` (the blocker walk runs once for three reports)."""
    walked = blocking.walk_blockers(t.requests)
    return {
        "top_cpu_queries": reports.top_cpu_queries(t.query_stats, t.sql_text, t.query_plans),
        "missing_index_ranking": reports.missing_index_ranking(t.missing_index_stats, t.missing_index_details,
                                                               t.db_objects),
        "unused_indexes": reports.unused_indexes(t.index_stats, t.db_objects, include_untracked=True),
        "running_requests": reports.running_requests(t.requests, t.sessions, t.sql_text),
        "blocked_requests": reports.blocked_requests(t.requests, t.sql_text),
        "wait_time_by_type": reports.wait_time_by_type(t.wait_stats),
        "connection_counts": reports.connection_counts(t.sessions, t.connections),
        "current_requests": reports.current_requests(t.requests, t.sql_text),
        "lock_holders": reports.lock_holders(t.lock_requests, t.sessions, t.db_objects),
        "long_running_requests": reports.long_running_requests(t.requests, t.sessions, t.sql_text),
        "lock_wait_pairs": reports.lock_wait_pairs(t.lock_requests),
        "blocking_chains": blocking.blocking_chains(t.requests, walked),
        "head_blockers": blocking.head_blockers(t.requests, t.sessions, walked),
        "deadlock_cycles": blocking.deadlock_cycles(t.requests, walked),
    }


def window_name(start: dt.datetime | None, end: dt.datetime | None) -> str:
    """A window as a folder name; an open end is called ``open``."""
    return "_".join(t.strftime("%Y%m%dT%H%M%S.%f") if t else "open" for t in (start, end))


def run_reports(spark: SparkSession, folder: str, out_root: str, start: dt.datetime | None = None,
                end: dt.datetime | None = None, parallel_jobs: int = 4) -> DataFrame:
    """Write every per-snapshot report for the window to ``out_root/<report>``; return the window's rows per report.

    The reports are independent, so up to ``parallel_jobs`` of them are
    submitted at once; Spark's scheduler runs their tasks side by side.
    """
    def write(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
        name, plan = item
        path = join_path(out_root, name, f"report_window={window_name(start, end)}")
        rows = with_capture_date(plan)
        # Equal names and texts compress well side by side, so rows are sorted by them before they move to their files.
        # Spark drops a sort that only a shuffle follows; the count in between keeps it.
        texts = [column for column, kind in rows.dtypes if kind == "string"]
        rows = rows.sortWithinPartitions("server_id", CAPTURE_DATE, *texts).observe("rows_moved", F.count(F.lit(1)))
        write_partitioned(rows, path, ["server_id", CAPTURE_DATE], replace_all=True)
        written = spark.read.schema(rows.schema).parquet(path)
        return name, path, written.count()

    plans = report_plans(WindowedTables(spark, folder, start, end))
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        summary = list(pool.map(write, plans.items()))
    return spark.createDataFrame(summary, "report string, path string, rows_written bigint")
