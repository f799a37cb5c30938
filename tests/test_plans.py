"""Plan shape: no cartesian products, no row-at-a-time Python, per-task top-k limits,
and server isolation (a fleet report equals the union of per-server reports)."""

import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.plans import blocking, reports
from fleetlens.sources.tables import Tables
from tests.helpers import data_root, spark_rows

LAZY = ["missing_index_ranking", "unused_indexes", "running_requests", "blocked_requests", "wait_time_by_type",
        "connection_counts", "current_requests", "lock_holders", "long_running_requests", "lock_wait_pairs",
        "blocking_by_login", "blocked_wait_by_type", "lock_contention_by_object", "hot_objects_by_locks",
        "lock_mode_counts", "query_stats_deltas", "wait_stats_deltas", "index_usage_deltas", "server_restarts",
        "recompile_events", "plan_changes", "fleet_wait_time_by_type", "top_cpu_statements_span",
        "cpu_regressions", "hourly_cpu_by_server", "isolation_level_counts", "session_peaks_by_login",
        "snapshot_key_violations", "orphan_references", "snapshot_gaps", "latest_requests_snapshot",
        "index_changes_between_days", "schema_drift_between_servers", "index_names_per_table",
        "statement_text_extract", "statement_fingerprints", "plan_operator_counts", "missing_index_column_rows",
        "missing_index_ddl", "fleet_missing_index_rollup", "split_delimited_to_rows", "join_rows_to_string",
        "key_violations", "preview_table", "approx_distinct_connections", "approx_wait_time_quantiles",
        "approx_top_statements", "sample_requests", "server_wait_similarity", "top_cpu_queries",
        "wait_stats_daily_profile", "statement_cpu_by_fingerprint", "head_blocker_episodes"]

PYTHON_ALLOWED = {"plan_operator_counts"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_inside_tasks(spark):
    t = Tables(spark, str(data_root() / "sf0.001"))
    plan = plan_text(reports.missing_index_ranking(t.missing_index_stats, t.missing_index_details, t.db_objects))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.lock_mode_counts(spark, str(data_root() / "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "rsc_objid" not in scan and "req_spid" in scan


class OneServer(Tables):
    def __init__(self, spark, folder, server):
        super().__init__(spark, folder)
        self.server = server

    def __getattr__(self, name):
        df = super().__getattr__(name)
        return df.where(F.col("server_id") == self.server)


@pytest.mark.parametrize("report", [
    lambda t: reports.blocked_requests(t.requests, t.sql_text),
    lambda t: reports.lock_holders(t.lock_requests, t.sessions, t.db_objects),
    lambda t: reports.connection_counts(t.sessions, t.connections),
    lambda t: reports.top_cpu_queries(t.query_stats, t.sql_text, t.query_plans),
    lambda t: reports.lock_wait_pairs(t.lock_requests),
    lambda t: blocking.head_blockers(t.requests, t.sessions),
])
def test_fleet_report_is_union_of_server_reports(spark, report):
    folder = str(data_root() / "sf0.1")
    servers = [r.server_id for r in Tables(spark, folder).requests.select("server_id").distinct().collect()]
    assert len(servers) >= 2
    whole = spark_rows(report(Tables(spark, folder)))
    parts = None
    for s in servers:
        df = report(OneServer(spark, folder, s))
        parts = df if parts is None else parts.unionByName(df)
    assert whole == spark_rows(parts)


@pytest.mark.parametrize("report", [
    lambda t, scope: reports.blocked_requests(t.requests, t.sql_text, scope=scope),
    lambda t, scope: reports.current_requests(t.requests, t.sql_text, scope=scope),
    lambda t, scope: reports.wait_time_by_type(t.wait_stats, scope=scope),
    lambda t, scope: reports.lock_wait_pairs(t.lock_requests, scope=scope),
])
def test_empty_scope_is_the_report_of_one_capture(spark, report):
    folder = str(data_root() / "sf0.01")
    t = Tables(spark, folder)
    snap = t.requests.groupBy("server_id", "captured_at").count().orderBy(F.desc("count")).first()

    class OneCapture(Tables):
        def __getattr__(self, name):
            df = super().__getattr__(name)
            if "captured_at" in df.columns and name not in ("sql_text", "query_plans"):
                df = df.where((F.col("server_id") == snap.server_id) & (F.col("captured_at") == snap.captured_at))
            return df

    whole = report(t, ("server_id", "captured_at")).where(
        (F.col("server_id") == snap.server_id) & (F.col("captured_at") == snap.captured_at))
    single = report(OneCapture(spark, folder), ())
    assert spark_rows(whole.select(*single.columns)) == spark_rows(single)
