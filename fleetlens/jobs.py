"""Runnable jobs: each reads the tables of one folder and returns a report.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet
table per name (``<folder>/<table>.parquet``), and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.common import ntz_literal
from fleetlens.operators import compare
from fleetlens.operators.delimited import join_to_string, split_to_rows
from fleetlens.plans import (blocking, fleet, forecast, history, locks, maintain, ownership, quality, reports, scheduled, statements,
                             tables, thinning, tuning, workload)
from fleetlens.session import work_dir
from fleetlens.sources.delimited import preview
from fleetlens.sources.ingest import ingest_telemetry
from fleetlens.sources.sinks import read_written, with_capture_date, write_by_server_day
from fleetlens.sources.tables import Tables, table_path
from fleetlens.sources.versions import VersionedTables
from fleetlens.streaming import jobs as streams


def top_cpu_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, the ten cached statements with the most total CPU, with text and plan."""
    t = Tables(spark, folder)
    return reports.top_cpu_queries(t.query_stats, t.sql_text, t.query_plans)


def missing_index_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, the most severe missing-index suggestions with table name and column lists."""
    t = Tables(spark, folder)
    return reports.missing_index_ranking(t.missing_index_stats, t.missing_index_details, t.db_objects)


def unused_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, indexes on user tables never sought, scanned or looked up."""
    t = Tables(spark, folder)
    return reports.unused_indexes(t.index_stats, t.db_objects)


def unused_indexes_with_untracked(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, indexes on user tables never sought, scanned or looked up."""
    t = Tables(spark, folder)
    return reports.unused_indexes(t.index_stats, t.db_objects, include_untracked=True)


def running_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, running requests with the session's login, batch text (by plan handle) and progress."""
    t = Tables(spark, folder)
    return reports.running_requests(t.requests, t.sessions, t.sql_text)


def blocked_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, each blocked request with its text, its blocker's text and seconds waited."""
    t = Tables(spark, folder)
    return reports.blocked_requests(t.requests, t.sql_text)


def wait_time_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, whole seconds waited per non-idle wait type, ranked by raw milliseconds."""
    return reports.wait_time_by_type(Tables(spark, folder).wait_stats)


def connection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, connections per client address, host, program and login (values as stored)."""
    t = Tables(spark, folder)
    return reports.connection_counts(t.sessions, t.connections)


def current_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, every request that has statement text, with the text and all request columns."""
    t = Tables(spark, folder)
    return reports.current_requests(t.requests, t.sql_text)


def lock_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, distinct named objects with locks and the sessions and logins holding or requesting them."""
    t = Tables(spark, folder)
    return reports.lock_holders(t.lock_requests, t.sessions, t.db_objects)


def label_isolation_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Every request row with the name of its transaction isolation level added."""
    return reports.label_isolation_levels(Tables(spark, folder).requests)


def long_running_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, user requests running for a minute or longer, with login and text."""
    t = Tables(spark, folder)
    return reports.long_running_requests(t.requests, t.sessions, t.sql_text)


def lock_wait_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, sessions waiting on a resource that a different session has been granted."""
    return reports.lock_wait_pairs(Tables(spark, folder).lock_requests)


def blocking_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, each blocked session's blocker, head blocker, chain depth and loop flag."""
    return blocking.blocking_chains(Tables(spark, folder).requests)


def head_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, the sessions heading blocking chains with direct and total blocked counts."""
    t = Tables(spark, folder)
    return blocking.head_blockers(t.requests, t.sessions)


def deadlock_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, each loop of sessions blocking each other: members ascending and size."""
    return blocking.deadlock_cycles(Tables(spark, folder).requests)


def blocking_by_login(spark: SparkSession, folder: str) -> DataFrame:
    """Over the period, per server and blocking login: blocked requests, snapshots and wait."""
    t = Tables(spark, folder)
    return blocking.blocking_by_login(t.requests, t.sessions)


def blocked_wait_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Over the period, per server and wait type of blocked requests: count, total and largest wait."""
    return blocking.blocked_wait_by_type(Tables(spark, folder).requests)


def lock_contention_by_object(spark: SparkSession, folder: str) -> DataFrame:
    """Per server and object: granted, waiting and converting lock rows, and snapshots with waits."""
    t = Tables(spark, folder)
    return locks.lock_contention_by_object(t.lock_requests, t.db_objects)


def hot_objects_by_locks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten objects with the most lock rows across the fleet and their share of all lock rows."""
    t = Tables(spark, folder)
    return locks.hot_objects_by_locks(t.lock_requests, t.db_objects)


def lock_mode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lock rows per server, resource type, mode and status, with distinct (capture, session) pairs."""
    return locks.lock_mode_counts(Tables(spark, folder).lock_requests)


def query_stats_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per cached statement, amounts between consecutive captures; restarts at recompiles and restarts."""
    return workload.query_stats_deltas(Tables(spark, folder).query_stats)


def wait_stats_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per server and wait type, amounts between consecutive captures; restarts when the server restarted."""
    return workload.wait_stats_deltas(Tables(spark, folder).wait_stats)


def index_usage_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per index, usage amounts between consecutive daily captures; restarts when any counter fell."""
    return workload.index_usage_deltas(Tables(spark, folder).index_stats)


def server_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Each server start time seen in the wait statistics, when first and last observed, and restart flag."""
    return workload.server_restarts(Tables(spark, folder).wait_stats)


def recompile_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per cached statement, each plan compilation seen, with first and last capture."""
    return workload.recompile_events(Tables(spark, folder).query_stats)


def plan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Statements that ran under two or more plans on one server, with the plans listed."""
    return workload.plan_changes(Tables(spark, folder).query_stats)


def fleet_wait_time_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Non-idle wait time per type across the fleet and period, from deltas, with shares."""
    return workload.fleet_wait_time_by_type(Tables(spark, folder).wait_stats)


def top_cpu_statements_span(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty statements with the most CPU across fleet and period (from deltas), with text."""
    t = Tables(spark, folder)
    return workload.top_cpu_statements_span(t.query_stats, t.sql_text)


def cpu_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Statements whose CPU per execution in each server's last day at least doubled over the earlier period."""
    return workload.cpu_regressions(Tables(spark, folder).query_stats)


def hourly_cpu_by_server(spark: SparkSession, folder: str) -> DataFrame:
    """CPU time, executions and active statements per server and hour, from deltas."""
    return workload.hourly_cpu_by_server(Tables(spark, folder).query_stats)


def isolation_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct (capture, session) pairs per server and isolation level name."""
    return workload.isolation_level_counts(Tables(spark, folder).requests)


def session_peaks_by_login(spark: SparkSession, folder: str) -> DataFrame:
    """Per server and login, the largest and average number of user sessions open at once."""
    return workload.session_peaks_by_login(Tables(spark, folder).sessions)


def snapshot_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Identifying keys seen in two or more rows: repeated deliveries (one version) or conflicts."""
    t = Tables(spark, folder)
    names = ["requests", "sessions", "connections", "query_stats", "wait_stats", "index_stats",
             "missing_index_stats", "missing_index_details"]
    return quality.snapshot_key_violations({n: getattr(t, n) for n in names})


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Per relation and server, referring rows and those whose target row is absent."""
    return quality.orphan_references(Tables(spark, folder))


def snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Capture slots missing from each server's cadence between its first and last capture."""
    t = Tables(spark, folder)
    return quality.snapshot_gaps({n: getattr(t, n) for n in ("requests", "query_stats", "index_stats")})


def dedupe_object_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One catalog row per server and object (repeated collections removed)."""
    return quality.dedupe_object_catalog(Tables(spark, folder).db_objects)


def latest_requests_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct rows of each server's most recent request snapshot."""
    return quality.latest_requests_snapshot(Tables(spark, folder).requests)


def request_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the request fact table, write it partitioned by server and capture day, and read it back."""
    t = Tables(spark, folder)
    facts = quality.request_facts(t.requests, t.sessions, t.connections)
    out = work_dir(spark, "request_facts")
    write_by_server_day(facts, out)
    return read_written(spark, out, with_capture_date(facts).schema).select(*facts.columns)


def index_changes_between_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per server, indexes added, dropped or renamed between its first and last daily snapshot."""
    return quality.index_changes_between_days(Tables(spark, folder).index_stats)


def schema_drift_between_servers(spark: SparkSession, folder: str) -> DataFrame:
    """Objects (schema, name, type) that only the reference server (smallest id) or only another server has."""
    return quality.schema_drift_between_servers(Tables(spark, folder).db_objects)


def index_names_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per table in each server's latest index snapshot: index count and names joined in index order."""
    t = Tables(spark, folder)
    return quality.index_names_per_table(t.index_stats, t.db_objects)


def statement_text_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Each cached statement's own text, cut out of its batch text by UTF-16 byte offsets."""
    t = Tables(spark, folder)
    return statements.statement_text_extract(t.query_stats, t.sql_text)


def statement_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Statements grouped by normal form (literals, numbers, case and spacing ignored), with handle counts."""
    return statements.statement_fingerprints(Tables(spark, folder).sql_text)


def plan_operator_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per cached plan, the number of operators of each physical kind."""
    return statements.plan_operator_counts(Tables(spark, folder).query_plans)


def plan_subtree_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Per cached plan: statements, their total estimated cost, operators and cached size."""
    return statements.plan_subtree_cost(Tables(spark, folder).query_plans)


def missing_index_column_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per column of each suggestion's lists, with its role and 1-based position."""
    return statements.missing_index_column_rows(Tables(spark, folder).missing_index_details)


def missing_index_ddl(spark: SparkSession, folder: str) -> DataFrame:
    """A CREATE INDEX statement per suggestion: equality, then inequality key columns, then included ones."""
    return statements.missing_index_ddl(Tables(spark, folder).missing_index_details)


def fleet_missing_index_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The same suggestion across servers (each server's latest capture), ranked by total severity."""
    t = Tables(spark, folder)
    return statements.fleet_missing_index_rollup(t.missing_index_stats, t.missing_index_details)


def split_delimited_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-delimited tokens of every document text, with their positions."""
    docs = Tables(spark, folder).documents.select("doc_id", "text")
    return split_to_rows(docs, "text", ",", keep=["doc_id"])


def join_rows_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Each conversation's roles joined by ',' in turn order."""
    conv = Tables(spark, folder).conversations
    return join_to_string(conv, "role", by=["conv_id"], order_by=["turn"])


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line keys that repeat or hold NULL."""
    return compare.key_violations(Tables(spark, folder).lineitem, ["l_orderkey", "l_linenumber"])


def preview_table(spark: SparkSession, folder: str) -> DataFrame:
    """The first 1000 orders by order key."""
    return preview(Tables(spark, folder).orders, 1000, ["o_orderkey"])


def _stream_source(folder: str, table: str) -> str:
    # A glob, so a single delivered file is a valid streaming source as well as a folder of files.
    return table_path(folder, table) + "*"


def stream_ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all delivered request snapshots once through the stream and return the clean sink."""
    root = work_dir(spark, "stream_ingest_requests")
    streams.run_to_end(streams.start_request_ingest(spark, _stream_source(folder, "requests"), root))
    return streams.ingested_requests(spark, root)


def stream_blocking_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on every snapshot with five or more blocked sessions, via a stream over the deliveries."""
    root = work_dir(spark, "stream_blocking_alerts")
    streams.run_to_end(streams.start_blocking_alerts(spark, _stream_source(folder, "requests"), root))
    return streams.blocking_alerts(spark, root)


def stream_wait_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per-interval wait amounts maintained by a stream as wait captures arrive in any order."""
    root = work_dir(spark, "stream_wait_deltas")
    streams.run_to_end(streams.start_wait_deltas(spark, _stream_source(folder, "wait_stats"), root))
    return streams.wait_deltas(spark, root)


def stream_lock_waits_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly lock and waiting-lock counts per server, maintained by a stream over the lock rows."""
    root = work_dir(spark, "stream_lock_waits_hourly")
    streams.run_to_end(streams.start_lock_waits_hourly(spark, _stream_source(folder, "lock_requests"), root))
    return streams.lock_waits_hourly(spark, root)


def approx_distinct_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct connection ids per server and capture day."""
    return fleet.approx_distinct_connections(Tables(spark, folder).connections)


def approx_wait_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of request wait time per server and wait type."""
    return fleet.approx_wait_time_quantiles(Tables(spark, folder).requests)


def approx_top_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The ten statement handles seen most often among executing requests, with counts and rank."""
    return fleet.approx_top_statements(Tables(spark, folder).requests)


def sample_requests(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of distinct request rows per server."""
    return fleet.sample_requests(Tables(spark, folder).requests)


def server_wait_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Dot products and cosine similarity of servers' wait profiles (W times W transposed)."""
    return fleet.server_wait_similarity(Tables(spark, folder).wait_stats)


def server_workload_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Servers grouped into at most four workload profiles by k-means, with outliers flagged."""
    t = Tables(spark, folder)
    return fleet.server_workload_clusters(t.wait_stats, t.query_stats)


def ingest_telemetry_snapshots(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Ingest the delivered telemetry tables of ``folder`` into clean, partitioned tables (at ``target``)."""
    return ingest_telemetry(spark, folder, target or work_dir(spark, "ingest"))


def maintain_fleet_history(spark: SparkSession, folder: str, target: str | None = None, start: dt.datetime | None = None,
                           end: dt.datetime | None = None) -> DataFrame:
    """Load a capture window (``start`` up to ``end``; else all captures) into the lasting daily history at ``target``."""
    t = Tables(spark, folder)
    if start is None or end is None:
        spans = [getattr(t, name).agg(F.min("captured_at"), F.max("captured_at")).first() for name in history.KEPT]
        start = start or min((low for low, _ in spans if low), default=dt.datetime.min)
        end = end or max((high for _, high in spans if high), default=dt.datetime.min) + dt.timedelta(microseconds=1)
    target = target or work_dir(spark, "fleet_history")
    history.maintain_history(spark, folder, target, start, end)
    return history.fleet_history(spark, target)


def _replay_batches(df: DataFrame) -> list[DataFrame]:
    """The table as three deliveries: the later half, then the earlier half (late), then the later half again."""
    bounds = df.agg(F.min("captured_at").alias("lo"), F.max("captured_at").alias("hi")).first()
    if bounds["lo"] is None:
        return [df]
    middle = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    later = df.where(F.col("captured_at") >= ntz_literal(middle))
    earlier = df.where(~(F.col("captured_at") >= ntz_literal(middle)) | F.col("captured_at").isNull())
    return [later, earlier, later]


def upsert_query_stats_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all statement captures into a latest-capture table, with a late and a repeated batch."""
    target = work_dir(spark, "query_stats_latest")
    for batch in _replay_batches(Tables(spark, folder).query_stats):
        maintain.merge_query_stats_latest(spark, batch, target)
    cols = ["server_id", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset",
            "captured_at", "creation_time", "last_execution_time", "execution_count", "total_worker_time",
            "last_worker_time", "min_worker_time", "max_worker_time", "total_physical_reads", "total_logical_reads",
            "max_physical_reads", "max_logical_reads", "total_elapsed_time", "max_elapsed_time"]
    return maintain.query_stats_latest(spark, target).select(*cols)


def upsert_sql_text_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all text captures into the text lookup, with a late and a repeated batch."""
    target = work_dir(spark, "sql_text_lookup")
    for batch in _replay_batches(Tables(spark, folder).sql_text):
        maintain.merge_sql_text_lookup(spark, batch, target)
    return maintain.sql_text_lookup(spark, target)


def scheduled_report_run(spark: SparkSession, folder: str, target: str | None = None, start: dt.datetime | None = None,
                         end: dt.datetime | None = None) -> DataFrame:
    """Run every per-snapshot report over a capture window of ``folder`` and write each to its own folder."""
    return scheduled.run_reports(spark, folder, target or work_dir(spark, "reports"), start, end)


def statement_cpu_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """CPU and executions over the period per normalised statement shape, across handles and servers."""
    t = Tables(spark, folder)
    return statements.statement_cpu_by_fingerprint(t.query_stats, t.sql_text)


def head_blocker_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes in which one session kept heading blocking chains over consecutive captures."""
    t = Tables(spark, folder)
    return blocking.head_blocker_episodes(t.requests, t.sessions)


def wait_stats_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per server and day, wait amounts by type (from deltas, idle types excluded) and each type's daily share."""
    return workload.wait_stats_daily_profile(Tables(spark, folder).wait_stats)


def explain_slow_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Moments when a server's requests waited ten times longer than usual, with the main wait type, statement and login."""
    t = Tables(spark, folder)
    return tuning.explain_slow_moments(t.requests, t.sessions, t.sql_text)


def statement_plan_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Each cached statement's real CPU beside its plan's estimate, to find statements the optimizer misjudges."""
    t = Tables(spark, folder)
    return tuning.statement_plan_costs(t.query_stats, t.query_plans, t.plan_statements)


def consolidate_missing_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """The short list of indexes to create that serves all of the fleet's missing-index suggestions."""
    t = Tables(spark, folder)
    return tuning.consolidate_missing_indexes(t.missing_index_stats, t.missing_index_details)


def table_workload(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """CPU per table from the statements that name it; their list is written to ``target``, a new folder."""
    t = Tables(spark, folder)
    path = target or work_dir(spark, "statement_tables")
    tables.statement_tables(t.query_stats, t.sql_text, t.db_objects).write.parquet(path)
    return tables.table_workload(spark.read.parquet(path), t.query_stats, t.db_objects)


def objects_used_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of objects that sessions lock together, and how much more often than by chance."""
    t = Tables(spark, folder)
    return tables.objects_used_together(t.lock_requests, t.db_objects)


def forecast_cpu_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every server's expected CPU time for each hour of the coming week, with bounds for 80% of hours."""
    return forecast.forecast_cpu_load(Tables(spark, folder).query_stats)


def stream_new_client_addresses(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every login and client address seen together on a server, from streams of sessions and connections."""
    root = target or work_dir(spark, "new_client_addresses")
    streams.run_to_end(streams.start_new_client_addresses(
        spark, _stream_source(folder, "sessions"), _stream_source(folder, "connections"), root))
    return streams.client_addresses(spark, root)


def charge_cpu_to_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Each server's CPU split among the logins that caused it."""
    t = Tables(spark, folder)
    return ownership.charge_cpu_to_logins(t.query_stats, t.requests, t.sessions)


def lock_order_conflicts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Tables that batches use in opposite orders; their list is written to ``target``, a new folder."""
    t = Tables(spark, folder)
    path = target or work_dir(spark, "table_orders")
    ownership.table_orders(t.query_stats, t.sql_text, t.db_objects).write.parquet(path)
    return ownership.lock_order_conflicts(spark.read.parquet(path), t.db_objects)


def thin_query_stats_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add the folder's statement counters to the history below ``target``, then drop the captures no total needs."""
    store = VersionedTables(spark, target or work_dir(spark, "query_stats_history"))
    rows = Tables(spark, folder).query_stats
    stored = store.read(thinning.TABLE, rows.schema)
    store.publish({thinning.TABLE: store.write(thinning.TABLE, stored.unionByName(rows), "server_id")})
    return thinning.thin_history(store).select(
        *workload.STATEMENT, "captured_at", "creation_time", "execution_count", "total_worker_time", "total_elapsed_time")
