"""Streaming jobs: request ingest, blocking alerts, wait deltas and hourly lock waits.

Each ``start_*`` function starts a query that reads delivered files from
``source`` and keeps its state and output below ``root``; its checkpoint is
``root/_checkpoint``. ``trigger_once`` processes what has been delivered and
stops (``availableNow``); otherwise it runs every ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.common import ntz_slot
from fleetlens.session import join_path
from fleetlens.sources.sinks import CAPTURE_DATE, read_written, with_capture_date
from fleetlens.sources.tables import ALIKE, SCHEMAS, SNAPSHOT
from fleetlens.streaming.state import append_new, overwrite_partitions, read_state, read_stream
from fleetlens.streaming.wait_deltas import merge_wait_batch

S = SNAPSHOT
BY_DAY = ["server_id", CAPTURE_DATE]


def _start(df: DataFrame, root: str, handler, trigger_once: bool, interval: str, name: str) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(handler).queryName(f"{name}_{abs(hash(root)) % 10**8}")
              .option("checkpointLocation", join_path(root, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=interval)
    return writer.start()


def start_request_ingest(spark: SparkSession, source: str, root: str, trigger_once: bool = True,
                         interval: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each distinct request row exactly once to ``root/requests`` (by server and capture day)."""
    sink = join_path(root, "requests")
    keys = ALIKE["requests"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(spark, with_capture_date(batch), sink, keys, BY_DAY)

    stream = read_stream(spark, source, "requests", max_files_per_trigger)
    return _start(stream, root, handle, trigger_once, interval, "request_ingest")


def merge_alert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, threshold: int = 5) -> None:
    """Fold one batch of request rows into the blocked-facts state and refresh the touched alerts.

    Replaying a batch (same rows, same id) changes nothing: facts already
    stored are skipped, alerts are recomputed from the facts, and the log only
    receives snapshots it does not hold yet.
    """
    blocked_path, alerts_path, log_path = (join_path(root, p) for p in ("blocked", "alerts", "alert_log"))
    waiters = with_capture_date(batch.where(F.col("blocking_session_id") > 0)
                                .select(*S, "session_id", "request_id", "blocking_session_id", "wait_time"))
    append_new(spark, waiters, blocked_path, [*S, "session_id", "request_id"], BY_DAY)
    state = read_state(spark, blocked_path)
    if state is None:
        return
    touched = waiters.select(*BY_DAY).distinct()
    current = (state.join(touched, BY_DAY, "left_semi")
               .groupBy(*S, CAPTURE_DATE)
               .agg(F.count_distinct("session_id").alias("blocked_sessions"),
                    F.max("wait_time").alias("max_wait_time"),
                    F.count_distinct("blocking_session_id").alias("head_count"))
               .where(F.col("blocked_sessions") >= threshold))
    current = current.checkpoint()
    append_new(spark, current.withColumn("raised_in_batch", F.lit(batch_id)), log_path, S, BY_DAY)
    overwrite_partitions(current, alerts_path, BY_DAY)


def start_blocking_alerts(spark: SparkSession, source: str, root: str, threshold: int = 5,
                          trigger_once: bool = True, interval: str = "1 minute",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Alert on every snapshot with ``threshold`` or more blocked sessions.

    State: the distinct blocked-request facts per snapshot (``root/blocked``).
    Output: ``root/alerts`` with current values per alerted snapshot, and
    ``root/alert_log`` with one row per alert at the moment it was first raised.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_alert_batch(spark, batch, batch_id, root, threshold)

    stream = read_stream(spark, source, "requests", max_files_per_trigger)
    return _start(stream, root, handle, trigger_once, interval, "blocking_alerts")


def start_wait_deltas(spark: SparkSession, source: str, root: str, trigger_once: bool = True,
                      interval: str = "1 minute", max_files_per_trigger: int | None = None,
                      lookback_days: int = 2) -> StreamingQuery:
    """Maintain per-interval wait amounts (``root/deltas``) as wait captures arrive in any order.

    Each batch recomputes only the intervals its new captures touch: a late
    capture splits the interval it falls into, and a repeated capture changes
    nothing (see ``fleetlens.streaming.wait_deltas``).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_wait_batch(spark, batch, root, lookback_days)

    stream = read_stream(spark, source, "wait_stats", max_files_per_trigger)
    return _start(stream, root, handle, trigger_once, interval, "wait_deltas")


def merge_lock_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold one batch of lock rows into the partial counts and waiting pairs, and refresh the touched hours.

    Partial counts are keyed by batch id, so a replayed batch is not counted twice.
    """
    partials_path, waiting_path, hourly_path = (join_path(root, p) for p in ("partials", "waiting", "hourly"))
    window_day = "window_date"
    rows = batch.withColumn("window_start", ntz_slot("captured_at", 60))
    waiting = F.col("req_status") == "WAIT"
    partial = (rows.groupBy("server_id", "window_start", "captured_at")
               .agg(F.count(F.lit(1)).alias("locks"), F.count_if(waiting).alias("waiting"))
               .withColumn("batch_id", F.lit(batch_id).cast("long"))
               .withColumn(window_day, F.to_date("window_start")))
    append_new(spark, partial, partials_path, ["server_id", "captured_at", "batch_id"], ["server_id", window_day])
    pairs = (rows.where(waiting).select("server_id", "window_start", "captured_at", "req_spid")
             .withColumn(window_day, F.to_date("window_start")))
    append_new(spark, pairs, waiting_path, ["server_id", "captured_at", "req_spid"], ["server_id", window_day])
    touched = partial.select("server_id", "window_start", window_day).distinct()
    partials = read_state(spark, partials_path)
    if partials is None:
        return
    counts = (partials.join(touched, ["server_id", window_day], "left_semi")
              .groupBy("server_id", window_day, "window_start")
              .agg(F.sum("locks").alias("locks"), F.sum("waiting").alias("waiting"),
                   F.count_distinct("captured_at").alias("snapshots")))
    waiting_state = read_state(spark, waiting_path)
    if waiting_state is None:
        sessions = counts.select("server_id", window_day, "window_start").withColumn("waiting_sessions", F.lit(0))
    else:
        sessions = (waiting_state.join(touched, ["server_id", window_day], "left_semi")
                    .groupBy("server_id", window_day, "window_start")
                    .agg(F.count(F.lit(1)).alias("waiting_sessions")))
    hourly = (counts.join(sessions, ["server_id", window_day, "window_start"], "left")
              .select("server_id", window_day, "window_start", "locks", "waiting",
                      F.coalesce("waiting_sessions", F.lit(0)).cast("long").alias("waiting_sessions"),
                      "snapshots"))
    overwrite_partitions(hourly, hourly_path, ["server_id", window_day])


def start_lock_waits_hourly(spark: SparkSession, source: str, root: str, trigger_once: bool = True,
                            interval: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain hourly lock and waiting-lock counts per server (``root/hourly``).

    State: per-batch partial counts per snapshot (``root/partials``, keyed by
    batch id so a replayed batch is not counted twice) and the distinct
    waiting (capture, session) pairs (``root/waiting``).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_lock_batch(spark, batch, batch_id, root)

    stream = read_stream(spark, source, "lock_requests", max_files_per_trigger)
    return _start(stream, root, handle, trigger_once, interval, "lock_waits_hourly")


ADDRESS = ["server_id", "login_name", "client_net_address"]


def merge_address_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Match one batch of sessions and connections with each other and with all that came before.

    Everything is only ever appended, and only if it is not stored yet, so a replayed batch changes nothing.
    """
    sides = {"sessions": "login_name", "connections": "client_net_address"}
    on = [*BY_DAY, "captured_at", "session_id"]
    new = {name: with_capture_date(batch).select(*on, column).where(F.col(column).isNotNull() & F.col("session_id").isNotNull())
           for name, column in sides.items()}
    for name, column in sides.items():
        append_new(spark, new[name], join_path(root, name), [*on, column], BY_DAY)
    stored = {name: read_state(spark, join_path(root, name)) for name in sides}
    if None in stored.values():
        return
    pairs = new["sessions"].join(stored["connections"], on).select("captured_at", *ADDRESS).unionByName(
        stored["sessions"].join(new["connections"], on).select("captured_at", *ADDRESS))
    seen = pairs.groupBy(*ADDRESS).agg(F.min("captured_at").alias("first_seen")).checkpoint()
    append_new(spark, seen.withColumn("reported_in_batch", F.lit(batch_id)), join_path(root, "reports"), ADDRESS, ["server_id"])
    sightings = read_state(spark, join_path(root, "sightings"))
    if sightings is not None:
        known = sightings.groupBy(*ADDRESS).agg(F.min("first_seen").alias("known"))
        seen = seen.join(known, ADDRESS, "left").where("known IS NULL OR first_seen < known").drop("known")
    append_new(spark, seen, join_path(root, "sightings"), [*ADDRESS, "first_seen"], ["server_id"])


def start_new_client_addresses(spark: SparkSession, sessions: str, connections: str, root: str, trigger_once: bool = True,
                               interval: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Report every login that connects to a server from an address not seen before (``root/reports``, once each).

    Either table may run days ahead of the other: rows wait for their match in ``root/sessions`` and ``root/connections``.
    A late match with an earlier capture moves ``first_seen`` back without a new report.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_address_batch(spark, batch, batch_id, root)

    key = [*S, "session_id"]
    logins = read_stream(spark, sessions, "sessions", max_files_per_trigger).select(*key, "login_name")
    addresses = read_stream(spark, connections, "connections", max_files_per_trigger).select(*key, "client_net_address")
    stream = logins.unionByName(addresses, allowMissingColumns=True)
    return _start(stream, root, handle, trigger_once, interval, "new_client_addresses")


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a triggered-once query has consumed everything delivered, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingested_requests(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType(SCHEMAS["requests"].fields + [T.StructField(CAPTURE_DATE, T.DateType())])
    return read_written(spark, join_path(root, "requests"), schema).select(*SCHEMAS["requests"].fieldNames())


ALERT_SCHEMA = ("server_id bigint, captured_at timestamp_ntz, capture_date date, blocked_sessions bigint, "
                "max_wait_time bigint, head_count bigint")
DELTA_SCHEMA = ("server_id bigint, wait_type string, interval_start timestamp_ntz, interval_end timestamp_ntz, "
                "tasks bigint, wait_ms bigint, signal_ms bigint, interval_end_date date")
HOURLY_SCHEMA = ("server_id bigint, window_date date, window_start timestamp_ntz, locks bigint, waiting bigint, "
                 "waiting_sessions bigint, snapshots bigint")


def blocking_alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_written(spark, join_path(root, "alerts"), ALERT_SCHEMA).select(
        *S, "blocked_sessions", "max_wait_time", "head_count")


def wait_deltas(spark: SparkSession, root: str) -> DataFrame:
    return read_written(spark, join_path(root, "deltas"), DELTA_SCHEMA).select(
        "server_id", "wait_type", "interval_start", "interval_end", "tasks", "wait_ms", "signal_ms")


def lock_waits_hourly(spark: SparkSession, root: str) -> DataFrame:
    return read_written(spark, join_path(root, "hourly"), HOURLY_SCHEMA).select(
        "server_id", "window_start", "locks", "waiting", "waiting_sessions", "snapshots")


def client_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Every login and client address seen together on a server, with the first capture that shows them."""
    schema = "server_id bigint, login_name string, client_net_address string, first_seen timestamp_ntz"
    return read_written(spark, join_path(root, "sightings"), schema).groupBy(*ADDRESS).agg(
        F.min("first_seen").alias("first_seen"))
