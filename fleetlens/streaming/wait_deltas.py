"""Incremental per-interval wait amounts under late and repeated captures.

State below the job folder:

- ``captures``: distinct wait captures, partitioned by server and capture day;
- ``bounds``: per server and wait type, its first and last stored capture;
- ``deltas``: the per-interval amounts, partitioned by server and interval-end day.

For the new captures of a batch, each entity (server, wait type) needs its
stored neighbours: the last capture before its earliest new one and the first
after its latest new one. They are looked up in the day partitions within
``lookback_days`` of the new captures; only entities whose bounds show a
neighbour outside that window fall back to reading their whole history. The
intervals from the first new capture up to that following neighbour are
recomputed and merged into the touched day partitions of ``deltas``.

Deltas and bounds are written before the captures are appended, so a batch
replayed after a failure finds its captures still new and recomputes the same
rows, while a batch that completed finds nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.workload import wait_stats_deltas
from fleetlens.session import join_path, work_dir
from fleetlens.sources.sinks import CAPTURE_DATE, write_partitioned
from fleetlens.streaming.state import read_state

ENTITY = ["server_id", "wait_type"]
KEY = [*ENTITY, "captured_at"]
CAPTURE_COLUMNS = [*KEY, "server_start_time", "waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms"]
END_DAY = "interval_end_date"


def _materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a small intermediate below the shared work folder and read it back (cuts lineage)."""
    path = work_dir(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def _days(ranges: DataFrame, lo: str, hi: str) -> DataFrame:
    """One row per server and capture day between two per-server timestamp columns."""
    return (ranges.select("server_id", F.explode(F.sequence(F.to_date(lo), F.to_date(hi))).alias(CAPTURE_DATE))
            .distinct())


def _neighbours(stored: DataFrame, spans: DataFrame) -> DataFrame:
    """Per entity with new captures: the latest stored capture before ``lo`` and the earliest after ``hi``."""
    s = stored.select(*KEY).join(spans.select(*ENTITY, "lo", "hi"), ENTITY)
    return s.groupBy(*ENTITY).agg(F.max(F.when(F.col("captured_at") < F.col("lo"), F.col("captured_at"))).alias("prev"),
                                  F.min(F.when(F.col("captured_at") > F.col("hi"), F.col("captured_at"))).alias("next"))


def merge_wait_batch(spark: SparkSession, batch: DataFrame, root: str, lookback_days: int = 2) -> None:
    """Fold one batch of wait captures into the captures, bounds and deltas tables below ``root``."""
    captures_path, bounds_path, deltas_path = (join_path(root, p) for p in ("captures", "bounds", "deltas"))
    rows = batch.select(*CAPTURE_COLUMNS).dropDuplicates(KEY).withColumn(CAPTURE_DATE, F.to_date("captured_at"))
    stored = read_state(spark, captures_path)
    if stored is not None:
        touched = rows.select("server_id", CAPTURE_DATE).distinct()
        present = stored.join(touched, ["server_id", CAPTURE_DATE], "left_semi").select(*KEY)
        rows = rows.join(present, KEY, "left_anti")
    new = _materialize(spark, rows, "wait-batch")
    if new.limit(1).count() == 0:
        return

    spans = new.groupBy(*ENTITY).agg(F.min("captured_at").alias("lo"), F.max("captured_at").alias("hi"))
    bounds = read_state(spark, bounds_path)
    if bounds is not None and stored is not None:
        spans = spans.join(bounds, ENTITY, "left")
        window = spans.groupBy("server_id").agg(
            (F.min("lo") - F.make_dt_interval(F.lit(lookback_days))).alias("from_t"),
            (F.max("hi") + F.make_dt_interval(F.lit(lookback_days))).alias("to_t"))
        near = stored.join(_days(window, "from_t", "to_t"), ["server_id", CAPTURE_DATE], "left_semi")
        found = spans.join(_neighbours(near, spans), ENTITY, "left")
        needs_prev = (F.col("first_at") < F.col("lo")) & F.col("prev").isNull()
        needs_next = (F.col("last_at") > F.col("hi")) & F.col("next").isNull()
        found = _materialize(spark, found.withColumn("__far", needs_prev | needs_next), "wait-near")
        far = found.where("__far").select(*ENTITY, "lo", "hi")
        if far.limit(1).count():
            # Neighbours outside the lookback window: read those entities' whole history (their servers only).
            far_found = _neighbours(stored.join(far.select(*ENTITY), ENTITY, "left_semi"), far)
            found = (found.join(far_found.withColumnRenamed("prev", "fprev").withColumnRenamed("next", "fnext"),
                                ENTITY, "left")
                     .withColumn("prev", F.coalesce("prev", "fprev")).withColumn("next", F.coalesce("next", "fnext")))
        spans = _materialize(spark, found.select(*ENTITY, "lo", "hi", "prev", "next"), "wait-spans")
        stop = F.coalesce("next", "hi")
        # Days to read: the previous neighbour's day and every day from the first new capture to the next one.
        days = (spans.where(F.col("prev").isNotNull()).select("server_id", F.to_date("prev").alias(CAPTURE_DATE))
                .unionByName(spans.select("server_id", F.explode(F.sequence(F.to_date("lo"), F.to_date(stop)))
                                          .alias(CAPTURE_DATE)))
                .distinct())
        context = (stored.join(days, ["server_id", CAPTURE_DATE], "left_semi")
                   .join(spans.select(*ENTITY, F.coalesce("prev", "lo").alias("__a"), stop.alias("__b")), ENTITY)
                   .where(F.col("captured_at").between(F.col("__a"), F.col("__b")))
                   .select(*CAPTURE_COLUMNS))
        merged = context.unionByName(new.select(*CAPTURE_COLUMNS))
    else:
        spans = spans.withColumn("prev", F.lit(None).cast("timestamp_ntz")).withColumn(
            "next", F.lit(None).cast("timestamp_ntz"))
        merged = new.select(*CAPTURE_COLUMNS)

    fresh = (wait_stats_deltas(merged)
             .join(spans.select(*ENTITY, "lo", F.coalesce("next", "hi").alias("__b")), ENTITY)
             .where(F.col("interval_end").between(F.col("lo"), F.col("__b")))
             .drop("lo", "__b")
             .withColumn(END_DAY, F.to_date("interval_end")))
    fresh = _materialize(spark, fresh, "wait-fresh")
    existing = read_state(spark, deltas_path)
    if existing is not None:
        days = fresh.select("server_id", END_DAY).distinct()
        kept = (existing.join(days, ["server_id", END_DAY], "left_semi")
                .join(fresh.select(*ENTITY, "interval_end"), [*ENTITY, "interval_end"], "left_anti")
                .select(*fresh.columns))
        fresh = _materialize(spark, kept.unionByName(fresh), "wait-merged")
    write_partitioned(fresh, deltas_path, ["server_id", END_DAY], mode="overwrite")

    batch_bounds = new.groupBy(*ENTITY).agg(F.min("captured_at").alias("first_at"),
                                            F.max("captured_at").alias("last_at"))
    if bounds is not None:
        servers = batch_bounds.select("server_id").distinct()
        batch_bounds = (bounds.join(servers, "server_id", "left_semi").unionByName(batch_bounds)
                        .groupBy(*ENTITY).agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))
    write_partitioned(_materialize(spark, batch_bounds, "wait-bounds"), bounds_path, ["server_id"], mode="overwrite")
    write_partitioned(new, captures_path, ["server_id", CAPTURE_DATE], mode="append")
