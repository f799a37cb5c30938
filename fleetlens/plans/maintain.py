"""Current-state tables maintained by incremental merges.

Targets are Parquet tables partitioned by server and a hash bucket of the
entity key, so a merge rewrites only the buckets its batch touches. Every
merge rule is an order-insensitive, idempotent combination (latest capture
wins, minimum and maximum, distinct capture sets), which makes merging late
batches, batches in any split and the same batch twice give the same target.
The merged rows are checkpointed to the session's reliable checkpoint folder
before they replace the touched partitions, which cuts their dependency on
the files being replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.common import newest_first, top_k
from fleetlens.session import checkpoint_root, join_path
from fleetlens.sources.sinks import read_written, write_partitioned
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming.state import append_new, read_state

BUCKET = "key_bucket"
STATEMENT_KEY = ["server_id", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset"]


def _bucket(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def merge_query_stats_latest(spark: SparkSession, batch: DataFrame, target: str, buckets: int = 32) -> None:
    """Merge a batch of statement captures into the latest-capture table at ``target``."""
    checkpoint_root(spark)
    rows = batch.dropDuplicates().withColumn(BUCKET, _bucket("sql_handle", buckets))
    parts = ["server_id", BUCKET]
    existing = read_state(spark, target)
    if existing is not None:
        touched = rows.select(*parts).distinct()
        rows = rows.unionByName(existing.join(touched, parts, "left_semi").select(*rows.columns))
    latest = top_k(rows, STATEMENT_KEY, [F.col("captured_at").desc()], 1).checkpoint()
    write_partitioned(latest, target, parts, mode="overwrite")


def query_stats_latest(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType([*SCHEMAS["query_stats"], T.StructField(BUCKET, T.IntegerType())])
    return read_written(spark, target, schema).drop(BUCKET)


def merge_sql_text_lookup(spark: SparkSession, batch: DataFrame, target: str, buckets: int = 32) -> None:
    """Merge a batch of text captures into the lookup at ``target`` (captures kept in ``target/_captures``)."""
    checkpoint_root(spark)
    key = ["server_id", "handle"]
    parts = ["server_id", BUCKET]
    cols = [BUCKET, *key]
    lookup_path, captures_path = join_path(target, "lookup"), join_path(target, "captures")
    rows = batch.select(*key, "captured_at", "text").withColumn(BUCKET, _bucket("handle", buckets))
    append_new(spark, rows.select(*cols, "captured_at"), captures_path, [*key, "captured_at"], parts)
    best = F.min(F.when(F.col("text").isNotNull(),
                        F.struct(newest_first("text_at").alias("t"),
                                 F.col("text").alias("v"), F.col("text_at").alias("at"))))
    part = rows.select(*cols, "text", F.col("captured_at").alias("text_at"),
                       F.col("captured_at").alias("first_seen"), F.col("captured_at").alias("last_seen"))
    captures = read_state(spark, captures_path)
    if captures is None:
        return
    existing = read_state(spark, lookup_path)
    touched = rows.select(*parts).distinct()
    if existing is not None:
        part = part.unionByName(existing.join(touched, parts, "left_semi").select(*part.columns))
    merged = part.groupBy(*cols).agg(best.alias("__b"), F.min("first_seen").alias("first_seen"),
                                            F.max("last_seen").alias("last_seen"))
    counts = (captures.join(touched, parts, "left_semi")
              .groupBy(*key).agg(F.count(F.lit(1)).alias("n_captures")))
    out = (merged.join(counts, key)
           .select(*cols, F.col("__b.v").alias("text"), F.col("__b.at").alias("text_at"),
                   "first_seen", "last_seen", "n_captures")).checkpoint()
    write_partitioned(out, lookup_path, parts, mode="overwrite")


def sql_text_lookup(spark: SparkSession, target: str) -> DataFrame:
    schema = ("server_id bigint, handle string, text string, text_at timestamp_ntz, first_seen timestamp_ntz, "
              f"last_seen timestamp_ntz, n_captures bigint, {BUCKET} int")
    return read_written(spark, join_path(target, "lookup"), schema).select(
        "server_id", "handle", "text", "first_seen", "last_seen", "n_captures")
