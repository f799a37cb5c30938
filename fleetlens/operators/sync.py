"""Keyed tables kept in step: bring a stored copy up to date, and merge databases whose ids clash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.compare import key_violations
from fleetlens.sources.versions import VersionedTables

COPY, LOG, BUCKET = "copy", "changes", "_bucket"


def _check_key(rows: DataFrame, key: str, name: str) -> None:
    bad = key_violations(rows, [key]).first()
    if bad is not None:
        raise ValueError(f"{name}: key {key}={bad[0]} is NULL or repeated")


def row_changes(copy: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """``key, change, changed_columns`` for every row that differs; NULL equals NULL and NaN equals NaN."""
    values = [c for c in current.columns if c != key]
    old = copy.select(F.col(key), F.struct(F.lit(1).alias("_"), *values).alias("old"))
    new = current.select(F.col(key), F.struct(F.lit(1).alias("_"), *values).alias("new"))
    differs = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in values]
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(
        ~F.col("old").eqNullSafe(F.col("new")), "update")
    return old.join(new, key, "full").select(key, change.alias("change"), F.when(
        change == "update", F.concat_ws(",", *differs)).alias("changed_columns")).where("change IS NOT NULL")


def sync_copy(spark: SparkSession, current: DataFrame, target: str, key: str, buckets: int = 64) -> DataFrame:
    """Make the stored copy at ``target`` equal to ``current``; return the log of this run's changes.

    A NULL or repeated key on either side fails the run and leaves the copy as it is. Only buckets of keys with a change
    are written anew; they and the log become current in one step.
    """
    store = VersionedTables(spark, target)
    copy = store.read(COPY, current.schema)
    _check_key(copy, key, "copy")
    _check_key(current, key, "current table")
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    log = store.write(LOG, row_changes(copy, current, key))
    changes = store.seen_as({LOG: log}).read(LOG, f"{key} {current.schema[key].dataType.simpleString()}, change string, "
                                                  "changed_columns string")
    touched = [str(row[0]) for row in changes.select(bucket).distinct().collect()]
    if touched:
        rows = current.withColumn(BUCKET, bucket.cast("string")).where(F.col(BUCKET).isin(touched))
        written = store.write(COPY, rows, BUCKET)
        store.publish({LOG: log, COPY: {**dict.fromkeys(touched), **written}})
    return changes


def stored_copy(spark: SparkSession, target: str, schema) -> DataFrame:
    """The copy at ``target`` as of its last run."""
    return VersionedTables(spark, target).read(COPY, schema)


def merge_databases(spark: SparkSession, customers: DataFrame, orders: DataFrame, target: str,
                    carried: Sequence[str] = ()) -> DataFrame:
    """Merge ``(source, id, ...)`` customers and ``(source, customer_id, ...)`` orders of many databases at ``target``.

    A customer gets a new id at its first merge and keeps it: the list of old and new ids is stored, and only customers
    missing from it get further ids, which every task takes from a range of its own. Orders stay, also without a customer;
    they get the customer's new id (``new_customer_id``) and its ``carried`` columns, which are NULL if it is absent.
    """
    store = VersionedTables(spark, target)
    schema = "source string, id bigint, new_id bigint"
    known = store.read("ids", schema)
    last = known.agg(F.coalesce(F.max("new_id"), F.lit(0))).first()[0]
    fresh = customers.select("source", "id").distinct().join(known, ["source", "id"], "left_anti")
    changes = {"ids": store.write("ids", known.union(
        fresh.select("source", "id", F.monotonically_increasing_id() + (last + 1))))}
    seen = store.seen_as({**store.parts, **changes})
    ids = seen.read("ids", schema)
    merged = customers.join(ids, ["source", "id"])
    found = merged.select("source", F.col("id").alias("customer_id"), F.col("new_id").alias("new_customer_id"), *carried)
    moved = orders.join(found, ["source", "customer_id"], "left")
    changes |= {"customers": store.write("customers", merged), "orders": store.write("orders", moved)}
    store.publish(changes)
    return store.read("orders", moved.schema)
