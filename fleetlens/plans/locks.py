"""Lock rollups over the period. Lock rows count as given: identical rows are separate locks.

The lock table is the largest input, so every rollup first aggregates per
snapshot (``captured_at`` in the key) with map-side partial aggregation; a
hot object's rows collapse inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import once


def _names(db_objects: DataFrame) -> DataFrame:
    return once(db_objects, ["server_id", F.col("object_id"), F.col("name").alias("object_name")])


def lock_contention_by_object(lock_requests: DataFrame, db_objects: DataFrame) -> DataFrame:
    """Per server and object: granted, waiting and converting lock rows, and snapshots with waits."""
    st = F.col("req_status")
    per_snap = (lock_requests.where(F.col("rsc_objid") != 0)
                .groupBy("server_id", F.col("rsc_objid").alias("object_id"), "captured_at")
                .agg(F.count_if(st == "GRANT").alias("g"), F.count_if(st == "WAIT").alias("w"),
                     F.count_if(st == "CNVT").alias("c")))
    per_obj = (per_snap.groupBy("server_id", "object_id")
               .agg(F.sum("g").alias("grants"), F.sum("w").alias("waits"), F.sum("c").alias("converts"),
                    F.count_if(F.col("w") > 0).alias("snapshots_waiting")))
    return (per_obj.join(_names(db_objects), ["server_id", "object_id"], "left")
            .select("server_id", "object_id", "object_name", "grants", "waits", "converts", "snapshots_waiting"))


def hot_objects_by_locks(lock_requests: DataFrame, db_objects: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` objects with the most lock rows across the fleet and their share of all lock rows."""
    total = lock_requests.agg(F.count(F.lit(1)).alias("__total"))
    per_obj = (lock_requests.where(F.col("rsc_objid") > 0)
               .groupBy("server_id", F.col("rsc_objid").alias("object_id")).agg(F.count(F.lit(1)).alias("locks")))
    top = per_obj.orderBy(F.col("locks").desc(), "server_id", "object_id").limit(k)
    # At most k rows remain, so a window over all of them is a single small task.
    order = Window.orderBy(F.col("locks").desc(), "server_id", "object_id")
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return (ranked.crossJoin(F.broadcast(total)).join(_names(db_objects), ["server_id", "object_id"], "left")
            .select("server_id", "object_id", "object_name", "locks",
                    (F.col("locks") / F.col("__total")).alias("share"), "rank"))


def lock_mode_counts(lock_requests: DataFrame) -> DataFrame:
    """Lock rows per server, resource type, mode and status, with distinct (capture, session) pairs."""
    keys = ["server_id", "rsc_type", "req_mode", "req_status"]
    per_session = lock_requests.groupBy(*keys, "captured_at", "req_spid").agg(F.count(F.lit(1)).alias("__c"))
    return per_session.groupBy(*keys).agg(F.sum("__c").alias("n"), F.count(F.lit(1)).alias("sessions"))
