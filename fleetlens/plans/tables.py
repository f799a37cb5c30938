"""Which tables carry the load, and which ones belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import named_pairs, simple_lower
from fleetlens.plans.statements import OFFSETS, statement_text_extract
from fleetlens.plans.workload import query_stats_deltas

S = ["server_id", "sql_handle", *OFFSETS]
SESSION = ["server_id", "captured_at", "req_spid"]


def user_tables(db_objects: DataFrame) -> DataFrame:
    """The user tables of each server, once each."""
    return db_objects.where(F.col("type") == "U").select("server_id", "object_id", "schema_name", "name").dropDuplicates(
        ["server_id", "object_id"])


def statement_tables(query_stats: DataFrame, sql_text: DataFrame, db_objects: DataFrame) -> DataFrame:
    """Every cached statement with every user table of its server that its text names, once each."""
    names = statement_text_extract(query_stats, sql_text).select(*S, F.explode(named_pairs("statement_text")).alias("named"))
    tables = user_tables(db_objects).select("server_id", "object_id", F.struct(
        simple_lower("schema_name").alias("schema"), simple_lower("name").alias("name")).alias("named"))
    return names.join(tables, ["server_id", "named"]).select(*S, "object_id").distinct()


def table_workload(named: DataFrame, query_stats: DataFrame, db_objects: DataFrame) -> DataFrame:
    """CPU and executions of the statements naming each table; ``named`` comes from ``statement_tables``.

    A statement counts in full for every table it names. Tables that no statement names have zeros.
    """
    cost = query_stats_deltas(query_stats).groupBy(*S).agg(
        F.sum("executions").alias("executions"), F.sum("worker_time").alias("worker_time"))
    load = named.join(cost, S, "left").groupBy("server_id", "object_id").agg(
        F.count("*").alias("statements"), F.sum("executions").alias("executions"), F.sum("worker_time").alias("worker_time"))
    amounts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("statements", "executions", "worker_time")]
    return user_tables(db_objects).join(load, ["server_id", "object_id"], "left").select(
        "server_id", "object_id", "schema_name", "name", *amounts)


def objects_used_together(lock_requests: DataFrame, db_objects: DataFrame, part: int = 200) -> DataFrame:
    """How much more often than by chance sessions lock two objects together (``lift`` above 1).

    The pairs of a session with many objects are spread over tasks: its objects are dealt into parts of about ``part``, and
    each part meets all of the session's objects.
    """
    used = lock_requests.where(F.col("rsc_objid") > 0).select(*SESSION, F.col("rsc_objid").alias("object")).distinct()
    sessions = used.groupBy(*SESSION).agg(F.count("*").alias("n"))
    total = sessions.groupBy("server_id").agg(F.count("*").alias("sessions"))
    per_object = used.groupBy("server_id", "object").agg(F.count("*").alias("n"))

    dealt = used.join(sessions.where("n > 1"), SESSION).withColumn("parts", F.ceil(F.col("n") / part))
    left = dealt.select(*SESSION, F.pmod(F.xxhash64("object"), "parts").alias("part"), F.col("object").alias("object_a"))
    right = dealt.select(*SESSION, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                         F.col("object").alias("object_b"))
    pairs = left.join(right, [*SESSION, "part"]).where("object_a < object_b").groupBy(
        "server_id", "object_a", "object_b").agg(F.count("*").alias("together"))

    names = db_objects.select("server_id", F.col("object_id").alias("object"), "name").dropDuplicates(["server_id", "object"])
    facts = per_object.join(names, ["server_id", "object"], "left")
    for side in "ab":
        pairs = pairs.join(facts.toDF("server_id", f"object_{side}", f"sessions_{side}", f"name_{side}"),
                           ["server_id", f"object_{side}"])
    lift = F.col("together") * F.col("sessions") / (F.col("sessions_a") * F.col("sessions_b"))
    return pairs.join(total, "server_id").select("server_id", "object_a", "object_b", "name_a", "name_b", "sessions_a",
                                                 "sessions_b", "together", lift.alias("lift"))
