"""Blocking analysis: chains of blocked sessions, their heads, deadlock loops,
and period rollups of who blocked whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import once
from fleetlens.operators.chains import walk_links
from fleetlens.sources.tables import SNAPSHOT

S = SNAPSHOT


def blocker_links(requests: DataFrame) -> DataFrame:
    """Per snapshot and session, its blocker: the smallest positive blocking_session_id of its requests."""
    return (requests.where(F.col("blocking_session_id") > 0)
            .groupBy(*S, "session_id").agg(F.min("blocking_session_id").alias("blocker")))


def walk_blockers(requests: DataFrame) -> DataFrame:
    """Every blocked session's resolved chain (see ``walk_links``); shared by the three reports below."""
    return walk_links(blocker_links(requests), S)


def blocking_chains(requests: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Per snapshot, each blocked session's blocker, head blocker, chain depth and loop flag."""
    walked = walk_blockers(requests) if walked is None else walked
    return walked.select(*S, "session_id", "blocker", F.col("head").alias("head_blocker"), "depth", "in_cycle")


def head_blockers(requests: DataFrame, sessions: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Per snapshot, the sessions heading blocking chains with direct and total blocked counts."""
    walked = walk_blockers(requests) if walked is None else walked
    chains = walked.where(~F.col("in_cycle"))
    heads = (chains.groupBy(*S, F.col("head").alias("head_blocker"))
             .agg(F.count_if(F.col("blocker") == F.col("head")).alias("direct_blocked"),
                  F.count(F.lit(1)).alias("total_blocked")))
    has_req = (requests.select(*S, F.col("session_id").alias("head_blocker")).distinct()
               .withColumn("has_request", F.lit(True)))
    logins = once(sessions, [*S, F.col("session_id").alias("head_blocker"), "login_name"])
    return (heads.join(has_req, [*S, "head_blocker"], "left").join(logins, [*S, "head_blocker"], "left")
            .select(*S, "head_blocker", "direct_blocked", "total_blocked",
                    F.coalesce(F.col("has_request"), F.lit(False)).alias("has_request"), "login_name"))


def deadlock_cycles(requests: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Per snapshot, each loop of sessions blocking each other: members ascending and size."""
    walked = (walk_blockers(requests) if walked is None else walked).where(F.col("in_cycle"))
    on_loop = walked.select(*S, F.col("on_node").alias("session_id")).distinct()
    members = walked.select(*S, "session_id", "cycle_id").join(on_loop, [*S, "session_id"], "left_semi")
    return (members.groupBy(*S, "cycle_id")
            .agg(F.array_join(F.array_sort(F.collect_list("session_id")).cast("array<string>"), ",").alias("members"),
                 F.count(F.lit(1)).cast("int").alias("size"))
            .select(*S, "members", "size"))


def blocking_by_login(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Over the period, per server and blocking login: blocked requests, snapshots and wait."""
    waiters = once(requests.where(F.col("blocking_session_id") > 0),
                   [*S, "session_id", "request_id", "blocking_session_id", "wait_time"])
    logins = once(sessions, [*S, F.col("session_id").alias("blocking_session_id"), "login_name"])
    return (waiters.join(logins, [*S, "blocking_session_id"], "left")
            .groupBy("server_id", "login_name")
            .agg(F.count(F.lit(1)).alias("blocked_requests"),
                 F.count_distinct("captured_at").alias("snapshots"),
                 F.sum("wait_time").alias("wait_ms")))


def blocked_wait_by_type(requests: DataFrame) -> DataFrame:
    """Over the period, per server and wait type of blocked requests: count, total and largest wait."""
    waiters = once(requests.where(F.col("blocking_session_id") > 0),
                   [*S, "session_id", "request_id", "wait_type", "wait_time"])
    return (waiters.groupBy("server_id", "wait_type")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("wait_time").alias("wait_ms"),
                 F.max("wait_time").alias("max_wait_ms")))


def head_blocker_episodes(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Episodes in which one session kept heading blocking chains over consecutive captures.

    Session ids are reused, so a session is identified by its id and login
    time. Captures of a server are numbered in time order (one small window
    per server over its distinct capture times); a session's head rows with
    consecutive numbers form one episode (gaps and islands).
    """
    heads = head_blockers(requests, sessions)
    login = once(sessions, [*S, F.col("session_id").alias("head_blocker"), "login_time"])
    captures = requests.select(*S).distinct().withColumn(
        "__idx", F.row_number().over(Window.partitionBy("server_id").orderBy("captured_at")))
    rows = heads.join(login, [*S, "head_blocker"], "left").join(captures, S)
    who = ["server_id", "head_blocker", "login_time"]
    island = F.col("__idx") - F.row_number().over(Window.partitionBy(*who).orderBy("__idx"))
    return (rows.withColumn("__island", island)
            .groupBy(*who, "__island")
            .agg(F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("snapshots"), F.max("total_blocked").alias("max_total_blocked"),
                 F.max("login_name").alias("login_name"))
            .select("server_id", "head_blocker", "login_name", "login_time", "first_seen", "last_seen", "snapshots",
                    "max_total_blocked"))
