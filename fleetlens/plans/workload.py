"""Workload over the period from cumulative counters: statement and wait deltas,
restarts, recompilations, plan changes and CPU rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import (IDLE_WAITS, int_div, isolation_label, latest_text, not_idle_wait, ntz_slot,
                                        once)
from fleetlens.operators.counters import counter_deltas

STATEMENT = ["server_id", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset"]


def query_stats_deltas(query_stats: DataFrame) -> DataFrame:
    """Per cached statement, amounts between consecutive captures; restarts at recompiles and restarts."""
    qs = once(query_stats, [*STATEMENT, "captured_at", "creation_time", "execution_count", "total_worker_time",
                            "total_logical_reads", "total_physical_reads", "total_elapsed_time"])
    return counter_deltas(
        qs, STATEMENT,
        {"executions": "execution_count", "worker_time": "total_worker_time",
         "logical_reads": "total_logical_reads", "physical_reads": "total_physical_reads",
         "elapsed_time": "total_elapsed_time"},
        ["creation_time"],
        lambda cur, prev: (cur("creation_time") == prev("creation_time"))
        & (cur("execution_count") >= prev("execution_count")))


def wait_stats_deltas(wait_stats: DataFrame) -> DataFrame:
    """Per server and wait type, amounts between consecutive captures; restarts when the server restarted."""
    ws = once(wait_stats, ["server_id", "wait_type", "captured_at", "server_start_time", "waiting_tasks_count",
                           "wait_time_ms", "signal_wait_time_ms"])
    return counter_deltas(
        ws, ["server_id", "wait_type"],
        {"tasks": "waiting_tasks_count", "wait_ms": "wait_time_ms", "signal_ms": "signal_wait_time_ms"},
        ["server_start_time"],
        lambda cur, prev: (cur("server_start_time") == prev("server_start_time"))
        & (cur("wait_time_ms") >= prev("wait_time_ms")))


def index_usage_deltas(index_stats: DataFrame) -> DataFrame:
    """Per index, usage amounts between consecutive daily captures; restarts when any counter fell."""
    counters = ["user_seeks", "user_scans", "user_lookups", "user_updates"]
    tracked = index_stats
    for c in counters:
        tracked = tracked.where(F.col(c).isNotNull())
    ix = once(tracked, ["server_id", "object_id", "index_id", "captured_at", *counters])

    def carried(cur, prev):
        cond = None
        for c in counters:
            part = cur(c) >= prev(c)
            cond = part if cond is None else cond & part
        return cond

    return counter_deltas(ix, ["server_id", "object_id", "index_id"],
                          {"seeks": "user_seeks", "scans": "user_scans", "lookups": "user_lookups",
                           "updates": "user_updates"}, [], carried)


def server_restarts(wait_stats: DataFrame) -> DataFrame:
    """Each server start time seen in the wait statistics, when first and last observed, and restart flag."""
    starts = (wait_stats.groupBy("server_id", "server_start_time")
              .agg(F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen")))
    first = starts.groupBy("server_id").agg(F.min("server_start_time").alias("__first"))
    return (starts.join(first, "server_id")
            .select("server_id", "server_start_time", "first_seen", "last_seen",
                    (F.col("server_start_time") > F.col("__first")).alias("is_restart")))


def recompile_events(query_stats: DataFrame) -> DataFrame:
    """Per cached statement, each plan compilation seen, with first and last capture."""
    per = (query_stats.groupBy(*STATEMENT, "creation_time")
           .agg(F.min("captured_at").alias("first_captured"), F.max("captured_at").alias("last_captured"),
                F.count_distinct("captured_at").alias("n_captures")))
    w = Window.partitionBy(*STATEMENT).orderBy("creation_time")
    return per.withColumn("compile_no", F.row_number().over(w).cast("int"))


def plan_changes(query_stats: DataFrame) -> DataFrame:
    """Statements that ran under two or more plans on one server, with the plans listed."""
    keys = ["server_id", "sql_handle", "statement_start_offset"]
    plans = query_stats.select(*keys, "plan_handle").distinct()
    return (plans.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_plans"),
                 F.array_join(F.array_sort(F.collect_list("plan_handle")), ",").alias("plans"))
            .where(F.col("n_plans") >= 2))


def fleet_wait_time_by_type(wait_stats: DataFrame, exclude: Sequence[str] = IDLE_WAITS) -> DataFrame:
    """Wait time per type (``exclude``: idle types) across the fleet and period, from deltas, with shares."""
    deltas = wait_stats_deltas(wait_stats.where(not_idle_wait("wait_type", exclude)))
    per = deltas.groupBy("wait_type").agg(F.sum("wait_ms").alias("wait_ms"),
                                          F.count_distinct("server_id").alias("servers"))
    total = per.agg(F.sum("wait_ms").alias("__total"))
    return (per.crossJoin(F.broadcast(total))
            .select("wait_type", "wait_ms", int_div("wait_ms", F.lit(1000)).alias("wait_sec"),
                    "servers",
                    F.when(F.col("__total") != 0, F.col("wait_ms") / F.col("__total")).alias("share")))


def top_cpu_statements_span(query_stats: DataFrame, sql_text: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` statements with the most CPU across fleet and period (from deltas), with text."""
    deltas = query_stats_deltas(query_stats)
    per = (deltas.groupBy("sql_handle", "statement_start_offset")
           .agg(F.sum("worker_time").alias("worker_time"), F.sum("executions").alias("executions"),
                F.count_distinct("server_id").alias("servers")))
    top = per.orderBy(F.col("worker_time").desc(), "sql_handle", "statement_start_offset").limit(k)
    text = latest_text(sql_text, "handle", "text", scope=(),
                       wanted=top.select(F.col("sql_handle").alias("handle")), out_key="sql_handle")
    return (top.join(text, "sql_handle", "left")
            .select("sql_handle", "statement_start_offset", "worker_time", "executions", "servers", "text"))


def cpu_regressions(query_stats: DataFrame, factor: float = 2.0, recent_hours: int = 24) -> DataFrame:
    """Statements whose CPU per execution in each server's last day grew ``factor``-fold over the earlier period."""
    deltas = query_stats_deltas(query_stats)
    last = deltas.groupBy("server_id").agg(F.max("interval_end").alias("__last"))
    recent = F.col("interval_end") >= F.col("__last") - F.make_dt_interval(F.lit(0), F.lit(recent_hours))
    keys = ["server_id", "sql_handle", "statement_start_offset"]
    per = (deltas.join(F.broadcast(last), "server_id")
           .groupBy(*keys)
           .agg(F.sum(F.when(recent, F.col("worker_time"))).alias("rw"),
                F.sum(F.when(recent, F.col("executions"))).alias("re"),
                F.sum(F.when(~recent, F.col("worker_time"))).alias("bw"),
                F.sum(F.when(~recent, F.col("executions"))).alias("be")))
    out = per.where((F.col("re") > 0) & (F.col("be") > 0)).select(
        *keys, (F.col("bw") / F.col("be")).alias("baseline_cpu_per_exec"),
        (F.col("rw") / F.col("re")).alias("recent_cpu_per_exec"))
    out = out.withColumn("ratio", F.try_divide("recent_cpu_per_exec", "baseline_cpu_per_exec"))
    return out.where(F.col("ratio") >= factor)


def hourly_cpu_by_server(query_stats: DataFrame) -> DataFrame:
    """CPU time, executions and active statements per server and hour, from deltas."""
    deltas = query_stats_deltas(query_stats)
    return (deltas.groupBy("server_id", ntz_slot("interval_end", 60).alias("hour"))
            .agg(F.sum("worker_time").alias("worker_time"), F.sum("executions").alias("executions"),
                 F.count_distinct("sql_handle", "statement_start_offset").alias("statements")))


def isolation_level_counts(requests: DataFrame) -> DataFrame:
    """Requests and distinct (capture, session) pairs per server and isolation level name."""
    req = once(requests, ["server_id", "captured_at", "session_id", "request_id", "transaction_isolation_level"])
    return (req.groupBy("server_id", isolation_label("transaction_isolation_level").alias("isolation_level"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("captured_at", "session_id").alias("sessions")))


def session_peaks_by_login(sessions: DataFrame) -> DataFrame:
    """Per server and login, the largest and average number of user sessions open at once."""
    sess = once(sessions.where(F.col("is_user_process")), ["server_id", "captured_at", "session_id", "login_name"])
    per_snap = sess.groupBy("server_id", "captured_at", "login_name").agg(F.count(F.lit(1)).alias("__n"))
    return (per_snap.groupBy("server_id", "login_name")
            .agg(F.max("__n").alias("peak_sessions"), F.count(F.lit(1)).alias("snapshots"),
                 F.avg("__n").alias("avg_sessions")))



def wait_stats_daily_profile(wait_stats: DataFrame, exclude: Sequence[str] = IDLE_WAITS) -> DataFrame:
    """Per server and day, wait amounts by type (from deltas, idle types excluded) and each type's daily share.

    A day's amounts are the deltas whose interval ends on that day; the share
    divides by the server's total for the day (one small window per server-day).
    """
    deltas = wait_stats_deltas(wait_stats.where(not_idle_wait("wait_type", exclude)))
    per = (deltas.groupBy("server_id", F.to_date("interval_end").alias("day"), "wait_type")
           .agg(F.sum("tasks").alias("tasks"), F.sum("wait_ms").alias("wait_ms"),
                F.sum("signal_ms").alias("signal_ms")))
    day_total = F.sum("wait_ms").over(Window.partitionBy("server_id", "day"))
    return per.withColumn("share", F.when(day_total != 0, F.col("wait_ms") / day_total))
