"""Per-snapshot monitoring reports.

Each report works per scope, by default the snapshot (``server_id,
captured_at``): the scope columns are part of every join, group and ranking
key, so ids reused across servers or captures never match each other and
top-k applies per snapshot. Lookups (statement texts, plans, the object
catalog) match on the scope without the capture time, since a text or name
captured at another time still applies. An empty scope gives the report of a
single capture.

Repeated deliveries are dropped on a projection of the needed columns, which
keeps the shuffles narrow. Long statement texts and plans are attached last,
after filters and rankings have cut the rows down; lookups only need their
keys before that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import (IDLE_WAITS, handle_keys, int_div, isolation_label, latest_text,
                                        not_idle_wait, once, top_k, top_k_distinct)
from fleetlens.sources.tables import SNAPSHOT


def lookup_scope(scope: Sequence[str]) -> list[str]:
    """The scope columns a lookup table is matched on: all but the capture time."""
    return [c for c in scope if c != "captured_at"]


def _objects(db_objects: DataFrame, scope: Sequence[str], user_tables_only: bool = False) -> DataFrame:
    objs = db_objects
    if user_tables_only:
        objs = objs.where(F.col("type") == "U")
    return once(objs, [*lookup_scope(scope), "object_id", "name"])


def top_cpu_queries(query_stats: DataFrame, sql_text: DataFrame, query_plans: DataFrame, k: int = 10,
                    scope: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per snapshot, the ``k`` cached statements with the most total CPU, with text and plan.

    Statements whose text or plan was never captured are dropped before
    ranking. The ranked rows are checkpointed (one small job): they feed
    three joins, and the text and plan lookups are restricted to them.
    """
    S, L = list(scope), lookup_scope(scope)
    texts = handle_keys(sql_text, "handle", scope=L, out_key="sql_handle")
    plans = handle_keys(query_plans, "plan_handle", scope=L)
    cand = (query_stats.join(texts, [*L, "sql_handle"], "left_semi")
            .join(plans, [*L, "plan_handle"], "left_semi"))
    order = [F.col("total_worker_time").desc(), F.col("sql_handle").asc(), F.col("plan_handle").asc(),
             F.col("statement_start_offset").asc(), F.col("statement_end_offset").asc()]
    top = top_k_distinct(cand, S, order, k).checkpoint()
    text = latest_text(sql_text, "handle", "text", scope=L,
                       wanted=top.select(*L, F.col("sql_handle").alias("handle")),
                       out_key="sql_handle", out_value="sql_statement")
    plan = latest_text(query_plans, "plan_handle", "query_plan", scope=L, wanted=top, out_value="plan")
    reads = F.col("total_physical_reads") + F.col("total_logical_reads")
    return (top.join(text, [*L, "sql_handle"]).join(plan, [*L, "plan_handle"])
            .select(*S, "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset",
                    "sql_statement",
                    F.col("creation_time").alias("created"),
                    F.col("last_execution_time").alias("last_run"),
                    F.col("execution_count").alias("number_times_run"),
                    int_div("total_worker_time", "execution_count").alias("ave_cpu_time"),
                    F.col("total_worker_time").alias("total_cpu_time"),
                    F.col("last_worker_time").alias("last_cpu"),
                    F.col("min_worker_time").alias("min_cpu"),
                    F.col("max_worker_time").alias("max_cpu"),
                    reads.alias("total_read_io"),
                    (F.col("max_physical_reads") + F.col("max_logical_reads")).alias("max_read_io"),
                    int_div(reads, "execution_count").alias("ave_read_io"),
                    F.col("max_elapsed_time").alias("max_duration"),
                    F.col("total_elapsed_time").alias("total_duration"),
                    int_div(int_div("total_elapsed_time", "execution_count"), F.lit(1000000)).alias("ave_duration"),
                    "plan"))


def severity() -> F.Column:
    return (F.col("avg_total_user_cost") * F.col("avg_user_impact")) * (F.col("user_seeks") + F.col("user_scans"))


def missing_index_ranking(missing_index_stats: DataFrame, missing_index_details: DataFrame,
                          db_objects: DataFrame, k: int = 100, candidates: int = 1000,
                          scope: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per snapshot, the most severe missing-index suggestions with table name and column lists.

    The ``candidates`` most severe groups are chosen before the joins and the
    ``k`` best after them, so a candidate without details is not replaced.
    """
    S, L = list(scope), lookup_scope(scope)
    stats = missing_index_stats.select(*S, "group_handle", severity().alias("severity"))
    cand = top_k_distinct(stats, S, [F.col("severity").desc(), F.col("group_handle").asc()], candidates)
    details = once(missing_index_details, [*S, F.col("index_group_handle").alias("group_handle"), "index_handle",
                                           "object_id", "equality_columns", "inequality_columns",
                                           "included_columns"])
    joined = (cand.join(details, [*S, "group_handle"])
              .join(_objects(db_objects, scope), [*L, "object_id"]))
    best = top_k(joined, S, [F.col("severity").desc(), F.col("group_handle").asc(), F.col("index_handle").asc()], k)
    return best.select(*S, "group_handle", "index_handle", "name", "severity", "equality_columns",
                       "inequality_columns", "included_columns")


def unused_indexes(index_stats: DataFrame, db_objects: DataFrame, include_untracked: bool = False,
                   scope: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per snapshot, indexes on user tables never sought, scanned or looked up.

    By default only indexes with a usage record qualify; ``include_untracked``
    also reports indexes whose usage counters are all NULL and adds ``untracked``.
    """
    S, L = list(scope), lookup_scope(scope)
    idx = once(index_stats, [*S, "object_id", "index_id", "index_name", "user_seeks", "user_scans",
                             "user_lookups", "user_updates"])
    zero = (F.col("user_seeks") == 0) & (F.col("user_scans") == 0) & (F.col("user_lookups") == 0)
    untracked = (F.col("user_seeks").isNull() & F.col("user_scans").isNull() & F.col("user_lookups").isNull()
                 & F.col("user_updates").isNull())
    cond = (zero | untracked) if include_untracked else zero
    tables = _objects(db_objects, scope, user_tables_only=True).withColumnRenamed("name", "table_name")
    out = idx.where(cond).join(tables, [*L, "object_id"])
    cols = [*S, "object_id", "index_id", "table_name", F.col("index_name").alias("unused_index_name")]
    if include_untracked:
        cols.append(untracked.alias("untracked"))
    return out.select(*cols)


def _sessions(sessions: DataFrame, scope: Sequence[str], *cols: str) -> DataFrame:
    return once(sessions, [*scope, "session_id", *cols], joined_on=[*scope, "session_id"])


def running_requests(requests: DataFrame, sessions: DataFrame, sql_text: DataFrame,
                     scope: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per snapshot, running requests with the session's login, batch text (by plan handle) and progress."""
    S, L = list(scope), lookup_scope(scope)
    req = once(requests.where(F.col("status") == "running"),
               [*S, "session_id", "request_id", "plan_handle", "start_time", "percent_complete",
                "estimated_completion_time"], joined_on=[*S, "session_id"])
    joined = req.join(_sessions(sessions, S, "login_name", "nt_user_name"), [*S, "session_id"])
    text = latest_text(sql_text, "handle", "text", scope=L,
                       wanted=joined.select(*L, F.col("plan_handle").alias("handle")),
                       out_key="plan_handle", out_value="sql_statement")
    return (joined.join(text, [*L, "plan_handle"])
            .select(*S, F.col("session_id").alias("spid"), "request_id", "sql_statement", "start_time",
                    "login_name", "nt_user_name", "percent_complete", "estimated_completion_time"))


def blocked_requests(requests: DataFrame, sql_text: DataFrame, scope: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per snapshot, each blocked request with its text, its blocker's text and seconds waited.

    A waiter pairs with every request row of its blocker in the same snapshot;
    a blocker without a request row shows 'Unknown'; a blocker without a
    statement handle shows the waiter's own text. A handle with no captured
    text drops the row.
    """
    S, L = list(scope), lookup_scope(scope)
    req = once(requests, [*S, "session_id", "request_id", "sql_handle", "blocking_session_id", "wait_type",
                          "wait_time"])
    waiters = req.where(F.col("blocking_session_id") > 0)
    blockers = (req.select(*S, F.col("session_id").alias("blocking_session_id"),
                           F.col("request_id").alias("blocking_request_id"),
                           F.col("sql_handle").alias("blocker_handle"))
                .join(waiters.select(*S, "blocking_session_id").distinct(), [*S, "blocking_session_id"], "left_semi")
                .withColumn("__has_blocker", F.lit(True)))
    pairs = (waiters.join(blockers, [*S, "blocking_session_id"], "left")
             .withColumn("__bh", F.when(F.col("__has_blocker"),
                                        F.coalesce(F.col("blocker_handle"), F.col("sql_handle")))))
    wanted = (pairs.select(*L, F.col("sql_handle").alias("handle"))
              .unionByName(pairs.where(F.col("__bh").isNotNull()).select(*L, F.col("__bh").alias("handle"))))
    text = latest_text(sql_text, "handle", "text", scope=L, wanted=wanted).withColumn("__t", F.lit(True))
    own = text.select(*L, F.col("handle").alias("sql_handle"), F.col("text").alias("sql_statement"))
    other = text.select(*L, F.col("handle").alias("__bh"), F.col("text").alias("__btext"),
                        F.col("__t").alias("__bfound"))
    out = (pairs.join(own, [*L, "sql_handle"])
           .join(other, [*L, "__bh"], "left")
           .where(F.col("__has_blocker").isNull() | F.col("__bfound")))
    return out.select(*S, F.col("session_id").alias("spid"), "request_id", "sql_statement",
                      F.col("blocking_session_id").alias("blocking_spid"), "blocking_request_id",
                      F.when(F.col("__has_blocker").isNull(), F.lit("Unknown")).otherwise(F.col("__btext"))
                      .alias("blocking_sql_statement"),
                      "wait_type", int_div("wait_time", F.lit(1000)).alias("wait_time_sec"))


def wait_time_by_type(wait_stats: DataFrame, exclude: Sequence[str] = IDLE_WAITS,
                      scope: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per snapshot, whole seconds waited per wait type not in ``exclude``, ranked by raw milliseconds."""
    S = list(scope)
    ws = once(wait_stats.where(not_idle_wait("wait_type", exclude)))
    agg = ws.groupBy(*S, "wait_type").agg(F.sum(int_div("wait_time_ms", F.lit(1000))).alias("wait_times"),
                                          F.sum("wait_time_ms").alias("__raw"))
    ranked = top_k(agg, S, [F.col("__raw").desc(), F.col("wait_type").asc()], k=1 << 30, rank_col="rank")
    return ranked.select(*S, F.col("wait_type").alias("type"), "wait_times", F.col("rank").cast("int"))


def connection_counts(sessions: DataFrame, connections: DataFrame, scope: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per snapshot, connections per client address, host, program and login (values as stored)."""
    S = list(scope)
    conns = once(connections.where(F.col("session_id").isNotNull()),
                 [*S, "connection_id", "session_id", "client_net_address"], joined_on=[*S, "session_id"])
    sess = _sessions(sessions, S, "host_name", "program_name", "login_name")
    return (conns.join(sess, [*S, "session_id"])
            .groupBy(*S, "client_net_address", "host_name", "program_name", "login_name")
            .agg(F.count(F.lit(1)).alias("connections")))


REQUEST_COLUMNS = ["server_id", "captured_at", "session_id", "request_id", "status", "start_time", "command",
                   "sql_handle", "plan_handle", "blocking_session_id", "wait_type", "wait_time", "cpu_time",
                   "total_elapsed_time", "reads", "writes", "logical_reads", "transaction_isolation_level",
                   "percent_complete", "estimated_completion_time"]


def current_requests(requests: DataFrame, sql_text: DataFrame, scope: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per snapshot, every request that has statement text, with the text and all request columns."""
    L = lookup_scope(scope)
    req = once(requests.where(F.col("sql_handle").isNotNull()), REQUEST_COLUMNS)
    text = latest_text(sql_text, "handle", "text", scope=L,
                       wanted=req.select(*L, F.col("sql_handle").alias("handle")), out_key="sql_handle")
    cols = REQUEST_COLUMNS[:7] + ["text"] + REQUEST_COLUMNS[7:]
    return req.join(text, [*L, "sql_handle"]).select(*cols)


def lock_holders(lock_requests: DataFrame, sessions: DataFrame, db_objects: DataFrame,
                 scope: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per snapshot, distinct named objects with locks and the sessions and logins holding or requesting them."""
    S, L = list(scope), lookup_scope(scope)
    # The result is distinct, so repeated lock, session or object rows need no separate de-duplication. Locks are many and
    # few repeat: they are dealt by session and streamed past that session's rows, neither collected nor sorted before.
    locks = lock_requests.select(*S, "req_spid", "rsc_objid")
    sess = sessions.select(*S, F.col("session_id").alias("req_spid"), "login_name").hint("shuffle_hash")
    objs = db_objects.select(*L, F.col("object_id").alias("rsc_objid"), "name")
    return (locks.join(sess, [*S, "req_spid"]).join(objs, [*L, "rsc_objid"])
            .select(*S, F.col("name").alias("object_name"), "req_spid", F.col("login_name").alias("loginame"))
            .distinct())


def label_isolation_levels(requests: DataFrame) -> DataFrame:
    """Every request row with the name of its transaction isolation level added."""
    return requests.withColumn("isolation_level", isolation_label("transaction_isolation_level"))


def long_running_requests(requests: DataFrame, sessions: DataFrame, sql_text: DataFrame,
                          min_elapsed_ms: int = 60000, scope: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per snapshot, user requests running for ``min_elapsed_ms`` or longer, with login and text."""
    S, L = list(scope), lookup_scope(scope)
    req = once(requests.where(F.col("total_elapsed_time") >= min_elapsed_ms),
               [*S, "session_id", "request_id", "status", "command", "total_elapsed_time", "cpu_time",
                "sql_handle"], joined_on=[*S, "session_id"])
    sess = _sessions(sessions.where(F.col("is_user_process")), S, "login_name")
    joined = req.join(sess, [*S, "session_id"])
    text = latest_text(sql_text, "handle", "text", scope=L,
                       wanted=joined.select(*L, F.col("sql_handle").alias("handle")), out_key="sql_handle")
    return (joined.join(text, [*L, "sql_handle"], "left")
            .select(*S, "session_id", "request_id", "status", "command", "total_elapsed_time", "cpu_time",
                    "login_name", "text"))


def lock_wait_pairs(lock_requests: DataFrame, scope: Sequence[str] = SNAPSHOT) -> DataFrame:
    """Per snapshot, sessions waiting on a resource that a different session has been granted."""
    res = [*scope, "rsc_type", "rsc_dbid", "rsc_objid"]
    locks = lock_requests.where(F.col("rsc_objid") != 0)
    waiting = once(locks.where(F.col("req_status") == "WAIT"), [*res, F.col("req_spid").alias("waiter_spid")], joined_on=res)
    holding = once(locks.where(F.col("req_status") == "GRANT"), [*res, F.col("req_spid").alias("holder_spid")], joined_on=res)
    return (waiting.join(holding, res).where(F.col("waiter_spid") != F.col("holder_spid"))
            .select(*res, "waiter_spid", "holder_spid"))
