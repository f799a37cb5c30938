"""Monitoring reports and walks on small hand-built snapshots (ids and texts are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.plan_xml import plan_facts
from fleetlens.functions.text import fingerprint, utf16_slice
from fleetlens.plans import blocking, reports, workload
from fleetlens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 11, 2, 10, 0)


def table(spark, name, rows):
    """Rows given as dicts; missing columns are NULL."""
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


def req(session_id, blocking_session_id=0, sql_handle=None, request_id=0, **kw):
    row = dict(server_id=1, captured_at=T0, session_id=session_id, request_id=request_id, status="suspended",
               start_time=T0, command="SELECT", sql_handle=sql_handle, blocking_session_id=blocking_session_id,
               wait_time=2500, cpu_time=0, total_elapsed_time=0, reads=0, writes=0, logical_reads=0,
               transaction_isolation_level=2, percent_complete=0.0, estimated_completion_time=0)
    row.update(kw)
    return row


def texts(spark, pairs):
    return table(spark, "sql_text", [dict(server_id=1, captured_at=T0, handle=h, text=t) for h, t in pairs])


def test_blocked_requests_blocker_cases(spark):
    requests = table(spark, "requests", [
        req(10, 99, "0xA"),             # blocker 99 has no request: 'Unknown'
        req(11, 12, "0xB"), req(12, 0, None),   # blocker without handle: waiter's own text
        req(13, 14, "0xA"), req(14, 0, "0xNONE"),  # blocker handle without text: dropped
        req(15, 10, "0xMISSING"),       # waiter without text: dropped
    ])
    out = {r.spid: r.blocking_sql_statement for r in
           reports.blocked_requests(requests, texts(spark, [("0xA", "select a"), ("0xB", "select b")])).collect()}
    assert out == {10: "Unknown", 11: "select b"}


def test_repeated_deliveries_count_once(spark):
    requests = table(spark, "requests", [req(10, 99, "0xA"), req(10, 99, "0xA")])
    assert reports.blocked_requests(requests, texts(spark, [("0xA", "x")])).count() == 1


def test_wait_time_truncates_before_summing_and_ranks_by_raw(spark):
    def w(t, ms, signal=0):
        return dict(server_id=1, captured_at=T0, server_start_time=T0, wait_type=t, waiting_tasks_count=1,
                    wait_time_ms=ms, max_wait_time_ms=0, signal_wait_time_ms=signal)
    ws = table(spark, "wait_stats", [w("X", 900), w("X", 900, signal=1), w("Y", 1000), w(None, 5000),
                                     w("SLEEP_TASK", 9999)])
    out = [(r.type, r.wait_times, r.rank) for r in reports.wait_time_by_type(ws).orderBy("rank").collect()]
    assert out == [("X", 0, 1), ("Y", 1, 2)]


def links_table(spark, links):
    return table(spark, "requests", [req(s, b) for s, b in links] + [req(h) for h in (1000,)])


def test_chains_of_any_length_and_loops(spark):
    chain = [(i, i - 1) for i in range(2, 41)]          # 40 -> 39 -> ... -> 1 (1 has no request row)
    loop = [(100, 101), (101, 102), (102, 100), (103, 100)]  # loop of three and a session leading into it
    self_loop = [(200, 200)]
    requests = links_table(spark, chain + loop + self_loop)
    rows = {r.session_id: r for r in blocking.blocking_chains(requests).collect()}
    assert (rows[40].head_blocker, rows[40].depth, rows[40].in_cycle) == (1, 39, False)
    assert (rows[2].head_blocker, rows[2].depth) == (1, 1)
    assert all(rows[s].in_cycle and rows[s].head_blocker is None for s in (100, 101, 102, 103, 200))
    cycles = sorted((r.members, r.size) for r in blocking.deadlock_cycles(requests).collect())
    assert cycles == [("100,101,102", 3), ("200", 1)]


def test_head_blockers_counts(spark):
    requests = links_table(spark, [(2, 1), (3, 2), (4, 1), (5, 1000)])
    sessions = table(spark, "sessions", [dict(server_id=1, captured_at=T0, session_id=1, login_name="app",
                                              is_user_process=True, login_time=T0, status="sleeping")])
    out = {r.head_blocker: (r.direct_blocked, r.total_blocked, r.has_request, r.login_name)
           for r in blocking.head_blockers(requests, sessions).collect()}
    assert out == {1: (2, 3, False, "app"), 1000: (1, 1, True, None)}


def qs_row(handle, total, runs, **kw):
    row = dict(server_id=1, captured_at=T0, sql_handle=handle, plan_handle="0xP", statement_start_offset=0,
               statement_end_offset=-1, creation_time=T0, last_execution_time=T0, execution_count=runs,
               total_worker_time=total, last_worker_time=1, min_worker_time=1, max_worker_time=1,
               total_physical_reads=1, total_logical_reads=2, max_physical_reads=1, max_logical_reads=1,
               total_elapsed_time=5_000_000, max_elapsed_time=1)
    row.update(kw)
    return row


def test_top_cpu_division_and_lookup_before_ranking(spark):
    qs = table(spark, "query_stats", [qs_row("0xA", 7, 2), qs_row("0xB", 5, 0), qs_row("0xC", 100, 1)])
    plans = table(spark, "query_plans", [dict(server_id=1, captured_at=T0, plan_handle="0xP", query_plan="<p/>")])
    out = {r.sql_handle: r for r in reports.top_cpu_queries(qs, texts(spark, [("0xA", "a"), ("0xB", "b")]), plans,
                                                            k=2).collect()}
    assert set(out) == {"0xA", "0xB"}
    assert out["0xA"].ave_cpu_time == 3 and out["0xA"].ave_duration == 2 and out["0xB"].ave_cpu_time is None


def test_latest_text_prefers_latest_non_null_then_smallest(spark):
    later = T0 + dt.timedelta(hours=1)
    st = table(spark, "sql_text", [dict(server_id=1, captured_at=T0, handle="h", text="old"),
                                   dict(server_id=1, captured_at=later, handle="h", text="zz"),
                                   dict(server_id=1, captured_at=later, handle="h", text="aa"),
                                   dict(server_id=1, captured_at=later + dt.timedelta(hours=1), handle="h", text=None),
                                   dict(server_id=1, captured_at=T0, handle="n", text=None)])
    requests = table(spark, "requests", [req(1, sql_handle="h"), req(2, sql_handle="n")])
    out = {r.session_id: r.text for r in reports.current_requests(requests, st).collect()}
    assert out == {1: "aa", 2: None}


def test_missing_index_candidates_are_not_replaced(spark):
    stats = table(spark, "missing_index_stats", [
        dict(server_id=1, captured_at=T0, group_handle=g, unique_compiles=1, user_seeks=1, user_scans=0,
             avg_total_user_cost=c, avg_user_impact=1.0) for g, c in ((1, 30.0), (2, 20.0), (3, 10.0))])
    details = table(spark, "missing_index_details", [
        dict(server_id=1, captured_at=T0, index_handle=10 + g, index_group_handle=g, object_id=7, statement="[t]")
        for g in (2, 3)])
    objs = spark.createDataFrame([(1, 7, "dbo", "t", "U", "USER_TABLE", T0)],
                                 SCHEMAS["db_objects"])
    out = reports.missing_index_ranking(stats, details, objs, k=2, candidates=2).collect()
    assert [r.group_handle for r in out] == [2]


def test_unused_indexes_untracked(spark):
    def ix(i, seeks):
        return dict(server_id=1, captured_at=T0, object_id=7, index_id=i, index_name=f"ix{i}", type_desc="X",
                    user_seeks=seeks, user_scans=None if seeks is None else 0,
                    user_lookups=None if seeks is None else 0, user_updates=None if seeks is None else 5)
    idx = table(spark, "index_stats", [ix(1, 0), ix(2, None), ix(3, 4)])
    objs = spark.createDataFrame([(1, 7, "dbo", "t", "U", "USER_TABLE", T0)], SCHEMAS["db_objects"])
    assert [r.index_id for r in reports.unused_indexes(idx, objs).collect()] == [1]
    got = {r.index_id: r.untracked for r in reports.unused_indexes(idx, objs, include_untracked=True).collect()}
    assert got == {1: False, 2: True}


def test_query_stats_deltas_restart_on_recompile(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    rows = [qs_row("h", 10, 1, captured_at=t1), qs_row("h", 25, 3, captured_at=t2),
            qs_row("h", 4, 1, captured_at=t3, creation_time=t3)]
    out = [(r.executions, r.worker_time) for r in
           workload.query_stats_deltas(table(spark, "query_stats", rows)).orderBy("interval_end").collect()]
    assert out == [(2, 15), (1, 4)]


def test_fingerprint_and_utf16_slice(spark):
    # Made-up statement text with literals, numbers and irregular spacing.
    df = spark.createDataFrame([("SELECT  N'it''s'  ,x1, 42,\t3.5 FROM T WHERE a='open",)], "t string")
    assert df.select(fingerprint(F.col("t"))).first()[0] == "select ? ,x1, ?, ? from t where a=?"
    # A batch with a character outside the Basic Multilingual Plane, which counts as two UTF-16 code units.
    batch = spark.createDataFrame([("ab\U0001F600cd",)], "t string")
    cut = batch.select(utf16_slice(F.col("t"), F.lit(4), F.lit(8)).alias("a"),
                       utf16_slice(F.col("t"), F.lit(8), F.lit(-1)).alias("b"),
                       utf16_slice(F.col("t"), F.lit(100), F.lit(-1)).alias("c")).first()
    assert (cut.a, cut.b, cut.c) == ("\U0001F600", "cd", "")


def test_plan_facts():
    # A made-up plan document, and a truncated one that is not well formed.
    plan = ('<ShowPlanXML xmlns="urn:x"><QueryPlan CachedPlanSize="24"><StmtSimple StatementSubTreeCost="1.5">'
            '<RelOp PhysicalOp="Index Seek"/><RelOp PhysicalOp="Sort &amp; Top"/><RelOp PhysicalOp="Index Seek"/>'
            '</StmtSimple><StmtSimple/></QueryPlan></ShowPlanXML>')
    facts = plan_facts(plan)
    assert facts["operators"] == [{"physical_op": "Index Seek", "n": 2}, {"physical_op": "Sort & Top", "n": 1}]
    assert (facts["statements"], facts["total_cost"], facts["relops"], facts["cached_plan_kb"]) == (2, 1.5, 3, 24)
    assert plan_facts("<ShowPlanXML><RelOp") is None


def test_head_blocker_episodes_follow_consecutive_captures(spark):
    times = [T0 + dt.timedelta(minutes=15 * i) for i in range(6)]
    logins = {1: T0, 2: T0 + dt.timedelta(days=1)}
    rows, sess = [], []
    # Session 7 heads a chain in captures 0, 1 and 3 (not 2); in capture 5 the id 7 belongs to a new login.
    for i, t in enumerate(times):
        rows.append(req(99, captured_at=t))                 # keeps every capture present
        if i in (0, 1, 3, 5):
            rows.append(req(8, 7, captured_at=t))
            login = logins[2] if i == 5 else logins[1]
            sess.append(dict(server_id=1, captured_at=t, session_id=7, login_name="app", is_user_process=True,
                             login_time=login, status="sleeping"))
    out = sorted((r.first_seen, r.last_seen, r.snapshots, r.login_time) for r in
                 blocking.head_blocker_episodes(table(spark, "requests", rows), table(spark, "sessions", sess))
                 .where("head_blocker = 7").collect())
    assert out == [(times[0], times[1], 2, logins[1]), (times[3], times[3], 1, logins[1]),
                   (times[5], times[5], 1, logins[2])]


def test_time_handling_ignores_the_session_time_zone(spark):
    from fleetlens.functions.common import latest_text, ntz_slot

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist on this day in New York; a zoned conversion would move it to 03:30.
        rows = [(1, dt.datetime(2026, 3, 8, 2, 30), "h", "zz"), (1, dt.datetime(2026, 3, 8, 3, 30), "h", "aa")]
        df = spark.createDataFrame(rows, "server_id long, captured_at timestamp_ntz, handle string, text string")
        assert [tuple(r) for r in latest_text(df, "handle", "text").collect()] == [(1, "h", "aa")]
        slots = df.select(ntz_slot("captured_at", 60).alias("h"), ntz_slot("captured_at", 15).alias("q")).collect()
        assert [(r.h.hour, r.q.minute) for r in slots] == [(2, 30), (3, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_workload_clusters_separate_distinct_profiles(spark):
    from fleetlens.plans.fleet import server_workload_clusters

    # Made-up fleet: servers 1-4 wait mostly on locks, servers 5-8 mostly on disk reads.
    waits, stats = [], []
    for server in range(1, 9):
        lock_heavy = server <= 4
        for hour in range(4):
            t = T0 + dt.timedelta(hours=hour)
            for wt, rate in (("LCK_M_X", 900 if lock_heavy else 30), ("PAGEIOLATCH_SH", 30 if lock_heavy else 900)):
                waits.append(dict(server_id=server, captured_at=t, server_start_time=T0, wait_type=wt,
                                  waiting_tasks_count=hour, wait_time_ms=rate * 1000 * (hour + 1) + server,
                                  max_wait_time_ms=0, signal_wait_time_ms=0))
            stats.append(qs_row("h", 1000 * (hour + 1), 10 * (hour + 1), server_id=server, captured_at=t))
    out = {r.server_id: r.cluster for r in server_workload_clusters(
        table(spark, "wait_stats", waits), table(spark, "query_stats", stats), k=2).collect()}
    assert len(set(out.values())) == 2
    assert len({out[s] for s in range(1, 5)}) == 1 and len({out[s] for s in range(5, 9)}) == 1
