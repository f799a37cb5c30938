"""Hand-made cases for CPU charged to logins, tables used in opposite orders, and thinned counter history."""

import datetime as dt

from fleetlens.plans.ownership import charge_cpu_to_logins, lock_order_conflicts, table_orders
from fleetlens.plans.thinning import TABLE, captures_to_keep, thin_history
from fleetlens.plans.workload import query_stats_deltas
from fleetlens.sources.tables import SCHEMAS
from fleetlens.sources.versions import VersionedTables

START = dt.datetime(2026, 11, 2)


def capture(handle, hour, cpu, count=None, created=START):
    return (1, START + dt.timedelta(hours=hour), handle, "p", 0, -1, created, created, hour if count is None else count, cpu,
            *[0] * 9)


def rows_of(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def test_cpu_follows_the_requests_seen(spark):
    stats = rows_of(spark, "query_stats", [capture(h, k, 90 * k) for h in ("shared", "unseen") for k in (0, 1)])
    logins = {51: "ann", 52: "Ann", 53: "idle"}
    sessions = rows_of(spark, "sessions", [(1, START, k, name, "", "h", "p", True, START, "s") for k, name in logins.items()])
    ran = [(51, 0), (51, 1), (52, 0), (51, 1)]
    requests = rows_of(spark, "requests", [
        (1, START, k, n, "running", START, "SELECT", "shared", "p", 0, None, *[0] * 6, 2, 0.0, 0) for k, n in ran])
    out = charge_cpu_to_logins(stats, requests, sessions).collect()
    assert {r.login_name: (r.statements, round(r.worker_time, 6), round(r.share, 6)) for r in out} == {
        "ann": (1, 60, 0.333333), "Ann": (1, 30, 0.166667), None: (1, 90, 0.5)}


def test_tables_in_opposite_orders(spark):
    texts = {"h1": "UPDATE dbo.x SET n = 1; UPDATE [dbo].[y z] SET n = 2", "h2": "SELECT 1 FROM DBO.\"Y Z\", dbo.x, dbo.w",
             "h3": "-- dbo.x\nDELETE dbo.[y z]; DELETE dbo.x; DELETE dbo.[y z]", "h4": "SELECT 1 FROM dbo.w", "h5": None}
    stats = rows_of(spark, "query_stats", [capture(h, k, k) for h in texts for k in (0, 1)])
    sql = rows_of(spark, "sql_text", [(1, START, h, text) for h, text in texts.items()] * 2)
    objects = rows_of(spark, "db_objects", [(1, k, "dbo", name, kind, "", START) for k, name, kind in
                                            [(7, "x", "U"), (8, "y z", "U"), (9, "w", "U"), (5, "X", "U"), (7, "x", "U")]])
    orders = table_orders(stats, sql, objects)
    assert sorted((r.sql_handle, r.a_first) for r in orders.where("object_a = 7").collect()) == [
        ("h1", True), ("h2", False), ("h3", False)]
    assert sorted(map(tuple, lock_order_conflicts(orders, objects).collect())) == [
        (1, 5, 8, "dbo.X", "dbo.y z", 1, 2), (1, 7, 8, "dbo.x", "dbo.y z", 1, 2)]


def test_thinned_history_keeps_daily_amounts(spark, scratch):
    later = START + dt.timedelta(hours=30)
    rows = [capture("s", h, 10 * h) for h in range(30)] + [capture("s", h, h, h - 29, later) for h in range(30, 60)]
    rows += [capture("s", h, h, h - 29, later) for h in (200, 201)] + [capture("one", 3, 5)]
    stats = rows_of(spark, "query_stats", rows * 2)
    kept = sorted((r.sql_handle, (r.captured_at - START) // dt.timedelta(hours=1)) for r in captures_to_keep(stats).collect())
    assert kept == [("one", 3), *(("s", h) for h in (0, 23, 29, 30, 47, 59, 200, 201))]

    def daily(history):
        return sorted(map(tuple, query_stats_deltas(history).selectExpr(
            "sql_handle", "to_date(interval_end) AS day", "worker_time", "executions").groupBy("sql_handle", "day").sum().collect()))

    store = VersionedTables(spark, f"{scratch}/history")
    store.publish({TABLE: store.write(TABLE, stats, "server_id")})
    once = thin_history(store)
    assert daily(once) == daily(stats) and once.columns == stats.columns
    assert sorted(map(str, thin_history(store).collect())) == sorted(map(str, once.collect()))
