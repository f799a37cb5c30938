"""Histories behind the workload profiles, and rows that are freed of copies and joined, are shuffled once."""

import datetime as dt

from fleetlens.plans.fleet import server_workload_clusters
from fleetlens.plans.reports import lock_wait_pairs
from fleetlens.sources.tables import SCHEMAS

AT = dt.datetime(2026, 11, 2)


def test_clusters_do_not_read_the_history_again(spark):
    hours = [AT + dt.timedelta(hours=h) for h in range(2)]
    waits = spark.createDataFrame([(s, t, AT, "LCK_M_S", 1, s * 5000 * h, 0, 0) for s in range(1, 7) for h, t in enumerate(hours)],
                                  SCHEMAS["wait_stats"])
    stats = spark.createDataFrame([(s, t, "q", "p", 0, -1, AT, t, h + 1, s ** 3 * 1000 * (h + 1), *[0] * 9)
                                   for s in range(1, 7) for h, t in enumerate(hours)], SCHEMAS["query_stats"])
    out = server_workload_clusters(waits, stats)
    assert sorted(r.server_id for r in out.collect()) == [1, 2, 3, 4, 5, 6]
    assert "Window" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_shuffled_once_to_drop_copies_and_join(spark):
    locks = spark.createDataFrame([(1, AT, spid, "TAB", 1, 5, "S", status) for spid, status in
                                   [(60, "GRANT"), (60, "GRANT"), (61, "WAIT"), (61, "WAIT"), (61, "GRANT")]], SCHEMAS["lock_requests"])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = lock_wait_pairs(locks)
        assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert [tuple(r) for r in out.collect()] == [(1, AT, "TAB", 1, 5, 61, 60)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
