"""State tables survive batches that leave nothing to store."""

import datetime as dt

from fleetlens.session import join_path
from fleetlens.sources.sinks import write_partitioned
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming.jobs import merge_alert_batch
from fleetlens.streaming.state import read_state


def test_alerts_after_a_first_batch_without_blocked_requests(spark, scratch):
    def batch(day, blocker, n):
        at = dt.datetime(2026, 11, day)
        fill = {"server_id": 1, "captured_at": at, "request_id": 0, "blocking_session_id": blocker, "wait_time": 5}
        return spark.createDataFrame([[fill.get(f.name, k if f.name == "session_id" else None)
                                       for f in SCHEMAS["requests"]] for k in range(60, 60 + n)], SCHEMAS["requests"])

    merge_alert_batch(spark, batch(2, 0, 3), 0, scratch)
    merge_alert_batch(spark, batch(3, 70, 2), 1, scratch)
    assert read_state(spark, join_path(scratch, "alerts")) is None
    merge_alert_batch(spark, batch(4, 80, 6), 2, scratch)
    assert [r.blocked_sessions for r in read_state(spark, join_path(scratch, "alerts")).collect()] == [6]


def test_partitioned_writes_leave_few_files(spark, scratch):
    rows = spark.range(0, 4000, 1, 16).selectExpr("id % 3 AS server_id", "id")
    write_partitioned(rows, join_path(scratch, "t"), ["server_id"])
    written = spark.read.parquet(join_path(scratch, "t"))
    assert written.count() == 4000 and len(written.inputFiles()) == 3
