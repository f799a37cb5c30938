"""Lock rows reach their session without being collected first."""

import datetime as dt

from fleetlens.plans.reports import lock_holders
from fleetlens.sources.tables import SCHEMAS


def test_lock_rows_are_not_collected_before_they_are_dealt(spark):
    at = dt.datetime(2026, 11, 2)
    locks = spark.createDataFrame([(1, at, 60, "TAB", 1, obj, "S", "GRANT") for obj in (5, 5, 6, 0)], SCHEMAS["lock_requests"])
    sessions = spark.createDataFrame([(1, at, 60, "ann", None, None, None, True, at, "running")] * 2, SCHEMAS["sessions"])
    objects = spark.createDataFrame([(1, obj, "dbo", "t", "U", "USER_TABLE", at) for obj in (5, 6)], SCHEMAS["db_objects"])
    out = lock_holders(locks, sessions, objects)
    assert [tuple(r) for r in out.collect()] == [(1, at, "t", 60, "ann")]
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
