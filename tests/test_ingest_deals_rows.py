"""Delivered rows are dealt by key before copies are looked for."""

import datetime as dt

from fleetlens.sources.ingest import clean_rows
from fleetlens.sources.tables import SCHEMAS

AT = dt.datetime(2026, 11, 2)


def test_copies_are_dropped_after_rows_are_dealt(spark):
    rows = [(1, AT, k, "ann", None, None, None, True, AT, "running") for k in (1, 1, 2)] + [(1, AT, None, *[None] * 7)]
    clean = clean_rows(spark.createDataFrame(rows, SCHEMAS["sessions"]), "sessions")
    assert sorted(r.session_id for r in clean.collect()) == [1, 2]
    dealt = clean._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in dealt and dealt.index("Aggregate") < dealt.index("RepartitionByExpression")
