"""The scheduled run writes each report, equal to running it directly, restricted to the window."""

import datetime as dt

from fleetlens import jobs
from fleetlens.plans.scheduled import run_reports
from fleetlens.sources.sinks import CAPTURE_DATE
from tests.helpers import data_root, spark_rows


def test_reports_written_equal_direct_runs(spark, scratch):
    folder = str(data_root() / "sf0.01")
    summary = {r.report: r for r in run_reports(spark, folder, f"{scratch}/all").collect()}
    assert len(summary) == 14
    for name in ("blocked_requests", "wait_time_by_type", "blocking_chains", "lock_holders"):
        direct = getattr(jobs, name)(spark, folder)
        written = spark.read.parquet(summary[name].path).drop(CAPTURE_DATE).select(*direct.columns)
        assert spark_rows(written) == spark_rows(direct)
        assert summary[name].rows_written == direct.count()


def test_window_limits_snapshots(spark, scratch):
    folder = str(data_root() / "sf0.01")
    start, end = dt.datetime(2026, 11, 4), dt.datetime(2026, 11, 5)
    summary = {r.report: r for r in run_reports(spark, folder, f"{scratch}/day", start, end).collect()}
    written = spark.read.parquet(summary["current_requests"].path)
    bounds = written.agg({"captured_at": "min"}).first()[0], written.agg({"captured_at": "max"}).first()[0]
    assert start <= bounds[0] and bounds[1] < end


def test_half_days_add_up_and_a_rerun_replaces_its_window(spark, scratch):
    folder = str(data_root() / "sf0.001")
    start, noon, end = dt.datetime(2026, 11, 3), dt.datetime(2026, 11, 3, 12), dt.datetime(2026, 11, 4)

    def counts(root, *window):
        return {r.report: r.rows_written for r in run_reports(spark, folder, f"{scratch}/{root}", *window).collect()}

    whole = counts("whole", start, end)
    early, late = counts("halves", start, noon), counts("halves", noon, end)
    assert counts("halves", start, noon) == early
    assert {name: early[name] + late[name] for name in whole} == whole
    name = "current_requests"
    halves = spark.read.parquet(f"{scratch}/halves/{name}").drop("report_window")
    assert spark_rows(halves) == spark_rows(spark.read.parquet(f"{scratch}/whole/{name}").drop("report_window"))
