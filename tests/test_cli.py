"""The command line lists the jobs and writes a job's result."""

from fleetlens.__main__ import available_jobs, main
from tests.helpers import data_root


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"blocked_requests", "top_cpu_queries", "stream_wait_deltas"} <= listed
    assert listed == set(available_jobs())


def test_runs_a_job(spark, scratch):
    out = f"{scratch}/waits"
    assert main(["wait_time_by_type", str(data_root() / "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
