"""Streaming jobs and merges: restarts, repeated and late deliveries, reruns."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetlens.plans import maintain
from fleetlens.sources.ingest import ingest_telemetry
from fleetlens.streaming import jobs as streams
from tests.helpers import data_root, duck_rows, duck_views, spark_rows


@pytest.fixture(scope="module")
def folder():
    return data_root() / "sf0.01"


def deliver(table_file: Path, out: Path, pieces: int) -> list[Path]:
    """Split a table into delivery files in row order; the second piece is delivered twice."""
    data = pq.read_table(table_file)
    step = -(-data.num_rows // pieces)
    out.mkdir(parents=True, exist_ok=True)
    files = []
    for i in range(pieces):
        path = out / f"part-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step), path)
        files.append(path)
    shutil.copy(files[1], out / "part-001-again.parquet")
    return files


def test_request_ingest_survives_restart_and_repeats(spark, folder, scratch):
    staged = Path(scratch) / "staged"
    files = deliver(folder / "requests.parquet", staged, 6)
    src = Path(scratch) / "deliveries"
    src.mkdir()
    root = f"{scratch}/ingest"
    # Deliver in two rounds with a restart in between; one file arrives twice.
    for f in files[:3]:
        shutil.copy(f, src / f.name)
    streams.run_to_end(streams.start_request_ingest(spark, str(src), root, max_files_per_trigger=2))
    for f in [*files[3:], staged / "part-001-again.parquet"]:
        shutil.copy(f, src / f.name)
    streams.run_to_end(streams.start_request_ingest(spark, str(src), root, max_files_per_trigger=2))
    con = duck_views(folder)
    assert spark_rows(streams.ingested_requests(spark, root)) == duck_rows(con, "SELECT DISTINCT * FROM requests")


def test_wait_deltas_in_any_arrival_order(spark, folder, scratch):
    src = Path(scratch) / "waits"
    files = deliver(folder / "wait_stats.parquet", src, 5)
    files[0].rename(src / "part-999.parquet")     # the earliest captures arrive last
    root = f"{scratch}/waits_out"
    streams.run_to_end(streams.start_wait_deltas(spark, str(src), root, max_files_per_trigger=1))
    con = duck_views(folder)
    sql = (Path(__file__).resolve().parents[1] / "fleetlens" / "plans" / "wait_stats_deltas.sql").read_text()
    assert spark_rows(streams.wait_deltas(spark, root)) == duck_rows(con, sql)


def test_alerts_and_hourly_locks_in_batches(spark, folder, scratch):
    src = Path(scratch) / "req"
    deliver(folder / "requests.parquet", src, 4)
    root = f"{scratch}/alerts"
    streams.run_to_end(streams.start_blocking_alerts(spark, str(src), root, max_files_per_trigger=1))
    con = duck_views(folder)
    sql = (Path(__file__).resolve().parents[1] / "fleetlens" / "streaming" / "stream_blocking_alerts.sql").read_text()
    assert spark_rows(streams.blocking_alerts(spark, root)) == duck_rows(con, sql)
    log = spark.read.parquet(f"{root}/alert_log")
    assert log.count() == log.select("server_id", "captured_at").distinct().count()

    lsrc = Path(scratch) / "locks"
    pieces = deliver(folder / "lock_requests.parquet", lsrc, 3)
    (lsrc / "part-001-again.parquet").unlink()   # lock rows count as given, so deliver each piece once here
    del pieces
    lroot = f"{scratch}/locks_out"
    streams.run_to_end(streams.start_lock_waits_hourly(spark, str(lsrc), lroot, max_files_per_trigger=1))
    lsql = (Path(__file__).resolve().parents[1] / "fleetlens" / "streaming" / "stream_lock_waits_hourly.sql").read_text()
    assert spark_rows(streams.lock_waits_hourly(spark, lroot)) == duck_rows(con, lsql)


def test_merges_are_order_insensitive_and_idempotent(spark, folder, scratch):
    qs = spark.read.parquet(str(folder / "query_stats.parquet"))
    a, b = qs.randomSplit([0.5, 0.5], seed=3)
    t1, t2 = f"{scratch}/latest1", f"{scratch}/latest2"
    for batch in (a, b, a):
        maintain.merge_query_stats_latest(spark, batch, t1)
    for batch in (b, a):
        maintain.merge_query_stats_latest(spark, batch, t2)
    assert spark_rows(maintain.query_stats_latest(spark, t1)) == spark_rows(maintain.query_stats_latest(spark, t2))

    st = spark.read.parquet(str(folder / "sql_text.parquet"))
    x, y = st.randomSplit([0.3, 0.7], seed=5)
    l1, l2 = f"{scratch}/lookup1", f"{scratch}/lookup2"
    for batch in (y, x, y):
        maintain.merge_sql_text_lookup(spark, batch, l1)
    maintain.merge_sql_text_lookup(spark, st, l2)
    assert spark_rows(maintain.sql_text_lookup(spark, l1)) == spark_rows(maintain.sql_text_lookup(spark, l2))


def test_ingest_counts_and_rerun(spark, folder, scratch):
    from fleetlens.sources.tables import FILLED, TELEMETRY_TABLES

    target = f"{scratch}/ingest"
    first = {r.table_name: r for r in ingest_telemetry(spark, str(folder), target).collect()}
    second = {r.table_name: r for r in ingest_telemetry(spark, str(folder), target).collect()}
    assert first == second
    con = duck_views(folder)
    for name in TELEMETRY_TABLES:
        valid = " AND ".join(f"{c} IS NOT NULL" for c in FILLED[name])
        kept = f"SELECT * FROM {name} WHERE {valid}"
        if name != "lock_requests":
            kept = f"SELECT DISTINCT * FROM {name} WHERE {valid}"
        expected = (con.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0],
                    con.sql(f"SELECT count(*) FROM {name} WHERE NOT ({valid})").fetchall()[0][0],
                    con.sql(f"SELECT count(*) FROM ({kept})").fetchall()[0][0])
        r = first[name]
        assert (r.rows_read, r.rows_quarantined, r.rows_written) == expected, name


def test_later_deliveries_of_a_day_keep_earlier_rows(spark, folder, scratch):
    names = ["requests", "lock_requests"]
    for k in range(2):
        (Path(scratch) / f"d{k}").mkdir()
        for name in names:
            data = pq.read_table(folder / f"{name}.parquet")
            pq.write_table(data.take(list(range(k, data.num_rows, 2))), Path(scratch) / f"d{k}" / f"{name}.parquet")
    for k in (0, 1):
        ingest_telemetry(spark, f"{scratch}/d{k}", f"{scratch}/parts", names)
    again = {r.table_name: r[2:] for r in ingest_telemetry(spark, f"{scratch}/d0", f"{scratch}/parts", names).collect()}
    whole = {r.table_name: r[2:] for r in ingest_telemetry(spark, str(folder), f"{scratch}/whole", names).collect()}
    assert again == whole


def test_wait_deltas_with_scattered_rows_restart_and_no_lookback(spark, folder, scratch):
    import numpy as np

    data = pq.read_table(folder / "wait_stats.parquet")
    src = Path(scratch) / "scattered"
    src.mkdir()
    piece = np.random.default_rng(11).integers(0, 8, data.num_rows)
    root = f"{scratch}/scattered_out"
    # First half of the deliveries, then a restart from the checkpoint with the rest, late rows and a repeat.
    for i in range(4):
        pq.write_table(data.filter(piece == i), src / f"part-{i:03d}.parquet")
    streams.run_to_end(streams.start_wait_deltas(spark, str(src), root, max_files_per_trigger=2, lookback_days=0))
    for i in range(4, 8):
        pq.write_table(data.filter(piece == i), src / f"part-{i:03d}.parquet")
    shutil.copy(src / "part-001.parquet", src / "part-001-again.parquet")
    streams.run_to_end(streams.start_wait_deltas(spark, str(src), root, max_files_per_trigger=2, lookback_days=0))
    con = duck_views(folder)
    sql = (Path(__file__).resolve().parents[1] / "fleetlens" / "plans" / "wait_stats_deltas.sql").read_text()
    assert spark_rows(streams.wait_deltas(spark, root)) == duck_rows(con, sql)


def test_replayed_batches_change_nothing(spark, folder, scratch):
    from fleetlens.streaming.wait_deltas import merge_wait_batch

    con = duck_views(folder)
    here = Path(__file__).resolve().parents[1] / "fleetlens"
    requests = spark.read.parquet(str(folder / "requests.parquet"))
    locks = spark.read.parquet(str(folder / "lock_requests.parquet"))
    waits = spark.read.parquet(str(folder / "wait_stats.parquet"))
    a_root, l_root, w_root = f"{scratch}/a", f"{scratch}/l", f"{scratch}/w"
    for batch_id, (r, lk, w) in enumerate(zip(requests.randomSplit([0.5, 0.5], 1), locks.randomSplit([0.5, 0.5], 2),
                                             waits.randomSplit([0.5, 0.5], 3))):
        for _ in range(2):   # the same micro-batch handled twice, as after a failure before its commit
            streams.merge_alert_batch(spark, r, batch_id, a_root)
            streams.merge_lock_batch(spark, lk, batch_id, l_root)
            merge_wait_batch(spark, w, w_root)
    assert spark_rows(streams.blocking_alerts(spark, a_root)) == duck_rows(
        con, (here / "streaming" / "stream_blocking_alerts.sql").read_text())
    assert spark_rows(streams.lock_waits_hourly(spark, l_root)) == duck_rows(
        con, (here / "streaming" / "stream_lock_waits_hourly.sql").read_text())
    assert spark_rows(streams.wait_deltas(spark, w_root)) == duck_rows(
        con, (here / "plans" / "wait_stats_deltas.sql").read_text())
