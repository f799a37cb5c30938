"""Tables that last from run to run: history, synced copies, merged databases and the stream of client addresses."""

import datetime as dt

import pytest

from fleetlens.operators.sync import merge_databases, stored_copy, sync_copy
from fleetlens.plans.history import fleet_history, maintain_history
from fleetlens.sources.versions import VersionedTables
from fleetlens.streaming.jobs import client_addresses, merge_address_batch
from tests.helpers import data_root, spark_rows

DAY = dt.datetime(2026, 11, 2)


def test_history_does_not_depend_on_windows_or_a_killed_run(spark, scratch, monkeypatch):
    source = str(data_root() / "sf0.001")
    whole, cut = f"{scratch}/whole", f"{scratch}/cut"
    maintain_history(spark, source, whole, DAY, DAY + dt.timedelta(9))
    middle = DAY + dt.timedelta(3, 40_000)
    maintain_history(spark, source, cut, middle, DAY + dt.timedelta(9))
    before = spark_rows(fleet_history(spark, cut))
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            maintain_history(spark, source, cut, DAY, middle)
    assert spark_rows(fleet_history(spark, cut)) == before
    for _ in range(2):
        maintain_history(spark, source, cut, DAY, middle)
        assert spark_rows(fleet_history(spark, cut)) == spark_rows(fleet_history(spark, whole))


def test_sync_logs_changes_once_and_checks_keys(spark, scratch):
    schema = "k bigint, a string, b double"
    old = spark.createDataFrame([(1, "x", 1.0), (2, None, float("nan")), (3, "y", 2.0), (5, "s", None)], schema)
    new = spark.createDataFrame([(1, "x ", 1.5), (2, None, float("nan")), (4, None, None), (5, None, None)], schema)
    sync_copy(spark, old, scratch, "k")
    log = sorted(map(tuple, sync_copy(spark, new, scratch, "k").collect()))
    assert log == [(1, "update", "a,b"), (3, "delete", None), (4, "insert", None), (5, "update", "a")]
    assert spark_rows(stored_copy(spark, scratch, new.schema)) == spark_rows(new)
    assert sync_copy(spark, new, scratch, "k").collect() == []
    for bad in ([(1, "a", 1.0), (1, "b", 1.0)], [(None, "a", 1.0)]):
        with pytest.raises(ValueError):
            sync_copy(spark, spark.createDataFrame(bad, schema), scratch, "k")
    assert spark_rows(stored_copy(spark, scratch, new.schema)) == spark_rows(new)


def test_merged_customers_keep_their_new_ids(spark, scratch):
    customers = spark.createDataFrame([("a", 1, "Ann"), ("b", 1, "Bo"), ("b", 2, "Cy")], "source string, id bigint, name string")
    orders = spark.createDataFrame([("a", 1, 10), ("b", 1, 11), ("b", 9, 12), ("a", None, 13)],
                                   "source string, customer_id bigint, order_id bigint")
    one = {r.order_id: (r.new_customer_id, r.name) for r in merge_databases(spark, customers, orders, scratch, ["name"]).collect()}
    assert one[12] == one[13] == (None, None) and one[10][1] == "Ann" and one[11][1] == "Bo" and one[10][0] != one[11][0]
    more = customers.union(spark.createDataFrame([("c", 1, "Di")], customers.schema))
    two = {r.order_id: (r.new_customer_id, r.name) for r in merge_databases(spark, more, orders, scratch, ["name"]).collect()}
    ids = VersionedTables(spark, scratch).read("ids", "source string, id bigint, new_id bigint").collect()
    assert two == one and len(ids) == len({r.new_id for r in ids}) == 4


def test_addresses_in_any_order_are_reported_once(spark, scratch):
    columns = "server_id bigint, captured_at timestamp_ntz, session_id bigint, login_name string, client_net_address string"
    login = [(1, DAY + dt.timedelta(d), 60, "app", None) for d in (0, 1, 2)]
    address = [(1, DAY + dt.timedelta(d), 60, None, "10.0.0.1") for d in (0, 1, 2)]
    batches = [[], [address[2]], [login[1], login[2]], [login[2], address[1]], [login[0]], [address[0], address[0]]]
    for number, rows in enumerate(batches):
        for _ in range(2):    # every batch comes again, as after a restart
            merge_address_batch(spark, spark.createDataFrame(rows, columns), number, scratch)
    assert list(map(tuple, client_addresses(spark, scratch).collect())) == [(1, "app", "10.0.0.1", DAY)]
    assert [r.reported_in_batch for r in spark.read.parquet(f"{scratch}/reports").collect()] == [2]
