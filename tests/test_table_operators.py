"""Delimited strings, dataset differences, keys, sparse products, unions and delimited loads."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.operators.compare import diff_summary, difference, key_violations, two_way_diff
from fleetlens.operators.delimited import join_to_string, split_to_rows
from fleetlens.operators.matrix import matrix_conformability, sparse_matmul
from fleetlens.sources.delimited import load_delimited, preview
from fleetlens.sources.union import union_sources


def tokens(spark, texts, delimiter=","):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    return [(r.id, r.pos, r.value) for r in split_to_rows(df, "text", delimiter, keep=["id"]).orderBy("id", "pos").collect()]


def test_split_trims_and_keeps_empty_parts(spark):
    assert tokens(spark, ["7;8", " größe , -1.5"]) == [(0, 1, "7;8"), (1, 1, "größe"), (1, 2, "-1.5")]
    assert tokens(spark, ["x,, y ,"]) == [(0, 1, "x"), (0, 2, ""), (0, 3, "y"), (0, 4, "")]
    assert tokens(spark, [None, "", "   "]) == []
    assert [v for _, _, v in tokens(spark, ["a.b"], ".")] == ["a", "b"]
    assert [v for _, _, v in tokens(spark, ["\tx , y"])] == ["\tx", "y"]
    assert len(tokens(spark, [",".join(str(i) for i in range(500))])) == 500


def joined(spark, values, **kw):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "o int, v string")
    return join_to_string(df, "v", order_by=["o"], **kw).collect()[0].joined


def test_join_nulls_and_empty_strings(spark):
    assert joined(spark, ["one, two", " "]) == "one, two, "
    assert joined(spark, []) == ""
    assert joined(spark, ["p", None, "q"]) is None
    assert joined(spark, ["p", None, "q"], skip_nulls=True) == "p,q"
    assert joined(spark, ["p", ""]) == "p,"


def test_join_per_group_orders_then_by_value(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 1, "z"), (1, 2, "a"), (2, 1, "x")], "g int, o int, v string")
    out = {r.g: r.joined for r in join_to_string(df, "v", by=["g"], order_by=["o"]).collect()}
    assert out == {1: "z,a,b", 2: "x"}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="abc xyz\t", min_size=1, max_size=5).map(str.strip).filter(bool), min_size=1,
                max_size=8))
def test_split_undoes_join(spark, values):
    text = ",".join(values)
    assert [v for _, _, v in tokens(spark, [text])] == values


def test_difference_of_inventories(spark):
    """One price changed, one item is new, and one is listed twice."""
    schema = "item string, cents int, shelf string"
    old = spark.createDataFrame([("bolt", 10, None), ("bolt", 10, None), ("nut", 5, "low")], schema)
    new = spark.createDataFrame([("bolt", 10, None), ("nut", 6, "low"), ("screw", 6, "")], schema)
    assert [tuple(r) for r in difference(old, new).collect()] == [("nut", 5, "low")]
    assert sorted(map(tuple, difference(new, old).collect())) == [("nut", 6, "low"), ("screw", 6, "")]
    summary = diff_summary(old, new).collect()[0]
    assert (summary.left_only, summary.right_only, summary.left_in_right, summary.right_in_left) == (1, 2, False, False)


def test_difference_nulls_repeats_and_collation(spark):
    left = spark.createDataFrame([("p", None), ("q", 1), ("q", 1)], "a string, b int")
    right = spark.createDataFrame([("p", None)], "a string, b int")
    assert [tuple(r) for r in difference(left, right).collect()] == [("q", 1)]
    l2 = spark.createDataFrame([("R ",)], "a string")
    r2 = spark.createDataFrame([("r",)], "a string")
    assert difference(l2, r2).count() == 1
    assert difference(l2, r2, collation="UTF8_LCASE_RTRIM").count() == 0


def test_subset_counts_and_tags(spark):
    left = spark.createDataFrame([("a",)], "x string")
    right = spark.createDataFrame([("a",), ("b",)], "x string")
    s = diff_summary(left, right).collect()[0]
    assert (s.left_only, s.right_only, s.left_in_right, s.right_in_left) == (0, 1, True, False)
    assert [tuple(r) for r in two_way_diff(left, right).collect()] == [("b", "right_only")]


def matrix(spark, entries):
    return spark.createDataFrame(entries, "row_id int, col_id int, value int")


def product(df):
    return sorted(tuple(r) for r in df.collect())


def test_matrix_swaps_rows_and_cancels(spark):
    swap = matrix(spark, [(1, 2, 1), (2, 1, 1)])
    b = matrix(spark, [(1, 3, -6), (2, 1, 5), (2, 3, 2)])
    assert product(sparse_matmul(swap, b)) == [(1, 1, 5), (1, 3, 2), (2, 3, -6)]
    row, column = matrix(spark, [(4, 1, 3), (4, 2, 2)]), matrix(spark, [(1, 9, -2), (2, 9, 3)])
    assert product(sparse_matmul(row, column)) == [(4, 9, 0)]


def test_matrix_edges(spark):
    a = matrix(spark, [(1, 1, 1), (1, 2, -1)])
    b = matrix(spark, [(1, 1, 5), (2, 1, 5)])
    assert product(sparse_matmul(a, b)) == [(1, 1, 0)]
    big = matrix(spark, [(1, 1, 100000)])
    assert product(sparse_matmul(big, big)) == [(1, 1, 10000000000)]
    a2 = matrix(spark, [(1, 1, 2)])
    b2 = matrix(spark, [(1, 1, 3), (2, 1, 4)])
    assert matrix_conformability(a2, b2).collect()[0].conformable is False
    with pytest.raises(ValueError):
        sparse_matmul(a2, b2)
    assert product(sparse_matmul(a2, b2, inner_dim=2)) == [(1, 1, 6)]
    empty = matrix(spark, [])
    assert matrix_conformability(empty, b2).collect()[0].conformable is False
    dup = matrix(spark, [(1, 1, 5), (1, 1, 6)])
    with pytest.raises(ValueError):
        sparse_matmul(dup, matrix(spark, [(1, 1, 1)]))


def test_materialized_operands_give_the_same_product(spark):
    band = matrix(spark, [(i, j, i - 2 * j) for i in range(1, 7) for j in range(1, 7) if abs(i - j) < 2])
    assert product(sparse_matmul(band, band, materialize=True)) == product(sparse_matmul(band, band))


def test_key_violations(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 1, 6), (None, 2, 1), (3, 3, 3)], "r int, c int, v int")
    assert sorted(map(tuple, key_violations(df, ["r", "c"]).collect()), key=str) == [(1, 1, 2), (None, 2, 1)]


@settings(max_examples=10, deadline=None)
@given(st.integers(1, 5), st.integers(1, 5), st.integers(1, 5), st.integers(0, 1000))
def test_matmul_equals_dense_product(spark, n, m, p, seed):
    rng = np.random.default_rng(seed)
    a = rng.integers(-3, 4, (n, m)) * (rng.random((n, m)) < 0.6)
    b = rng.integers(-3, 4, (m, p)) * (rng.random((m, p)) < 0.6)
    a[:, m - 1] += (a[:, m - 1] == 0)
    b[m - 1, :] += (b[m - 1, :] == 0)
    ea = [(i + 1, k + 1, int(a[i, k])) for i in range(n) for k in range(m) if a[i, k]]
    eb = [(k + 1, j + 1, int(b[k, j])) for k in range(m) for j in range(p) if b[k, j]]
    got = {(r.row_id, r.col_id): r.value for r in sparse_matmul(matrix(spark, ea), matrix(spark, eb)).collect()}
    dense = a @ b
    pairs = {(i + 1, j + 1) for i in range(n) for j in range(p)
             if any(a[i, k] and b[k, j] for k in range(m))}
    assert set(got) == pairs
    assert all(got[(i, j)] == dense[i - 1, j - 1] for i, j in got)


def test_union_sources(spark):
    row = spark.createDataFrame([("x", "ra")], "first_name string, last_name string")
    other = spark.createDataFrame([("y", "Rb"), ("z", None)], "first_name string, last_name string")
    out = union_sources(spark, [("db0", row), ("db1", row), ("db2", other)], ["first_name", "last_name"],
                        where=F.col("last_name").startswith("r"), source_col="source")
    assert sorted(map(tuple, out.collect())) == [("db0", "x", "ra"), ("db1", "x", "ra")]
    with pytest.raises(ValueError):
        union_sources(spark, [], ["a"])


def write_lines(folder, name, text):
    import os
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def empty_table(spark, scratch, name):
    spark.sql(f"CREATE TABLE {name} (id bigint, s string) USING parquet LOCATION '{scratch}/{name}'")


def test_load_delimited_appends_by_position(spark, scratch):
    files = f"{scratch}/in"
    write_lines(files, "a.txt", '1,"x"\r\n2,\r\n3, y \n')
    empty_table(spark, scratch, "load_ok")
    out = load_delimited(spark, files, into="load_ok")
    assert sorted(map(tuple, out.collect()), key=str) == [(1, '"x"'), (2, None), (3, " y ")]
    load_delimited(spark, files, into="load_ok")
    assert spark.table("load_ok").count() == 6


@pytest.mark.parametrize("text", ["id,s\n1,a\n", "1,a,extra\n", "1\n", "x,a\n"])
def test_load_delimited_rejects_bad_lines(spark, scratch, text):
    files = f"{scratch}/bad"
    write_lines(files, "a.txt", "5,fine\n" + text)
    name = "load_bad_" + str(abs(hash(text)))
    empty_table(spark, scratch, name)
    with pytest.raises(Exception):
        load_delimited(spark, files, into=name)
    assert spark.table(name).count() == 0


def test_preview_orders_and_limits(spark):
    df = spark.createDataFrame([(i,) for i in range(50, 0, -1)], "k int")
    assert [r.k for r in preview(df, 3, ["k"]).collect()] == [1, 2, 3]
