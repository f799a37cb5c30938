"""Hand-computed cases for table names in SQL text, plan nodes, consolidated indexes, forecasts and cut statements."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.plan_xml import plan_nodes
from fleetlens.functions.text import named_pairs, utf16_slice
from fleetlens.plans.forecast import forecast_cpu_load
from fleetlens.plans.tuning import consolidate_missing_indexes
from fleetlens.sources.delimited import load_delimited
from fleetlens.sources.tables import SCHEMAS


@pytest.mark.parametrize("text, pairs", [
    ("SELECT 1 FROM dbo.Orders o", ["dbo.orders"]),
    ("FROM [dbo] \n. [a]]b]", ["dbo.a]b"]), ('FROM "x""y"."É z"', ['x"y.é z']),
    ("FROM db.dbo.t", ["db.dbo", "dbo.t"]), ("-- dbo.a\r\n/* dbo.b ' */ dbo.c", ["dbo.c"]),
    ("'it''s dbo.a' + N'dbo.b' FROM dbo.c /* dbo.d", ["dbo.c"]), ("dbo.a 'dbo.b", ["dbo.a"]),
    ("[it's].[x--y] dbo..t", ["it's.x--y"]), ("", []), ("dbo./**/t", []),
])
def test_names_in_sql(spark, text, pairs):
    row = spark.createDataFrame([(text,)], "t string").select(named_pairs("t").alias("p")).first()
    assert [f"{p.schema}.{p.name}" for p in row.p] == pairs


def test_plan_nodes_ignore_prefixes(spark):
    plans = ['<p:RelOp NodeId="3" EstimatedTotalSubtreeCost="1.5"/>', "<open>", None]
    rows = spark.createDataFrame([(p,) for p in plans], "p string").select(plan_nodes("p").alias("n")).collect()
    assert [None if r.n is None else [tuple(n) for n in r.n] for r in rows] == [[(3, 1.5)], None, None]


def test_half_characters(spark):
    cut = spark.createDataFrame([("a😀b",)], "t string").select(
        *(utf16_slice(F.col("t"), F.lit(a), F.lit(b)) for a, b in ((0, 4), (4, -1), (2, 6), (0, -1)))).first()
    assert list(cut) == ["a�", "�b", "😀", "a😀b"]


def test_blank_lines_fail_the_load(spark, scratch):
    spark.createDataFrame([("1,a\n\n2,b",)], "v string").write.text(f"{scratch}/in")
    spark.sql(f"CREATE TABLE blank_lines (k int, v string) USING parquet LOCATION '{scratch}/table'")
    with pytest.raises(ValueError):
        load_delimited(spark, f"{scratch}/in", into="blank_lines")
    assert spark.table("blank_lines").count() == 0
    spark.sql("DROP TABLE blank_lines")


def test_longest_key_list_serves_shorter_ones(spark):
    now = dt.datetime(2026, 11, 2)
    lists = [("[a]", None, "[z]"), ("[a]", "[b]", None), ("[a], [c]", None, "[b]"), ("[a], [b], [c]", None, None), (None, None, "[q]"),
             ("[A]", None, None)]
    stats = spark.createDataFrame([(1, now, k, 1, 1, 0, None, 1.0, 1.0) for k in range(len(lists))], SCHEMAS["missing_index_stats"])
    details = spark.createDataFrame([(1, now, k, k, 5, *cols, "t") for k, cols in enumerate(lists)],
                                    SCHEMAS["missing_index_details"])
    rows = sorted(tuple(r)[1:] for r in consolidate_missing_indexes(stats, details).collect())
    assert rows == [("A", "", 1, 1.0), ("a,b,c", "z", 3, 3.0), ("a,c", "b", 1, 1.0)]


@pytest.mark.parametrize("load, within", [(lambda h: 1000, 0.05), (lambda h: 1000 * (1 + h % 24), 0.1)])
def test_forecast_repeats_a_steady_pattern(spark, load, within):
    start, total, rows = dt.datetime(2026, 11, 2), 0, []
    for hour in range(24 * 7 + 1):
        at = start + dt.timedelta(hours=hour)
        if load(0) != load(1) or hour % 5 != 3:    # some captures of the constant load are missing
            rows.append((1, at, "s", "p", 0, -1, start, at, hour, total, *[0] * 9))
        total += load(hour)
    out = forecast_cpu_load(spark.createDataFrame(rows * 2, SCHEMAS["query_stats"])).collect()
    assert len({r.hour for r in out}) == len(out) == 168
    for r in out:
        assert 0 <= r.low <= r.expected <= r.high and abs(r.expected / load(r.hour.hour) - 1) <= within
