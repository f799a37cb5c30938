"""Hard negatives against a plain search over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import hard_negatives as module
from fleetlens.llm.hard_negatives import hard_negatives


def expected(rows, every):
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    width = max(len(r[2]) for r in rows)
    vectors = {r[0]: [math.floor(256 * x) for x in r[2]] + [0] * (width - len(r[2])) for r in rows}
    label = {r[0]: r[1] for r in rows}
    out = []
    for anchor in (i for i in vectors if i % every == 0):
        score = {i: sum(a * b for a, b in zip(vectors[anchor], v)) for i, v in vectors.items() if i != anchor}
        best = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in best if label[i] == label[anchor]][:5]:
            p = score[positive]
            near = [i for i in best if label[i] != label[anchor] and 50 * p <= 100 * score[i] <= 95 * p][:3]
            out += [(anchor, positive, k + 1, i, p, score[i]) for k, i in enumerate(near)]
    return sorted(out)


def made_rows(n=400, width=12):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((n, width)) * np.geomspace(1, 0.02, width)
    vectors[50:90] = vectors[50]                                    # one vector many times, under several labels
    rows = [(k, int(rng.integers(4)), (v / np.linalg.norm(v)).tolist()) for k, v in enumerate(vectors)]
    rows[3], rows[4], rows[5] = (3, None, rows[3][2]), (4, 1, None), (5, 1, [None, *rows[5][2][1:]])
    rows[6], rows[7], rows[8] = (6, 1, [math.nan, *rows[6][2][1:]]), (7, 1, [math.inf]), (8, 1, [])
    rows[9], rows[10] = (9, 2, rows[9][2][:5]), (10, 3, [0.0] * width)
    return rows


@pytest.mark.parametrize("least_block", [2048, 40])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, least_block):
    monkeypatch.setattr(module, "LEAST_BLOCK", least_block)
    rows = made_rows()
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = hard_negatives(table.union(table), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, 10)


def test_empty_table_and_clashing_columns(spark):
    schema = "vec_id long, label int, embedding array<float>, id long, vector int, windows int, a int, b int, rank int"
    assert hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 0).collect() == []
    rows = [(k, k // 2, [1.0, k / 10], 9, 9, 9, 9, 9, 9) for k in range(4)]
    assert hard_negatives(spark.createDataFrame(rows, schema), F.lit(True)).columns == [
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
