"""Hard negatives for contrastive training: vectors of another label that score just below an anchor's positives.

Anchors are searched against all vectors in blocks, each block pair by a threshold join with an inner-product index:

1. The index orders dimensions from the least to the most weight. Of each vector it leaves out the first ones, as long as
   they hold at most `OMITTED` of its length, because the product of the omitted lengths bounds what they can add.
2. Accumulating the indexed dimensions plus that bound gives a limit for every score. A search starts from a high
   threshold, computes exact scores only for vectors whose limit reaches it, and lowers it until enough vectors are
   found or the window of allowed scores ends.

Every block returns its best few vectors per search, so little is merged, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import top_k

OMITTED = 0.2
STEP = 4                            # dimensions are left out in groups of this size
BLOCK, LEAST_BLOCK = 1 << 16, 1 << 11
CELLS = 1 << 22                     # limits held in memory at once


def _integers(vectors: pa.ChunkedArray, scale: float, width: int) -> np.ndarray:
    """Scaled and rounded-down vectors; short ones are filled up with zeros."""
    rows = vectors.combine_chunks()
    sizes = rows.value_lengths().to_numpy()
    out = np.zeros((len(rows), width))
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
    return np.floor(scale * out)


def _once(table: pa.Table) -> pa.Table:
    """One row per id: of several, the one with the least label and then the least vector."""
    ids = table["id"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return table
    rows = sorted(range(len(ids)), key=lambda k: (ids[k], table["label"][k].as_py(), table["vector"][k].as_py()))
    return table.take([k for n, k in enumerate(rows) if not n or ids[k] != ids[rows[n - 1]]])


class ProductIndex:
    """Finds vectors by their inner product with a query."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.order = np.argsort((vectors ** 2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        squares = np.cumsum(self.vectors ** 2, axis=1)
        ends = np.arange(STEP, vectors.shape[1], STEP)
        self.cuts = STEP * (squares[:, ends - 1] <= OMITTED ** 2 * squares[:, -1:]).sum(axis=1)
        self.omitted = np.where(self.cuts, np.sqrt(squares[np.arange(len(vectors)), self.cuts - 1]), 0)

    def limits(self, queries: np.ndarray) -> np.ndarray:
        """The most that each vector can score with each query, whose dimensions are in the index's order."""
        out = np.empty((len(queries), len(self.vectors)))
        for cut in np.unique(self.cuts):
            rows = np.flatnonzero(self.cuts == cut)
            lengths = np.sqrt((queries[:, :cut] ** 2).sum(axis=1))
            out[:, rows] = queries[:, cut:] @ self.vectors[rows, cut:].T + lengths[:, None] * self.omitted[rows] * (1 + 1e-9)
        return out


def first_in_window(limits: np.ndarray, exact: Callable[[np.ndarray], np.ndarray], ids: np.ndarray, low: float, high: float,
                    k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the `k` best vectors scoring `low` to `high`, ties by smaller id."""
    below = limits[limits <= high]
    threshold = max(low, np.partition(below, -k)[-k]) if len(below) >= k else low
    while True:
        at = np.flatnonzero(limits >= threshold)
        scores = exact(at)
        fits = (low <= scores) & (scores <= high)
        at, scores = at[fits], scores[fits]
        reached = np.partition(scores, -k)[-k] if len(scores) >= k else low
        if reached >= threshold:
            best = np.lexsort((ids[at], -scores))[:k]
            return at[best], scores[best]
        threshold = reached


def _search(anchors: pa.Table, rows: pa.Table, scale: float, same_label: bool, k: int) -> pa.Table:
    """The `k` best vectors of a block for every window of every anchor of a block."""
    found: list[tuple[int, int | None, int | None, int, int]] = []
    if len(anchors) and len(rows):
        anchors, rows = _once(anchors), _once(rows)
        width = max(1, *(max(t["vector"].combine_chunks().value_lengths().to_pylist()) for t in (anchors, rows)))
        index = ProductIndex(_integers(rows["vector"], scale, width))
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        queries = _integers(anchors["vector"], scale, width)[:, index.order]
        step = max(1, CELLS // len(ids))
        for start in range(0, len(queries), step):
            part = anchors.slice(start, step).select(["id", "label", "windows"]).to_pylist()
            for query, limits, anchor in zip(queries[start:], index.limits(queries[start: start + step]), part):
                least = min(-np.inf if w["low"] is None else w["low"] for w in anchor["windows"])
                usable = np.flatnonzero(
                    ((labels == anchor["label"]) == same_label) & (ids != anchor["id"]) & (limits >= least))
                for w in anchor["windows"]:
                    at, scores = first_in_window(
                        limits[usable], lambda at: index.vectors[usable[at]] @ query, ids[usable],
                        -np.inf if w["low"] is None else w["low"], np.inf if w["high"] is None else w["high"], k)
                    found += [(anchor["id"], w["positive"], w["score"], int(ids[usable[a]]), int(s))
                              for a, s in zip(at, scores)]
    names = ["anchor", "positive", "positive_score", "other", "score"]
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, zip(*found) if found else [[]] * 5)})


def _best(anchors: DataFrame, rows: DataFrame, grid: tuple[int, int], scale: float, same_label: bool, k: int) -> DataFrame:
    """Search all pairs of blocks and keep the `k` best of every window, with their `rank`."""
    across, down = grid
    left = anchors.select("*", F.pmod(F.xxhash64("id"), F.lit(across)).cast("int").alias("a"),
                          F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("b"))
    right = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("a"),
                        F.pmod(F.xxhash64("id"), F.lit(down)).cast("int").alias("b"))
    right = right.toDF(*right.columns)    # both sides come from the same rows; this tells their columns apart
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
        lambda some, others: _search(some, others, scale, same_label, k),
        "anchor long, positive long, positive_score long, other long, score long")
    return top_k(found, ["anchor", "positive"], [F.desc("score"), F.col("other")], k, "rank")


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: float = 256, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """`anchor_id, positive_id, rank, negative_id, positive_score, negative_score` for the rows that are anchors.

    A score is the inner product of vectors whose components are multiplied by `scale` and rounded down, so it is exact
    up to 2**53. Positives are an anchor's best rows of its own label. A positive's negatives are the best rows of other
    labels that score `low` to `high` per cent of it. Ties go to the smaller id; where there are fewer rows, all count.

    Rows without id, label or vector, or with a component that is null or not finite, take no part. Of rows with equal
    ids one counts. A shorter vector has zeros at its end. Labels are integers; other columns are ignored.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).alias("vector"), is_anchor.alias("is_anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
    n, n_anchors = vectors.agg(F.count("*"), F.count_if(is_anchor)).first()
    size = min(BLOCK, max(LEAST_BLOCK, n // vectors.sparkSession.sparkContext.defaultParallelism))
    grid = (n_anchors // BLOCK + 1, n // size + 1)

    window = "struct<positive: long, score: long, low: double, high: double>"
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    best = _best(anchors.withColumn("windows", F.expr(f"array(cast(struct(null, null, null, null) AS {window}))")),
                 rows, grid, scale, True, positives)
    windows = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(
        F.col("other").alias("positive"), "score", (F.col("score") * low / 100).alias("low"),
        (F.col("score") * high / 100).alias("high"))).alias("windows"))
    return _best(anchors.join(windows, "id").checkpoint(), rows, grid, scale, False, negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
