"""Groups of near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidate edges.

Two documents are linked when the sets of their runs of five lower-cased words have a Jaccard similarity of 0.75 or
more; a group is everything reachable over links.

1. One pass over the texts hashes every run of words once. The top bits of a hash choose one of `BANDS * ROWS` bins
   and each bin keeps its smallest hash. An empty bin borrows from another bin, in an order fixed for all documents
   (optimal densification), so each bin of two documents agrees with a probability equal to their similarity.
2. Documents with equal sets are one class from here on. Each class enters one bucket per band of `ROWS` bins. At a
   similarity of 0.75 a pair misses all 32 buckets with a probability of five in a million.
3. A bucket gives a star: edges from its centre to its other members, never all pairs. Centres are the members with the
   most company over all bands, which are the originals that copies derive from. Edges are confirmed on full sets.
4. What the stars missed is then looked for in full, among all documents that share a bucket with another group. Two of
   them are compared if they share one of their rare runs of words, so near where both sets begin, ordered from rare to
   common, that enough can follow for a link. This leaves out no link, and few pairs that aren't links.

Group ids come from contracting the confirmed edges, a few aggregations and joins for a graph of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.words import mix, shingle_sets

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
BIN_BITS = 7

_RNG = np.random.default_rng(31)
_BORROW_ORDER = np.argsort(_RNG.random((BINS, BINS)), axis=1).astype(np.int16)
_ROW_CODES = _RNG.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def bucket_keys(hashes: np.ndarray) -> np.ndarray:
    """One bucket key per band, from the sorted distinct hashes of a document's runs of words."""
    bins = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int16)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = np.zeros(BINS, bool)
    filled[bins[first]] = True
    lowest = np.zeros(BINS, np.uint64)
    lowest[bins[first]] = hashes[first]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _BORROW_ORDER[empty]
        lowest[empty] = lowest[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return mix((mix(lowest).reshape(BANDS, ROWS) * _ROW_CODES).sum(axis=1, dtype=np.uint64)
               + np.arange(BANDS, dtype=np.uint64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, low, high, keys = [], [], [], []
        for hashes in shingle_sets(batch.column(1)):
            sizes.append(len(hashes))
            low.append(hashes.sum(dtype=np.uint64))
            high.append(mix(hashes).sum(dtype=np.uint64))
            keys.append(bucket_keys(hashes) if len(hashes) else np.zeros(0, np.uint64))
        ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
        flat = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(low, np.uint64).view(np.int64)),
             pa.array(np.array(high, np.uint64).view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
            names=["doc", "n_shingles", "low", "high", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            sets = pa.array([s.tobytes() for s in shingle_sets(part.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), sets], names=["doc", "set"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            sets = [np.frombuffer(s.as_buffer(), np.int64) for s in part.column(2)]
            owner = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(owner), part.column(1).take(owner), pa.array(np.concatenate(sets))],
                names=["doc", "n_shingles", "run"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            merged = np.sort(np.concatenate([a, b]), kind="stable")
            shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
            keep.append(100 * shared >= 75 * (len(a) + len(b) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs `(a, b)` whose full sets are similar enough for a link."""
    return pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").select(
        "a", "b", "set_a", "set_b").mapInArrow(_confirmed, "a long, b long")


def connected(edges: DataFrame) -> DataFrame:
    """`(node, root)` for every node of the undirected edges `(a, b)`: `root` is the smallest node it can reach.

    Every round maps each node to its smallest neighbour, follows these steps to their end by doubling, and merges the
    nodes on the way, until no edge is left; the number of nodes at least halves each time. Hubs are pre-aggregated,
    and no group is gathered in one place.
    """
    roots = None
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    while roots is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
            "node", F.least("node", "least").alias("root")).checkpoint()
        moving = True
        while moving:
            step = step.join(step.toDF("root", "next"), "root").select(
                "node", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved")).checkpoint()
            moving = not step.where("moved").isEmpty()
            step = step.drop("moved")
        if roots is None:
            roots = step
        else:
            roots = roots.join(step.toDF("root", "next"), "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")).checkpoint()
        edges = edges.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a <> b").distinct().checkpoint()
    return roots


def pairs_left(members: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs `(a, b)` of `members` in different groups of `roots` that may be linked, for documents that share a bucket.

    The runs of a pair's sets are ordered from rare to common. All that the two share comes from their rarest shared run
    on, so each must have enough runs from there on (`rest`): a link shares 3/7 of the summed sizes. Documents that
    have a passage in common and too much text of their own therefore never meet.

    Buckets of two are left out: their only pair is an edge of the first stars.
    """
    placed = members.where("count > 2").join(roots.withColumnRenamed("node", "doc"), "doc", "left").select(
        "doc", "bucket", "n_shingles", F.coalesce("root", "doc").alias("root"))
    several = (F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = placed.groupBy("bucket").agg(*several).where("low <> high")
    docs = placed.join(mixed, "bucket", "left_semi").select("doc", "root", "n_shingles").distinct().checkpoint()
    runs = docs.join(sets, "doc").select("doc", "n_shingles", "set").mapInArrow(
        _runs, "doc long, n_shingles long, run long").checkpoint()

    common_first = Window.partitionBy("doc").orderBy(F.desc("count"), F.desc("run"))
    ends = runs.join(runs.groupBy("run").count().where("count > 1"), "run").withColumn(
        "rest", F.row_number().over(common_first)).where("100 * rest >= 75 * n_shingles").join(
        docs.select("doc", "root"), "doc").select("run", "doc", "root", "n_shingles", "rest").checkpoint()
    for _ in range(2):    # what the first pass drops no longer counts for the least size in the second
        kinds = ends.groupBy("run").agg(F.min("n_shingles").alias("least"), *several).where("low <> high")
        ends = ends.join(kinds, "run").where("7 * rest >= 3 * (n_shingles + least)").select(*ends.columns).checkpoint()
    return ends.toDF("run", "a", "root_a", "size_a", "rest_a").join(
        ends.toDF("run", "b", "root_b", "size_b", "rest_b"), "run").where(
        "root_a < root_b AND 7 * least(rest_a, rest_b) >= 3 * (size_a + size_b)").select("a", "b").distinct()


def links_left(members: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Links `(a, b)` that join different groups of `roots`, among all `members` that share a bucket with another group."""
    return confirmed(pairs_left(members, roots, sets), sets)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id, `n_shingles`, `component_id` (smallest id in its group) and `kept` (it is that id).

    A null or empty text has no runs of words and is linked with nothing; a text of fewer than five words has its
    whole sequence as its only run. A row without an id belongs to no group: its component is null and it is kept.
    Repeated rows give repeated results. Other columns of `docs` are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = source.mapInArrow(
        _signatures, "doc long, n_shingles long, low long, high long, keys array<long>").checkpoint()
    known = signed.where("doc IS NOT NULL AND n_shingles > 0")
    same_set = ["n_shingles", "low", "high"]
    classes = known.groupBy(*same_set).agg(F.min("doc").alias("doc"))

    entries = known.join(classes.select("doc"), "doc", "left_semi").dropDuplicates(["doc"]).select(
        "doc", "n_shingles", F.explode("keys").alias("bucket"))
    shared = entries.groupBy("bucket").count().where("count > 1")
    members = entries.join(shared, "bucket").checkpoint()
    sets = source.join(members.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"]).mapInArrow(
        _sets, "doc long, set binary").checkpoint()

    company = members.groupBy("doc").agg(F.sum("count").alias("rank"))
    placed = members.join(company, "doc")
    centres = placed.groupBy("bucket").agg(F.max(F.struct("rank", "doc", "n_shingles")).alias("centre"))
    pairs = placed.join(centres, "bucket").where("doc <> centre.doc").where(
        "100 * least(n_shingles, centre.n_shingles) >= 75 * greatest(n_shingles, centre.n_shingles)").select(
        F.least("doc", "centre.doc").alias("a"), F.greatest("doc", "centre.doc").alias("b")).distinct()
    roots = connected(confirmed(pairs, sets))
    missed = links_left(members, roots, sets).checkpoint()
    if not missed.isEmpty():
        ends = missed
        for end in ("a", "b"):    # whole groups take part from here on, so only the missed links are walked
            ends = ends.join(roots.toDF(end, "group"), end, "left").withColumn(end, F.coalesce("group", end)).drop("group")
        merged = connected(ends).toDF("root", "last")
        roots = roots.join(merged, "root", "full").select(
            F.coalesce("node", "root").alias("node"), F.coalesce("last", "root").alias("root")).checkpoint()

    groups = classes.join(roots.withColumnRenamed("node", "doc"), "doc", "left").select(
        *same_set, F.coalesce("root", "doc").alias("component_id"))
    grouped = known.select("doc", *same_set).join(groups, same_set).select("doc", "n_shingles", "component_id")
    alone = signed.where("doc IS NULL OR n_shingles = 0").select("doc", "n_shingles", F.col("doc").alias("component_id"))
    return grouped.union(alone).select(
        F.col("doc").alias(id_col), "n_shingles", "component_id", F.expr("doc <=> component_id").alias("kept"))
