"""Remove passages that an earlier document already holds, found by Rabin-Karp hashes of all fixed-length windows.

A window is `WINDOW` consecutive words of one document. Every word covered by a window that also occurs in a document
with a smaller id is removed; windows are judged on the input, not on what is left.

1. Most windows occur once, and moving them all through a shuffle would cost several times the input. Two equal windows
   also agree on the least hash among their runs of half the length. Neighbouring windows mostly share this anchor, so
   there are few of them. Spark counts the anchors of all documents, and those found twice go into a bit filter.
2. Windows whose anchor passes are counted by their own hash. Each batch of documents first settles what it can: if two
   of its documents hold a window, the later one loses it. Only the batch's first document is compared with other
   batches, so a passage that a third of all documents share gives one row a batch.
3. The windows to remove merge into maximal intervals per document, which are then cut out of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.bit_filter import build_filter, may_hold
from fleetlens.llm.words import mix, rolling_hashes, text_pieces, word_bounds, word_hashes

WINDOW = 50


def least_of_runs(values: np.ndarray, size: int) -> np.ndarray:
    """The least value of every `size` consecutive ones, from running minima to both sides of block borders."""
    n = len(values) - size + 1
    if n <= 0:
        return values[:0]
    blocks = np.pad(values, (0, -len(values) % size), constant_values=np.iinfo(values.dtype).max).reshape(-1, size)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], onward[size - 1: size - 1 + n])


def _windows(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of all windows of some rows: anchor, the row each is from, its first word's place there, and its own hash."""
    half = (size + 1) // 2
    for row, end, data, offsets in text_pieces(texts):
        starts, ends, firsts = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        counts = np.diff(firsts)
        owner = np.repeat(np.arange(row, end), counts)
        place = np.arange(len(words)) - np.repeat(firsts[:-1], counts)
        whole = np.flatnonzero(place + size <= np.repeat(counts, counts))
        if len(whole):
            anchors = least_of_runs(rolling_hashes(words, half), size - half + 1)
            yield anchors[whole], owner[whole], place[whole], rolling_hashes(words, size)[whole]


def _repeated_anchors(docs: DataFrame, size: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for anchors, owner, _, _ in _windows(batch.column(1), size):
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
                found.append(anchors[new])
            anchors, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(times)], names=["anchor", "n"])

    return docs.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(
        F.sum("n").alias("n")).where("n > 1").select("anchor")


def _settle(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows `(hash, doc, place, n)`: with `n` = 0 a window to compare elsewhere, else `n` windows to remove from `place` on."""
    order = np.lexsort((docs, hashes))
    first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    least = np.repeat(docs[order[first]], np.diff(first, append=len(order)))
    later = np.zeros(len(order), bool)
    later[order] = docs[order] > least
    docs_gone, places_gone = docs[later], places[later]
    start = np.flatnonzero((np.diff(docs_gone, prepend=0) != 0) | (np.diff(places_gone, prepend=-2) != 1))
    runs = np.diff(start, append=len(docs_gone))
    spread = mix(docs_gone[start].view(np.uint64) ^ places_gone[start].view(np.uint64))
    return (np.concatenate([hashes[~later], spread]).view(np.int64), np.concatenate([docs[~later], docs_gone[start]]),
            np.concatenate([places[~later], places_gone[start]]),
            np.concatenate([np.zeros(np.count_nonzero(~later), np.int64), runs]))


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """`(doc, place, n)`: `n` windows to remove, starting from the word `place` on; `docs` has the columns doc, text, tag.

    `place` holds the text's tag in its upper half, which tells texts with the same id apart.
    """
    known = docs.where("doc IS NOT NULL AND text IS NOT NULL")
    repeated = docs.sparkSession.sparkContext.broadcast(build_filter(_repeated_anchors(known.select("doc", "text"), size)))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(2).to_numpy() << 32
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for anchors, owner, place, hashes in _windows(batch.column(1), size):
                hit = may_hold(repeated.value, anchors)
                found.append((hashes[hit], ids[owner[hit]], tags[owner[hit]] | place[hit]))
            rows = _settle(*(np.concatenate(parts) for parts in zip(*found)))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in rows], names=["hash", "doc", "place", "n"])

    rows = known.select("doc", "text", "tag").mapInArrow(candidates, "hash long, doc long, place long, n long")
    return rows.withColumn("least", F.min("doc").over(Window.partitionBy("hash"))).where(
        "n > 0 OR doc > least").select("doc", "place", F.greatest("n", F.lit(1)).alias("n"))


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(3)
        owners = np.repeat(np.arange(len(batch)), spans.value_lengths().fill_null(0).to_numpy())
        places, runs = (spans.flatten().field(k).to_numpy() for k in (0, 1))
        own = places >> 32 == batch.column(2).to_numpy(zero_copy_only=False)[owners]
        owners, places, runs = owners[own], places[own] & 0xFFFFFFFF, runs[own]
        for row, end, data, offsets in text_pieces(batch.column(1)):
            starts, ends, firsts = word_bounds(data, offsets)
            here = slice(*np.searchsorted(owners, [row, end]))
            change = np.zeros(len(starts) + 1, np.int64)
            at = firsts[owners[here] - row] + places[here]
            np.add.at(change, at, 1)
            np.add.at(change, at + runs[here] + size - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            owner = np.repeat(np.arange(end - row), np.diff(firsts))

            edge = np.diff(owner, prepend=-1) != 0
            opens = np.flatnonzero(gone & (edge | ~np.concatenate([[False], gone[:-1]])))
            closes = np.flatnonzero(gone & np.concatenate([edge[1:] | ~gone[1:], [True]])[:len(gone)])
            intervals = pa.StructArray.from_arrays(
                [pa.array(opens - firsts[owner[opens]]), pa.array(closes + 1 - firsts[owner[closes]])], ["start", "end"])
            per_row = np.searchsorted(owner[opens], np.arange(end - row + 1)).astype(np.int32)

            kept = np.flatnonzero(~gone)
            spaced = kept[:-1][owner[kept[1:]] == owner[kept[:-1]]]    # kept words that another one follows
            inside = np.zeros(len(data) + 1, np.int8)
            inside[starts[kept]] += 1
            inside[ends[kept]] -= 1
            use = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
            data = data.copy()
            data[ends[spaced]] = 32
            use[ends[spaced]] = True
            borders = np.concatenate([[0], np.cumsum(use)])[offsets].astype(np.int32)
            texts = pa.StringArray.from_buffers(end - row, pa.py_buffer(borders), pa.py_buffer(data[use]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array(np.diff(firsts)),
                 pa.array(np.bincount(owner[gone], minlength=end - row)),
                 pa.ListArray.from_arrays(pa.array(per_row), intervals), texts],
                names=["doc", "n_words", "n_removed", "removed", "text"])


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id, `n_words`, `n_removed`, the `removed` intervals of words, and the `text` that is left.

    Words that are left are joined by one space. A null text has no words. A row without an id loses nothing and takes
    nothing from others; rows with equal ids take nothing from each other. Repeated rows give repeated results. Other
    columns of `docs` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).withColumn(
        "tag", F.shiftright(F.crc32(F.coalesce("text", F.lit(""))), 1))
    spans = repeated_windows(rows, size).groupBy("doc").agg(
        F.collect_list(F.struct("place", "n")).alias("spans"))
    return rows.join(spans, "doc", "left").mapInArrow(
        lambda batches: _cut(batches, size),
        "doc long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
    ).withColumnsRenamed({"doc": id_col, "text": text_col})
