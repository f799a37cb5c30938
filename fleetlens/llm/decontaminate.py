"""Find benchmark passages inside documents, verbatim or reworded, by latent semantic retrieval.

1. Every text is cut into windows of `WINDOW` words, a new one every `STRIDE` words. A window is a TF-IDF vector over
   hashed words; word frequencies come from all documents.
2. A randomised singular value decomposition of all windows gives `DIMENSIONS` latent directions: one pass multiplies
   the matrix with its transpose and a random block, each task adds up its own part, and the directions follow from the
   small block that is left. They are scaled to equal variance, so that common words do not make all windows alike. No
   task or driver ever holds the windows.
3. The benchmark's windows are projected and broadcast (the benchmark must have at most `MAX_BENCHMARK_WORDS` words).
   Each task projects its documents' windows and takes those with a cosine of `MIN_COSINE` or more as candidates,
   provided that half of the window's words occur in the item at all.
4. A candidate is confirmed on the words themselves: the longest common subsequence of the benchmark item and the text
   around the window covers `MIN_COVERED` of the item, or `MIN_PARTLY` of it when the item's answer stands there too.
5. Items of fewer than `SHORT` words would drown in the other text of a window. They are looked up by their longest
   words instead, so many of them that a text with enough of the item must hold one, and confirmed in the same way on
   as much text as the item is long. Half of an item of less than `STRIDE` words proves nothing, even with its answer.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import text_pieces, word_bounds, word_hashes

WINDOW, STRIDE, ITEM_STRIDE = 16, 8, 4
TERM_BITS = 12
TERMS = 1 << TERM_BITS
DIMENSIONS = 40
MIN_COSINE = 0.7
MIN_COVERED, MIN_PARTLY = 0.75, 0.5
MAX_BENCHMARK_WORDS = 2_000_000
SHORT = WINDOW

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = re.compile(r"^\W+|\W+$")


def _blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of each stride, short ones filled up with the term `TERMS`, and the text each stride belongs to."""
    starts, ends, firsts = word_bounds(data, offsets)
    terms = (word_hashes(data, starts, ends, lower=True) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    counts = -(-np.diff(firsts) // STRIDE)
    owner = np.repeat(np.arange(len(counts)), counts)
    out = np.full((len(owner), STRIDE), TERMS)
    word = np.arange(len(terms)) - np.repeat(firsts[:-1], np.diff(firsts))
    row = np.repeat(np.cumsum(counts) - counts, np.diff(firsts)) + word // STRIDE
    out[row, word % STRIDE] = terms
    return out, owner


def _sums(vectors: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The sum of the words' vectors for each stride."""
    total = vectors[blocks[:, 0]]
    for k in range(1, STRIDE):
        total += vectors[blocks[:, k]]
    return total


def _totals(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(rows))), pa.array(list(rows.astype(np.float64)), pa.list_(pa.float64()))],
        names=["term", "row"])


def _add_up(parts: DataFrame, width: int) -> np.ndarray:
    """Sum the tasks' small matrices in Spark; the result has `TERMS` rows whatever the size of the input."""
    added = parts.groupBy("term").agg(*(F.sum(F.col("row")[k]).alias(f"c{k}") for k in range(width))).toPandas()
    out = np.zeros((TERMS, width))
    if len(added):
        out[added["term"].to_numpy()] = added.drop(columns="term").to_numpy()
    return out


def _with_blank(vectors: np.ndarray) -> np.ndarray:
    """Append the zero vector of the term that fills up short strides."""
    return np.vstack([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)


@dataclass(frozen=True)
class LatentSpace:
    """Each hashed word's weighted latent vector, then a zero vector."""

    vectors: np.ndarray

    def project(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors and hashed words of all windows, the text each is from, and its first word's place there."""
        blocks, owner = _blocks(data, offsets)
        sums = _sums(self.vectors, blocks)
        found = sums.copy()
        follows = np.flatnonzero(owner[1:] == owner[:-1])
        found[follows] += sums[follows + 1]
        words = np.hstack([blocks, np.full_like(blocks, TERMS)])
        words[follows, STRIDE:] = blocks[follows + 1]
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        first = np.searchsorted(owner, owner)
        return found, words, owner, (np.arange(len(owner)) - first) * STRIDE


def learn_space(texts: DataFrame, text_col: str = "text") -> LatentSpace:
    """Two passes over all windows of all texts: word frequencies, then the decomposition."""
    texts = texts.select(F.col(text_col).alias("text"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((TERMS, 1))
        for batch in batches:
            for _, _, data, offsets in text_pieces(batch.column(0)):
                seen[:, 0] += np.bincount(_blocks(data, offsets)[0].ravel(), minlength=TERMS + 1)[:TERMS]
        yield _totals(seen)

    seen = _add_up(texts.mapInArrow(frequencies, "term long, row array<double>"), 1)[:, 0]
    idf = np.log((1 + seen.sum()) / (1 + seen)).clip(0.1).astype(np.float32)
    block = np.random.default_rng(5).standard_normal((TERMS, DIMENSIONS)).astype(np.float32)
    first = texts.sparkSession.sparkContext.broadcast(_with_blank(idf[:, None] * block))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TERMS, DIMENSIONS))
        for batch in batches:
            for _, _, data, offsets in text_pieces(batch.column(0)):
                blocks, _ = _blocks(data, offsets)
                sums = _sums(first.value, blocks)
                for k in range(DIMENSIONS):
                    own = np.repeat(sums[:, k], STRIDE)
                    total[:, k] += np.bincount(blocks.ravel(), own, TERMS + 1)[:TERMS]
        yield _totals(total)

    product = idf[:, None] * _add_up(texts.mapInArrow(multiply, "term long, row array<double>"), DIMENSIONS)
    inner = block.T @ product
    sizes, turns = np.linalg.eigh((inner + inner.T) / 2)
    known = sizes > max(sizes.max(), 1e-9) * 1e-6
    directions, spread, _ = np.linalg.svd(product @ (turns[:, known] / np.sqrt(sizes[known])), full_matrices=False)
    return LatentSpace(_with_blank(idf[:, None] * directions / np.maximum(spread, 1e-6)))


def plain_words(text: str) -> list[str]:
    """Lower-cased words without the signs around them; signs alone are no words."""
    return [w for w in (_EDGES.sub("", word) for word in text.lower().split()) if w]


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with one bit per word of `a`."""
    places: dict[str, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    row, full = (1 << len(a)) - 1, (1 << len(a)) - 1
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def confirms(item: list[str], answer: list[str], around: list[str]) -> float:
    """The share of the item found in order in the text around a candidate, or 0 if that is not enough."""
    share = common_words(item, around) / len(item)
    answered = bool(answer) and f" {' '.join(answer)} " in f" {' '.join(around)} "
    return share if share >= MIN_COVERED or (share >= MIN_PARTLY and answered) else 0.0


def short_item_index(items: list[tuple[int, list[str], list[str]]]) -> dict[str, list[tuple[int, int]]]:
    """The words to look short items up by: word -> `(index of the item, the word's place in it)`."""
    index: dict[str, list[tuple[int, int]]] = {}
    for k, (_, words, answer) in enumerate(items):
        n = len(words)
        if n < SHORT:
            needed = math.ceil((MIN_PARTLY if answer and n >= STRIDE else MIN_COVERED) * n)
            for place in sorted(range(n), key=lambda j: -len(words[j]))[:n - needed + 1]:
                index.setdefault(words[place], []).append((k, place))
    return index


def short_items_in(text: list[str], items: list[tuple[int, list[str], list[str]]],
                   index: dict[str, list[tuple[int, int]]]) -> dict[int, float]:
    """Index of every short item that stands in a text's plain words, and the share of it that does."""
    best: dict[int, float] = {}
    for at, word in enumerate(text):
        for k, place in index.get(word, ()):
            _, words, answer = items[k]
            n = len(words)
            around = text[max(0, at - place - n // 4): at - place + n + n // 4]
            if best.get(k, 0.0) < 1 and 2 * len(set(words).intersection(around)) >= len(set(words)):
                share = confirms(words, answer if n >= STRIDE else [], around)
                if share > best.get(k, 0.0):
                    best[k] = share
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """`(doc_id, item_id, share)` for every document that holds a benchmark item, `share` of whose words stand there.

    An item's answer is its last sentence if it has several. Null and empty texts hold nothing, items without words
    are nowhere, and repeated rows count once. Other columns are ignored.
    """
    items = [(r[0], r[1]) for r in benchmark.select(item_col, item_text_col).distinct().collect()
             if r[1] and plain_words(r[1])]
    if sum(len(text.split()) for _, text in items) > MAX_BENCHMARK_WORDS:
        raise ValueError("the benchmark is too large to broadcast; check it in parts")
    if not items:
        return docs.sparkSession.createDataFrame([], f"{id_col} long, {item_col} long, share double")
    space = learn_space(docs, text_col)
    rows, vectors = [], []
    holds = np.zeros((len(items), TERMS + 1), bool)
    for k, (_, text) in enumerate(items):
        words = _WORD.findall(text)
        shifted = pa.array([" ".join(words[s:]) for s in range(0, min(STRIDE, len(words)), ITEM_STRIDE)],
                           pa.string())
        for _, _, data, offsets in text_pieces(shifted):
            found, terms, owner, place = space.project(data, offsets)
            holds[k, terms] = True
            whole = owner * ITEM_STRIDE + place + WINDOW <= len(words)
            if not whole.any():
                whole[0] = True
            vectors.append(found[whole])
            rows.append(np.full(int(whole.sum()), k))
    holds[:, TERMS] = False
    sentences = [re.split(r"(?<=[.!?])\s+", text.strip()) for _, text in items]
    spelled = [(item, plain_words(text), plain_words(s[-1]) if len(s) > 1 else [])
               for (item, text), s in zip(items, sentences)]
    shared = docs.sparkSession.sparkContext.broadcast((
        space, holds, np.concatenate(rows), np.ascontiguousarray(np.concatenate(vectors).T), spelled,
        short_item_index(spelled)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, holds, item_of, targets, items, index = shared.value
        wanted = ahocorasick.Automaton()    # spares texts without any of the words the loop over all words
        for word in index:
            wanted.add_word(word, True)
        wanted.make_automaton()
        for batch in batches:
            ids, found_items, shares = [], [], []
            short = [short_items_in(plain_words(text), items, index) if next(wanted.iter(text.lower()), None) else {}
                     for text in batch.column(1).fill_null("").to_pylist()] if index else [{}] * len(batch)
            for row, end, data, offsets in text_pieces(batch.column(1)):
                windows, terms, owner, place = space.project(data, offsets)
                hits: dict[tuple[int, int], list[int]] = {}
                for start in range(0, len(windows), 512):
                    cosines = windows[start: start + 512] @ targets
                    close = np.flatnonzero(cosines.max(axis=1) >= MIN_COSINE)
                    at, target = np.nonzero(cosines[close] >= MIN_COSINE)
                    at, item = start + close[at], item_of[target]
                    shared_words = holds[item[:, None], terms[at]].sum(axis=1)
                    enough = 2 * shared_words >= (terms[at] < TERMS).sum(axis=1)
                    for w, i in set(zip(at[enough].tolist(), item[enough].tolist())):
                        hits.setdefault((int(owner[w]), i), []).append(int(place[w]))
                for k in range(end - row):
                    for item in short[row + k]:
                        hits.setdefault((k, item), [])
                split: dict[int, list[str]] = {}
                for (k, item), places in hits.items():
                    if k not in split:
                        split[k] = _WORD.findall(batch.column(1)[row + k].as_py())
                    name, words, answer = items[item]
                    reach = 2 * len(words) + WINDOW
                    best = max((confirms(words, answer, plain_words(" ".join(split[k][max(0, p - reach): p + reach])))
                                for p in sorted({p - p % max(reach // 2, 1) for p in places})), default=0.0)
                    best = max(best, short[row + k].get(item, 0.0))
                    if best:
                        ids.append(batch.column(0)[row + k].as_py())
                        found_items.append(name)
                        shares.append(best)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(found_items, pa.int64()), pa.array(shares, pa.float64())],
                names=["id", "item", "share"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        search, "id long, item long, share double").distinct().toDF(id_col, item_col, "share")
