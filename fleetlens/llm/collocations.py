"""Phrases whose words belong together, counted by weighted acyclic automata.

1. A phrase that occurs `LEAST` times consists of shorter ones that do. One pass counts the words of all texts, the next
   one the pairs of frequent words, then triples of frequent pairs. They go into bit filters, which spare the last pass
   nearly all rare phrases.
2. The last pass counts what remains, phrases of up to `LONGEST` words. Every few megabytes of text are a shard: its sorted
   phrases become one automaton per range of beginnings (the first two words), and Spark unites the shards by range.
3. To score a phrase, it is cut in two at every place. The counts of the parts come from composing the automaton of their
   range with one of the parts asked for.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import top_k
from fleetlens.llm.bit_filter import build_filter, may_hold
from fleetlens.llm.count_automaton import CountAutomaton, union
from fleetlens.llm.words import mix, text_pieces, word_bounds, word_hashes

LEAST, LONGEST, TOP = 30, 4, 2000
MIN_INSIDE = 80                     # per cent of a phrase's occurrences inside a longer one that make it a mere part
SCALE = 2_000_000
SHARD_BYTES, RANGE_BYTES = 12 << 20, 4 << 20    # bytes of text per automaton, and per range of beginnings

_IS_BREAK = np.zeros(256, bool)     # no phrase crosses these
_IS_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_IS_OUTSIDE = _IS_BREAK.copy()
_IS_OUTSIDE[[ord(" "), ord("\t")]] = True


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """For parts of a batch `(lang, text)`: bytes, where words start and end, the row each is from, its hash by language,
    and whether the next word stands in the same piece."""
    kinds = batch.column(0).dictionary_encode()
    langs = np.array([zlib.crc32(lang.encode()) for lang in kinds.dictionary.to_pylist()] or [0], np.uint64)
    langs = langs[kinds.indices.to_numpy()]
    for row, end, data, offsets in text_pieces(batch.column(1)):
        starts, ends, firsts = word_bounds(data, offsets, _IS_OUTSIDE)
        owner = np.repeat(np.arange(row, end), np.diff(firsts))
        piece = np.cumsum(_IS_BREAK[data])[starts]
        joined = np.zeros(len(starts), bool)
        joined[:-1] = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
        yield data, starts, ends, owner, mix(word_hashes(data, starts, ends, lower=True) + langs[owner]), joined


def _runs(hashes: np.ndarray, joined: np.ndarray, filters: Sequence[Broadcast],
          longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, two words and so on: their hashes by first word, and where those start that may be frequent.

    The filter of a length holds its frequent phrases; a longer phrase may be frequent if all its parts may be.
    """
    key, usable = hashes, np.ones(len(hashes), bool)
    for length in range(1, longest + 1):
        if length <= len(filters):
            usable[usable] = may_hold(filters[length - 1].value, key[usable])
        yield key, np.flatnonzero(usable)
        usable = usable & np.roll(usable, -1) & joined
        key = mix(key * np.uint64(3) + np.roll(hashes, -length))


def _frequent(texts: DataFrame, least: int, filters: Sequence[Broadcast]) -> DataFrame:
    """Hashes of the phrases that occur `least` times and have one word more than those of the last filter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for *_, hashes, joined in _words(batch):
                *_, (key, at) = _runs(hashes, joined, filters, len(filters) + 1)
                found.append(key[at])
            hashes, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["hash", "n"])

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least).select("hash")


def _shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about `SHARD_BYTES` of text each."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64))
    borders = [0, *(np.flatnonzero(np.diff(ends // SHARD_BYTES)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in pairwise(borders))


def _range_of(lang: str, phrase: Sequence[bytes], ranges: int) -> int:
    return zlib.crc32(b" ".join((lang.encode(), *phrase[:2]))) % ranges


def _shard(batch: pa.RecordBatch, filters: Sequence[Broadcast]) -> Iterator[tuple[str, tuple[bytes, ...], int]]:
    """All phrases of a batch that pass the filters, with their language and count; the empty phrase counts all words."""
    spelled, found = [], [np.zeros((3, 0), np.uint64)]      # per distinct phrase of a part: hash, count, where it stands
    n_words = np.zeros(len(batch), np.int64)
    for data, starts, ends, owner, hashes, joined in _words(batch):
        n_words += np.bincount(owner, minlength=len(batch))
        for length, (key, at) in enumerate(_runs(hashes, joined, filters, LONGEST), 1):
            own, first, n = np.unique(key[at], return_index=True, return_counts=True)
            found.append(np.stack([own, n.astype(np.uint64), (len(spelled) << 40 | at[first] << 4 | length).astype(np.uint64)]))
        spelled.append((memoryview(data), starts.astype(np.int32), ends.astype(np.int32), owner.astype(np.int32)))
    keys, counts, places = np.concatenate(found, axis=1)
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    sums = np.add.reduceat(counts[order], first).tolist() if len(first) else []
    langs = batch.column(0).to_pylist()
    for place, n in zip(places[order[first]].tolist(), sums):
        text, starts, ends, owner = spelled[place >> 40]
        at = place >> 4 & (1 << 36) - 1
        phrase = bytes(text[starts[at]: ends[at + (place & 15) - 1]]).lower().split()
        yield langs[owner[at]], tuple(phrase), n
    for lang, n in zip(langs, n_words.tolist()):
        if n:
            yield lang, (), n


def phrase_automata(texts: DataFrame, least: int = LEAST) -> DataFrame:
    """`(lang, range, automaton)` with the counts of all phrases that occur `least` times; `texts` is `(lang, text)`."""
    context = texts.sparkSession.sparkContext
    filters: list[Broadcast] = []
    for _ in range(1, LONGEST):
        filters.append(context.broadcast(build_filter(_frequent(texts, least, tuple(filters)))))
    ranges = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES + 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_shards, batches)):
            parts: dict[tuple[str, int], Counter] = defaultdict(Counter)
            for lang, phrase, n in _shard(batch, filters):
                parts[lang, _range_of(lang, phrase, ranges)][phrase] += n
            rows = [(*key, CountAutomaton(sorted(counts.items())).to_bytes()) for key, counts in parts.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else ((), (), ()), (pa.string(), pa.int64(), pa.binary()))],
                names=["lang", "range", "automaton"])

    def unite(key: tuple[pa.Scalar, ...], shards: pa.Table) -> pa.Table:
        whole = union((CountAutomaton.from_bytes(data.as_py()) for data in shards["automaton"]), least)
        return pa.table({"lang": [key[0].as_py()], "range": [key[1].as_py()], "automaton": [whole.to_bytes()]})

    schema = "lang string, range long, automaton binary"
    return texts.mapInArrow(build, schema).groupBy("lang", "range").applyInArrow(unite, schema).withColumn(
        "ranges", F.lit(ranges))


def _spelled(phrases: Iterable[tuple[bytes, ...]]) -> pa.Array:
    return pa.array([[word.decode() for word in phrase] for phrase in phrases], pa.list_(pa.string()))


def _as_bytes(phrases: pa.Array | pa.ChunkedArray) -> Iterator[tuple[bytes, ...]]:
    return (tuple(word.encode() for word in phrase) for phrase in phrases.to_pylist())


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, data in zip(batch.column(0), batch.column(1)):
            items = list(CountAutomaton.from_bytes(data.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * len(items), pa.string()),
                 _spelled(phrase for phrase, _ in items),
                 pa.array([n for _, n in items], pa.int64())], names=["lang", "words", "n"])


def _part_counts(automata: DataFrame, parts: DataFrame, ranges: int) -> DataFrame:
    """`(lang, words, n)` of distinct `parts`, looked up range by range."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = [_range_of(lang, words, ranges)
                     for lang, words in zip(batch.column(0).to_pylist(), _as_bytes(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int64())], names=["lang", "words", "range"])

    def look_up(key: tuple[pa.Scalar, ...], stored: pa.Table, wanted: pa.Table) -> pa.Table:
        asked = CountAutomaton((words, 0) for words in sorted(_as_bytes(wanted["words"])))
        found = [item for data in stored["automaton"] for item in CountAutomaton.from_bytes(data.as_py()).compose(asked)]
        return pa.table({"lang": pa.array([key[0].as_py()] * len(found), pa.string()),
                         "words": _spelled(words for words, _ in found),
                         "n": pa.array([n for _, n in found], pa.int64())})

    asked = parts.mapInArrow(placed, "lang string, words array<string>, range long")
    return automata.select("lang", "range", "automaton").groupBy("lang", "range").cogroup(
        asked.groupBy("lang", "range")).applyInArrow(look_up, "lang string, words array<string>, n long")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """Each language's first `top` phrases: `lang, rank, phrase, a, l, r, n, score`.

    `a`, `l` and `r` count the phrase and the two parts that hold together worst, `n` all words of the language, and the
    score is `SCALE * a / (l + r)`, rounded down. A phrase that stands inside a longer one most of the time is left out.
    Capital A to Z count as small letters. A null language is `und`, and a null text has no words. Repeated rows count as
    often as they occur. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    automata = phrase_automata(texts, least).checkpoint()
    ranges = (automata.select("ranges").first() or [1])[0]
    listed = automata.select("lang", "automaton").mapInArrow(
        _listed, "lang string, words array<string>, n long").where("size(words) <> 1").checkpoint()
    counts, totals = listed.where("size(words) > 1"), listed.where("size(words) = 0").select("lang", "n")

    cuts = counts.select("lang", "words", F.col("n").alias("a"), F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).withColumns({
            "left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size(words))")})
    parts = cuts.select("lang", "left").union(cuts.select("lang", "right")).toDF("lang", "words").distinct()
    found = _part_counts(automata, parts, ranges).checkpoint()
    scored = cuts.join(found.toDF("lang", "left", "l"), ["lang", "left"]).join(
        found.toDF("lang", "right", "r"), ["lang", "right"]).withColumn("score", F.expr(
            f"(cast(a AS decimal(20)) * {SCALE}) div (cast(l AS decimal(20)) + r)")).groupBy("lang", "words", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("worst"))

    inner = counts.where("size(words) > 2").select("lang", "words", "n", F.explode(
        F.sequence(F.lit(2), F.size("words") - 1)).alias("k")).select("lang", "n", F.explode(F.expr(
            "transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))")).alias("words")).groupBy(
        "lang", "words").agg(F.max("n").alias("inside"))
    whole = scored.join(inner, ["lang", "words"], "left").where(
        f"inside IS NULL OR cast(inside AS decimal(20)) * 100 < cast(a AS decimal(20)) * {MIN_INSIDE}").select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "worst.l", "worst.r", "worst.score")

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    salted = top_k(whole.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(ranges))), ["lang", "salt"], order, top)
    return top_k(salted, ["lang"], order, top, "rank").join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")

