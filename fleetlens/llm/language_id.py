"""Language identification with bit-sliced Bloom filters over byte n-grams.

Learning counts the n-grams of a bounded sample of labelled texts per language in Spark. A language contains an
n-gram that is about as frequent there as in any other language. All languages share one table of bitmasks: an
n-gram sets its language's bit at `HASHES` places, and the AND of those places gives every language that contains it
in one lookup. A prediction counts the set bits per language over all n-grams of the whole text, subtracts what false
positives of that language's filter explain, and takes the largest share.

N-grams are runs of `GRAM` bytes of lower-cased UTF-8 in which everything but letters counts as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.words import mix, text_pieces

GRAM = 4
HASHES = 3
SLOT_BITS = 20
MAX_DOCS_PER_LANGUAGE = 4000
GRAMS_PER_LANGUAGE = 60_000
MIN_RELATIVE_RATE = 0.5
UNKNOWN = "und"
#: Labelled texts kept from learning, and cuts of 2 to 20 words from them, have shares of 0.5 and more in all but about
#: one of a thousand; texts in other languages stay below 0.2. Fewer n-grams than `MIN_GRAMS` tell nothing.
MIN_SHARE, MIN_GRAMS = 0.2, 8

_LETTER = regex.compile(r"\p{L}")
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of the texts in a piece, and the index of each text's first one (plus their count)."""
    folded = _FOLD[data]
    keep = np.ones(len(folded), bool)
    keep[1:] = (folded[1:] != 32) | (folded[:-1] != 32)
    places = np.concatenate([[0], np.cumsum(keep)])[offsets]
    folded = folded[keep].astype(np.uint32)
    n = max(0, len(folded) - GRAM + 1)
    codes = folded[:n].copy()
    for k in range(1, GRAM):
        codes |= folded[k: k + n] << np.uint32(8 * k)
    inside = np.ones(n, bool)
    for k in range(1, GRAM):
        crossing = places[1:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < n)]] = False
    return codes[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(places, n)]


@dataclass(frozen=True)
class LanguageFilters:
    """Languages, the shared table of language bitmasks, and each language's false-positive rate."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_rates: np.ndarray

    def containing(self, codes: np.ndarray) -> np.ndarray:
        """For each n-gram the bitmask of all languages that contain it."""
        places = _places(codes)
        return self.masks[places[0]] & self.masks[places[1]] & self.masks[places[2]]

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language, the corrected share of n-grams that the language contains; per text, its n-grams."""
        codes, firsts = _grams(data, offsets)
        found = self.containing(codes)
        sizes = np.maximum(np.diff(firsts), 1)
        out = np.empty((len(offsets) - 1, len(self.languages)))
        for k, false_rate in enumerate(self.false_rates):
            hits = np.concatenate([[0], np.cumsum((found >> np.uint64(k)) & np.uint64(1), dtype=np.int64)])
            out[:, k] = (np.diff(hits[firsts]) / sizes - false_rate) / max(1 - false_rate, 1e-9)
        return np.clip(out, 0, 1), np.diff(firsts)


def _places(codes: np.ndarray) -> list[np.ndarray]:
    h = mix(codes.astype(np.uint64) + np.uint64(1))
    return [(h >> np.uint64(k * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1) for k in range(HASHES)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for row, end, data, offsets in text_pieces(batch.column(1)):
            codes, firsts = _grams(data, offsets)
            own = np.repeat(langs[row:end], np.diff(firsts))
            for lang in set(langs[row:end]):
                grams, counts = np.unique(codes[own == lang], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"])


def learn_filters(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                  max_docs: int = MAX_DOCS_PER_LANGUAGE) -> LanguageFilters:
    """Fit on about `max_docs` texts per language, chosen by a hash of their id; up to 64 languages.

    Rows with a null language are left out. A language without any n-gram is still known, but never predicted by
    its n-grams. Without labelled rows the filters know no language.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("order"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if len(languages) > 64:
        raise ValueError(f"{len(languages)} languages; the filters hold 64")
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_docs / n))]) \
        if sizes else F.lit(None)
    sample = rows.where((F.pmod("order", F.lit(1 << 30)) / (1 << 30)) < shares[F.col("lang")]) if sizes else rows
    counts = sample.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    best = rates.groupBy("gram").agg(F.max("rate").alias("best"))
    member = rates.join(best, "gram").where((F.col("n") > 1) & (F.col("rate") >= MIN_RELATIVE_RATE * F.col("best")))
    ranked = member.withColumn("place", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("place") <= GRAMS_PER_LANGUAGE)
    masks = np.zeros(1 << SLOT_BITS, np.uint64)
    chosen = ranked.select("lang", "gram").toPandas()
    for k, lang in enumerate(languages):
        for places in _places(chosen.loc[chosen["lang"] == lang, "gram"].to_numpy(np.int64)):
            masks[places] |= np.uint64(1 << k)
    filled = [np.count_nonzero(masks & np.uint64(1 << k)) / len(masks) for k in range(len(languages))]
    return LanguageFilters(languages, masks, np.array(filled) ** HASHES)


def predict_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row: its id, `lang_pred`, `score` and `share`.

    `share` is the corrected share of the text's n-grams that the winning language contains, and `score` its part of
    all languages' shares. A share below `MIN_SHARE` speaks for a language that was not learned; it is null for texts of
    fewer than `MIN_GRAMS` n-grams and for `und`.

    Null texts and texts without a letter are `und` with score 0. Ties go to the language that sorts first, and a
    text with letters but no known n-gram gets that language too, with score 0. Without any learned language all rows
    are `und`. The filters have a fixed size of 8 MB and are broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores, won = [], [], []
            for row, end, data, offsets in text_pieces(batch.column(1)):
                shares, sizes = model.shares(data, offsets) if model.languages else (None, None)
                for k, text in enumerate(batch.column(1)[row:end]):
                    if shares is None or not _LETTER.search(text.as_py() or ""):
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        won.append(None)
                    else:
                        best = int(shares[k].argmax())
                        total = shares[k].sum()
                        names.append(model.languages[best])
                        scores.append(float(shares[k][best] / total) if total else 0.0)
                        won.append(float(shares[k][best]) if sizes[k] >= MIN_GRAMS else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(won, pa.float64())],
                names=["id", "lang_pred", "score", "share"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        predict, "id long, lang_pred string, score double, share double").withColumnRenamed("id", id_col)


def is_held_out(id_col: str = "doc_id") -> F.Column:
    """Whether a row is kept from learning: a quarter of all rows, chosen by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))
