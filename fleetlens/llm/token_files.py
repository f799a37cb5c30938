"""Token ids of a collection as ORC files: written once in document order, read back in parallel by stripe.

ORC stores the ids of many documents per stripe with integer run-length encoding. Files are sorted by document id and
carry row indexes and a Bloom filter on it, so a reader that asks for a few documents skips files, stripes and row
groups by their metadata, and a reader of everything gets one task per group of stripes.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from fleetlens.llm.vocabulary import vocabulary_file

END_ID = 2
STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX = 1000
#: How many words and pieces a Python worker remembers before it starts anew; this bounds memory, not results.
MAX_KNOWN = 600_000


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file(name))


def piece_pattern(name: str) -> regex.Pattern | None:
    """How a tokenizer cuts small-letter text into pieces that it encodes one by one, if it does and drops the space.

    None for any other tokenizer, such as one whose pieces hold white space.
    """
    with open(vocabulary_file(name), encoding="utf-8") as lines:
        spec = json.load(lines)
    steps = (spec.get("normalizer") or {}).get("normalizers") or []
    cut = ((spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
    if [step["type"] for step in steps] != ["NFC", "Replace", "Lowercase"] or spec.get("post_processor") \
            or (cut.get("type"), cut.get("behavior"), cut.get("invert")) != ("Split", "Removed", True):
        return None
    pattern = regex.compile(cut["pattern"]["Regex"])
    pieces = pattern.findall(" a 1 ! 's \n a\t1\r!\u00a0'")
    return None if any(c.isspace() for piece in pieces for c in piece) else pattern


@lru_cache(maxsize=1)
def uncuttable() -> frozenset[str]:
    """Characters that make a text unfit for cutting here; such a text goes to the tokenizer whole.

    Capital dotted I gains a mark that other marks may pass, the separators 1C to 1F end a word for Python alone, and
    letters and digits that are newer than Python's own tables may be signs to the tokenizer.
    """
    letters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x80, sys.maxunicode + 1))))
    return frozenset("İ\x1c\x1d\x1e\x1f").union(c for c in letters if unicodedata.category(c) == "Cn")


def may_be_cut(text: str) -> bool:
    """Whether a text's words can be encoded one by one."""
    if text.isascii():
        return not any(sign in text for sign in ("<|", "\x1c", "\x1d", "\x1e", "\x1f"))
    return "<|" not in text and unicodedata.is_normalized("NFC", text) and uncuttable().isdisjoint(text)


def _for_pieces(name: str) -> Tokenizer:
    """A tokenizer for finished pieces with a space between them: it neither changes letters nor cuts further."""
    out = Tokenizer.from_file(vocabulary_file(name))
    out.normalizer = normalizers.Sequence([])
    out.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return out


@lru_cache(maxsize=2)
def _ends_word(name: str) -> np.ndarray:
    """Per token id: whether it ends a piece, by the suffix that the vocabulary marks such tokens with."""
    with open(vocabulary_file(name), encoding="utf-8") as lines:
        model = json.load(lines)["model"]
    out = np.zeros(max(model["vocab"].values()) + 1, bool)
    if model.get("end_of_word_suffix"):
        out[[k for token, k in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]] = True
    return out


def _plain(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [np.array(e.ids, "<i4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceEncoder:
    """Encodes whole texts. The words that texts consist of, and the pieces of words, are encoded once and kept.

    A piece is also a word by itself, so both share one table.
    """

    def __init__(self, name: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"    # a task has one core; more threads only cost time
        self.tokenizer = _tokenizer(name)
        self.pattern = piece_pattern(name) if _ends_word(name).any() else None
        self.for_pieces = _for_pieces(name) if self.pattern else None
        self.ends_word = _ends_word(name)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode the pieces of new words, many at a time: in what comes back, every piece has one token that ends it."""
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        known = self.known
        new = [word for word in words if word not in known]
        cut = {word: self.pattern.findall(word) for word in new if not word.isalpha()}
        pieces = [word for word in new if word.isalpha()]
        pieces += set(chain.from_iterable(cut.values())).difference(pieces)
        pieces = [piece for piece in pieces if piece not in known]
        for first in range(0, len(pieces), 500):
            some = pieces[first: first + 500]
            ids = _plain(self.for_pieces, [" ".join(some)])[0]
            ends = (4 * (np.flatnonzero(self.ends_word[np.frombuffer(ids, "<i4")]) + 1)).tolist()
            known.update(zip(some, map(ids.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        for word, own in cut.items():
            known[word] = b"".join([known[piece] for piece in own])

    def _encode_cut(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that may be cut: each different word is looked up once, then ids are copied to all places."""
        words = pc.utf8_split_whitespace(pc.utf8_lower(pa.array(texts, pa.large_string())))
        coded = words.values.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(different)
        own = list(map(self.known.__getitem__, different))
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        places = coded.indices.to_numpy()
        ends = np.cumsum(sizes[places])
        first = (np.cumsum(sizes) - sizes)[places] - (ends - sizes[places])
        ids = np.frombuffer(b"".join(own), "<i4")[np.repeat(first, sizes[places]) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[words.offsets.to_numpy()]
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers, without special tokens around them.

        Texts are cut in small letters; sigma is always the same one, wherever it stands in a word. Special tokens are
        found before words are cut, so a text with the start of one is encoded whole.
        """
        whole = [k for k, text in enumerate(texts) if self.pattern is None or not may_be_cut(text)]
        out = dict(zip(whole, _plain(self.tokenizer, [texts[k] for k in whole])))
        cut = [k for k in range(len(texts)) if k not in out]
        if cut:
            out.update(zip(cut, self._encode_cut([texts[k] for k in cut])))
        return [out[k] for k in range(len(texts))]


@lru_cache(maxsize=2)
def piece_encoder(name: str) -> PieceEncoder:
    """The process's encoder, which later tasks of the same Python worker reuse with all pieces it knows."""
    return PieceEncoder(name)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = piece_encoder(tokenizer), np.array([end_id], "<i4").tobytes()
    for batch in batches:
        for first in range(0, len(batch), 1024):
            part = batch.slice(first, 1024)
            ids = encoder.encode([text or "" for text in part.column(1).to_pylist()])
            ends = np.cumsum([0, *(len(own) // 4 + 1 for own in ids)], dtype=np.int32)
            flat = np.frombuffer(b"".join(own + end for own in ids), "<i4")
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=["doc_id", "ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str = "word_bpe_49k.json", end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write `(doc_id, ids)` as ORC files in ascending order of ids, within and across files.

    Every document ends with `end_id`; a null or empty text has only that. Rows without an id come first, repeated
    rows are written as often as they occur, and other columns are not written. `path` must not exist yet.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange(
        partitions, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        partial(_encode, tokenizer=tokenizer, end_id=end_id), "doc_id long, ids array<int>").write.options(**{
            "orc.bloom.filter.columns": "doc_id", "orc.row.index.stride": ROWS_PER_INDEX,
            "orc.stripe.size": STRIPE_BYTES, "orc.compress": "ZSTD"}).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """`(doc_id, ids)` of written token files; filters on `doc_id` are pushed down to files, stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(1)
        ends = lists.offsets.to_numpy()
        values = lists.values.to_numpy().astype("<u4", copy=False)
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64()), batch.column(2)],
            names=["doc_id", "n_tokens", "ids_crc32", "file"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per written document: where its ids start in the whole collection, how many there are, and their checksum.

    Running totals are taken per file and shifted by the totals of all earlier files, so no task sees all documents.
    """
    rows = spark.read.schema("doc_id long, ids array<int>").orc(path).select(
        "doc_id", "ids", F.col("_metadata.file_name").alias("file")).mapInArrow(
        _summarise, "doc_id long, n_tokens long, ids_crc32 long, file string").checkpoint()
    before = Window.orderBy("least", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(
        F.sum("n_tokens").alias("n"), F.min("doc_id").alias("least")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("shift") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("start"), "n_tokens",
        "ids_crc32")
