"""Token counts per section of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the document has, because tokens cross section borders. Here a
document is encoded once, every token is mapped to the bytes it covers, and tokens are joined to sections by interval.
A token that crosses a border is allocated by a stated rule, so the sections of a document always add up to its
total:

- `start`: to the section where the token starts;
- `most`: to the section that holds most of its bytes, the earlier one on a tie.

Sections are the lines of a text, each with its line break. A field of a structured document can be counted the same
way by joining the fields with line breaks first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.vocabulary import byte_pair_encoding, byte_pair_ranks

RULES = ("start", "most")
#: Longer texts are encoded in pieces that end before a space which follows a letter or digit, where no token crosses.
PIECE_CHARS = 1 << 20


@lru_cache(maxsize=4)
def _token_bytes(ranks: str) -> np.ndarray:
    sizes = np.zeros(max(byte_pair_ranks(ranks).values()) + 1, np.int64)
    for token, rank in byte_pair_ranks(ranks).items():
        sizes[rank] = len(token)
    return sizes


def section_tokens(token_sizes: np.ndarray, borders: np.ndarray, rule: str = "start") -> np.ndarray:
    """Tokens per section: `borders` are the byte positions where sections start, then the end of the text."""
    ends = np.cumsum(token_sizes)
    starts = ends - token_sizes
    owner = np.searchsorted(borders, starts, "right") - 1
    if rule == "most":
        last = np.searchsorted(borders, ends, "left") - 1
        for token in np.flatnonzero(last > owner):
            inner = np.arange(owner[token], last[token] + 1)
            held = np.minimum(borders[inner + 1], ends[token]) - np.maximum(borders[inner], starts[token])
            owner[token] = inner[held.argmax()]
    elif rule != "start":
        raise ValueError(f"rule must be one of {RULES}")
    return np.bincount(owner, minlength=len(borders) - 1)


def _attribute(batches: Iterator[pa.RecordBatch], ranks: str, rule: str) -> Iterator[pa.RecordBatch]:
    encoding, sizes = byte_pair_encoding(ranks), _token_bytes(ranks)
    for batch in batches:
        for first in range(0, len(batch), 512):
            part = batch.slice(first, 512)
            rows, sections, starts, ends, counts = [], [], [], [], []
            for k, text in enumerate(part.column(1)):
                text = text.as_py() or ""
                tokens = sizes[encoding.encode_to_numpy(text, disallowed_special=())] if text else np.zeros(0, int)
                raw = np.frombuffer(text.encode(), np.uint8)
                breaks = np.flatnonzero(raw == 10) + 1
                borders = np.concatenate([[0], breaks[breaks < len(raw)], [len(raw)]])
                points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[borders]
                counts.append(section_tokens(tokens, borders, rule))
                rows.append(np.full(len(borders) - 1, k))
                sections.append(np.arange(len(borders) - 1))
                starts.append(points[:-1])
                ends.append(points[1:])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.concatenate(rows))),
                     *(pa.array(np.concatenate(c).astype(np.int64)) for c in (sections, starts, ends, counts))],
                    names=["id", "section", "start", "end", "n_tokens"])


def count_tokens(docs: DataFrame, rule: str = "start", ranks: str = "byte_bpe_50k.tiktoken", id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per line of each text: its number, its code points from `start` up to `end`, and `n_tokens`.

    A null or empty text has one empty section without tokens. Strings that look like special tokens are ordinary
    text. Repeated rows give repeated results; other columns are ignored. `ranks` is a tiktoken rank file: a path, or
    a name in the folder that TOKENIZER_DIR names.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_attribute, ranks=ranks, rule=rule),
        "id long, section long, start long, end long, n_tokens long").withColumnRenamed("id", id_col)
