"""Secrets in whole texts: known patterns, and random strings exposed by how badly a tokenizer compresses them.

Patterns catch assignments (`token = "..."`), cloud access keys and long hexadecimal strings. Beyond them, a
byte-pair vocabulary needs few tokens for words and names but about one per two characters for random strings, so a
long run of key characters with few characters per token is reported as `random`. Digests and identifiers of known
shape (UUIDs, subresource hashes, long numbers) and anything a pattern already covers are left out, and so are the
scheme, host and path of a link. Its user part, query and fragment can hold keys and are tested value by value.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.vocabulary import byte_pair_encoding

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KEY_RUN = re.compile(r"[A-Za-z0-9+/_=-]+")
LINK = re.compile(
    r"""(?P<scheme>[A-Za-z][A-Za-z0-9+.-]*://)(?P<user>[^\s/?#@"'<>]*@)?(?P<path>[^\s?#"'<>,;|\\^`(){}\[\]]*)"""
    r"""(?P<query>[?#][^\s"'<>,;|\\^`(){}\[\]]*)?""")
VALUE_RUN = re.compile(r"[A-Za-z0-9+/_%-]+=*")
KNOWN_SHAPE = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(sha1|sha256|sha384|sha512|md5)[-_=][A-Za-z0-9+/=]+|[0-9-]+")

MIN_RUN = 20
MAX_CHARS_PER_TOKEN = 2.2


def looks_random(run: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a run of key characters has letters and digits, no known shape, and few characters per token."""
    if run.isalpha() or not re.search("[0-9]", run) or not re.search("[A-Za-z]", run) or KNOWN_SHAPE.fullmatch(run):
        return False
    return len(run) < MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(run))


def key_runs(text: str, start: int, end: int) -> Iterator[re.Match[str]]:
    """Runs of key characters in a part of a text, without the scheme, host and path of links."""
    if "://" in text[start:end]:
        for link in LINK.finditer(text, start, end):
            yield from KEY_RUN.finditer(text, start, link.start())
            for part in ("user", "query"):
                if link[part]:
                    yield from VALUE_RUN.finditer(text, *link.span(part))
            start = link.end()
    yield from KEY_RUN.finditer(text, start, end)


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """`(start, index in KINDS, end)` of every secret in a text, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    known, end = list(found), 0
    for word in text.split():
        if len(word) < MIN_RUN:
            continue
        start = text.index(word, end)
        end = start + len(word)
        hexes = [(m.start(), 2, m.end()) for m in HEX.finditer(text, start, end)]
        found += hexes
        for m in key_runs(text, start, end):
            if m.end() - m.start() >= MIN_RUN and looks_random(m[0], encoding) \
                    and not any(a < m.end() and m.start() < b for a, _, b in known + hexes):
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _spell(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    encoding = byte_pair_encoding(ranks)
    for batch in batches:
        counts, digests, spelled = ([], [], []), [], []
        for text in batch.column(1):
            spans = find_secrets(text.as_py() or "", encoding)
            base = [s for s in spans if s[1] < 3]
            for kind in range(3):
                counts[kind].append(sum(s[1] == kind for s in base))
            digests.append(hashlib.sha256(_spell(base).encode()).hexdigest())
            spelled.append(_spell(spans))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()),
             pa.array(spelled, pa.string())],
            names=["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def secret_spans(docs: DataFrame, ranks: str = "byte_bpe_50k.tiktoken", id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: how many secrets each pattern finds, a digest of their spans, and all spans as `kind:start:end`.

    Positions count code points, ends are exclusive, and spans are in order of their start. A null text is empty and
    has no spans; repeated rows give repeated results; other columns are ignored. `ranks` is a tiktoken rank file:
    a path, or a name in the folder that TOKENIZER_DIR names.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_scan, ranks=ranks),
        "id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    ).withColumnRenamed("id", id_col)
