"""Line-first quality rules: judge lines, drop the bad ones, then reject documents that lose too much text.

A line fails when it is navigation (several short items between bars or arrows), boilerplate (most of it is sentences
that open as a licence, cookie or copyright notice), mostly symbols, mostly capitals, or repeats an earlier line of the
document. Punctuation counts too: `MENU_LINES` or more short lines in a row without any sentence sign are a menu, and a
line of `MAX_UNENDED` words or more, or a list of short items between commas, fails when no sentence ends in it. A single
short line without an end, such as a heading, passes.

Failing lines are dropped, and the document is judged by the text that is left. It is rejected when that holds less than
`MIN_LEFT` of its characters, or when the whole text or what is left of it has fewer than `MIN_WORDS` words or more than
half of them in three-word runs that occur more than once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import text_pieces, window_hashes, word_bounds, word_hashes

MIN_WORDS = 50
MIN_LEFT = 0.6
SPACES = " \t\n\v\f\r"
LONG_LINE, OPENING = 400, 100
MENU_LINES, MENU_WORDS = 4, 5
MAX_UNENDED = 40
LIST_ITEMS, ITEM_WORDS = 6, 3

BOILERPLATE = re.compile(
    r"licensed under|all rights reserved|©|copyright (?:\(c\)|notice|\d{4})|privacy policy|terms of (?:use|service)|"
    r"permission is hereby granted|without warrant|sign (?:in|up)\b|subscribe|click here|cookie (?:policy|notice|settings)|"
    r"(?:uses?|using|accept|allow|enable)(?: all| our)? cookies|"
    r"(?:enable|requires?|without|disabled) javascript|javascript (?:is|must be|to be) (?:disabled|enabled|required|off)")

_SENTENCE_END = re.compile(r"[.!?…:;。！？।؟۔]")
_SENTENCES = re.compile(r"(?<=[.!?…])\s+|(?<=[。！？।؟۔])")
_COMMA = re.compile("[,،、，]")

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_CONTINUES = np.zeros(256, bool)
_CONTINUES[0x80:0xC0] = True


def is_boilerplate(line: str) -> bool:
    """Whether sentences that open with a notice fill half of a line or more; a line on such a subject is none."""
    small = line.lower()
    if not BOILERPLATE.search(small):
        return False
    return 2 * sum(len(sentence) for sentence in _SENTENCES.split(small)
                   if BOILERPLATE.search(sentence[:OPENING])) >= len(small)


def is_list(line: str) -> bool:
    """Whether a line without any sentence end is too long for a heading or a wrapped line, or lists short items."""
    if _SENTENCE_END.search(line):
        return False
    items = _COMMA.split(line)
    return len(line.split()) >= MAX_UNENDED or (
        len(items) >= LIST_ITEMS and all(len(item.split()) <= ITEM_WORDS for item in items))


def line_passes(line: str) -> bool:
    """Whether a line is text to keep, whatever stands around it."""
    size = len(line)
    if is_boilerplate(line) or is_list(line):
        return False
    if line.count("|") + line.count("›") + line.count("»") + line.count("·") > line.count(" ") / 4:
        return False
    symbols = sum(map(line.count, "#*$%&|<>!{}~^"))
    if symbols * 10 > size:
        return False
    return not (size > 20 and line.isupper())


def menu_lines(lines: list[str]) -> set[int]:
    """Places of the lines, stripped of spaces, that stand in menus; blank lines don't end a menu."""
    found: set[int] = set()
    run: list[int] = []
    for k, line in enumerate([*lines, "."]):
        if not line:
            continue
        if len(line) < LONG_LINE and not _SENTENCE_END.search(line) and "," not in line \
                and len(line.split()) <= MENU_WORDS:
            run.append(k)
            continue
        if len(run) >= MENU_LINES:
            found.update(run)
        run = []
    return found


def drop_lines(text: str) -> tuple[int, float, str]:
    """How many lines equal an earlier one, the share of the text that passes the line rules, and that text."""
    seen: set[str] = set()
    repeats, total, left = 0, 0, 0
    kept = []
    lines = text.split("\n")
    stripped = [line.strip(SPACES) for line in lines]
    menus = menu_lines(stripped)
    for k, (line, bare) in enumerate(zip(lines, stripped)):
        if not bare:
            kept.append(line)
            continue
        total += len(bare)
        if line in seen:
            repeats += 1
            continue
        seen.add(line)
        if k not in menus and line_passes(bare):
            left += len(bare)
            kept.append(line)
    return repeats, left / total if total else 0.0, "\n".join(kept)


def kept_share(text: str) -> tuple[int, float]:
    """How many lines equal an earlier one, and the share of the text that passes the line rules."""
    return drop_lines(text)[:2]


def clean_text(text: str | None) -> str | None:
    """The lines of a text that pass, in order; null stays null."""
    return None if text is None else drop_lines(text)[2]


def _repeated(words: np.ndarray) -> int:
    """How many words stand in three-word runs that occur at least twice."""
    runs = window_hashes(words, 3)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs)
    equal = runs[order[1:]] == runs[order[:-1]]
    if not equal.any():
        return 0
    starts = np.union1d(order[1:][equal], order[:-1][equal])
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[starts + k] = True
    return int(np.count_nonzero(covered))


def _fails(n_words: int, n_repeated: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeated > 50 * n_words


def _left_fails(texts: pa.Array) -> Iterator[bool]:
    """Whether what is left of each text is too short or too repetitive."""
    for _, _, data, offsets in text_pieces(texts):
        starts, ends, firsts = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        for a, b in zip(firsts[:-1], firsts[1:]):
            yield _fails(int(b - a), _repeated(words[a:b]))


def _judge(batches: Iterator[pa.RecordBatch], min_left: float) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept_share",
             "base_failed", "kept", "clean_text"]
    for batch in batches:
        columns: list[list] = [[] for _ in names[1:-2]]
        cleaned: list[str | None] = []
        for row, end, data, offsets in text_pieces(batch.column(1)):
            starts, ends, firsts = word_bounds(data, offsets)
            words = word_hashes(data, starts, ends)
            points = np.concatenate([[0], np.cumsum(~_CONTINUES[data])])
            letters = np.concatenate([[0], np.cumsum(points[ends] - points[starts])])
            symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[data])])
            for k, value in enumerate(batch.column(1)[row:end]):
                text = value.as_py()
                a, b = firsts[k], firsts[k + 1]
                n, repeated = int(b - a), _repeated(words[a:b])
                repeats, share, left = drop_lines(text or "")
                values = (n, int(letters[b] - letters[a]), int(symbols[offsets[k + 1]] - symbols[offsets[k]]), repeats,
                          repeated, share, _fails(n, repeated))
                for column, value in zip(columns, values):
                    column.append(value)
                cleaned.append(None if text is None else left)
        left_texts = pa.array(cleaned, pa.string())
        kept = [not failed and share >= min_left and not left_failed
                for share, failed, left_failed in zip(columns[-2], columns[-1], _left_fails(left_texts))]
        kinds = [pa.int64()] * 5 + [pa.float64(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds)), pa.array(kept, pa.bool_()), left_texts],
            names=names)


def line_quality(docs: DataFrame, min_left: float = MIN_LEFT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: word and line counts, the share of text that passes the line rules, whether to keep the row, and that text.

    A null or empty text has no words, fails and is not kept. Repeated rows give repeated results; other columns are
    ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_judge, min_left=min_left),
        "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "kept_share double, base_failed boolean, kept boolean, clean_text string").withColumnRenamed("id", id_col)
