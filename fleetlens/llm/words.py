"""Words of whole texts as numpy arrays, for operators that work on Arrow batches inside Spark tasks.

A word is a maximal run of characters other than space and the controls tab to carriage return. All functions
work on UTF-8 bytes, so no Python string is built per word. Batches are cut into pieces of about `PIECE_BYTES` of
text, which bounds a task's memory whatever the size of the batch; a single longer text is one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES_LOWER = _BYTE_CODES.copy()
_BYTE_CODES_LOWER[65:91] = _BYTE_CODES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POSITION_CODES = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES + 1)
            self.up = np.full(size, _BASE)
            self.down = np.full(size, _BASE_INVERSE)
            self.up[0] = self.down[0] = 1
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield `(first row, end row, bytes, offsets)`: UTF-8 bytes of consecutive rows and where each row starts.

    `offsets` has one more entry than the piece has rows and begins at 0. A null row is an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, kind)[texts.offset: texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                outside: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions where words start and end, and the index of each row's first word (plus the word count).

    `outside` says for each of the 256 bytes whether it stands between words.
    """
    inside = ~outside[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; with `lower`, ASCII capitals count as small letters."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    codes = (_BYTE_CODES_LOWER if lower else _BYTE_CODES)[data]
    codes *= up[:-1]
    np.cumsum(codes, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` consecutive words; one run starts at each word but the last `size - 1`."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _POSITION_CODES[0]
    for k in range(1, size):
        total += words[k: k + n] * _POSITION_CODES[k]
    return mix(total)


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of all runs of `size` consecutive words, from one running sum whatever the size."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _POWERS.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n])


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of `size` lower-cased words.

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    for row, end, data, offsets in text_pieces(texts):
        starts, ends, firsts = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends, lower=True)
        runs = window_hashes(words, size)
        for k in range(end - row):
            a, b = firsts[k], firsts[k + 1]
            if b - a >= size:
                hashes = np.sort(runs[a: b - size + 1])
                keep = np.empty(len(hashes), bool)
                keep[0] = True
                np.not_equal(hashes[1:], hashes[:-1], out=keep[1:])
                yield hashes[keep]
            elif b > a:
                yield mix(window_hashes(words[a:b], b - a) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
