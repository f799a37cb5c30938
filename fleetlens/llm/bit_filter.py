"""Bit filters of a fixed size over 64-bit hashes.

A filter says for sure that a hash is absent, or that it may be present. Its size never depends on the data, so it can be
broadcast; the fuller it gets, the more absent hashes pass. It therefore only ever saves work: what passes is counted
exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A filter has two to this power bits: 16 MB.
FILTER_BITS = 27


def build_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of a one-column DataFrame of hashes. Spark sets the bits; the driver gets at most `2**bits / 64` words."""
    place = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - bits)
    words = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("bits")).toArrow()
    out = np.zeros(1 << bits - 6, np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def may_hold(bit_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those the filter was built from."""
    place = hashes >> np.uint64(64 - (len(bit_filter) * 64).bit_length() + 1)
    return (bit_filter[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
