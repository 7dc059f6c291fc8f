"""A bitmap of hashes with a fixed size, to tell map tasks which rows can matter at all.

The bitmap has the same size for every input: a fuller one only lets more rows pass.
Rows that pass by chance are sorted out by the exact join that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26  # 8 MB


def bitmap(rows: DataFrame, hashes: Column) -> np.ndarray:
    """The top BITS bits of each hash, marked in 2 ** BITS bits; at most 2 ** (BITS - 6) words reach the driver."""
    place = F.shiftrightunsigned(hashes, 64 - BITS)
    words = (
        rows.select(place.alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
        .toArrow()
    )
    found = np.zeros(1 << (BITS - 6), np.uint64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return found


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash (unsigned) may be among those of the bitmap."""
    place = hashes >> np.uint64(64 - BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
