"""A bounded filter for 64-bit hashes, built by Spark and sent to every task.

It has one bit for each value of a hash's top bits. A hash whose bit is unset is not
among the collected ones; one whose bit is set may be, and a join decides. The filter
has the same size however many hashes it holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**24 bits: two megabytes.
FILTER_BITS = 24


def build_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter over a column of longs, as packed bits."""
    place = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    packed = (
        hashes.select(place.alias("place"))
        .groupBy(F.shiftrightunsigned("place", 3).cast("int").alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(7 - place % 8 as int))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    out[packed["at"].to_numpy()] = packed["bits"].to_numpy()
    return out


def may_hold(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit hashes may be in the filter."""
    place = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (packed[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
