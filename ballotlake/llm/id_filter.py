"""A filter of fixed size that tells which ids may be in a table.

It is built by Spark and small enough for every task.  An id of the table always
passes; another one passes by chance, more often the larger the table.  So it may
only spare work, and an exact join has to follow where the difference matters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26


def filter_bits(ids: DataFrame) -> np.ndarray:
    """The filter for the column ``id``, a long; nulls are left out."""
    bit = F.col("id").bitwiseAND(FILTER_BITS - 1)
    blocks = ids.where("id IS NOT NULL").select(F.shiftright(bit, 5).alias("block"), bit.bitwiseAND(31).cast("int").alias("bit"))
    found = blocks.groupBy("block").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[found["block"].to_numpy()] = found["bits"].to_numpy()
    return bits


def add(bits: np.ndarray, ids: np.ndarray) -> None:
    bit = ids & (FILTER_BITS - 1)
    np.bitwise_or.at(bits, bit >> 5, np.uint32(1) << (bit & 31).astype(np.uint32))


def may_hold(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    bit = ids & (FILTER_BITS - 1)
    return bits[bit >> 5] >> (bit & 31).astype(np.uint32) & 1 > 0
