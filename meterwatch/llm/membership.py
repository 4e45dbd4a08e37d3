"""A bit filter of fixed size that tells which 64-bit keys may belong to a set.

Spark puts the filter together, so a set of any size can be carried to all tasks in 8 MB.
It lets some keys through that don't belong, the more the larger the set, but stops none
that does.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26


def filter_of(keys: DataFrame, column: str) -> np.ndarray:
    """The filter of all values of a column of 64-bit integers; each value sets two bits."""
    at = F.explode(F.array(*[F.shiftrightunsigned(column, s).bitwiseAND(F.lit(2**FILTER_BITS - 1)) for s in (0, FILTER_BITS)]))
    words = (
        keys.select(at.alias("at"))
        .select(F.shiftright("at", 6).alias("word"), F.expr("shiftleft(1L, cast(at & 63 as int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    out = np.zeros(2 ** (FILTER_BITS - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each unsigned key whether it may be in the set."""
    found = np.ones(len(keys), bool)
    for shift in (0, FILTER_BITS):
        at = (keys >> np.uint64(shift)) & np.uint64(2**FILTER_BITS - 1)
        found &= (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
    return found
