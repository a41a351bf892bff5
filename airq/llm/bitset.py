"""A set of 64-bit hashes as bits of fixed size, to leave rows out before a shuffle.

A hash that was put in is always found; others are found by chance, the more
often the fuller the set.  What passes has to be checked exactly, by a join.  So
the size of what is sent to the tasks is bounded whatever the number of hashes.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def bit_set(hashes: DataFrame, bits: int = BITS) -> np.ndarray:
    """2**bits bits for the one column of `hashes`; at most 2**bits / 64 rows reach the driver."""
    place = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - bits)
    places = hashes.select(place.alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each of `hashes` (uint64): whether it may be in the set."""
    places = hashes >> np.uint64(64 - 6 - (len(bits).bit_length() - 1))
    return (bits[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1
