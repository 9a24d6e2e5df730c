"""A set of 64-bit keys of which most are absent, small enough to send to every task.

It may take a key for present that isn't, never the other way round. Its size is bounded: beyond
``MOST_BITS`` it lets more absent keys through, and whoever checks them later has more to do.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_A_KEY = 32
LEAST_BITS, MOST_BITS = 1 << 15, 1 << 29
#: Bits in one bitmap of Spark's bitmap functions.
_PAGE = 1 << 15


def filter_bits(keys: int) -> int:
    """Number of bits, a power of two, for about so many keys."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (keys * BITS_A_KEY - 1).bit_length()))


def key_filter(keys: DataFrame, bits: int) -> np.ndarray:
    """The filter of column ``key`` (long). Executors fill its pages; the driver puts them in place.

    A key sets two bits, one chosen by its upper bits and one by those that follow. Its lowest 28
    bits have no part in it.
    """
    places = F.array(F.shiftrightunsigned("key", 65 - bits.bit_length()), F.shiftrightunsigned("key", 28).bitwiseAND(F.lit(bits - 1)))
    placed = keys.select(F.explode(places).alias("place"))
    pages = placed.groupBy(F.floor(F.col("place") / _PAGE).alias("page")).agg(
        F.bitmap_construct_agg(F.col("place") % _PAGE).alias("bitmap"))
    out = np.zeros(bits // 8, np.uint8)
    for page, bitmap in pages.toLocalIterator():
        out[page * _PAGE // 8:(page + 1) * _PAGE // 8] = np.frombuffer(bitmap, np.uint8)
    return out


def _is_set(place: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1) == 1


def passes(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which of some uint64 keys the filter takes for present."""
    bits = len(bitmap) * 8
    found = _is_set(keys >> np.uint64(65 - bits.bit_length()), bitmap)
    found[found] = _is_set(keys[found] >> np.uint64(28) & np.uint64(bits - 1), bitmap)
    return found
