"""Bitmaps of fixed size that tell which 64-bit keys may be in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

FILTER_BITS = 1 << 27


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap that holds all of the column ``key``; other keys pass it by chance only."""
    bit = F.pmod(F.col("key"), F.lit(FILTER_BITS)) + 1  # bitmap positions count from 1
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part in keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect():
        own = np.frombuffer(part["bits"], np.uint8)
        bits[(part["part"] - 1) * len(own):][:len(own)] = own
    return bits


def among(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the bitmap may hold."""
    at = keys & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
