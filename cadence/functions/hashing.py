"""Repeatable pseudo-random numbers from keys, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(*keys: Column) -> Column:
    """A uniform double in [0, 1) from the 64-bit hash of the keys (top 53 bits)."""
    h = F.xxhash64(*keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)
