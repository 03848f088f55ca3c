"""Seeded, content-addressed random draws.

``F.rand`` depends on the row order inside a partition, which a shuffle does not
fix, so a recomputed task after a lost executor could draw differently. These
draws hash the row content with a seed and a per-operator salt instead: the same
row always draws the same number, on any partitioning, and different operators
draw independently of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform_draw(seed: int, salt: str, *cols: Column | str) -> Column:
    """A number in [0, 1) determined by ``seed``, ``salt`` and the given columns."""
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 64 - _MANTISSA_BITS).cast("double") / float(
        1 << _MANTISSA_BITS
    )


def bucket_draw(seed: int, salt: str, buckets: int, *cols: Column | str) -> Column:
    """An integer in [0, buckets), each value with equal weight."""
    return F.floor(uniform_draw(seed, salt, *cols) * buckets).cast("int")
