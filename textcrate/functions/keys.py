"""Reproducible random keys.

A random choice is a 64-bit hash of (salt, seed, row id): the same seed gives
the same choice whatever the partitioning or row order, and each stage uses
its own salt so draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_key(salt: str, seed: int, *ids: Column | str) -> Column:
    """Uniform 64-bit key for a random order; break ties with the ids."""
    return F.xxhash64(F.lit(salt), F.lit(int(seed)), *[F.col(i) if isinstance(i, str) else i for i in ids])


def uniform01(salt: str, seed: int, *ids: Column | str) -> Column:
    """A reproducible uniform draw in (0, 1) from the same hash."""
    h = F.pmod(order_key(salt, seed, *ids), F.lit(1 << 53)).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(1 << 53))
