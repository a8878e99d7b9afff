"""Hashes that depend only on values, not on partitioning: seeded pseudo-random draws, and digests of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW_63_BITS = 0x7FFFFFFFFFFFFFFF


def unit_hash(c: Column | str, seed: int) -> Column:
    """A number in [0, 1) from a 64-bit hash of ``seed`` and the value."""
    value = F.col(c) if isinstance(c, str) else c
    bits = F.xxhash64(F.lit(seed), value).bitwiseAND(F.lit(_LOW_63_BITS))
    return bits / F.lit(float(2**63))


def row_digest(df: DataFrame) -> Column:
    """A 64-bit hash of all columns, so that rows can be told apart without moving them.

    Spark's hash passes over NULLs, so which columns are NULL is hashed too; 0.0 and -0.0 are equal.
    """
    value = lambda c, kind: F.col(c) + F.lit(0.0) if kind in ("float", "double") else F.col(c)
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    return F.xxhash64(missing, *[value(c, kind) for c, kind in df.dtypes]).alias("__digest")
