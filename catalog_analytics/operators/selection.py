"""Row selection: equality lookups, exclusions, date ranges, previews and top-k."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.functions.hashing import unit_hash


def lookup(df: DataFrame, column: str, value: object, columns: Sequence[str] | None = None) -> DataFrame:
    """Every row whose ``column`` equals ``value`` exactly, duplicates included."""
    selected = df.where(F.col(column) == F.lit(value))
    return selected.select(*columns) if columns else selected


def exclude_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose ``column`` differs from ``value``; a NULL ``column`` is dropped too."""
    return df.where(F.col(column) != F.lit(value))


def _check_bounds(low: dt.date, high: dt.date) -> None:
    if low is None or high is None:
        raise ValueError("both bounds are required")
    if low > high:
        raise ValueError(f"lower bound {low} is after upper bound {high}")


def outside_range(df: DataFrame, column: str, low: dt.date, high: dt.date) -> DataFrame:
    """Rows dated outside the closed range [low, high]; NULL dates are left out."""
    _check_bounds(low, high)
    c = F.col(column)
    return df.where((c < F.lit(low)) | (c > F.lit(high)))


def years_before(as_of: dt.date, years: int) -> dt.date:
    """The same calendar day ``years`` earlier (29 February falls back to the 28th)."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def older_than(df: DataFrame, column: str, as_of: dt.date, years: int = 5) -> DataFrame:
    """Rows last dated before the same day ``years`` before ``as_of``; NULLs left out."""
    return df.where(F.col(column) < F.lit(years_before(as_of, years)))


def preview(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, after sorting by ``order`` ascending with NULLs last."""
    if order:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.limit(n)


def top_k(df: DataFrame, by: str, k: int, key: str, descending: bool = False) -> DataFrame:
    """The ``k`` rows with the smallest (or largest) ``by``, ties by ``key`` ascending."""
    first = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return df.orderBy(first, F.col(key).asc_nulls_last()).limit(k)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence,
    n: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n.

    The filter on the row number lets Spark keep only ``n`` rows per group on
    the map side before the shuffle, so a large group is never moved whole.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= n)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of ``key``.

    The draw depends only on the key and the seed, never on partitioning or
    order, so the same seed gives the same sample on any cluster.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(unit_hash(key, seed) < F.lit(fraction))
