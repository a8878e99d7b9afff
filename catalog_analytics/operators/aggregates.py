"""Grouped totals, means and counts, with the ordering reports use."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total_by(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """Sum of ``value`` per ``key`` as a 64-bit integer, largest first, ties by key."""
    return (
        df.groupBy(key)
        .agg(F.sum(F.col(value).cast("bigint")).alias(name))
        .orderBy(F.col(name).desc_nulls_last(), F.col(key).asc_nulls_last())
    )


def mean_by(df: DataFrame, key: str, value: str, scale: int, name: str = "mean") -> DataFrame:
    """Mean of ``value`` per ``key`` as a double, sorted by the unrounded mean
    ascending (ties by key), then rounded half away from zero to ``scale`` places."""
    means = df.groupBy(key).agg(F.avg(F.col(value).cast("double")).alias("__mean"))
    return (
        means.orderBy(F.col("__mean").asc_nulls_last(), F.col(key).asc_nulls_last())
        .select(key, F.round("__mean", scale).alias(name))
    )


def count_by(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Non-NULL values of ``key`` per ``key`` value; a NULL group counts 0."""
    return df.groupBy(key).agg(F.count(key).alias(name))


def stage_counts(stages: Mapping[str, DataFrame], label: str = "stage", name: str = "n") -> DataFrame:
    """One row per named stage with its row count (64-bit), in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(stage).alias(label), name)
        for stage, df in stages.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def share_of_total(df: DataFrame, value: str, name: str = "share") -> DataFrame:
    """Each row's ``value`` divided by the sum over all rows (NULLs left out).

    The grand total is a scalar subquery that Spark evaluates once and hands to
    every task, so no row moves.
    """
    grand = df.select(F.sum(F.col(value).cast("double"))).scalar()
    return df.withColumn(name, F.col(value).cast("double") / grand)
