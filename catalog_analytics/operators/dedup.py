"""Finding duplicates and keeping one row per key.

``keep_first`` picks each key's first row under a descending order by taking
the maximum of a struct of the order columns.  Struct comparison is
lexicographic with NULL below every value, so the maximum is exactly the first
row under "each column descending, NULLs last".  As an aggregate it combines
partially on the map side, so a key holding a third of all rows is reduced to
one row per input partition before the shuffle; it also runs unchanged in
Structured Streaming, where window functions do not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.functions.hashing import row_digest

_BEST = "__best"


def order_struct(order: Sequence[str], payload: Sequence[str] = ()) -> Column:
    """Struct whose maximum is the first row under ``order`` descending, NULLs last."""
    names = list(order) + [c for c in payload if c not in order]
    return F.struct(*[F.col(c) for c in names])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (each descending, NULLs last).

    All other columns are carried in the struct, so rows still tied are identical
    and the choice never depends on partitioning or input order.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    best = (
        df.groupBy(*keys)
        .agg(F.max(order_struct(order, payload)).alias(_BEST))
    )
    return best.select(*keys, *[F.col(f"{_BEST}.{c}").alias(c) for c in payload]).select(*df.columns)


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "ranking"
) -> DataFrame:
    """Number each key's rows 1, 2, ... under ``order`` (each descending, NULLs last)."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn(name, F.row_number().over(window))


def first_ranked(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rank_within`` then keep rank 1; Spark limits each group before the shuffle."""
    return rank_within(df, keys, order, "__rank").where(F.col("__rank") == 1).drop("__rank")


def duplicate_groups(df: DataFrame, keys: Sequence[str], name: str = "duplicates") -> DataFrame:
    """Groups of two or more rows equal on ``keys`` (NULL equals NULL), smallest first."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
        .orderBy(F.col(name), *[F.col(k).asc_nulls_last() for k in keys])
    )


def audit_duplicates(stages: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Per named stage, the number of duplicate groups on ``keys`` (64-bit)."""
    parts = [
        duplicate_groups(df, keys).agg(F.count(F.lit(1)).alias("duplicate_groups")).select(
            F.lit(stage).alias("stage"), "duplicate_groups"
        )
        for stage, df in stages.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def repeated_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Rows that occur more than once, identical in every column, with their count.

    Digests are counted first, as few rows repeat and a task that counts whole rows needs room for all it reads.
    Only rows whose digest repeats are then compared in full.
    """
    digests = df.select(row_digest(df)).groupBy("__digest").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    return (
        df.select("*", row_digest(df)).join(digests, "__digest", "left_semi")
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def superseding(
    current: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The batch's first row of each key, where ``current`` lacks the key or holds a later row.

    ``current`` must hold one row per key.  The batch is reduced to one row per key before the join.
    """
    payload = [c for c in current.columns if c not in keys]
    incoming = keep_first(batch.select(*current.columns), keys, order).withColumn("__new", order_struct(order, payload))
    stored = current.select(*keys, order_struct(order, payload).alias("__old"))
    joined = incoming.join(stored, list(keys), "left")
    return joined.where(F.col("__old").isNull() | (F.col("__new") > F.col("__old"))).select(*current.columns)


def replace_rows(current: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``current`` with ``rows`` in place of its rows of the same keys."""
    return current.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)


def merge_first(
    current: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert: per key, keep the stored row unless a batch row comes first.

    Merging the same batch twice changes nothing.
    """
    return replace_rows(current, superseding(current, batch, keys, order), keys)


def compare_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Classify each key as added, removed, changed or unchanged between two snapshots.

    Both sides hold one row per key; rows are compared NULL-safely on all columns.
    """
    payload = [c for c in new.columns if c != key]
    o = old.select(key, F.struct(*payload).alias("__old"))
    n = new.select(key, F.struct(*payload).alias("__new"))
    joined = o.join(n, key, "full_outer")
    change = (
        F.when(F.col("__old").isNull(), "added")
        .when(F.col("__new").isNull(), "removed")
        .when(F.col("__old").eqNullSafe(F.col("__new")), "unchanged")
        .otherwise("changed")
    )
    return joined.select(key, change.alias("change"))
