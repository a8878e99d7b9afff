"""Runs of equal values in a per-key time series, without one task per key.

A period is a maximal run of consecutive rows (in time order) with the same
value.  A plain window partitioned by key would put every row of a key in one
task, and one key may hold a third of all rows.  Here rows are split into
(key, time chunk) groups; runs are found inside each chunk with a window, and
runs that continue across chunk boundaries are stitched together using
per-chunk summaries, whose number per key is bounded by the time span divided
by the chunk length, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.functions.hashing import row_digest
from catalog_analytics.session import ensure_checkpoint_dir


def _position(chunk: str, run: str) -> Column:
    return F.struct(F.col(chunk).alias("chunk"), F.col(run).alias("run"))


def _chunk_of(ts: Column, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(chunk_seconds * 1_000_000)).cast("long")


def value_periods(
    df: DataFrame,
    key: str,
    time: str,
    value: str,
    chunk_seconds: int = 3600,
    distinct: bool = False,
) -> DataFrame:
    """One row per period: key, value, valid_from, valid_to, rows.

    Rows are ordered by ``time`` then ``value`` ascending.  ``valid_to`` is the
    start of the key's next period (NULL for the last one).  With ``distinct``,
    rows identical in every column of ``df`` count once.

    The input is shuffled once, by (key, chunk); the de-duplication and the
    runs inside chunks reuse that partitioning.  The local runs are then
    checkpointed, and only they and the chunk summaries move again.  Runs the
    checkpoint eagerly.
    """
    rows = df.select(key, time, value, _chunk_of(F.col(time), chunk_seconds).alias("__chunk"), *([row_digest(df)] if distinct else []))
    rows = rows.repartition(key, "__chunk")
    if distinct:
        rows = rows.dropDuplicates().drop("__digest")

    # 1. Runs inside each (key, chunk).
    in_chunk = Window.partitionBy(key, "__chunk").orderBy(time, value)
    rows = rows.withColumn("__prev", F.lag(value).over(in_chunk))
    starts = F.when(F.col("__prev").isNull() | (F.col("__prev") != F.col(value)), 1).otherwise(0)
    rows = rows.withColumn("__run", F.sum(starts).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    local = rows.groupBy(key, "__chunk", "__run").agg(
        F.first(value).alias(value),
        F.min(time).alias("__start"),
        F.count(F.lit(1)).alias("__rows"),
    )
    # Both the runs and the chunk summaries read the local runs: checkpoint them
    # to the shared folder so the input is scanned and shuffled once.
    ensure_checkpoint_dir(df.sparkSession)
    local = local.checkpoint()

    # 2. Per-chunk summaries: first and last run values and the number of runs.
    chunks = local.groupBy(key, "__chunk").agg(
        F.max("__run").alias("__runs"),
        F.min_by(value, "__run").alias("__first_value"),
        F.max_by(value, "__run").alias("__last_value"),
        F.min("__start").alias("__chunk_start"),
    )
    by_chunk = Window.partitionBy(key).orderBy("__chunk")
    chunks = chunks.withColumn("__prev_last", F.lag("__last_value").over(by_chunk))
    chunks = chunks.withColumn("__next_start", F.lead("__chunk_start").over(by_chunk))
    chunks = chunks.withColumn(
        "__continues", F.coalesce(F.col("__first_value") == F.col("__prev_last"), F.lit(False))
    )
    # The run a later chunk can continue: the last run here, unless this chunk is
    # a single run that itself continues an earlier one.
    own_last = F.when(
        (F.col("__runs") > 1) | ~F.col("__continues"), _position("__chunk", "__runs")
    )
    chunks = chunks.withColumn("__own_last", own_last)
    chunks = chunks.withColumn(
        "__open",
        F.last("__own_last", ignorenulls=True).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)),
    )

    # 3. Each local run belongs to the period that starts at its origin run.
    runs = local.join(
        chunks.select(key, "__chunk", "__runs", "__continues", "__open", "__next_start"),
        [key, "__chunk"],
    )
    origin = F.when(
        (F.col("__run") == 1) & F.col("__continues"), F.col("__open")
    ).otherwise(_position("__chunk", "__run"))
    in_chunk_next = Window.partitionBy(key, "__chunk").orderBy("__run")
    next_start = F.coalesce(F.lead("__start").over(in_chunk_next), F.col("__next_start"))
    runs = runs.withColumn("__origin", origin).withColumn("__next", next_start)

    return runs.groupBy(key, "__origin").agg(
        F.first(value).alias(value),
        F.min("__start").alias("valid_from"),
        F.max_by("__next", F.struct("__chunk", "__run")).alias("valid_to"),
        F.sum("__rows").alias("rows"),
    ).drop("__origin")
