"""Report apps that have not been crawled for long, as it happens, and when they came back.

Streaming state keeps the first and last crawl of each app in every half of the longest allowed pause.  Crawls in one such slice are
never too far apart, so these rows tell every silence exactly, however many crawls there are and in whatever order they come.

Each micro-batch reports anew on the apps it may have changed: those it holds crawls of, and those whose time ran out
as the newest crawl of all moved on.  The newest report on an app counts, so a late crawl corrects or withdraws what was said before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalog_analytics.streaming.listings import read_log, run

DAY = 86_400_000_000  # microseconds

CRAWLS = "app string, first bigint, last bigint, batch_id int, slice bigint"
REPORTS = "app string, silences array<struct<last_crawled:bigint,returned_at:bigint>>, batch_id int"
CLOCKS = "batch_id int, clock bigint"


def _silences(crawls: DataFrame, clock: int, pause: int) -> DataFrame:
    """Every app of ``crawls`` with its silences as of ``clock``; the slices of one app are bounded by the calendar."""
    slices = crawls.groupBy("app", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = slices.groupBy("app").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))
    after = lambda span, i: F.struct(span["last"].alias("last_crawled"), F.get("spans", i + 1)["first"].alias("returned_at"))
    silent = lambda s: F.coalesce(s["returned_at"], F.lit(clock)) - s["last_crawled"] > pause
    return in_order.select("app", F.filter(F.transform("spans", after), silent).alias("silences"))


def _reporter(output: str, pause: int):
    def report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = batch.select("app", "first", "last", F.lit(batch_id).alias("batch_id"), "slice")
        tagged.write.mode("append").partitionBy("slice").parquet(f"{output}/crawls")
        crawls = read_log(spark, f"{output}/crawls", CRAWLS).where(F.col("batch_id") <= batch_id)
        before = read_log(spark, f"{output}/clocks", CLOCKS).where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]
        newest = crawls.where(F.col("batch_id") == batch_id).agg(F.max("last")).first()[0]
        clock = max((c for c in (before, newest) if c is not None), default=None)
        if clock is None:
            return
        # An app's time runs out if its last crawl lies this far behind the clock; only those slices are read for it.
        ran_out = F.col("slice").between(((clock if before is None else before) - pause) // (pause // 2), (clock - pause) // (pause // 2))
        asked = crawls.where((F.col("batch_id") == batch_id) | ran_out).where("app is not null").select("app").distinct()
        found = _silences(crawls.join(asked, "app", "left_semi"), clock, pause)
        found.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{output}/reports")
        spark.createDataFrame([(batch_id, clock)], CLOCKS).write.mode("append").parquet(f"{output}/clocks")

    return report


def write_silences(
    stream: DataFrame, output: str, checkpoint: str, days: int = 60, once: bool = True
) -> DataFrame | StreamingQuery:
    """Keep reports on apps without a crawl for more than ``days`` days current under ``output``; return all silences.

    A replayed batch writes the same reports again, which count once.
    """
    pause = days * DAY
    crawled = F.unix_micros("crawled_at")
    slices = (
        stream.select("app", crawled.alias("at"), F.floor(crawled / (pause // 2)).alias("slice"))
        .groupBy("app", "slice").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    query = run(slices.writeStream.outputMode("update").foreachBatch(_reporter(output, pause)), checkpoint, once)
    return read_silences(stream.sparkSession, output) if once else query


def read_silences(spark: SparkSession, output: str) -> DataFrame:
    """One row per silence: ``app``, ``last_crawled`` and ``returned_at`` (NULL if the app is still silent)."""
    newest = read_log(spark, f"{output}/reports", REPORTS).groupBy("app").agg(F.max_by("silences", "batch_id").alias("silences"))
    times = newest.select("app", F.inline("silences"))
    return times.select("app", *[F.timestamp_micros(c).alias(c) for c in ("last_crawled", "returned_at")])
