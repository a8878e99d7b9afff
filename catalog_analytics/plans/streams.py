"""The streaming jobs run over a folder of catalog tables.

Each job keeps its output and checkpoint in one place for each source folder,
under the shared folder.  A call processes what has landed since the last one and returns the
job's output table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.functions import utc_month
from catalog_analytics.session import fresh_dir, job_dir
from catalog_analytics.sources.tables import read_feed_lines, read_listings, table_path
from catalog_analytics.streaming import feeds, listings, silences

#: Bounds a micro-batch, the first one over a long history too.
FILES_PER_BATCH = 200

#: Raise this when a job's state or output changes its columns, or a job begins or ceases to keep state: jobs then begin anew beside their old folders.
LAYOUT = "layout-4"


def _source(sf_dir: str, name: str) -> str:
    # A glob that matches exactly the table's file: stream sources take folders or globs.
    path = table_path(sf_dir, name)
    return path[:-1] + f"[{path[-1]}]"


def _listing_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    schema = read_listings(spark, sf_dir).schema
    return listings.listing_stream(spark, _source(sf_dir, "listings"), schema, FILES_PER_BATCH)


def _folders(spark: SparkSession, sf_dir: str, name: str) -> tuple[str, str]:
    # The same for every run of a job over one source, so that a run goes on where the last one ended.
    base = job_dir(spark, "streams", LAYOUT, name, hashlib.sha256(sf_dir.rstrip("/").encode()).hexdigest()[:16])
    return f"{base}/output", f"{base}/checkpoint"


def latest_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    output, checkpoint = _folders(spark, sf_dir, "latest")
    return listings.write_latest(_listing_stream(spark, sf_dir), output, checkpoint)


def stream_category_installs(spark: SparkSession, sf_dir: str) -> DataFrame:
    output, checkpoint = _folders(spark, sf_dir, "category_installs")
    return listings.write_category_installs(_listing_stream(spark, sf_dir), output, checkpoint)


def stream_daily_crawls(spark: SparkSession, sf_dir: str) -> DataFrame:
    output, checkpoint = _folders(spark, sf_dir, "daily_crawls")
    return listings.write_daily_counts(_listing_stream(spark, sf_dir), output, checkpoint)


def stream_dedup_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    output, checkpoint = _folders(spark, sf_dir, "dedup_listings")
    return listings.write_dedup_records(_listing_stream(spark, sf_dir), output, checkpoint)


def silent_apps_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apps that were not crawled for more than 60 days, and when they came back."""
    output, checkpoint = _folders(spark, sf_dir, "silent_apps")
    return silences.write_silences(_listing_stream(spark, sf_dir), output, checkpoint)


def latest_stream_reads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the stored history month by month into a new streamed latest table, and record what its readers see.

    Each month is read twice: while its batch is logged but not committed, and after its commit.  Returns the
    apps and reviews of every read.
    """
    base = fresh_dir(spark, "latest-reads")
    history, output, seen = (f"{base}/{name}" for name in ("history", "latest", "seen"))
    rows = read_listings(spark, sf_dir)
    by_month = rows.withColumn("month", utc_month("crawled_at")).where("month is not null")
    by_month.write.partitionBy("month").parquet(history)
    months = listings.read_log(spark, history, by_month.schema).select("month").distinct().orderBy("month")
    for number, month in enumerate(r.month for r in months.collect()):

        def observe(session: SparkSession, phase: str, month=month) -> None:
            read = listings.read_latest(session, output).agg(
                F.count("*").alias("apps"), F.sum(F.col("reviews").cast("long")).alias("total_reviews")
            )
            read.select(F.lit(month).alias("month_start"), F.lit(phase).alias("phase"), "*").write.mode("append").parquet(seen)

        def merge(batch: DataFrame, _: int, observe=observe, number=number) -> None:
            listings.log_changes(listings.latest_state(batch), output, number)
            observe(batch.sparkSession, "during")
            listings.commit_changes(batch.sparkSession, output, number)
            observe(batch.sparkSession, "after")

        # The stream keeps no state, so each month is read where it lies and has a checkpoint of its own.
        stream = listings.listing_stream(spark, f"{history}/month={month}", rows.schema)
        listings.run(stream.writeStream.foreachBatch(merge), f"{base}/checkpoints/{month}")
        listings.compact_latest(spark, output)
    return listings.read_log(spark, seen, "month_start date, phase string, apps bigint, total_reviews bigint")


def feed_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    output, checkpoint = _folders(spark, sf_dir, "feed_ingest")
    schema = read_feed_lines(spark, sf_dir).schema
    stream = feeds.line_stream(spark, _source(sf_dir, "feed_lines"), schema, FILES_PER_BATCH)
    return feeds.ingest_lines(stream, output, checkpoint)


# Reference SQL (DuckDB) over ``listings`` and ``feed_lines`` views.
STREAM_DAILY_CRAWLS_SQL = """
SELECT CAST(timezone('UTC', crawled_at) AS DATE) AS crawl_day, CAST(count(*) AS BIGINT) AS row_count
FROM listings GROUP BY 1
"""
STREAM_DEDUP_LISTINGS_SQL = "SELECT DISTINCT * FROM listings"
