"""Batch jobs that write tables, and the end-to-end runs of the project.

Written tables go under the shared folder the cluster names in
``spark.checkpoint.dir`` (see ``sources.published``).  The latest table is
bucketed by app, so an incremental merge finds the rows that a new batch replaces
without shuffling the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.operators.aggregates import stage_counts
from catalog_analytics.operators.dedup import duplicate_groups, order_struct, replace_rows, superseding
from catalog_analytics.operators.selection import top_k
from catalog_analytics.plans import reports
from catalog_analytics.plans.cleaning import shifted_records
from catalog_analytics.plans.listings import clean_listings, keep_latest, with_latest
from catalog_analytics.schema import APP_KEY, DUPLICATE_KEYS, LATEST_ORDER, TYPED_COLUMNS
from catalog_analytics.session import ensure_checkpoint_dir
from catalog_analytics.sources import csv_text
from catalog_analytics.sources.published import publish_table
from catalog_analytics.sources.tables import read_feed_lines, read_listings
from catalog_analytics.sources.views import query

# Buckets of the latest table; a power of two that keeps files near 128 MB at
# about 10^8 apps.  Readers with a different shuffle width still benefit.
LATEST_BUCKETS = 64
MERGE_CUTOFF = dt.datetime(2018, 6, 1, tzinfo=dt.timezone.utc)


def write_typed(raw: DataFrame, table: str = "typed_listings") -> tuple[DataFrame, DataFrame]:
    """Clean raw records into typed listings and publish them.

    Returns the published table and a two-row DataFrame of the row counts
    before and after cleaning, computed from the scan and the written table.
    """
    typed = publish_table(clean_listings(raw), table)
    counts = stage_counts({"raw": raw, "typed": typed})
    return typed, counts


def write_latest(typed: DataFrame, table: str = "latest_listings", buckets: int = LATEST_BUCKETS) -> DataFrame:
    """Keep one row per app and publish it bucketed by app; check no duplicate remains."""
    latest = publish_table(keep_latest(typed), table, buckets, [APP_KEY])
    leftover = duplicate_groups(latest, DUPLICATE_KEYS).limit(1).count()
    if leftover:
        raise AssertionError(f"{table} still holds duplicate groups")
    return latest


def clean_listings_job(spark: SparkSession, sf_dir: str, table: str = "typed_listings") -> DataFrame:
    """Write the typed listings table from the raw listings; return the written table."""
    typed, counts = write_typed(read_listings(spark, sf_dir), table)
    publish_table(counts, f"{table}_row_counts")
    return typed


def latest_listings_job(spark: SparkSession, sf_dir: str, table: str = "latest_listings") -> DataFrame:
    """Write the latest table (one row per app) that the reports read."""
    return write_latest(clean_listings(read_listings(spark, sf_dir)), table)


def merge_into_latest(
    spark: SparkSession, table: str, batch_raw: DataFrame, buckets: int = LATEST_BUCKETS
) -> DataFrame:
    """Merge a batch of raw records into the stored latest table ``table``; return the table.

    New apps are inserted and a stored row is replaced only when a batch row
    comes first in the latest order.  A batch that changes nothing, such as one
    merged before, writes nothing.
    """
    ensure_checkpoint_dir(spark)
    stored = spark.table(table)
    changes = superseding(stored, clean_listings(batch_raw), [APP_KEY], LATEST_ORDER).checkpoint()
    if changes.isEmpty():
        return stored
    return publish_table(replace_rows(stored, changes, [APP_KEY]), table, buckets, [APP_KEY])


def latest_merge_upsert(
    spark: SparkSession, sf_dir: str, table: str = "latest_merged", cutoff: dt.datetime = MERGE_CUTOFF
) -> DataFrame:
    """Build the latest table from rows crawled before ``cutoff``, then merge the rest into it.

    The table then equals the latest rows over all records.
    """
    raw = read_listings(spark, sf_dir)
    write_latest(clean_listings(raw.where(F.col("crawled_at") < F.lit(cutoff))), table)
    return merge_into_latest(spark, table, raw.where(F.col("crawled_at") >= F.lit(cutoff)))


def merge_sources(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """One latest row per app over the typed rows of both sources, and where that row occurs.

    ``source`` is ``listings``, ``feed`` or ``both``.  Each source's first row per
    app is found in the same grouping, so repeated rows and deliveries change nothing.
    """
    order = order_struct(LATEST_ORDER)
    both = listings.select("*", F.lit(False).alias("__fed")).unionByName(feed.select("*", F.lit(True).alias("__fed")))
    best = both.groupBy(APP_KEY).agg(
        F.max(F.when(~F.col("__fed"), order)).alias("__listed"), F.max(F.when(F.col("__fed"), order)).alias("__fed")
    )
    first = best.withColumn("__first", F.greatest("__listed", "__fed"))
    listed, fed = F.col("__first").eqNullSafe(F.col("__listed")), F.col("__first").eqNullSafe(F.col("__fed"))
    source = F.when(listed & fed, "both").when(listed, "listings").otherwise("feed")
    return first.select(APP_KEY, "__first.*", source.alias("source")).select(*TYPED_COLUMNS, "source")


def feed_merge_job(spark: SparkSession, sf_dir: str, table: str = "latest_of_all_sources") -> DataFrame:
    """Merge delivered CSV files and listings into one latest table; set malformed lines aside."""
    lines = read_feed_lines(spark, sf_dir)
    publish_table(csv_text.quarantine(lines), f"{table}_quarantine")
    feed = clean_listings(csv_text.parsed_records(lines))
    merged = merge_sources(clean_listings(read_listings(spark, sf_dir)), feed)
    return publish_table(merged, table, LATEST_BUCKETS, [APP_KEY])


def flagship_installs_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """From raw listings to total installs per category (shifted category left out)."""
    return reports.installs_by_category(keep_latest(clean_listings(read_listings(spark, sf_dir))))


def quarantine_shifted_records(
    spark: SparkSession, sf_dir: str, table: str = "shifted_listings"
) -> DataFrame:
    """Write the raw records whose fields slid one column left to a quarantine table."""
    return publish_table(shifted_records(read_listings(spark, sf_dir)), table)


COUNT_BY_CATEGORY_SQL = """
WITH per_category AS (SELECT category, count(*) AS n FROM applications GROUP BY category)
SELECT category, n FROM per_category
"""


def sql_over_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bind ``applications`` to the typed rows, rebind it to the latest rows, count per category."""
    typed = clean_listings(read_listings(spark, sf_dir))
    query(spark, "SELECT 1", applications=typed)
    latest = keep_latest(spark.table("applications"))
    return query(spark, COUNT_BY_CATEGORY_SQL, applications=latest)


def full_report_run(spark: SparkSession, sf_dir: str, prefix: str = "report") -> DataFrame:
    """The whole run: clean, de-duplicate, then every report of the project.

    The typed and latest rows are checkpointed once to the shared folder and
    every report reads them, so cleaning and the shuffle by app run a single
    time.  Each report is published as its own table ``{prefix}_{name}``; the
    result is a manifest with one row per report: its name, table and rows.
    """
    ensure_checkpoint_dir(spark)
    raw = read_listings(spark, sf_dir)
    typed = clean_listings(raw).checkpoint()
    latest = keep_latest(typed).checkpoint()
    counts = stage_counts({"typed": typed, "latest": latest})
    outputs = {
        "row_counts": stage_counts({"raw": raw}).unionByName(counts),
        "duplicate_audit": stage_counts(
            {
                "typed": duplicate_groups(typed, DUPLICATE_KEYS),
                "latest": duplicate_groups(latest, DUPLICATE_KEYS),
            },
            name="duplicate_groups",
        ),
        "stale_apps": reports.stale_apps(latest),
        "installs_by_category": reports.installs_by_category(latest),
        "rating_by_category": reports.rating_by_category(latest),
        "rating_by_android_version": reports.rating_by_android_version(latest),
        "smallest_categories": top_k(reports.apps_by_category(latest), "n", 20, "category"),
        "largest_categories": top_k(
            reports.apps_by_category(latest), "n", 20, "category", descending=True
        ),
    }
    manifest = []
    for name, df in outputs.items():
        table = f"{prefix}_{name}"
        written = publish_table(df, table)
        manifest.append(
            written.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), F.lit(table).alias("table"), "rows"
            )
        )
    result = manifest[0]
    for part in manifest[1:]:
        result = result.unionByName(part)
    return result


# Reference SQL (DuckDB) over ``listings`` and ``feed_lines`` views.
SQL_OVER_VIEW_SQL = with_latest(
    "SELECT category, CAST(count(*) AS BIGINT) AS n FROM latest GROUP BY category"
)
