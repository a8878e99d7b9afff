"""Queries over crawl times: daily volumes, first sightings and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_analytics.functions import digits_to_long, utc_day, utc_month
from catalog_analytics.plans.listings import latest_listings, with_latest
from catalog_analytics.operators.runs import value_periods
from catalog_analytics.sources.published import publish_table
from catalog_analytics.sources.tables import read_listings


def daily_crawl_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records and distinct app names per UTC day of crawl.

    Names are first reduced to one row per (day, name), so the hot name is
    combined map-side before the distinct count.
    """
    raw = read_listings(spark, sf_dir).select(utc_day("crawled_at").alias("crawl_day"), "app")
    per_name = raw.groupBy("crawl_day", "app").agg(F.count(F.lit(1)).alias("rows"))
    return per_name.groupBy("crawl_day").agg(
        F.sum("rows").alias("row_count"), F.count("app").alias("apps")
    )


def app_crawl_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last crawl time and number of records per app name."""
    raw = read_listings(spark, sf_dir).where(F.col("app").isNotNull())
    return raw.groupBy("app").agg(
        F.min("crawled_at").alias("first_crawled"),
        F.max("crawled_at").alias("last_crawled"),
        F.count(F.lit(1)).alias("crawls"),
    )


def new_apps_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """App names first seen in each UTC crawl month."""
    raw = read_listings(spark, sf_dir).where(F.col("app").isNotNull())
    first_seen = raw.groupBy("app").agg(F.min("crawled_at").alias("first"))
    return first_seen.groupBy(utc_month("first").alias("month_start")).agg(
        F.count(F.lit(1)).alias("new_apps")
    )


def version_history(raw: DataFrame) -> DataFrame:
    """Periods in which each app showed the same version text, from its crawls.

    Identical records count once; rows are ordered by crawl time, ties by version.
    """
    crawls = raw.where(F.col("app").isNotNull() & F.col("current_ver").isNotNull())
    found = value_periods(crawls, "app", "crawled_at", "current_ver", distinct=True)
    return found.select(
        "app", "current_ver", "valid_from", "valid_to", F.col("rows").alias("crawls")
    )


def app_version_history(spark: SparkSession, sf_dir: str, table: str = "app_version_history") -> DataFrame:
    """Write each app's version history as a table with validity periods."""
    return publish_table(version_history(read_listings(spark, sf_dir)), table)


# Reference SQL (DuckDB) over a ``listings`` view.
DAILY_CRAWL_COUNTS_SQL = """
SELECT CAST(timezone('UTC', crawled_at) AS DATE) AS crawl_day, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT app) AS BIGINT) AS apps
FROM listings GROUP BY 1
"""
APP_CRAWL_SPAN_SQL = """
SELECT app, min(crawled_at) AS first_crawled, max(crawled_at) AS last_crawled,
       CAST(count(*) AS BIGINT) AS crawls
FROM listings WHERE app IS NOT NULL GROUP BY app
"""
NEW_APPS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', first)) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS new_apps
FROM (SELECT app, min(crawled_at) AS first FROM listings WHERE app IS NOT NULL GROUP BY app)
GROUP BY 1
"""
APP_VERSION_HISTORY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM listings WHERE app IS NOT NULL AND current_ver IS NOT NULL),
marked AS (
  SELECT app, current_ver, crawled_at,
         CASE WHEN lag(current_ver) OVER w IS NULL OR lag(current_ver) OVER w <> current_ver
              THEN 1 ELSE 0 END AS starts
  FROM rows WINDOW w AS (PARTITION BY app ORDER BY crawled_at, current_ver)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY app ORDER BY crawled_at, current_ver
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM marked),
periods AS (
  SELECT app, period, first(current_ver) AS current_ver, min(crawled_at) AS valid_from,
         CAST(count(*) AS BIGINT) AS crawls
  FROM numbered GROUP BY app, period)
SELECT app, current_ver, valid_from,
       lead(valid_from) OVER (PARTITION BY app ORDER BY period) AS valid_to, crawls
FROM periods
"""


def install_bucket_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apps whose install bucket at their last crawl differs from their first crawl.

    The first and last rows per app are found with ``min_by``/``max_by`` over
    the crawl time, which combine map-side, so the hot app is never gathered.
    Ties in crawl time are broken by the bucket, so the result is fixed.
    """
    raw = read_listings(spark, sf_dir).where(F.col("app").isNotNull())
    bucket = digits_to_long("installs")
    per_app = raw.groupBy("app").agg(
        F.min_by(bucket, F.struct(F.col("crawled_at"), bucket)).alias("first_installs"),
        F.max_by(bucket, F.struct(F.col("crawled_at"), bucket)).alias("last_installs"),
    )
    moved = per_app.where(~F.col("first_installs").eqNullSafe(F.col("last_installs")))
    direction = (
        F.when(F.col("first_installs").isNull() | F.col("last_installs").isNull(), "unknown")
        .when(F.col("last_installs") > F.col("first_installs"), "up")
        .otherwise("down")
    )
    return moved.select("app", "first_installs", "last_installs", direction.alias("direction"))


def version_churn_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Version periods per app, averaged per category of the app's latest row.

    Shows where apps ship new versions most often.  Periods are counted per app
    first, so the join to the latest rows sees one row per app on each side.
    """
    periods = version_history(read_listings(spark, sf_dir)).groupBy("app").agg(
        F.count(F.lit(1)).alias("periods")
    )
    latest = latest_listings(spark, sf_dir).select("app", "category")
    return latest.join(periods, "app").groupBy("category").agg(
        F.count(F.lit(1)).alias("apps"),
        F.sum("periods").alias("periods"),
        F.avg(F.col("periods").cast("double")).alias("periods_per_app"),
    )


INSTALL_BUCKET_MOVES_SQL = """
WITH typed AS (
  SELECT app, crawled_at, TRY_CAST(regexp_replace(installs, '[^0-9]', '', 'g') AS BIGINT) AS bucket
  FROM listings WHERE app IS NOT NULL),
ranked AS (
  SELECT app, bucket,
         row_number() OVER (PARTITION BY app ORDER BY crawled_at, bucket NULLS FIRST) AS first_rank,
         row_number() OVER (PARTITION BY app ORDER BY crawled_at DESC, bucket DESC NULLS LAST) AS last_rank
  FROM typed),
ends AS (
  SELECT app, max(bucket) FILTER (WHERE first_rank = 1) AS first_installs,
         max(bucket) FILTER (WHERE last_rank = 1) AS last_installs
  FROM ranked GROUP BY app)
SELECT app, first_installs, last_installs,
       CASE WHEN first_installs IS NULL OR last_installs IS NULL THEN 'unknown'
            WHEN last_installs > first_installs THEN 'up' ELSE 'down' END AS direction
FROM ends WHERE first_installs IS DISTINCT FROM last_installs
"""
VERSION_CHURN_BY_CATEGORY_SQL = with_latest(f"""
, history AS ({APP_VERSION_HISTORY_SQL}),
periods AS (SELECT app, count(*) AS periods FROM history GROUP BY app)
SELECT l.category, CAST(count(*) AS BIGINT) AS apps, CAST(sum(p.periods) AS BIGINT) AS periods,
       avg(CAST(p.periods AS DOUBLE)) AS periods_per_app
FROM latest l JOIN periods p ON l.app = p.app GROUP BY l.category
""")


def time_to_next_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category, the share of versions still current after so many days, counting those not replaced yet (Kaplan-Meier).

    Version periods are counted per app and length before they meet the app's category.
    """
    raw = read_listings(spark, sf_dir)
    last = raw.where(F.col("current_ver").isNotNull()).groupBy("app").agg(F.max("crawled_at").alias("last_crawled"))
    periods = version_history(raw).join(last, "app")
    length = F.unix_micros(F.coalesce("valid_to", "last_crawled")) - F.unix_micros("valid_from")
    per_app = periods.groupBy("app", F.floor(length / 86_400_000_000).cast("int").alias("days")).agg(
        F.count("valid_to").alias("ended"), F.count("*").alias("periods")
    )
    lengths = per_app.join(latest_listings(spark, sf_dir).select("app", "category"), "app").groupBy("category", "days").agg(
        F.sum("ended").alias("ended"), F.sum("periods").alias("periods")
    )
    # One row per category and length in days.
    longer = Window.partitionBy("category").orderBy(F.desc("days"))
    shorter = Window.partitionBy("category").orderBy("days")
    counted = lengths.withColumn("at_risk", F.sum("periods").over(longer))
    return (
        counted.withColumn("waiting", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter))
        .where("ended > 0").select("category", "days", "ended", "at_risk", "waiting")
    )


TIME_TO_NEXT_UPDATE_SQL = with_latest(f"""
, history AS ({APP_VERSION_HISTORY_SQL}),
last AS (SELECT app, max(crawled_at) AS last_crawled FROM listings WHERE current_ver IS NOT NULL GROUP BY app),
lengths AS (
  SELECT l.category, CAST(floor((epoch_us(coalesce(h.valid_to, last.last_crawled)) - epoch_us(h.valid_from)) / 86400000000) AS INTEGER) AS days,
         count(h.valid_to) AS ended, count(*) AS periods
  FROM history h JOIN last ON last.app = h.app JOIN latest l ON l.app = h.app GROUP BY 1, 2),
counted AS (SELECT *, sum(periods) OVER (PARTITION BY category ORDER BY days DESC) AS at_risk FROM lengths)
SELECT category, days, CAST(ended AS BIGINT) AS ended, CAST(at_risk AS BIGINT) AS at_risk, waiting FROM (
  SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category ORDER BY days) AS waiting FROM counted)
WHERE ended > 0
""")
