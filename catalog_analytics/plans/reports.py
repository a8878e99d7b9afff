"""Category and version reports over the latest rows (one row per app).

Every report reads ``latest``; a caller running several of them persists it
once (see ``plans.jobs.full_report_run``).  Groupings use partial aggregation,
so a category holding a third of all apps is combined on the map side before
it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_analytics.operators.aggregates import count_by, mean_by, share_of_total, total_by
from catalog_analytics.operators.selection import (
    bernoulli_sample,
    exclude_value,
    older_than,
    outside_range,
    top_k,
    top_n_per_group,
    years_before,
)
from catalog_analytics.plans.listings import latest_listings, with_latest
from catalog_analytics.schema import SHIFTED_CATEGORY, STALE_AS_OF, STALE_YEARS
from catalog_analytics.sources.tables import read_categories

AS_OF = dt.date.fromisoformat(STALE_AS_OF)
STALE_BEFORE = years_before(AS_OF, STALE_YEARS)


def installs_by_category(latest: DataFrame) -> DataFrame:
    """Total installs per category except the shifted value, largest first."""
    return total_by(exclude_value(latest, "category", SHIFTED_CATEGORY), "category", "installs")


def rating_by_category(latest: DataFrame) -> DataFrame:
    """Mean rating per category except the shifted value, to 3 places, lowest first."""
    return mean_by(exclude_value(latest, "category", SHIFTED_CATEGORY), "category", "rating", 3)


def rating_by_android_version(latest: DataFrame) -> DataFrame:
    """Mean rating per minimum Android version text, to 1 place, lowest first."""
    return mean_by(latest, "android_version", "rating", 1)


def apps_by_category(latest: DataFrame) -> DataFrame:
    """Apps per category, every category value included."""
    return count_by(latest, "category")


def stale_apps(latest: DataFrame, as_of: dt.date = AS_OF, years: int = STALE_YEARS) -> DataFrame:
    """Apps whose last update is older than ``years`` before ``as_of``."""
    return older_than(latest, "last_updated", as_of, years)


# Queries over a folder of catalog tables.

def installs_by_category_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return installs_by_category(latest_listings(spark, sf_dir))


def rating_by_category_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rating_by_category(latest_listings(spark, sf_dir))


def rating_by_android_version_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rating_by_android_version(latest_listings(spark, sf_dir))


def apps_by_category_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return apps_by_category(latest_listings(spark, sf_dir))


def smallest_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 categories with the fewest apps."""
    return top_k(apps_by_category(latest_listings(spark, sf_dir)), "n", 20, "category")


def largest_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 categories with the most apps."""
    return top_k(apps_by_category(latest_listings(spark, sf_dir)), "n", 20, "category", descending=True)


def non_shifted_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest rows without the shifted-record category."""
    return exclude_value(latest_listings(spark, sf_dir), "category", SHIFTED_CATEGORY)


def outside_update_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest rows last updated outside 2013-07-31 .. 2019-07-31."""
    return outside_range(
        latest_listings(spark, sf_dir), "last_updated", dt.date(2013, 7, 31), dt.date(2019, 7, 31)
    )


def stale_apps_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stale_apps(latest_listings(spark, sf_dir))


def stale_apps_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stale apps per category and their share of the category's apps."""
    latest = latest_listings(spark, sf_dir)
    stale = F.col("last_updated") < F.lit(STALE_BEFORE)
    return (
        latest.groupBy("category")
        .agg(F.count_if(stale).alias("stale"), F.count(F.lit(1)).alias("apps"))
        .where(F.col("stale") > 0)
        .select("category", "stale", "apps", (F.col("stale") / F.col("apps")).alias("share"))
    )


def category_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apps, installs, mean rating, newest update and stale apps per category."""
    latest = latest_listings(spark, sf_dir)
    return latest.groupBy("category").agg(
        F.count(F.lit(1)).alias("apps"),
        F.sum("installs").alias("total_installs"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.max("last_updated").alias("newest_update"),
        F.count_if(F.col("last_updated") < F.lit(STALE_BEFORE)).alias("stale"),
    )


def top_apps_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten apps with the most installs in each category."""
    latest = latest_listings(spark, sf_dir).where(F.col("installs").isNotNull())
    order = [F.col("installs").desc(), F.col("reviews").desc_nulls_last(), F.col("app").asc()]
    top = top_n_per_group(latest, ["category"], order, 10, "top_rank")
    return top.select("category", "top_rank", "app", "installs", "reviews")


def rating_by_install_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apps and mean rating per install bucket."""
    return latest_listings(spark, sf_dir).groupBy("installs").agg(
        F.count(F.lit(1)).alias("apps"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
    )


def price_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, range and mean of whole-unit prices above zero per category."""
    priced = latest_listings(spark, sf_dir).where(F.col("price") > 0)
    return priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("priced_apps"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("mean_price"),
    )


def updates_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apps per calendar month of their last update; undated apps form one group."""
    latest = latest_listings(spark, sf_dir)
    return (
        latest.groupBy(F.trunc("last_updated", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("apps"))
    )


def unknown_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest rows per category value that the category list does not know.

    The list is a dimension table; the anti join is planned by Spark, which
    broadcasts it when its measured size is under the broadcast threshold.
    """
    latest = latest_listings(spark, sf_dir)
    known = read_categories(spark, sf_dir).select("category")
    return (
        latest.groupBy("category")
        .agg(F.count(F.lit(1)).alias("apps"))
        .join(known, "category", "left_anti")
    )


def section_installs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apps and total installs per category section.

    Apps are first totalled per category, so the join to the category list
    sees one row per category instead of one per app.
    """
    latest = latest_listings(spark, sf_dir)
    per_category = latest.groupBy("category").agg(
        F.count(F.lit(1)).alias("apps"), F.sum("installs").alias("total_installs")
    )
    sections = read_categories(spark, sf_dir).select("category", "section")
    return (
        per_category.join(sections, "category")
        .groupBy("section")
        .agg(F.sum("apps").alias("apps"), F.sum("total_installs").alias("total_installs"))
    )


def reviews_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total reviews and apps per category."""
    return latest_listings(spark, sf_dir).groupBy("category").agg(
        F.sum(F.col("reviews").cast("bigint")).alias("total_reviews"),
        F.count(F.lit(1)).alias("apps"),
    )


def install_share_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each category's share of all installs, shifted category left out."""
    totals = installs_by_category(latest_listings(spark, sf_dir))
    return share_of_total(totals, "total").select("category", "total", "share")


def category_rating_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Categories ranked by mean rating, lowest first, shifted category left out."""
    latest = exclude_value(latest_listings(spark, sf_dir), "category", SHIFTED_CATEGORY)
    means = latest.groupBy("category").agg(F.avg(F.col("rating").cast("double")).alias("__mean"))
    # 33-odd rows: one ordered window over the whole result is fine here.
    order = F.row_number().over(
        Window.orderBy(F.col("__mean").asc_nulls_last(), F.col("category").asc_nulls_last())
    )
    return means.select("category", F.round("__mean", 3).alias("mean"), order.alias("position"))


def rating_by_category_and_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apps and mean rating per category and minimum Android version."""
    return latest_listings(spark, sf_dir).groupBy("category", "android_version").agg(
        F.count(F.lit(1)).alias("apps"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
    )


def sample_by_category(spark: SparkSession, sf_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A 1% Bernoulli sample of latest rows, the same rate in every category."""
    return bernoulli_sample(latest_listings(spark, sf_dir), "app", fraction, seed)


# Reference SQL (DuckDB) over a ``listings`` view.
INSTALLS_BY_CATEGORY_SQL = with_latest("""
SELECT category, CAST(sum(installs) AS BIGINT) AS total FROM latest
WHERE category <> '1.9' GROUP BY category ORDER BY total DESC NULLS LAST, category
""")
RATING_BY_CATEGORY_SQL = with_latest("""
SELECT category, round(avg(CAST(rating AS DOUBLE)), 3) AS mean FROM latest
WHERE category <> '1.9' GROUP BY category ORDER BY avg(CAST(rating AS DOUBLE)) NULLS LAST, category
""")
RATING_BY_ANDROID_VERSION_SQL = with_latest("""
SELECT android_version, round(avg(CAST(rating AS DOUBLE)), 1) AS mean FROM latest
GROUP BY android_version ORDER BY avg(CAST(rating AS DOUBLE)) NULLS LAST, android_version
""")
APPS_BY_CATEGORY_SQL = with_latest(
    "SELECT category, count(category) AS n FROM latest GROUP BY category"
)
SMALLEST_CATEGORIES_SQL = with_latest("""
SELECT category, count(category) AS n FROM latest GROUP BY category ORDER BY n, category LIMIT 20
""")
LARGEST_CATEGORIES_SQL = with_latest("""
SELECT category, count(category) AS n FROM latest GROUP BY category ORDER BY n DESC, category LIMIT 20
""")
EXCLUDE_VALUE_SQL = with_latest("SELECT * FROM latest WHERE category <> '1.9'")
OUTSIDE_RANGE_SQL = with_latest(
    "SELECT * FROM latest WHERE last_updated < DATE '2013-07-31' OR last_updated > DATE '2019-07-31'"
)
STALE_APPS_SQL = with_latest("SELECT * FROM latest WHERE last_updated < DATE '2013-07-31'")
STALE_APPS_BY_CATEGORY_SQL = with_latest("""
SELECT category, CAST(count(*) FILTER (WHERE last_updated < DATE '2013-07-31') AS BIGINT) AS stale,
       CAST(count(*) AS BIGINT) AS apps,
       count(*) FILTER (WHERE last_updated < DATE '2013-07-31') / count(*) AS share
FROM latest GROUP BY category
HAVING count(*) FILTER (WHERE last_updated < DATE '2013-07-31') > 0
""")
CATEGORY_SUMMARY_SQL = with_latest("""
SELECT category, CAST(count(*) AS BIGINT) AS apps, CAST(sum(installs) AS BIGINT) AS total_installs,
       avg(CAST(rating AS DOUBLE)) AS mean_rating, max(last_updated) AS newest_update,
       CAST(count(*) FILTER (WHERE last_updated < DATE '2013-07-31') AS BIGINT) AS stale
FROM latest GROUP BY category
""")
TOP_APPS_PER_CATEGORY_SQL = with_latest("""
SELECT category, CAST(top_rank AS INTEGER) AS top_rank, app, installs, reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY category
                               ORDER BY installs DESC, reviews DESC NULLS LAST, app) AS top_rank
  FROM latest WHERE installs IS NOT NULL)
WHERE top_rank <= 10
""")
RATING_BY_INSTALL_BUCKET_SQL = with_latest("""
SELECT installs, CAST(count(*) AS BIGINT) AS apps, avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM latest GROUP BY installs
""")
PRICE_BY_CATEGORY_SQL = with_latest("""
SELECT category, CAST(count(*) AS BIGINT) AS priced_apps, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS mean_price
FROM latest WHERE price > 0 GROUP BY category
""")
UPDATES_BY_MONTH_SQL = with_latest("""
SELECT CAST(date_trunc('month', last_updated) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS apps
FROM latest GROUP BY 1
""")
UNKNOWN_CATEGORIES_SQL = with_latest("""
SELECT category, CAST(count(*) AS BIGINT) AS apps FROM latest
WHERE category IS NULL OR category NOT IN (SELECT category FROM categories)
GROUP BY category
""")
SECTION_INSTALLS_SQL = with_latest("""
SELECT c.section, CAST(count(*) AS BIGINT) AS apps, CAST(sum(l.installs) AS BIGINT) AS total_installs
FROM latest l JOIN categories c ON l.category = c.category GROUP BY c.section
""")
REVIEWS_BY_CATEGORY_SQL = with_latest("""
SELECT category, CAST(sum(CAST(reviews AS BIGINT)) AS BIGINT) AS total_reviews,
       CAST(count(*) AS BIGINT) AS apps
FROM latest GROUP BY category
""")
INSTALL_SHARE_BY_CATEGORY_SQL = with_latest("""
, totals AS (SELECT category, CAST(sum(installs) AS BIGINT) AS total FROM latest
             WHERE category <> '1.9' GROUP BY category)
SELECT category, total, CAST(total AS DOUBLE) / (SELECT sum(CAST(total AS DOUBLE)) FROM totals) AS share
FROM totals
""")
CATEGORY_RATING_RANK_SQL = with_latest("""
SELECT category, round(avg(CAST(rating AS DOUBLE)), 3) AS mean,
       CAST(row_number() OVER (ORDER BY avg(CAST(rating AS DOUBLE)) NULLS LAST, category) AS INTEGER)
         AS position
FROM latest WHERE category <> '1.9' GROUP BY category
""")
RATING_BY_CATEGORY_AND_VERSION_SQL = with_latest("""
SELECT category, android_version, CAST(count(*) AS BIGINT) AS apps,
       avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM latest GROUP BY category, android_version
""")
