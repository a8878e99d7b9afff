"""Column-cleaning queries over the raw listings, one per conversion rule.

Each conversion query returns the app, the source text and the converted value
for every raw row, so a data team can audit a rule on the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.functions import (
    digits_to_long,
    month_name_date,
    narrow_float,
    price_units,
    whole_number,
)
from catalog_analytics.operators.cleaning import (
    drop_columns,
    drop_incomplete,
    fill_missing,
    rename_columns,
)
from catalog_analytics.plans.listings import TYPED_SQL, clean_listings
from catalog_analytics.schema import RAW_COLUMNS, REPORT_NAMES
from catalog_analytics.sources.tables import read_listings


def _audit(raw: DataFrame, source: str, value) -> DataFrame:
    return raw.select("app", F.col(source).alias("raw"), value.alias("value"))


def review_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Review-count text as a 32-bit integer (whole part of a plain decimal)."""
    return _audit(read_listings(spark, sf_dir), "reviews", whole_number("reviews"))


def narrowed_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings narrowed from double to 32-bit float."""
    return _audit(read_listings(spark, sf_dir), "rating", narrow_float("rating"))


def install_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Install buckets as 64-bit lower bounds: every non-digit deleted."""
    return _audit(read_listings(spark, sf_dir), "installs", digits_to_long("installs"))


def whole_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prices in whole currency units, truncated; unreadable text stays NULL."""
    return _audit(read_listings(spark, sf_dir), "price", price_units("price"))


def update_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Month-name update dates as dates; unreadable text gives NULL."""
    return _audit(read_listings(spark, sf_dir), "last_updated", month_name_date("last_updated"))


def typed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The typed listings: complete rows with converted columns."""
    return clean_listings(read_listings(spark, sf_dir))


def complete_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw rows with a value in all 13 catalog fields and a non-NaN rating."""
    return drop_incomplete(read_listings(spark, sf_dir), RAW_COLUMNS)


def without_display_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw rows without size, content rating, genres and pay type."""
    names = ("size", "Content_Rating", "genres", "pay_type")
    return drop_columns(read_listings(spark, sf_dir), names)


def report_named_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw rows with the version columns under the names the reports use."""
    return rename_columns(read_listings(spark, sf_dir), REPORT_NAMES)


def filled_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole-unit prices with a missing value replaced by 0."""
    prices = read_listings(spark, sf_dir).select("app", price_units("price").alias("price"))
    return fill_missing(prices, {"price": 0})


def conversion_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per converted column, how many complete rows failed to convert (became NULL)."""
    complete = drop_incomplete(read_listings(spark, sf_dir), RAW_COLUMNS)
    checks = {
        "reviews": whole_number("reviews"),
        "installs": digits_to_long("installs"),
        "price": price_units("price"),
        "last_updated": month_name_date("last_updated"),
    }
    counts = complete.agg(
        *[F.count_if(value.isNull()).alias(name) for name, value in checks.items()]
    )
    pairs = ", ".join(f"'{name}', `{name}`" for name in checks)
    return counts.select(
        F.expr(f"stack({len(checks)}, {pairs}) AS (source_column, failures)")
    ).select("source_column", F.col("failures").cast("bigint").alias("failures"))


def is_shifted() -> Column:
    """Whether a record's fields slid one column left: the category holds 'NaN' or a number."""
    category = F.trim(F.col("category"))
    return F.coalesce((category == "NaN") | category.rlike(r"^[0-9]+([.][0-9]+)?$"), F.lit(False))


def shifted_records(raw: DataFrame) -> DataFrame:
    """Records whose fields slid one column left."""
    return raw.where(is_shifted())


# Reference SQL (DuckDB) for the conversion audits.
_PLAIN = "'^([+-]?[0-9]+)([.][0-9]*)?$'"
CLEAN_INTEGERS_SQL = f"""
SELECT app, reviews AS raw, TRY_CAST(regexp_extract(trim(reviews), {_PLAIN}, 1) AS INTEGER) AS value
FROM listings
"""
NARROW_FLOATS_SQL = "SELECT app, rating AS raw, CAST(rating AS FLOAT) AS value FROM listings"
CLEAN_COUNTS_SQL = """
SELECT app, installs AS raw, TRY_CAST(regexp_replace(installs, '[^0-9]', '', 'g') AS BIGINT) AS value
FROM listings
"""
CLEAN_PRICES_SQL = f"""
SELECT app, price AS raw,
       TRY_CAST(regexp_extract(trim(replace(price, '$', '')), {_PLAIN}, 1) AS INTEGER) AS value
FROM listings
"""
CLEAN_DATES_SQL = """
SELECT app, last_updated AS raw,
       CAST(COALESCE(try_strptime(last_updated, '%B %d, %Y'), try_strptime(last_updated, '%b %d, %Y'))
            AS DATE) AS value
FROM listings
"""
CLEAN_LISTINGS_SQL = TYPED_SQL
_COMPLETE = TYPED_SQL[TYPED_SQL.index("WHERE"):]
DROP_INCOMPLETE_SQL = f"SELECT * FROM listings {_COMPLETE}"
DROP_COLUMNS_SQL = """
SELECT app, category, rating, reviews, installs, price, last_updated, current_ver, android_ver, crawled_at
FROM listings
"""
RENAME_COLUMNS_SQL = """
SELECT app, category, rating, reviews, size, installs, pay_type, price, content_rating, genres,
       last_updated, current_ver AS current_version, android_ver AS android_version, crawled_at
FROM listings
"""
FILL_MISSING_SQL = f"""
SELECT app, COALESCE(TRY_CAST(regexp_extract(trim(replace(price, '$', '')), {_PLAIN}, 1) AS INTEGER), 0)
       AS price
FROM listings
"""
CONVERSION_FAILURES_SQL = f"""
WITH complete AS (SELECT * FROM listings {_COMPLETE})
SELECT 'reviews' AS source_column,
       CAST(count(*) FILTER (WHERE TRY_CAST(regexp_extract(trim(reviews), {_PLAIN}, 1) AS INTEGER) IS NULL)
            AS BIGINT) AS failures FROM complete
UNION ALL
SELECT 'installs', CAST(count(*) FILTER (
         WHERE TRY_CAST(regexp_replace(installs, '[^0-9]', '', 'g') AS BIGINT) IS NULL) AS BIGINT)
FROM complete
UNION ALL
SELECT 'price', CAST(count(*) FILTER (
         WHERE TRY_CAST(regexp_extract(trim(replace(price, '$', '')), {_PLAIN}, 1) AS INTEGER) IS NULL)
       AS BIGINT) FROM complete
UNION ALL
SELECT 'last_updated', CAST(count(*) FILTER (
         WHERE COALESCE(try_strptime(last_updated, '%B %d, %Y'), try_strptime(last_updated, '%b %d, %Y'))
               IS NULL) AS BIGINT) FROM complete
"""
SHIFTED_RECORDS_SQL = """
SELECT * FROM listings
WHERE trim(category) = 'NaN' OR regexp_matches(trim(category), '^[0-9]+([.][0-9]+)?$')
"""
