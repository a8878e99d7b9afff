"""The cleaning pipeline: raw records to typed rows to one latest row per app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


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
from catalog_analytics.operators.dedup import keep_first
from catalog_analytics.schema import (
    APP_KEY,
    DISPLAY_COLUMNS,
    LATEST_ORDER,
    RAW_COLUMNS,
    REPORT_NAMES,
    TYPED_COLUMNS,
)
from catalog_analytics.sources.tables import read_listings


def clean_listings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw records to typed listings.

    Rows missing any of the 13 fields (or with a NaN rating) go first; the
    conversions then never drop a row: unreadable text becomes NULL, and a
    missing price becomes 0.  Filter and projection only, so no shuffle.
    Columns named in ``keep`` are carried through in front of the typed ones.
    """
    complete = drop_incomplete(raw, RAW_COLUMNS)
    narrowed = drop_columns(complete, DISPLAY_COLUMNS)
    renamed = rename_columns(narrowed, REPORT_NAMES)
    typed = renamed.withColumns(
        {
            "rating": narrow_float("rating"),
            "reviews": whole_number("reviews"),
            "installs": digits_to_long("installs"),
            "price": price_units("price"),
            "last_updated": month_name_date("last_updated"),
        }
    )  # one projection; the table-level clean_* operators do the same column by column
    return fill_missing(typed, {"price": 0}).select(*keep, *TYPED_COLUMNS)


def keep_latest(typed: DataFrame) -> DataFrame:
    """One row per exact app text: the first under the version, date and review order."""
    return keep_first(typed.select(*TYPED_COLUMNS), [APP_KEY], LATEST_ORDER)


def typed_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_listings(read_listings(spark, sf_dir))


def latest_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return keep_latest(typed_listings(spark, sf_dir))




# Reference SQL (DuckDB dialect) for the typed rows over a ``listings`` view.
TYPED_SQL = r"""
SELECT app, category, CAST(rating AS FLOAT) AS rating,
       TRY_CAST(regexp_extract(trim(reviews), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS reviews,
       TRY_CAST(regexp_replace(installs, '[^0-9]', '', 'g') AS BIGINT) AS installs,
       COALESCE(TRY_CAST(regexp_extract(trim(replace(price, '$', '')), '^([+-]?[0-9]+)([.][0-9]*)?$', 1)
                AS INTEGER), 0) AS price,
       CAST(COALESCE(try_strptime(last_updated, '%B %d, %Y'), try_strptime(last_updated, '%b %d, %Y'))
            AS DATE) AS last_updated,
       current_ver AS current_version, android_ver AS android_version
FROM listings
WHERE app IS NOT NULL AND category IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  AND reviews IS NOT NULL AND size IS NOT NULL AND installs IS NOT NULL AND pay_type IS NOT NULL
  AND price IS NOT NULL AND content_rating IS NOT NULL AND genres IS NOT NULL
  AND last_updated IS NOT NULL AND current_ver IS NOT NULL AND android_ver IS NOT NULL
"""

# Reference SQL for the latest rows, over a ``typed`` relation.
LATEST_SQL = """
SELECT app, category, rating, reviews, installs, price, last_updated, current_version, android_version
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY app
    ORDER BY current_version DESC NULLS LAST, last_updated DESC NULLS LAST, reviews DESC NULLS LAST,
             category DESC NULLS LAST, rating DESC NULLS LAST, installs DESC NULLS LAST,
             price DESC NULLS LAST, android_version DESC NULLS LAST) AS rn
  FROM typed
) AS ranked
WHERE rn = 1
"""


def with_latest(sql: str) -> str:
    """Prefix reference SQL with ``typed`` and ``latest`` common table expressions."""
    return f"WITH typed AS ({TYPED_SQL}), latest AS ({LATEST_SQL})\n{sql}"
