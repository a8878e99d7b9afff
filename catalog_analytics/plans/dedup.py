"""Duplicate checks, ranking and point-in-time views of the latest rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.functions import normalised_name
from catalog_analytics.operators.dedup import (
    audit_duplicates,
    duplicate_groups,
    order_struct,
    repeated_rows,
)
from catalog_analytics.operators.numbering import number_rows
from catalog_analytics.operators.selection import lookup, preview
from catalog_analytics.plans.listings import (
    LATEST_SQL,
    TYPED_SQL,
    clean_listings,
    keep_latest,
    with_latest,
)
from catalog_analytics.schema import (
    APP_KEY,
    DUPLICATE_KEYS,
    LATEST_ORDER,
    RAW_COLUMNS,
    TYPED_COLUMNS,
)
from catalog_analytics.sources.tables import read_listings

SNAPSHOT_CUTOFF = dt.datetime(2018, 5, 1, tzinfo=dt.timezone.utc)


def typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_listings(read_listings(spark, sf_dir))


def ranked_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each app's typed rows numbered from newest to oldest version.

    Rows are numbered within an app's versions and dates, so an app with a
    third of all rows is spread over many tasks.
    """
    return number_rows(typed(spark, sf_dir), APP_KEY, LATEST_ORDER, "ranking")


def latest_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One typed row per app: the first under the version, date and review order."""
    return keep_latest(typed(spark, sf_dir))


def typed_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 20 typed rows in a fixed order."""
    return preview(typed(spark, sf_dir), 20, TYPED_COLUMNS)


def typed_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of typed rows equal on the seven duplicate keys, smallest first."""
    return duplicate_groups(typed(spark, sf_dir), DUPLICATE_KEYS)


def duplicate_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Duplicate groups among typed rows and among latest rows (the latter is 0)."""
    rows = typed(spark, sf_dir)
    return audit_duplicates({"typed": rows, "latest": keep_latest(rows)}, DUPLICATE_KEYS)


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows at each stage: raw records, typed rows, latest rows.

    One scan answers all three: typed rows are the complete raw rows, and the
    latest rows are one per distinct app among them.
    """
    raw = read_listings(spark, sf_dir)
    complete = F.lit(True)
    for c in RAW_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    complete = complete & ~F.isnan("rating")
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(complete).alias("typed"),
        F.count_distinct(F.when(complete, F.col("app"))).alias("latest"),
    )
    return counts.select(F.expr("stack(3, 'raw', raw, 'typed', typed, 'latest', latest) AS (stage, n)"))


def app_lookup(spark: SparkSession, sf_dir: str, app: str = "Zumo Flashlight") -> DataFrame:
    """Every typed row of one exact app name with the seven duplicate keys."""
    return lookup(typed(spark, sf_dir), "app", app, DUPLICATE_KEYS)


def name_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """App names listed under two or more categories."""
    return (
        typed(spark, sf_dir)
        .groupBy("app")
        .agg(F.count_distinct("category").alias("categories"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("categories") > 1)
    )


def name_case_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names that differ only in case or spacing, grouped by their normalised form.

    Rows are first counted per exact name (partial aggregation shrinks the hot
    name), then the much smaller per-name table is grouped by normalised form.
    """
    per_name = typed(spark, sf_dir).groupBy("app").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_name.groupBy(normalised_name("app").alias("name"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("row_count"))
        .where(F.col("variants") > 1)
    )


def exact_duplicate_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw records delivered more than once, identical in all 14 columns."""
    return repeated_rows(read_listings(spark, sf_dir))


def latest_as_of(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = SNAPSHOT_CUTOFF) -> DataFrame:
    """The latest rows as they stood from the rows crawled before ``cutoff``."""
    raw = read_listings(spark, sf_dir).where(F.col("crawled_at") < F.lit(cutoff))
    return keep_latest(clean_listings(raw))


def latest_snapshot_diff(
    spark: SparkSession, sf_dir: str, cutoff: dt.datetime = SNAPSHOT_CUTOFF
) -> DataFrame:
    """How each app's latest row changed from the snapshot before ``cutoff`` to now.

    Both snapshots come from one grouped aggregation: per app, the first row
    under the latest order over all rows, and over the rows crawled before
    ``cutoff``.  One scan and one shuffle, and no join.
    """
    rows = clean_listings(read_listings(spark, sf_dir), keep=("crawled_at",))
    payload = [c for c in TYPED_COLUMNS if c != APP_KEY]
    ranked = order_struct(LATEST_ORDER, payload)
    before = F.col("crawled_at") < F.lit(cutoff)
    both = rows.groupBy(APP_KEY).agg(
        F.max(ranked).alias("__new"), F.max(F.when(before, ranked)).alias("__old")
    )
    change = (
        F.when(F.col("__old").isNull(), "added")
        .when(F.col("__old").eqNullSafe(F.col("__new")), "unchanged")
        .otherwise("changed")
    )
    return both.select(APP_KEY, change.alias("change"))


# Reference SQL (DuckDB) over a ``listings`` view.
_ORDER = """current_version DESC NULLS LAST, last_updated DESC NULLS LAST, reviews DESC NULLS LAST,
            category DESC NULLS LAST, rating DESC NULLS LAST, installs DESC NULLS LAST,
            price DESC NULLS LAST, android_version DESC NULLS LAST"""
RANK_VERSIONS_SQL = f"""
WITH typed AS ({TYPED_SQL})
SELECT *, CAST(row_number() OVER (PARTITION BY app ORDER BY {_ORDER}) AS INTEGER) AS ranking FROM typed
"""
KEEP_LATEST_SQL = with_latest("SELECT * FROM latest")
PREVIEW_SQL = f"""
WITH typed AS ({TYPED_SQL})
SELECT * FROM typed
ORDER BY app NULLS LAST, category NULLS LAST, rating NULLS LAST, reviews NULLS LAST, installs NULLS LAST,
         price NULLS LAST, last_updated NULLS LAST, current_version NULLS LAST, android_version NULLS LAST
LIMIT 20
"""
_KEYS = "app, category, rating, reviews, installs, price, android_version"
DUPLICATE_GROUPS_SQL = f"""
WITH typed AS ({TYPED_SQL})
SELECT {_KEYS}, CAST(count(*) AS BIGINT) AS duplicates FROM typed
GROUP BY {_KEYS} HAVING count(*) > 1 ORDER BY duplicates
"""
DUPLICATE_AUDIT_SQL = with_latest(f"""
SELECT 'typed' AS stage, CAST(count(*) AS BIGINT) AS duplicate_groups
FROM (SELECT 1 FROM typed GROUP BY {_KEYS} HAVING count(*) > 1)
UNION ALL
SELECT 'latest', CAST(count(*) AS BIGINT)
FROM (SELECT 1 FROM latest GROUP BY {_KEYS} HAVING count(*) > 1)
""")
ROW_COUNTS_SQL = with_latest("""
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n FROM listings
UNION ALL SELECT 'typed', CAST(count(*) AS BIGINT) FROM typed
UNION ALL SELECT 'latest', CAST(count(*) AS BIGINT) FROM latest
""")
LOOKUP_SQL = f"""
WITH typed AS ({TYPED_SQL})
SELECT {_KEYS} FROM typed WHERE app = 'Zumo Flashlight'
"""
NAME_COLLISIONS_SQL = f"""
WITH typed AS ({TYPED_SQL})
SELECT app, CAST(count(DISTINCT category) AS BIGINT) AS categories, CAST(count(*) AS BIGINT) AS row_count
FROM typed GROUP BY app HAVING count(DISTINCT category) > 1
"""
_ALL = ("app, category, rating, reviews, size, installs, pay_type, price, content_rating, genres, "
        "last_updated, current_ver, android_ver, crawled_at")
EXACT_DUPLICATE_RECORDS_SQL = f"""
SELECT {_ALL}, CAST(count(*) AS BIGINT) AS copies FROM listings GROUP BY ALL HAVING count(*) > 1
"""
LATEST_AS_OF_SQL = f"""
WITH typed AS ({TYPED_SQL.replace("FROM listings", "FROM listings_before")}), latest AS ({LATEST_SQL})
SELECT * FROM latest
""".replace(
    "WITH typed AS",
    "WITH listings_before AS (SELECT * FROM listings WHERE crawled_at < TIMESTAMPTZ '2018-05-01 00:00:00+00'),"
    " typed AS",
    1,
)
NAME_CASE_VARIANTS_SQL = f"""
WITH typed AS ({TYPED_SQL})
SELECT lower(trim(regexp_replace(app, '\\s+', ' ', 'g'))) AS name,
       CAST(count(DISTINCT app) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS row_count
FROM typed GROUP BY 1 HAVING count(DISTINCT app) > 1
"""
_SAME = " AND ".join(
    f"o.{c} IS NOT DISTINCT FROM n.{c}"
    for c in ("category", "rating", "reviews", "installs", "price", "last_updated",
              "current_version", "android_version")
)
LATEST_SNAPSHOT_DIFF_SQL = f"""
WITH listings_before AS (
  SELECT * FROM listings WHERE crawled_at < TIMESTAMPTZ '2018-05-01 00:00:00+00'),
typed AS ({TYPED_SQL}),
latest AS ({LATEST_SQL}),
typed_old AS ({TYPED_SQL.replace("FROM listings", "FROM listings_before")}),
latest_old AS ({LATEST_SQL.replace("FROM typed", "FROM typed_old")})
SELECT coalesce(n.app, o.app) AS app,
       CASE WHEN o.app IS NULL THEN 'added' WHEN n.app IS NULL THEN 'removed'
            WHEN {_SAME} THEN 'unchanged' ELSE 'changed' END AS change
FROM latest n FULL OUTER JOIN latest_old o ON n.app = o.app
"""
