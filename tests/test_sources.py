"""Reading catalog CSV files, and SQL over rebound views."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from catalog_analytics.plans import jobs
from catalog_analytics.schema import RAW_COLUMNS
from catalog_analytics.sources.tables import read_csv, read_listings
from catalog_analytics.sources.views import query

HEADER_NAMES = [
    "App", "Category", "Rating", "Reviews", "Size", "Installs", "Type", "Price", "Content Rating",
    "Genres", "Last Updated", "Current Ver", "Android Ver",
]


def rows(df) -> Counter:
    """Rows as a multiset, with NaN made comparable."""
    return Counter(tuple("NaN" if v != v else v for v in r) for r in df.collect())


def test_csv_files_round_trip_exactly(spark, small_dir):
    raw = read_listings(spark, small_dir).select(*RAW_COLUMNS)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "drop")
    # Spark's writer trims spaces unless told not to; names may end in a space.
    raw.toDF(*HEADER_NAMES).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(folder)
    schema = ", ".join(f"`{c}` {'double' if c == 'rating' else 'string'}" for c in RAW_COLUMNS)
    back = read_csv(spark, folder, schema)
    assert back.columns == list(RAW_COLUMNS)
    assert rows(back) == rows(raw)


def test_csv_with_inferred_types_names_the_columns(spark, small_dir):
    raw = read_listings(spark, small_dir).select(*RAW_COLUMNS).limit(50)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "drop")
    raw.toDF(*HEADER_NAMES).write.options(header=True, escape='"').csv(folder)
    assert read_csv(spark, folder).columns == list(RAW_COLUMNS)


def test_rebinding_a_view_to_a_query_over_itself(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    query(spark, "SELECT 1", items=df)
    latest = spark.sql("SELECT k, max(v) AS v FROM items GROUP BY k")
    rows = query(spark, "SELECT count(*) AS n FROM items", items=latest).collect()
    assert rows[0].n == 2


def test_sql_over_view_counts_latest_rows(spark, small_dir):
    from catalog_analytics.plans.dedup import latest_rows

    total = jobs.sql_over_view(spark, small_dir).agg(F.sum("n")).first()[0]
    assert total == latest_rows(spark, small_dir).count()
