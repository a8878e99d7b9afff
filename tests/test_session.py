"""Results do not depend on ANSI mode or the session time zone, and queries
leave the session's settings as they found them."""

from __future__ import annotations

import os
from collections import Counter

from catalog_analytics.plans import cleaning, crawls, dedup, feeds, reports

QUERIES = [
    cleaning.typed_rows,
    cleaning.conversion_failures,
    dedup.latest_rows,
    reports.installs_by_category_query,
    reports.rating_by_android_version_query,
    crawls.daily_crawl_counts,
    feeds.csv_scan,
]


def rows(df) -> Counter:
    return Counter(tuple("NaN" if v != v else v for v in r) for r in df.collect())


def settings(spark) -> dict:
    # Spark itself qualifies the warehouse path the first time the catalog is used.
    conf = {k: v for k, v in spark.sparkContext.getConf().getAll() if k != "spark.sql.warehouse.dir"}
    return conf | {
        k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")
    }


def test_same_results_without_ansi_mode_or_in_another_zone(spark, small_dir):
    before = settings(spark)
    want = [rows(q(spark, small_dir)) for q in QUERIES]
    assert settings(spark) == before
    ansi, zone = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [rows(q(spark, small_dir)) for q in QUERIES[:-2]]
        got += [rows(crawls.daily_crawl_counts(spark, small_dir)), rows(feeds.csv_scan(spark, small_dir))]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want


WORKER_SCRIPT = """
import datetime as dt, os, sys, tempfile
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from catalog_analytics.operators.numbering import number_rows
from catalog_analytics.schema import APP_KEY, LATEST_ORDER, LISTING_COLUMNS, TYPED_DDL
from catalog_analytics.streaming import listings
rows = [("a", "A", 4.0, i, 1, 0, None, "1", "4") for i in range(5)]
print("numbered", number_rows(spark.createDataFrame(rows, TYPED_DDL), APP_KEY, LATEST_ORDER).count())
ddl = ", ".join(f"{c} {'double' if c == 'rating' else 'timestamp' if c == 'crawled_at' else 'string'}" for c in LISTING_COLUMNS)
raw = [("a", "A", 4.0, "1", "1M", "10+", "Free", "0", "E", "G", "May 9, 2015", "1", "4", dt.datetime(2018, 1, 1))]
folder = tempfile.mkdtemp()
spark.createDataFrame(raw, ddl).write.parquet(os.path.join(folder, "in", "part"))
stream = listings.listing_stream(spark, os.path.join(folder, "in", "*"), spark.createDataFrame(raw, ddl).schema)
totals = listings.write_category_installs(stream, os.path.join(folder, "out"), os.path.join(folder, "ckpt"))
print("totals", [tuple(r) for r in totals.collect()])
"""


def test_worker_functions_need_no_installed_package(tmp_path):
    # Runs from a folder outside the repository, so workers cannot import the package.
    import subprocess
    import sys
    from pathlib import Path

    repo = str(Path(__file__).resolve().parents[1])
    script = tmp_path / "run.py"
    script.write_text(WORKER_SCRIPT)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, str(script), repo], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert "numbered 5" in done.stdout, done.stderr[-2000:]
    assert "totals [('A', 10)]" in done.stdout, done.stderr[-2000:]
