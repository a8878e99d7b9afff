"""Keeping one row per app: tie rules, laws and report ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from catalog_analytics.operators.dedup import duplicate_groups, first_ranked, merge_first
from catalog_analytics.plans import dedup, reports
from catalog_analytics.plans.listings import keep_latest, typed_listings
from catalog_analytics.schema import APP_KEY, DUPLICATE_KEYS, LATEST_ORDER, TYPED_DDL

D = dt.date


def typed_frame(spark, rows):
    return spark.createDataFrame(rows, TYPED_DDL)


def row(app="a", category="A", rating=4.0, reviews=10, installs=100, price=0, date=D(2018, 1, 1),
        version="1.0", android="4.0 and up"):
    return (app, category, rating, reviews, installs, price, date, version, android)


def only(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_version_text_wins_over_newer_date(spark):
    df = typed_frame(spark, [row(version="9.0", date=D(2017, 1, 1)), row(version="10.0", date=D(2018, 1, 1))])
    assert only(keep_latest(df)).current_version == "9.0"


def test_text_versions_sort_above_numbers(spark):
    df = typed_frame(spark, [row(version="9.0"), row(version="NaN"), row(version="Varies with device")])
    assert only(keep_latest(df)).current_version == "Varies with device"


def test_dated_row_beats_null_date(spark):
    df = typed_frame(spark, [row(date=None, reviews=99), row(date=D(2015, 1, 1), reviews=1)])
    assert only(keep_latest(df)).last_updated == D(2015, 1, 1)


def test_more_reviews_break_date_ties(spark):
    df = typed_frame(spark, [row(reviews=10), row(reviews=11)])
    assert only(keep_latest(df)).reviews == 11


def test_category_tie_is_deterministic_under_any_partitioning(spark):
    df = typed_frame(spark, [row(category="A"), row(category="B")])
    for n in (1, 2, 5):
        assert only(keep_latest(df.repartition(n))).category == "B"


def test_struct_maximum_equals_window_rank_one(spark, sf_dir):
    typed = typed_listings(spark, sf_dir)
    a = keep_latest(typed)
    b = first_ranked(typed, [APP_KEY], LATEST_ORDER)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_keep_latest_laws(spark, sf_dir):
    typed = typed_listings(spark, sf_dir)
    latest = keep_latest(typed)
    assert latest.count() == typed.select("app").distinct().count()
    assert latest.exceptAll(keep_latest(latest)).count() == 0
    assert latest.exceptAll(typed).count() == 0
    assert duplicate_groups(latest, DUPLICATE_KEYS).count() == 0


def test_rank_versions_run_without_gaps(spark, sf_dir):
    ranked = dedup.ranked_versions(spark, sf_dir)
    per_app = ranked.groupBy("app").agg(F.count(F.lit(1)).alias("n"), F.max("ranking").alias("top"))
    assert per_app.where("n != top").count() == 0


def test_merge_equals_full_rebuild_and_is_idempotent(spark, sf_dir):
    from catalog_analytics.plans.listings import clean_listings
    from catalog_analytics.sources.tables import read_listings

    raw = read_listings(spark, sf_dir)
    cut = F.lit(dt.datetime(2018, 6, 1, tzinfo=dt.timezone.utc))
    base = keep_latest(clean_listings(raw.where(F.col("crawled_at") < cut)))
    batch = clean_listings(raw.where(F.col("crawled_at") >= cut))
    once = merge_first(base, batch, [APP_KEY], LATEST_ORDER).cache()
    twice = merge_first(once, batch, [APP_KEY], LATEST_ORDER)
    full = keep_latest(clean_listings(raw))
    assert once.exceptAll(full).count() == 0 and full.exceptAll(once).count() == 0
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0
    once.unpersist()


def test_shifted_category_filter_applies_after_latest_choice(spark):
    df = typed_frame(spark, [row(app="x", category="1.9", version="2.0", installs=5),
                             row(app="x", category="A", version="1.0", installs=7),
                             row(app="y", category="A", installs=1)])
    totals = reports.installs_by_category(keep_latest(df)).collect()
    assert [(r.category, r.total) for r in totals] == [("A", 1)]


def test_report_order(spark, sf_dir):
    latest = dedup.latest_rows(spark, sf_dir).cache()
    totals = [r.total for r in reports.installs_by_category(latest).collect()]
    known = [t for t in totals if t is not None]
    assert totals == sorted(known, reverse=True) + [None] * (len(totals) - len(known))
    counts = [(r.n, r.category) for r in reports.smallest_categories(spark, sf_dir).collect()]
    assert counts == sorted(counts) and len(counts) == 20
    largest = [(-r.n, r.category) for r in reports.largest_categories(spark, sf_dir).collect()]
    assert largest == sorted(largest)
    groups = [r.duplicates for r in dedup.typed_duplicate_groups(spark, sf_dir).collect()]
    assert groups == sorted(groups)
    latest.unpersist()


def test_means_sort_before_rounding(spark):
    df = typed_frame(spark, [row(app="a1", android="a", rating=4.04), row(app="b1", android="b", rating=4.01)])
    rows = reports.rating_by_android_version(df).collect()
    assert [r.android_version for r in rows] == ["b", "a"] and {r.mean for r in rows} == {4.0}


def test_apps_by_category_counts_sum_to_latest(spark, sf_dir):
    latest = dedup.latest_rows(spark, sf_dir)
    total = reports.apps_by_category(latest).agg(F.sum("n")).first()[0]
    assert total == latest.where(F.col("category").isNotNull()).count()


def test_empty_input_keeps_schema(spark):
    empty = typed_frame(spark, [])
    assert keep_latest(empty).schema == empty.schema
    assert reports.installs_by_category(keep_latest(empty)).count() == 0


def test_compare_snapshots_classifies_each_key(spark):
    from catalog_analytics.operators.dedup import compare_snapshots

    old = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("c", 3, "y")], "k string, v int, w string")
    new = spark.createDataFrame([("a", 1, None), ("b", 5, "x"), ("d", 4, "z")], "k string, v int, w string")
    got = {r.k: r.change for r in compare_snapshots(old, new, "k").collect()}
    assert got == {"a": "unchanged", "b": "changed", "c": "removed", "d": "added"}
