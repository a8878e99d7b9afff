"""Hand-written edge cases of cleaning, duplicates, counts and date ranges."""

from __future__ import annotations

import datetime as dt

import pytest

from catalog_analytics.operators.dedup import duplicate_groups
from catalog_analytics.operators.selection import older_than, outside_range
from catalog_analytics.plans import reports
from catalog_analytics.plans.listings import clean_listings
from catalog_analytics.schema import DUPLICATE_KEYS, LISTING_COLUMNS, TYPED_DDL

LISTING_DDL = ", ".join(
    f"{c} {'double' if c == 'rating' else 'timestamp' if c == 'crawled_at' else 'string'}"
    for c in LISTING_COLUMNS
)
CRAWL = dt.datetime(2018, 3, 1, tzinfo=dt.timezone.utc)


def listing(**changes):
    # A made-up listing record; fields are replaced per case.
    base = dict(
        app="a", category="A", rating=4.0, reviews="10", size="1M", installs="100+", pay_type="Free",
        price="0", content_rating="Everyone", genres="G", last_updated="May 9, 2015",
        current_ver="1.0", android_ver="4.0 and up", crawled_at=CRAWL,
    )
    base.update(changes)
    return tuple(base[c] for c in LISTING_COLUMNS)


def test_cleaning_drops_incomplete_rows_only(spark):
    rows = [
        listing(app="null genres", genres=None),
        listing(app="nan rating", rating=float("nan")),
        listing(app="text NaN version", current_ver="NaN"),
        listing(app="bad date", last_updated="February 30, 2016"),
        listing(app="bad price", price="Everyone"),
    ]
    typed = {r.app: r for r in clean_listings(spark.createDataFrame(rows, LISTING_DDL)).collect()}
    assert set(typed) == {"text NaN version", "bad date", "bad price"}
    assert typed["bad date"].last_updated is None
    assert typed["bad price"].price == 0
    assert typed["text NaN version"].current_version == "NaN"


def typed_rows(spark, rows):
    return spark.createDataFrame(rows, TYPED_DDL)


def test_rows_differing_only_in_date_form_one_group(spark):
    a = ("x", "A", 4.0, 10, 100, 0, dt.date(2017, 1, 1), "1.0", "4.0 and up")
    b = a[:6] + (dt.date(2018, 1, 1),) + a[7:]
    groups = duplicate_groups(typed_rows(spark, [a, b]), DUPLICATE_KEYS).collect()
    assert len(groups) == 1 and groups[0].duplicates == 2


def test_null_category_counts_zero(spark):
    rows = [("x", None, 4.0, 1, 1, 0, None, "1", "4"), ("y", "A", 4.0, 1, 1, 0, None, "1", "4")]
    counts = {r.category: r.n for r in reports.apps_by_category(typed_rows(spark, rows)).collect()}
    assert counts == {None: 0, "A": 1}


def dated(spark, dates):
    return typed_rows(spark, [(f"app{i}", "A", 4.0, 1, 1, 0, d, "1", "4") for i, d in enumerate(dates)])


def test_outside_range_keeps_only_rows_beyond_the_bounds(spark):
    low, high = dt.date(2013, 7, 31), dt.date(2019, 7, 31)
    dates = [low, high, dt.date(2013, 7, 30), dt.date(2019, 8, 1), None]
    got = sorted(r.last_updated for r in outside_range(dated(spark, dates), "last_updated", low, high).collect())
    assert got == [dt.date(2013, 7, 30), dt.date(2019, 8, 1)]


def test_outside_range_rejects_missing_or_reversed_bounds(spark):
    df = dated(spark, [dt.date(2015, 1, 1)])
    with pytest.raises(ValueError):
        outside_range(df, "last_updated", None, dt.date(2019, 1, 1))
    with pytest.raises(ValueError):
        outside_range(df, "last_updated", dt.date(2019, 1, 1), dt.date(2013, 1, 1))


def test_stale_cut_off_is_the_same_day_five_years_earlier(spark):
    df = dated(spark, [dt.date(2013, 7, 30), dt.date(2013, 7, 31), None])
    got = [r.last_updated for r in older_than(df, "last_updated", dt.date(2018, 7, 31), 5).collect()]
    assert got == [dt.date(2013, 7, 30)]


def test_means_round_half_away_from_zero_after_sorting(spark):
    rows = [(f"a{i}", "A", r, 1, 1, 0, None, "1", "v") for i, r in enumerate([4.0, 4.5])]
    rows += [("b0", "B", None, 1, 1, 0, None, "1", "w")]
    got = [(r.category, r.mean) for r in reports.rating_by_category(typed_rows(spark, rows)).collect()]
    assert got == [("A", 4.25), ("B", None)]
    versions = [(r.android_version, r.mean) for r in reports.rating_by_android_version(typed_rows(spark, rows)).collect()]
    assert versions == [("v", 4.3), ("w", None)]
