"""Queries over a tiny catalog, made up for the tests, whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from catalog_analytics.plans import cleaning, crawls, dedup, jobs, streams
from catalog_analytics.plans.listings import clean_listings
from tests.test_edge_cases import LISTING_DDL, listing

D = dt.date


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2018, month, day, tzinfo=dt.timezone.utc)


ALPHA = dict(app="Alpha", price="$2.50", android_ver="4.0")
BETA = dict(app="Beta", rating=3.0, installs="50+", last_updated="June 1, 2013", android_ver="5.0")
NEW_ALPHA = listing(
    **ALPHA, rating=4.5, reviews="30", installs="500+", last_updated="May 9, 2017", current_ver="2.0", crawled_at=at(6, 2)
)
ROWS = [
    listing(**ALPHA, last_updated="May 9, 2012", crawled_at=at(3, 1)),
    NEW_ALPHA,
    NEW_ALPHA,
    listing(**BETA, reviews="5", crawled_at=at(3, 5)),
    listing(**BETA, reviews="4", category="B", current_ver="0.9", crawled_at=at(3, 4)),
    listing(
        app="beta", category="B", rating=5.0, reviews="3.0M", installs="1,000+", price="$9.99",
        last_updated="June 3, 2018", current_ver="1", android_ver="4.0", crawled_at=at(7, 1),
    ),
    listing(
        app="Gamma", category="1.9", rating=19.0, reviews="7", installs="10+", price="Everyone", last_updated="bad",
        current_ver="1", android_ver="4.0", crawled_at=at(3, 5),
    ),
    listing(app="Delta", category="B", genres=None, crawled_at=at(4, 1)),
]


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalog"))
    spark.createDataFrame(ROWS, LISTING_DDL).coalesce(1).write.parquet(f"{folder}/listings.parquet")
    sections = [("A", "Aa", "Tools"), ("B", "Bb", "Tools")]
    spark.createDataFrame(sections, "category string, label string, section string").write.parquet(f"{folder}/categories.parquet")
    return folder


def test_lookup_preview_and_column_names(spark, catalog):
    found = [tuple(r) for r in dedup.app_lookup(spark, catalog, "Alpha").collect()]
    newer = ("Alpha", "A", 4.5, 30, 500, 2, "4.0")
    assert sorted(found) == [("Alpha", "A", 4.0, 10, 100, 2, "4.0"), newer, newer]
    shown = [(r.app, r.reviews) for r in dedup.typed_preview(spark, catalog).collect()]
    assert shown == [("Alpha", 10), ("Alpha", 30), ("Alpha", 30), ("Beta", 5), ("Beta", 4), ("Gamma", 7), ("beta", None)]
    assert not {"size", "content_rating", "genres", "pay_type"} & set(cleaning.without_display_columns(spark, catalog).columns)
    named = cleaning.report_named_columns(spark, catalog).columns
    assert {"current_version", "android_version"} <= set(named) and not {"current_ver", "android_ver"} & set(named)


def test_merged_sources_tell_where_the_latest_row_occurs(spark):
    frame = lambda rows: clean_listings(spark.createDataFrame(rows, LISTING_DDL))
    got = jobs.merge_sources(frame(ROWS[:1] + ROWS[3:6]), frame([NEW_ALPHA, ROWS[3], ROWS[3], ROWS[6]])).collect()
    assert {r.app: (r.current_version, r.source) for r in got} == {
        "Alpha": ("2.0", "feed"), "Beta": ("1.0", "both"), "beta": ("1", "listings"), "Gamma": ("1", "feed"),
    }


def test_streaming_jobs_go_on_where_they_ended(spark, tmp_path):
    folder = str(tmp_path)
    land = lambda rows: spark.createDataFrame(rows, LISTING_DDL).coalesce(1).write.mode("append").parquet(f"{folder}/listings.parquet")
    land(ROWS[:1] + ROWS[3:4])
    first = {r.category: r.total for r in streams.stream_category_installs(spark, folder).collect()}
    assert first == {"A": 150} and streams.stream_dedup_listings(spark, folder).count() == 2
    land(ROWS[1:])
    second = {r.category: r.total for r in streams.stream_category_installs(spark, folder).collect()}
    assert second == {"A": 550, "B": 1000} and streams.stream_dedup_listings(spark, folder).count() == 7
    assert {r.category: r.total for r in streams.stream_category_installs(spark, folder).collect()} == second


def test_crawl_times(spark, catalog):
    spans = {tuple(r)[0]: tuple(r)[-1] for r in crawls.app_crawl_span(spark, catalog).collect()}
    assert spans == {"Alpha": 3, "Beta": 2, "beta": 1, "Gamma": 1, "Delta": 1}
    months = sorted(tuple(r) for r in crawls.new_apps_by_month(spark, catalog).collect())
    assert months == [(D(2018, 3, 1), 3), (D(2018, 4, 1), 1), (D(2018, 7, 1), 1)]
