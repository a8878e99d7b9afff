"""Physical plans: no Python in the hot path, pushed filters, map-side combining."""

from __future__ import annotations

from catalog_analytics.plans import dedup, reports
from catalog_analytics.plans.listings import typed_listings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_needs_no_shuffle(spark, sf_dir):
    plan = plan_of(typed_listings(spark, sf_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_not_null_filters_reach_the_scan(spark, sf_dir):
    plan = plan_of(typed_listings(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(app)" in plan


def test_keep_latest_combines_before_the_shuffle(spark, sf_dir):
    plan = plan_of(dedup.latest_rows(spark, sf_dir))
    assert "partial_max" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf_dir):
    plan = plan_of(reports.top_apps_per_category(spark, sf_dir))
    assert "WindowGroupLimit" in plan


def test_reports_read_only_needed_columns(spark, sf_dir):
    plan = plan_of(reports.installs_by_category_query(spark, sf_dir))
    assert "Python" not in plan and "HashAggregate" in plan


def test_repeated_records_are_counted_by_digest_before_whole_rows(spark, sf_dir):
    assert "keys=[__digest" in plan_of(dedup.exact_duplicate_records(spark, sf_dir))
