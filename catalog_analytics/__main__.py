"""Run a catalog job or report from the command line.

    python -m catalog_analytics job full_report_run /data/catalog
    python -m catalog_analytics report installs_by_category /data/catalog /out/installs

With spark-submit, ship the package with ``--py-files`` and submit this file.

Jobs publish their tables under the folder ``spark.checkpoint.dir`` names;
reports are written as Parquet to a new output folder (an existing one is an error).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from catalog_analytics.plans import changes, crawls, dedup, feeds, jobs, profiles, reports, stores, streams

JOBS = {
    "clean_listings_job": jobs.clean_listings_job,
    "latest_listings_job": jobs.latest_listings_job,
    "latest_merge_upsert": jobs.latest_merge_upsert,
    "csv_to_typed_job": feeds.csv_to_typed_job,
    "app_version_history": crawls.app_version_history,
    "shifted_records": jobs.quarantine_shifted_records,
    "full_report_run": jobs.full_report_run,
    "feed_merge_job": jobs.feed_merge_job,
    "listing_change_log": changes.listing_change_log,
    "shifted_repair_job": changes.shifted_repair_job,
    # Streaming jobs process what has landed since their last run.
    "latest_stream": streams.latest_stream,
    "stream_category_installs": streams.stream_category_installs,
    "stream_daily_crawls": streams.stream_daily_crawls,
    "stream_dedup_listings": streams.stream_dedup_listings,
    "silent_apps_stream": streams.silent_apps_stream,
    "feed_stream_ingest": streams.feed_stream_ingest,
}

REPORTS = {
    "installs_by_category": reports.installs_by_category_query,
    "rating_by_category": reports.rating_by_category_query,
    "rating_by_android_version": reports.rating_by_android_version_query,
    "apps_by_category": reports.apps_by_category_query,
    "category_summary": reports.category_summary,
    "stale_apps": reports.stale_apps_query,
    "top_apps_per_category": reports.top_apps_per_category,
    "section_installs": reports.section_installs,
    "duplicate_audit": dedup.duplicate_audit,
    "row_counts": dedup.row_counts,
    "daily_crawl_counts": crawls.daily_crawl_counts,
    "feed_file_audit": feeds.feed_file_audit,
    "feed_quarantine": feeds.feed_quarantine,
    "column_profile": profiles.column_profile,
    "version_order_audit": profiles.version_order_audit,
    "review_growth_by_month": profiles.review_growth_by_month,
    "feature_rank_correlations": profiles.feature_rank_correlations,
    "store_comparison": stores.store_comparison,
    "similar_app_names": stores.similar_app_names,
    "time_to_next_update": crawls.time_to_next_update,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="catalog_analytics", description=__doc__.splitlines()[0])
    kind = parser.add_subparsers(dest="kind", required=True)
    job = kind.add_parser("job", help="run a job that publishes tables")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("folder", help="folder holding the catalog tables as Parquet")
    report = kind.add_parser("report", help="write one report as Parquet")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("folder", help="folder holding the catalog tables as Parquet")
    report.add_argument("output", help="new folder for the report")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"catalog-{args.name}").getOrCreate()
    if args.kind == "job":
        JOBS[args.name](spark, args.folder).show(truncate=False)
    else:
        REPORTS[args.name](spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
