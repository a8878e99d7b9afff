"""Jobs that write tables: reruns replace, the latest table is bucketed by app."""

from __future__ import annotations

from catalog_analytics.plans import jobs


def test_latest_table_is_bucketed_by_app(spark, small_dir):
    jobs.latest_listings_job(spark, small_dir, table="bucketed_latest")
    detail = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED bucketed_latest").collect()}
    assert detail.get("Bucket Columns") == "[`app`]"


def test_full_run_publishes_every_report(spark, small_dir):
    manifest = {r.report: r.rows for r in jobs.full_report_run(spark, small_dir, prefix="run").collect()}
    assert manifest["row_counts"] == 3 and manifest["duplicate_audit"] == 2
    audit = {r.stage: r.duplicate_groups for r in spark.table("run_duplicate_audit").collect()}
    assert audit["latest"] == 0 and audit["typed"] > 0


def test_command_line_writes_a_report(spark, small_dir):
    import os
    import tempfile

    from catalog_analytics.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "installs")
    main(["report", "installs_by_category", small_dir, out])
    from catalog_analytics.plans import reports

    want = reports.installs_by_category_query(spark, small_dir)
    got = spark.read.parquet(out)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
