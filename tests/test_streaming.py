"""Streaming jobs: the final result equals the batch result, also across restarts.

The stored table is split into several files landed one after another; a job
is run over the first files, stopped, and restarted from its checkpoint after
the rest have landed.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from catalog_analytics.functions import utc_month
from catalog_analytics.plans import crawls, dedup, feeds, reports
from catalog_analytics.plans import streams as stream_jobs
from catalog_analytics.plans.listings import clean_listings, keep_latest
from catalog_analytics.sources.tables import read_feed_lines, read_listings
from catalog_analytics.streaming import feeds as feed_streams
from catalog_analytics.streaming import listings as streams
from catalog_analytics.streaming import silences

PARTS = 4


def landed_parts(df, order_by, folder):
    """Write ``df`` in ``PARTS`` files, each a contiguous slice of the stored order."""
    numbered = df.withColumn("__part", F.ntile(PARTS).over(Window.orderBy(*order_by)))
    paths = []
    for part in range(1, PARTS + 1):
        path = os.path.join(folder, f"part-{part}")
        numbered.where(F.col("__part") == part).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="landed-")
    raw = read_listings(spark, small_dir)
    return landed_parts(raw, [F.monotonically_increasing_id()], folder), raw.schema


def run_with_restart(spark, landed, job):
    paths, schema = landed
    inbox = tempfile.mkdtemp(prefix="inbox-")
    output, checkpoint = os.path.join(inbox, "out"), os.path.join(inbox, "ckpt")
    source = os.path.join(inbox, "in")
    os.makedirs(source)
    result = None
    for i, path in enumerate(paths):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{i}-{name}"))
        stream = streams.listing_stream(spark, source, schema, files_per_batch=1)
        result = job(stream, output, checkpoint)
    return result


def test_latest_stream_survives_restarts(spark, small_dir, landed):
    got = run_with_restart(spark, landed, streams.write_latest)
    assert same(got, dedup.latest_rows(spark, small_dir))


def test_category_installs_stream_survives_restarts(spark, small_dir, landed):
    got = run_with_restart(spark, landed, streams.write_category_installs)
    assert same(got, reports.installs_by_category_query(spark, small_dir))


def test_daily_crawls_stream_survives_restarts(spark, small_dir, landed):
    got = run_with_restart(spark, landed, streams.write_daily_counts)
    want = crawls.daily_crawl_counts(spark, small_dir).select("crawl_day", "row_count")
    assert same(got, want)


def test_dedup_stream_survives_restarts(spark, small_dir, landed):
    got = run_with_restart(spark, landed, streams.write_dedup_records)
    assert same(got, read_listings(spark, small_dir).distinct())


def test_feed_ingest_adds_nothing_for_a_second_delivery(spark, small_dir):
    lines = read_feed_lines(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="feed-")
    source = os.path.join(folder, "in")
    lines.write.parquet(os.path.join(source, "first"))
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    stream = feed_streams.line_stream(spark, os.path.join(source, "*"), lines.schema)
    feed_streams.ingest_lines(stream, out, ckpt)
    lines.write.parquet(os.path.join(source, "again"))
    stream = feed_streams.line_stream(spark, os.path.join(source, "*"), lines.schema)
    got = feed_streams.ingest_lines(stream, out, ckpt)
    assert same(got, feeds.csv_scan(spark, small_dir))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    rows = Counter(tuple(r) for r in quarantined.collect())
    assert rows == Counter(tuple(r) for r in feeds.feed_quarantine(spark, small_dir).collect())


def test_uncommitted_snapshot_is_ignored(spark, small_dir, landed):
    paths, schema = landed
    inbox = tempfile.mkdtemp(prefix="inbox-")
    output, checkpoint, source = (os.path.join(inbox, n) for n in ("out", "ckpt", "in"))
    os.makedirs(source)
    for i, path in enumerate(paths[:2]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{i}-{name}"))
    stream = streams.listing_stream(spark, source, schema, files_per_batch=1)
    streams.write_latest(stream, output, checkpoint, once=True)
    before = streams.read_latest(spark, output)
    # A made-up half-written snapshot for a later batch: one wrong row, never committed.
    bogus = before.limit(1).withColumn("category", F.lit("BOGUS")).withColumn("upto", F.lit(10_000))
    bogus.write.mode("append").partitionBy("upto").parquet(os.path.join(output, "snapshots"))
    # And a made-up half-written batch: its rows are there, but the batch is not marked as done.
    half = before.limit(1).withColumn("current_version", F.lit("zz")).withColumn("batch_id", F.lit(10_000))
    half.write.mode("append").partitionBy("batch_id").parquet(os.path.join(output, "changes"))
    assert same(streams.read_latest(spark, output), before)
    streams.compact_latest(spark, output)
    assert same(streams.read_latest(spark, output), before)


def test_streams_on_odd_rows_survive_restarts(spark, odd_dir):
    raw = read_listings(spark, odd_dir)
    folder = tempfile.mkdtemp(prefix="landed-odd-")
    landed_odd = (landed_parts(raw, [F.monotonically_increasing_id()], folder), raw.schema)
    assert same(run_with_restart(spark, landed_odd, streams.write_latest), dedup.latest_rows(spark, odd_dir))
    totals = run_with_restart(spark, landed_odd, streams.write_category_installs)
    assert rows_of(totals) == rows_of(reports.installs_by_category_query(spark, odd_dir))
    distinct = run_with_restart(spark, landed_odd, streams.write_dedup_records)
    assert rows_of(distinct) == rows_of(raw.distinct())


def rows_of(df) -> Counter:
    return Counter(tuple("NaN" if v != v else v for v in r) for r in df.collect())


def test_streams_begin_with_a_batch_without_complete_rows(spark, small_dir):
    raw = read_listings(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="landed-incomplete-")
    raw.limit(5).withColumn("genres", F.lit(None).cast("string")).coalesce(1).write.parquet(os.path.join(folder, "part-0"))
    paths = [os.path.join(folder, "part-0"), *landed_parts(raw, [F.monotonically_increasing_id()], folder)[:2]]
    rows = spark.read.parquet(*paths)
    latest = keep_latest(clean_listings(rows))
    assert same(run_with_restart(spark, (paths, raw.schema), streams.write_latest), latest)
    totals = run_with_restart(spark, (paths, raw.schema), streams.write_category_installs)
    assert rows_of(totals) == rows_of(reports.installs_by_category(latest))
    # Only that first file: no job fails, and none has a row to show.
    assert run_with_restart(spark, (paths[:1], raw.schema), streams.write_latest).count() == 0
    assert run_with_restart(spark, (paths[:1], raw.schema), streams.write_category_installs).count() == 0
    assert run_with_restart(spark, (paths[:1], raw.schema), streams.write_dedup_records).count() == 5


def all_silences(rows, days=60) -> Counter:
    """Silences of every app by going through its crawls in order."""
    crawls, pause = {}, days * 86_400
    for app, at in rows:
        crawls.setdefault(app, set()).add(at)
    newest, found = max(at for times in crawls.values() for at in times), Counter()
    for app in crawls.keys() - {None}:
        times = sorted(crawls[app])
        for last, back in zip(times, [*times[1:], None]):
            if ((back or newest) - last).total_seconds() > pause:
                found[app, last, back] += 1
    return found


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_silences_are_reported_and_corrected(spark, folder, request):
    raw = read_listings(spark, request.getfixturevalue(folder))
    landed = landed_parts(raw, [F.xxhash64("app", "crawled_at")], tempfile.mkdtemp(prefix="landed-silent-"))  # in no order of time
    first = run_with_restart(spark, (landed[:1], raw.schema), silences.write_silences)
    seen = lambda paths: [tuple(r) for r in spark.read.parquet(*paths).select("app", "crawled_at").collect()]
    assert rows_of(first) == all_silences(seen(landed[:1]))
    assert rows_of(run_with_restart(spark, (landed, raw.schema), silences.write_silences)) == all_silences(seen(landed))


def test_readers_of_the_latest_table_see_whole_months(spark, small_dir):
    got = {(r.month_start, r.phase): (r.apps, r.total_reviews) for r in stream_jobs.latest_stream_reads(spark, small_dir).collect()}
    rows = read_listings(spark, small_dir)
    before = (0, None)
    months = sorted({month for month, _ in got})
    assert len(got) == 2 * len(months) == 2 * rows.select(utc_month("crawled_at")).distinct().count()
    for month in months:
        assert got[month, "during"] == before
        latest = keep_latest(clean_listings(rows.where(utc_month("crawled_at") <= F.lit(month))))
        before = tuple(latest.agg(F.count("*"), F.sum("reviews")).first())
        assert got[month, "after"] == before


def test_latest_stream_keeps_no_state(spark, landed):
    """The latest table holds each app's row already; a second copy in the stream's state would grow with all apps ever seen."""
    paths, schema = landed
    folder = tempfile.mkdtemp(prefix="stateless-")
    stream = streams.listing_stream(spark, paths[0], schema)
    assert streams.write_latest(stream, os.path.join(folder, "out"), os.path.join(folder, "ckpt")).count() > 0
    assert not os.path.exists(os.path.join(folder, "ckpt", "state"))
