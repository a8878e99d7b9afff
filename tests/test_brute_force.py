"""Queries without reference SQL, checked against plain-Python versions."""

from __future__ import annotations

import glob
import os
import random
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from catalog_analytics.operators.runs import value_periods
from catalog_analytics.plans import clusters, feeds
from catalog_analytics.plans.listings import typed_listings
from catalog_analytics.schema import CSV_HEADER, RAW_COLUMNS
from catalog_analytics.sources.tables import read_feed_lines, read_listings


def parse_line(text):
    """Split a CSV line by the rules, or return None when its quoting is broken."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            value = []
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        value.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                value.append(text[i])
                i += 1
            fields.append("".join(value))
            if i < n and text[i] != ",":
                return None
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            value = text[i:j]
            if '"' in value:
                return None
            fields.append(value)
            i = j
        if i >= n:
            return fields
        i += 1


def brute_records(lines: pd.DataFrame) -> set:
    out = set()
    for r in lines.drop_duplicates(["file", "line_no"]).itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        text = text[1:] if text.startswith("﻿") else text
        if text == "" or text == CSV_HEADER:
            continue
        fields = parse_line(text)
        if fields is None:
            continue
        fields = (fields + [None] * 13)[:13]
        fields = [None if f == "" else f for f in fields]
        rating = fields[2]
        try:
            rating = float(rating) if rating is not None else None
        except ValueError:
            rating = None
        if rating is not None and rating != rating:
            rating = "NaN"
        fields[2] = rating
        out.add((r.file, r.line_no, *fields))
    return out


def test_csv_scan_matches_plain_parser(spark, odd_dir):
    lines = read_feed_lines(spark, odd_dir).toPandas()
    got = set()
    for row in feeds.csv_scan(spark, odd_dir).collect():
        values = list(row)
        if values[4] is not None and values[4] != values[4]:
            values[4] = "NaN"
        got.add(tuple(values))
    assert got == brute_records(lines)


def test_quarantine_reasons_on_made_up_lines(spark):
    # Made-up CSV lines covering each malformation.
    good = 'a,B,4.1,1,2M,"1,000+",Free,0,Everyone,G,"May 9, 2015",1.0,4.0 and up'
    rows = [
        ("f", 1, "﻿" + CSV_HEADER), ("f", 2, good + "\r"), ("f", 3, ""),
        ("f", 4, good.rsplit(",", 1)[0]), ("f", 5, good + ",x"), ("f", 6, '"a \\"b\\"",' + good[2:]),
        ("f", 7, 'a"b,' + good[2:]), ("f", 8, '"open,' + good[2:]), ("f", 2, good + "\r"),
    ]
    df = spark.createDataFrame(rows, "file string, line_no long, line string")
    from catalog_analytics.sources import csv_text

    got = {(r.line_no, r.reason) for r in csv_text.quarantine(df).collect()}
    assert got == {(4, "too_few_fields"), (5, "too_many_fields"), (6, "quoting"), (7, "quoting"), (8, "quoting")}
    assert csv_text.records(df).count() == 3


def brute_periods(df: pd.DataFrame) -> set:
    out = set()
    for app, g in df.groupby("app", sort=False):
        g = g.sort_values(["crawled_at", "current_ver"], kind="mergesort")
        runs = []
        for ver, ts in zip(g.current_ver, g.crawled_at):
            if runs and runs[-1][0] == ver:
                runs[-1][2] += 1
            else:
                runs.append([ver, ts, 1])
        for i, (ver, start, n) in enumerate(runs):
            end = runs[i + 1][1] if i + 1 < len(runs) else None
            out.add((app, ver, pd.Timestamp(start), None if end is None else pd.Timestamp(end), n))
    return out


def test_version_periods_match_plain_runs_across_chunks(spark, small_dir):
    raw = read_listings(spark, small_dir).where("app IS NOT NULL AND current_ver IS NOT NULL").distinct()
    want = brute_periods(raw.select("app", "crawled_at", "current_ver").toPandas())
    for chunk in (60, 3600, 86400 * 30):
        got = value_periods(raw, "app", "crawled_at", "current_ver", chunk).toPandas()
        rows = {
            (r.app, r.current_ver, pd.Timestamp(r.valid_from),
             None if pd.isna(r.valid_to) else pd.Timestamp(r.valid_to), r.rows)
            for r in got.itertuples()
        }
        assert rows == want, chunk


def test_version_periods_hot_key_with_alternating_versions(spark):
    import datetime as dt

    base = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    versions = ["1", "1", "2", "1", "1", "1", "3", "3", "2", "2"]
    rows = [("hot", base + dt.timedelta(minutes=37 * i), v) for i, v in enumerate(versions)]
    df = spark.createDataFrame(rows, "app string, crawled_at timestamp, current_ver string")
    want = brute_periods(df.toPandas())
    got = value_periods(df, "app", "crawled_at", "current_ver", 3600).toPandas()
    rows = {
        (r.app, r.current_ver, pd.Timestamp(r.valid_from),
         None if pd.isna(r.valid_to) else pd.Timestamp(r.valid_to), r.rows)
        for r in got.itertuples()
    }
    assert rows == want


def union_find_clusters(typed: pd.DataFrame) -> dict:
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    names = [a for a in typed.app.unique() if a is not None]
    for a in names:
        parent[a] = a
    norm = {a: " ".join(re.split(r"\s+", a.strip())).lower() for a in names}
    first = {}
    for a in names:
        union(a, first.setdefault(norm[a], a))
    cols = ["category", "reviews", "installs", "last_updated", "current_version", "android_version"]
    printed = typed.dropna(subset=cols + ["app"])
    printed = printed[printed.reviews >= 1000]
    for _, g in printed.groupby(cols):
        apps = list(g.app.unique())
        for a in apps[1:]:
            union(apps[0], a)
    groups = {}
    for a in names:
        groups.setdefault(find(a), []).append(a)
    return {a: (min(g), len(g)) for g in groups.values() for a in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_clusters_match_union_find(spark, folder):
    typed = typed_listings(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    want = union_find_clusters(typed.toPandas())
    got = {r.app: (r.cluster, r.size) for r in clusters.name_clusters(typed).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def test_raw_columns_are_the_thirteen_fields():
    assert len(RAW_COLUMNS) == 13


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_of_distinct_rows_match_plain_runs(spark, folder):
    raw = read_listings(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    raw = raw.where("app IS NOT NULL AND current_ver IS NOT NULL")
    want = brute_periods(raw.distinct().select("app", "crawled_at", "current_ver").toPandas())
    for df in (
        value_periods(raw, "app", "crawled_at", "current_ver", distinct=True),
    ):
        got = df.toPandas()
        rows = {
            (r.app, r.current_ver, pd.Timestamp(r.valid_from),
             None if pd.isna(r.valid_to) else pd.Timestamp(r.valid_to), r.rows)
            for r in got.itertuples()
        }
        assert rows == want


def test_components_of_a_long_chain_and_a_hub(spark):
    import random

    from catalog_analytics.operators.components import connected_components

    names = list(range(1000))
    random.Random(3).shuffle(names)
    links = list(zip(names, names[1:])) + [(5000, n) for n in range(5001, 7000)]
    edges = spark.createDataFrame(links, "src bigint, dst bigint")
    nodes = spark.createDataFrame([(n,) for n in [*names, *range(5000, 7000), 9000]], "node bigint")
    got = dict(connected_components(nodes, edges).collect())
    assert got == {n: 0 for n in names} | {n: 5000 for n in range(5000, 7000)} | {9000: 9000}


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
