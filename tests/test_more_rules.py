"""Shifted records, name variants, typed CSV records, and conversion properties."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalog_analytics.functions import digits_to_long, price_units, whole_number
from catalog_analytics.plans import dedup, feeds
from catalog_analytics.plans.cleaning import shifted_records
from catalog_analytics.plans.listings import typed_listings
from catalog_analytics.schema import LISTING_COLUMNS
from catalog_analytics.sources import csv_text
from catalog_analytics.sources.tables import read_feed_lines

LISTING_DDL = ", ".join(
    f"{c} {'double' if c == 'rating' else 'timestamp' if c == 'crawled_at' else 'string'}"
    for c in LISTING_COLUMNS
)


def test_shifted_records_by_category_shape(spark):
    categories = ["1.9", " 1.9 ", "NaN", "12", "1.", ".5", "1.9.1", "UTILITIES", None]
    rows = [("a", c) + (None,) * 12 for c in categories]
    df = spark.createDataFrame(rows, LISTING_DDL)
    got = sorted(r.category for r in shifted_records(df).collect())
    assert got == sorted(["1.9", " 1.9 ", "NaN", "12"])


def test_name_case_variants_match_plain_normalisation(spark, sf_dir):
    typed = typed_listings(spark, sf_dir).select("app").toPandas()
    norm = typed.app.map(lambda a: " ".join(a.split()).lower())
    want = {}
    for name, group in typed.groupby(norm):
        if group.app.nunique() > 1:
            want[name] = (group.app.nunique(), len(group))
    got = {r.name: (r.variants, r.row_count) for r in dedup.name_case_variants(spark, sf_dir).collect()}
    assert got == want and got


def test_typed_feed_records_follow_the_cleaning_rules(spark, sf_dir):
    lines = read_feed_lines(spark, sf_dir)
    records = csv_text.records(lines)
    complete = records.na.drop("any", subset=[c for c in records.columns if c not in ("file", "line_no")])
    complete = complete.where(~F.isnan("rating"))
    typed = feeds.typed_feed_records(lines)
    assert typed.count() == complete.count()
    assert typed.columns[:2] == ["file", "line_no"]
    assert typed.select("file", "line_no").distinct().count() == typed.count()


PLAIN = re.compile(r"^([+-]?[0-9]+)([.][0-9]*)?$")


def plain_whole(text):
    if text is None:
        return None
    m = PLAIN.match(text.strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def plain_digits(text):
    if text is None:
        return None
    digits = "".join(ch for ch in text if "0" <= ch <= "9")
    if not digits:
        return None
    v = int(digits)
    return v if v < 2**63 else None


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,+-$ eMk", max_size=14),
    st.from_regex(r"\$?[0-9]{1,12}(\.[0-9]{0,3})?\+?", fullmatch=True),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_conversions_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(whole_number("v"), digits_to_long("v"), price_units("v")).collect()
    for v, (whole, digits, price) in zip(values, rows):
        assert whole == plain_whole(v)
        assert digits == plain_digits(v)
        assert price == plain_whole(None if v is None else v.replace("$", ""))


def test_every_line_has_one_class(spark, odd_dir):
    lines = csv_text.distinct_lines(read_feed_lines(spark, odd_dir))
    kinds = Counter(r.k for r in lines.select(csv_text.line_kind(F.col("line")).alias("k")).collect())
    assert sum(kinds.values()) == lines.count() and None not in kinds
