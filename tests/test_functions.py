"""Conversion rules on hand-written values, including malformed ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from catalog_analytics.functions import (
    digits_to_long,
    month_name_date,
    narrow_float,
    normalised_name,
    price_units,
    utc_day,
    utc_month,
    whole_number,
)


def convert(spark, fn, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_whole_number(spark):
    values = ["159", " 12.7 ", "-3.9", "+7", "7.", "1e3", "1,000", "2147483648", ".5", "3.0M", "", None]
    assert convert(spark, whole_number, values) == [159, 12, -3, 7, 7, None, None, None, None, None, None, None]


def test_digits_to_long(spark):
    values = ["10,000+", "5,000,000,000+", "0", "Free", None, "99999999999999999999+"]
    assert convert(spark, digits_to_long, values) == [10000, 5000000000, 0, None, None, None]


def test_price_units(spark):
    values = ["$4.99", "$0.99", "0", "$399.99", "$7.75", "Everyone", "NaN", "", None]
    assert convert(spark, price_units, values) == [4, 0, 0, 399, 7, None, None, None, None]


def test_month_name_date(spark):
    values = [
        "January 7, 2018", "September 20, 2017", "Feb 9, 2016", "February 30, 2016",
        "February 9, 2016 x", "n/a", " January 7, 2018", "January 7, 20180", None,
    ]
    want = [dt.date(2018, 1, 7), dt.date(2017, 9, 20), dt.date(2016, 2, 9)] + [None] * 6
    assert convert(spark, month_name_date, values) == want


def test_narrow_float(spark):
    got = convert(spark, narrow_float, [4.1, 19.0, float("nan"), None], "v double")
    assert got[0] == pytest.approx(4.099999904632568, abs=0)
    assert got[1] == 19.0 and math.isnan(got[2]) and got[3] is None


def test_normalised_name(spark):
    values = ["  Zumo   Flashlight ", "ZUMO FLASHLIGHT", "zumo\tflashlight", "Café  Über", None]
    assert convert(spark, normalised_name, values) == [
        "zumo flashlight", "zumo flashlight", "zumo flashlight", "café über", None,
    ]


def test_utc_buckets_ignore_session_zone(spark):
    ts = dt.datetime(2018, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_day("t"), utc_month("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row[0] == dt.date(2018, 3, 31) and row[1] == dt.date(2018, 3, 1)


def test_table_level_conversions(spark):
    from catalog_analytics.operators.cleaning import (
        clean_counts,
        clean_dates,
        clean_integers,
        clean_prices,
        narrow_floats,
    )

    df = spark.createDataFrame(
        [("12.7", "10,000+", "$4.99", "Feb 9, 2016", 4.1)], "Reviews string, installs string, price string, d string, r double"
    )
    df = clean_integers(df, ["reviews"])
    df = clean_counts(df, ["installs"])
    df = clean_prices(df, ["price"])
    df = clean_dates(df, ["d"])
    df = narrow_floats(df, ["r"])
    row = df.first()
    assert (row.Reviews, row.installs, row.price, row.d) == (12, 10000, 4, dt.date(2016, 2, 9))
    assert dict(df.dtypes) == {"Reviews": "int", "installs": "bigint", "price": "int", "d": "date", "r": "float"}


def test_numbers_end_where_the_text_ends(spark):
    from catalog_analytics.functions.conversions import decimal_number, whole_number

    rows = spark.createDataFrame([("159\n",), ("4.1d",), ("4.1",), ("NaN",), (None,)], "t string")
    whole, decimal = zip(*rows.select(whole_number("t"), decimal_number("t")).collect())
    assert whole == (None, None, 4, None, None)
    assert decimal[0] == 159.0 and decimal[1] is None and decimal[2] == 4.1 and decimal[3] != decimal[3] and decimal[4] is None
