"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of(records, places: int) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in records)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, con, sql: str, places: int = 9) -> None:
    got = rows_of(spark_rows(spark_df), places)
    want = rows_of(duck_rows(con, sql), places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )


def assert_same_ordered(spark_df, con, sql: str, places: int = 9) -> None:
    got = [tuple(_norm(v, places) for v in r) for r in spark_rows(spark_df)]
    want = [tuple(_norm(v, places) for v in r) for r in duck_rows(con, sql)]
    assert got == want
