"""Intermediate tables in the shared folder, and native text expressions the operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.session import fresh_dir

#: A run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the table's
    true size, by which it decides whether a join may broadcast it.  A Parquet file is written and
    read many rows at a time, so rows of several megabytes need a bound, ``rows_per_file``.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_key(text: str = "text") -> Column:
    """A 64-bit hash that tells texts with one id apart; null and empty texts differ."""
    return F.xxhash64(F.col(text), F.col(text).isNull())
