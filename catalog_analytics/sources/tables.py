"""Readers for the catalog tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from catalog_analytics.schema import RAW_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing records: the 13 catalog fields and ``crawled_at``."""
    return read_table(spark, folder, "listings")


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of delivered catalog CSV files: ``file``, ``line_no``, ``line``."""
    return read_table(spark, folder, "feed_lines")


def read_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The known category codes with their label and section."""
    return read_table(spark, folder, "categories")


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Catalog CSV files with a header and doubled-quote escaping.

    Header names are mapped to our column names by position.  Without a
    ``schema`` the types are inferred, which costs one extra pass; short
    records are padded with NULL and extra fields are dropped.
    """
    reader = spark.read.options(header=True, escape='"', encoding="utf-8", mode="PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.toDF(*RAW_COLUMNS[: len(df.columns)])
