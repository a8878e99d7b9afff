"""Row and column cleaning: drop incomplete rows, drop or rename columns, fill gaps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from catalog_analytics.functions.conversions import (
    MONTH_NAME_FORMATS,
    digits_to_long,
    month_name_date,
    narrow_float,
    price_units,
    whole_number,
)


def _resolve(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Map names to the DataFrame's own column names, ignoring case."""
    by_lower = {c.lower(): c for c in df.columns}
    return [by_lower[n.lower()] for n in names if n.lower() in by_lower]


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column of ``subset`` (default: all).

    A floating NaN counts as missing; the text 'NaN' in a string column does not.
    """
    columns = _resolve(df, subset) if subset is not None else list(df.columns)
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    conditions = [F.col(c).isNotNull() for c in columns]
    conditions += [~F.isnan(F.col(c)) for c in columns if c in floating]
    if not conditions:
        return df
    keep = conditions[0]
    for cond in conditions[1:]:
        keep = keep & cond
    return df.where(keep)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns by name, ignoring case; names that match nothing are skipped."""
    return df.drop(*_resolve(df, names))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place, matching the old names without regard to case."""
    by_lower = {c.lower(): c for c in df.columns}
    resolved = {by_lower[old.lower()]: new for old, new in mapping.items() if old.lower() in by_lower}
    return df.withColumnsRenamed(resolved)


def convert(
    df: DataFrame,
    columns: Iterable[str],
    conversion: Callable[[Column], Column],
) -> DataFrame:
    """Replace each named column by ``conversion`` of itself, in one projection."""
    return df.withColumns({c: conversion(F.col(c)) for c in _resolve(df, columns)})


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the named columns by their defaults."""
    by_lower = {c.lower(): c for c in df.columns}
    present = {by_lower[n.lower()]: v for n, v in defaults.items() if n.lower() in by_lower}
    return df.na.fill(present)


# Table-level conversions: each replaces the named text columns by typed ones.

def clean_integers(df: DataFrame, columns: Iterable[str], data_type: str = "int") -> DataFrame:
    """Whole part of plain decimal text as integers; anything else becomes NULL."""
    return convert(df, columns, lambda c: whole_number(c, data_type))


def narrow_floats(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Doubles narrowed to 32-bit floats."""
    return convert(df, columns, narrow_float)


def clean_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Bucket text such as '10,000+' as 64-bit counts (digits only)."""
    return convert(df, columns, digits_to_long)


def clean_prices(df: DataFrame, columns: Iterable[str], symbol: str = "$") -> DataFrame:
    """Price text in whole currency units, the currency symbol removed."""
    return convert(df, columns, lambda c: price_units(c, symbol))


def clean_dates(df: DataFrame, columns: Iterable[str], formats: tuple[str, ...] = MONTH_NAME_FORMATS) -> DataFrame:
    """Month-name date text as dates, trying each format in turn."""
    return convert(df, columns, lambda c: month_name_date(c, formats))
