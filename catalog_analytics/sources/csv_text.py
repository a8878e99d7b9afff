"""Catalog CSV files held as text lines: validate, classify and parse them.

The lines of delivered files sit in a table (``file``, ``line_no``, ``line``).
Each line is classified with native regular expressions, and well-formed lines
are parsed by Spark's own CSV reader (``from_csv``), so the whole pass runs in
the JVM and scales with the number of lines.  Duplicate deliveries of a file
repeat its (``file``, ``line_no``) rows, which are removed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.conversions import decimal_number
from catalog_analytics.schema import CSV_HEADER, RAW_COLUMNS

# One CSV field: quoted (doubled quotes inside) or unquoted without quotes or commas.
# Possessive quantifiers keep matching linear on long lines.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
WELL_QUOTED = rf"^{_FIELD}(?:,{_FIELD})*+\z"

FIELD_COUNT = len(RAW_COLUMNS)

# Line classes, in the order they are tested.
HEADER, BLANK, QUOTING, TOO_FEW, TOO_MANY, RECORD = (
    "header", "blank", "quoting", "too_few_fields", "too_many_fields", "record",
)


def clean_text(line: Column) -> Column:
    """The line without one leading byte-order mark and one trailing carriage return."""
    no_cr = F.when(F.endswith(line, F.lit("\r")), F.left(line, F.char_length(line) - 1)).otherwise(line)
    return F.when(F.startswith(no_cr, F.lit("\ufeff")), F.substring(no_cr, F.lit(2), F.char_length(no_cr))).otherwise(no_cr)


def field_count(text: Column) -> Column:
    """Fields of a well-quoted line: commas outside quotes, plus one."""
    unquoted = F.regexp_replace(text, _QUOTED, "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def line_kind(line: Column) -> Column:
    """Classify a raw line as header, blank, quoting, too few or many fields, or record."""
    text = clean_text(line)
    # The sign picks the class, so that fields are counted once.
    by_count = F.element_at(F.array(*[F.lit(kind) for kind in (TOO_FEW, RECORD, TOO_MANY)]), F.signum(field_count(text) - FIELD_COUNT).cast("int") + 2)
    return (
        F.when(text == "", BLANK)
        .when(text == CSV_HEADER, HEADER)
        .when(~text.rlike(WELL_QUOTED), QUOTING)
        .otherwise(by_count)
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no); repeated deliveries store identical copies."""
    return lines.dropDuplicates(["file", "line_no"])


_TEXT_SCHEMA = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)


def parse_fields(text: Column) -> Column:
    """Split a well-quoted line into a struct of the 13 raw fields, all text.

    Quotes are removed and doubled quotes unescaped; missing trailing fields
    are NULL, extra ones are ignored, and an empty field is NULL.
    """
    options = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}
    return F.from_csv(text, _TEXT_SCHEMA, options)


def flagged_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines of already de-duplicated input, with the reason."""
    # Exploding an array of one class keeps the filter from being moved before it, which would classify each line twice.
    kinds = lines.select("file", "line_no", F.explode_outer(F.array(line_kind(F.col("line")))).alias("reason"), "line")
    return kinds.where(F.col("reason").isin(QUOTING, TOO_FEW, TOO_MANY))


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not well-formed 13-field records, with the reason."""
    return distinct_lines(flagged_lines(lines))


def records(lines: DataFrame) -> DataFrame:
    """One row of 13 raw fields per data line; ``rating`` is read as a double.

    Header, blank and badly quoted lines give no row; lines with too few or
    too many fields are padded with NULL or cut, as a CSV reader does.
    """
    return parsed_records(distinct_lines(lines))


def parsed_records(lines: DataFrame) -> DataFrame:
    """``records`` for input that already holds one row per (file, line_no)."""
    kinds = lines.withColumn("__kind", line_kind(F.col("line")))
    data = kinds.where(F.col("__kind").isin(RECORD, TOO_FEW, TOO_MANY))
    parsed = data.select("file", "line_no", parse_fields(clean_text(F.col("line"))).alias("__f"))
    fields = [
        decimal_number(F.col(f"__f.{c}")).alias(c) if c == "rating" else F.col(f"__f.{c}").alias(c)
        for c in RAW_COLUMNS
    ]
    return parsed.select("file", "line_no", *fields)


def file_audit(lines: DataFrame) -> DataFrame:
    """Per delivered file: deliveries, lines, headers, blanks, flagged lines, records."""
    # Lines are classified before the shuffle, so their text stays where it was read.
    per_line = lines.select("file", "line_no", line_kind(F.col("line")).alias("kind")).groupBy("file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.first("kind").alias("kind")
    )
    kind = F.col("kind")
    return per_line.groupBy("file").agg(
        F.sum(F.when(F.col("line_no") == 1, F.col("copies")).otherwise(0)).alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == HEADER).alias("headers"),
        F.count_if(kind == BLANK).alias("blanks"),
        F.count_if(kind.isin(QUOTING, TOO_FEW, TOO_MANY)).alias("flagged"),
        F.count_if(kind.isin(RECORD, TOO_FEW, TOO_MANY)).alias("records"),
    ).select(
        "file",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "lines", "headers", "blanks", "flagged", "records",
    )
