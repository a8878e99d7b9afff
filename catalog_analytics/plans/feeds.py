"""Queries and jobs over delivered catalog CSV text (the ``feed_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalog_analytics.plans.listings import clean_listings
from catalog_analytics.sources import csv_text
from catalog_analytics.sources.published import publish_table
from catalog_analytics.sources.tables import read_feed_lines


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 13 raw fields of every data line, keyed by file and line number."""
    return csv_text.records(read_feed_lines(spark, sf_dir))


def feed_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines that are not well-formed 13-field records, with the reason."""
    return csv_text.quarantine(read_feed_lines(spark, sf_dir))


def feed_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivered file: deliveries, lines, headers, blanks, flagged lines, records."""
    return csv_text.file_audit(read_feed_lines(spark, sf_dir))


def typed_feed_records(lines: DataFrame) -> DataFrame:
    """Parsed CSV records cleaned into typed listings, keeping file and line number."""
    return clean_listings(csv_text.records(lines), keep=("file", "line_no"))


def csv_to_typed_job(
    spark: SparkSession, sf_dir: str, table: str = "typed_feed_listings"
) -> DataFrame:
    """Parse the delivered CSV text, set malformed lines aside, write typed listings.

    Two tables are written: the quarantined lines and the typed records.
    """
    lines = read_feed_lines(spark, sf_dir)
    publish_table(csv_text.quarantine(lines), f"{table}_quarantine")
    return publish_table(typed_feed_records(lines), table)


_COMPLETE_LINE = r"""regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')"""
_QUOTED = """'"(?:[^"]|"")*"'"""
_WELL = """'(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*'"""
_HEADER = ("'App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,"
           "Last Updated,Current Ver,Android Ver'")
_CLASSIFIED = f"""
WITH lines AS (SELECT DISTINCT file, line_no, line FROM feed_lines),
texts AS (SELECT *, {_COMPLETE_LINE} AS text FROM lines),
counted AS (
  SELECT *, length(regexp_replace(text, {_QUOTED}, '', 'g'))
            - length(replace(regexp_replace(text, {_QUOTED}, '', 'g'), ',', '')) + 1 AS n
  FROM texts),
classified AS (
  SELECT *, CASE WHEN text = '' THEN 'blank'
                 WHEN text = {_HEADER} THEN 'header'
                 WHEN NOT regexp_full_match(text, {_WELL}) THEN 'quoting'
                 WHEN n < 13 THEN 'too_few_fields'
                 WHEN n > 13 THEN 'too_many_fields'
                 ELSE 'record' END AS kind
  FROM counted)
"""

# Reference SQL (DuckDB) over a ``feed_lines`` view.
FEED_QUARANTINE_SQL = _CLASSIFIED + """
SELECT file, line_no, kind AS reason, line FROM classified
WHERE kind IN ('quoting', 'too_few_fields', 'too_many_fields')
"""
FEED_FILE_AUDIT_SQL = _CLASSIFIED + """
, deliveries AS (SELECT file, count(*) AS deliveries FROM feed_lines WHERE line_no = 1 GROUP BY file)
SELECT c.file, CAST(coalesce(max(d.deliveries), 0) AS BIGINT) AS deliveries,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE kind = 'header') AS BIGINT) AS headers,
       CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE kind IN ('quoting', 'too_few_fields', 'too_many_fields')) AS BIGINT)
         AS flagged,
       CAST(count(*) FILTER (WHERE kind IN ('record', 'too_few_fields', 'too_many_fields')) AS BIGINT)
         AS records
FROM classified c LEFT JOIN deliveries d ON c.file = d.file
GROUP BY c.file
"""
