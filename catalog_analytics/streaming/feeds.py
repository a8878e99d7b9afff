"""Streaming ingest of catalog CSV lines as files land.

Two queries share one source: one writes parsed records, the other the
malformed lines.  Each removes repeated (file, line_no) rows with its own
state, so a file delivered twice adds nothing, and each writes through an
exactly-once file sink with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from catalog_analytics.sources import csv_text
from catalog_analytics.streaming.listings import read_log, run


def line_stream(
    spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Lines of delivered catalog files (file, line_no, line) from Parquet as they land."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).select("file", "line_no", "line")


def ingest_lines(stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> DataFrame | list[StreamingQuery]:
    """Write each data line's record once under ``output/records`` and the
    malformed lines under ``output/quarantine``; return the records table,
    or the two running queries unless ``once``."""
    queries = []
    distinct = stream.dropDuplicates(["file", "line_no"])
    records = csv_text.parsed_records(distinct)
    flagged = csv_text.flagged_lines(distinct)
    for name, df in (("records", records), ("quarantine", flagged)):
        writer = df.writeStream.format("parquet").option("path", f"{output}/{name}").outputMode("append")
        queries.append(run(writer, f"{checkpoint}/{name}", once))
    if not once:
        return queries
    return read_log(stream.sparkSession, f"{output}/records", records.schema)
