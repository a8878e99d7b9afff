"""Streaming jobs over listing records as they arrive.

Sources are folders (or globs) of Parquet files in the raw listing layout; a
new file is a new delivery.  ``run`` processes what has arrived and returns,
so the same code serves a scheduled job (``availableNow``) and tests; a
restart with the same checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from catalog_analytics.functions import utc_day
from catalog_analytics.operators.dedup import keep_first
from catalog_analytics.plans.listings import clean_listings, keep_latest
from catalog_analytics.schema import (
    APP_KEY,
    LATEST_ORDER,
    LISTING_COLUMNS,
    SHIFTED_CATEGORY,
    TYPED_COLUMNS,
    TYPED_DDL,
)


def listing_stream(
    spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Raw listing records from Parquet files as they land under ``source``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).select(*LISTING_COLUMNS)


def run(writer: DataStreamWriter, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start the query with its checkpoint and return it; with ``once``, process what is there and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def read_log(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows written under ``path`` so far; none if nothing was written, or only batches without rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


CHANGES = f"{TYPED_DDL}, batch_id int"
SNAPSHOTS = f"{TYPED_DDL}, upto int"
DAILY_COUNTS = "crawl_day date, row_count bigint, batch_id int"
INSTALL_MOVES = "category string, total bigint, valued bigint, rows bigint, batch_id int"


def record_id() -> Column:
    """SHA-256 digest of a record's 14 columns; NULL equals NULL and NaN equals NaN."""
    exact = {"rating": F.col("rating") + F.lit(0.0), "crawled_at": F.unix_micros("crawled_at")}
    record = F.to_json(F.struct(*[exact.get(c, F.col(c)).alias(c) for c in LISTING_COLUMNS]), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(record, 256))


def new_records(batch: DataFrame, output: str) -> DataFrame:
    """The records of a batch not yet written under ``output``, each once.

    Records are compared by the digest stored with them.  The output is
    partitioned by crawl day: of the history, only the digests of the days in
    the batch are read.
    """
    spark = batch.sparkSession
    rows = batch.select(*LISTING_COLUMNS, record_id().alias("record_id"), utc_day("crawled_at").alias("crawl_day"))
    rows = rows.dropDuplicates(["record_id", "crawl_day"])
    written = read_log(spark, output, rows.schema)
    # The days of one batch are bounded by the calendar, so they are listed on
    # the driver and prune the written partitions statically.
    days = [r[0] for r in batch.select(utc_day("crawled_at")).distinct().collect()]
    seen = written.where(F.col("crawl_day").isin(days)).select("record_id", "crawl_day")
    return rows.join(seen, ["record_id", "crawl_day"], "left_anti")


def daily_counts(stream: DataFrame) -> DataFrame:
    """Records per UTC day of crawl, updated as rows arrive, however late.

    The state is one row per calendar day, so it needs no watermark to stay
    small, and no row is ever dropped for arriving late.
    """
    return (
        stream.groupBy(utc_day("crawled_at").alias("crawl_day"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def latest_state(rows: DataFrame) -> DataFrame:
    """Per app, the row ``keep_latest`` would choose among the clean rows of a batch, or of all a stream has seen so far."""
    return keep_latest(clean_listings(rows))


def write_dedup_records(stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> DataFrame | StreamingQuery:
    """Write each distinct record once under ``output``; return the table.

    Each micro-batch appends only the records not yet written.  A batch replayed
    after a failure finds its own rows already there and appends nothing, so
    the result is exact for any arrival order and across restarts.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        new_records(batch, output).write.mode("append").partitionBy("crawl_day").parquet(output)

    query = run(stream.writeStream.foreachBatch(append), checkpoint, once)
    if not once:
        return query
    return read_log(stream.sparkSession, output, stream.select(*LISTING_COLUMNS).schema).select(*LISTING_COLUMNS)


def _tagged_appender(output: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(output)

    return append


def write_daily_counts(stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> DataFrame | StreamingQuery:
    """Keep per-day record counts current under ``output``; return the final counts.

    Each micro-batch appends the days it changed, tagged with its batch id; the
    current count of a day is the one from its highest batch.  A replayed batch
    appends identical rows, so the result does not change.
    """
    writer = daily_counts(stream).writeStream.outputMode("update").foreachBatch(_tagged_appender(output))
    query = run(writer, checkpoint, once)
    if not once:
        return query
    spark = stream.sparkSession
    return (
        read_log(spark, output, DAILY_COUNTS)
        .groupBy("crawl_day")
        .agg(F.max_by("row_count", "batch_id").alias("row_count"))
    )


def log_changes(batch: DataFrame, output: str, batch_id: int) -> None:
    """Append the apps that a micro-batch changed to the change log; readers do not see them yet."""
    tagged = batch.withColumn("batch_id", F.lit(batch_id))
    tagged.write.mode("append").partitionBy("batch_id").parquet(f"{output}/changes")


def commit_changes(spark: SparkSession, output: str, batch_id: int) -> None:
    """Show readers a micro-batch whose changes are logged as a whole."""
    done = spark.range(1).select(F.lit(batch_id).alias("batch_id"))
    done.write.mode("append").parquet(f"{output}/batches")


def _change_appender(output: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        log_changes(latest_state(batch), output, batch_id)
        commit_changes(batch.sparkSession, output, batch_id)

    return append


def _last_batch(spark: SparkSession, output: str) -> int | None:
    """The newest batch that is written as a whole."""
    return read_log(spark, f"{output}/batches", "batch_id int").agg(F.max("batch_id")).first()[0]


def read_latest(spark: SparkSession, output: str, upto: int | None = None) -> DataFrame:
    """The latest table kept by ``write_latest``: the newest committed snapshot,
    plus the changes of later batches, one row per app, as of batch ``upto`` or the
    newest one.  A batch that is still being written is not seen at all.

    Log partitions older than the snapshot are pruned at run time, so a read
    costs the snapshot and the recent changes, not the whole history.  A
    snapshot counts only once its batch id is in the commit log, so one left
    half-written by a failure is never read.
    """
    if upto is None:
        upto = _last_batch(spark, output)
    changes = read_log(spark, f"{output}/changes", CHANGES).where(F.col("batch_id") <= F.lit(upto))
    newest = read_log(spark, f"{output}/commits", "upto int").where(F.col("upto") <= F.lit(upto)).select(F.max("upto")).scalar()
    base = read_log(spark, f"{output}/snapshots", SNAPSHOTS).where(F.col("upto") == newest)
    newer = changes.where(F.col("batch_id") > F.coalesce(newest, F.lit(-1)))
    rows = base.select(*TYPED_COLUMNS).unionByName(newer.select(*TYPED_COLUMNS))
    return keep_first(rows, [APP_KEY], LATEST_ORDER)


#: A new snapshot is due when the rows logged since the last one exceed this share of it.
SNAPSHOT_SHARE = 0.5


def compact_latest(spark: SparkSession, output: str) -> None:
    """Write a snapshot of the latest table as of the last committed batch, once enough has changed.

    The snapshot goes to a new ``upto=<batch>`` partition and is then recorded
    in the commit log; nothing is deleted.  A retry after a failure appends
    the same rows again, which the read removes like any other repeated row.
    """
    last = _last_batch(spark, output)
    if last is None:
        return
    newest = read_log(spark, f"{output}/commits", "upto int").agg(F.max("upto")).first()[0]
    if newest is not None:
        kept = read_log(spark, f"{output}/snapshots", SNAPSHOTS).where(F.col("upto") == newest).count()
        if read_log(spark, f"{output}/changes", CHANGES).where(F.col("batch_id") > newest).count() <= SNAPSHOT_SHARE * kept:
            return
    snapshot = read_latest(spark, output, upto=last).withColumn("upto", F.lit(last))
    snapshot.write.mode("append").partitionBy("upto").parquet(f"{output}/snapshots")
    spark.range(1).select(F.lit(last).alias("upto")).write.mode("append").parquet(f"{output}/commits")


def write_latest(stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> DataFrame | StreamingQuery:
    """Keep the latest row per app current; return the latest table.

    Each batch appends its own latest row per app to a change log partitioned by
    batch id, and readers take the latest of them, so the stream keeps no state.
    After a run in which the log has grown large beside the last
    snapshot, a new one is written.  Replays append rows that are already there
    and change nothing.
    """
    query = run(stream.writeStream.foreachBatch(_change_appender(output)), checkpoint, once)
    if not once:
        return query
    spark = stream.sparkSession
    compact_latest(spark, output)
    return read_latest(spark, output)


def _moves(row: str, sign: int) -> Column:
    """What a latest row adds to (1) or takes from (-1) its category."""
    installs = F.col(f"{row}.installs")
    return F.struct(
        F.col(f"{row}.category").alias("category"), (installs * sign).alias("total"),
        F.when(installs.isNotNull(), sign).otherwise(0).alias("valued"), F.lit(sign).alias("rows"),
    )


def _install_counter(output: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log_changes(batch, output, batch_id)
        row = F.struct("category", "installs")
        # A replayed batch logs the same rows again, so they are read once.
        now = read_log(spark, f"{output}/changes", CHANGES).where(F.col("batch_id") == batch_id).select(APP_KEY, row.alias("now")).distinct()
        before = read_latest(spark, output, upto=batch_id - 1).select(APP_KEY, row.alias("before"))
        moves = now.join(before, APP_KEY, "left").select(F.inline(F.array(_moves("now", 1), _moves("before", -1))))
        totals = (
            moves.where(F.col("category") != SHIFTED_CATEGORY).groupBy("category")
            .agg(*[F.sum(c).alias(c) for c in ("total", "valued", "rows")])
        )
        _tagged_appender(f"{output}/totals")(totals, batch_id)
        commit_changes(spark, output, batch_id)

    return append


def write_category_installs(stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> DataFrame | StreamingQuery:
    """Keep total installs per category current over one row per app; return them.

    Streaming state holds each app's latest row and emits the apps a batch
    changed.  Their installs leave the category of the row in the latest table before and
    join that of the new one; each batch appends what it moved per category,
    tagged with its batch id.  A replayed batch appends equal rows, which count once.
    The latest table is kept as ``write_latest`` keeps it, so its log stays short.
    """
    query = run(latest_state(stream).writeStream.outputMode("update").foreachBatch(_install_counter(output)), checkpoint, once)
    if not once:
        return query
    compact_latest(stream.sparkSession, output)
    return read_category_installs(stream.sparkSession, output)


def read_category_installs(spark: SparkSession, output: str) -> DataFrame:
    """The totals kept by ``write_category_installs``, as of the last batch written."""
    sums = read_log(spark, f"{output}/totals", INSTALL_MOVES).distinct().groupBy("category").agg(
        *[F.sum(c).alias(c) for c in ("total", "valued", "rows")]
    )
    return sums.where(F.col("rows") > 0).select("category", F.when(F.col("valued") > 0, F.col("total")).alias("total"))
