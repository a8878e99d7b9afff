"""Choose documents that resemble good text, by importance resampling.

Two generative models count hashed n-grams: one over labelled good documents, one over all raw
text.  A document's log importance is the sum, over its n-grams, of the log ratio of the
two.  Gumbel noise is added and the highest scores are drawn, which samples without
replacement in proportion to importance; ``temperature`` below 1 sharpens the draw.
As many documents are drawn as the models call more likely good than raw.

N-grams are single words, and pairs of word shapes (letter case, digits, the punctuation
itself, or a repeat of the word before), which tell menus, symbol noise, shouting and loops
from prose in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.hashing import unit_hash
from catalog_analytics.llm.tables import text_key, written
from catalog_analytics.llm.text import byte_set, lower_table, mixed, pieces, run_hashes, runs

BUCKETS = 1 << 14
#: At most so many labelled good documents train the target model.
MOST_LABELLED = 20_000
#: Counts are smoothed towards the raw model as if each n-gram had been seen so often more.
SMOOTHING = 100.0


def ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the texts, one after another, and the bounds of each text's own."""
    letter = byte_set(range(65, 91), range(97, 123), range(128, 256))
    digit, space = byte_set("0123456789"), byte_set(" ", range(9, 14))
    kind = np.where(letter, 1, np.where(digit, 2, np.where(space, 0, 3))).astype(np.uint8)[data]
    starts, ends, own = runs(kind, bounds)
    if not len(starts):
        return np.zeros(0, np.int64), own
    words = run_hashes(lower_table()[data], starts, ends)
    upper = byte_set(range(65, 91))[data]
    n_upper = np.add.reduceat(upper, starts, dtype=np.int64)
    # reduceat sums up to the next start; only punctuation, digits and spaces follow a word there.
    shape = np.where(n_upper == 0, 1, np.where((n_upper == 1) & upper[starts], 2, 3)).astype(np.uint64)
    shape = np.where(kind[starts] == 2, np.uint64(4), np.where(kind[starts] == 3, words, shape))
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    shape[again & (kind[starts] == 1)] = 5
    before = np.concatenate([np.zeros(1, np.uint64), shape[:-1]])
    before[own[:-1][own[:-1] < len(before)]] = 0
    pairs = mixed(before * np.uint64(31) + shape + np.uint64(7))
    both = np.stack([words, pairs], axis=1).ravel()
    return (both % np.uint64(BUCKETS)).astype(np.int64), own * 2


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = np.asarray(batch.column("good").to_pylist(), bool)
        for row, data, bounds in pieces(batch.column("text")):
            grams, own = ngrams(data, bounds)
            raw += np.bincount(grams, minlength=BUCKETS)
            chosen = np.repeat(good[row : row + len(own) - 1], np.diff(own))
            target += np.bincount(grams[chosen], minlength=BUCKETS)
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "raw": raw, "target": target})


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """The log ratio of the target to the raw model for each n-gram bucket.

    ``good`` holds the ``doc_id`` of labelled good documents; the smallest hashes are taken if
    there are more than ``MOST_LABELLED``.  Without any, every ratio is 0.
    """
    chosen = written(
        good.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED), "good"
    )
    rows = docs.select("doc_id", "text").join(chosen.withColumn("good", F.lit(True)), "doc_id", "left")
    counts = (
        rows.select("text", F.col("good").isNotNull().alias("good"))
        .mapInArrow(_count, "bucket bigint, raw bigint, target bigint")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()  # one row per bucket
    )
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts.bucket], target[counts.bucket] = counts.raw, counts.target
    share = target.sum() / max(raw.sum(), 1)
    return np.log((target + SMOOTHING) / (raw * share + SMOOTHING)) if share else np.zeros(BUCKETS)


def importance(docs: DataFrame, good: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``log_weight`` of every row of ``docs``; 0 for texts without words."""
    ratio = log_ratios(docs, good)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for row, data, bounds in pieces(batch.column("text")):
                grams, own = ngrams(data, bounds)
                sums = np.concatenate([[0.0], np.cumsum(ratio[grams])])
                total[row : row + len(own) - 1] = sums[own[1:]] - sums[own[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(total)], ["doc_id", "text_key", "log_weight"]
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
        score, f"doc_id {kind}, text_key bigint, log_weight double"
    )


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value of a numeric column, found by counts over ever narrower ranges."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        part = F.least(F.floor((F.col(column) - low) / F.lit((high - low) / 4096)), F.lit(4095))
        bins = (
            df.where(F.col(column).between(low, high)).groupBy(part.alias("part"))
            .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
            .orderBy(F.desc("part")).collect()  # 4096 rows at most
        )
        for b in bins:
            if k <= b.n:
                break
            k -= b.n
        low, high = (b.low, b.low) if k == b.n else (b.low, b.high)
    return low


def resample(docs: DataFrame, good: DataFrame, temperature: float = 0.05, seed: int = 11) -> DataFrame:
    """The drawn documents: ``doc_id``, ``text_key``, ``log_weight`` and their noisy ``score``.

    Rows that repeat id and text share their noise, so they are drawn or left together, as are
    documents that tie for the last place.  A text without words weighs as much as raw text and
    is kept.  An empty table gives an empty result.
    """
    noise = -F.log(-F.log((unit_hash(F.struct("doc_id", "text_key"), seed) + F.lit(2.0**-54))))
    scored = written(
        importance(docs, good).withColumn("score", F.col("log_weight") + F.lit(float(temperature)) * noise), "importance"
    )
    wanted = scored.where("log_weight >= 0").count()
    if not wanted:
        return scored.limit(0)
    return scored.where(F.col("score") >= kth_largest(scored, "score", wanted))


def good_documents(docs: DataFrame, good: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that resampling draws, with all their columns."""
    drawn = resample(docs, good, **options).select("doc_id", "text_key").distinct()
    key = text_key()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["doc_id"]) & (key == drawn["text_key"]), "left_semi")
