"""Token counts of a corpus as an exact histogram of encoded lengths.

Texts are encoded once.  What remains is one row per length, from which running sums answer
how many documents and tokens any context limit keeps, cuts or drops.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def length_counts(docs: DataFrame, ranks_file: str | None = None, split: str = SPLIT) -> DataFrame:
    """``length`` in tokens and ``n_docs``, for the ``text`` of every row; null and empty texts have length 0.

    ``ranks_file`` holds a byte-level vocabulary as base64 tokens with their ranks; by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.  Its content
    travels with the job, so workers need no copy.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_file, "rb") as file:
        content = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        encoding = tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        found: dict[int, int] = {}
        for batch in batches:
            for text in batch.column("text"):
                n = len(encoding.encode_ordinary(text.as_py() or ""))
                found[n] = found.get(n, 0) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["length", "n_docs"]
        )

    return (
        docs.select("text").mapInArrow(count, "length bigint, n_docs bigint")
        .groupBy("length").agg(F.sum("n_docs").alias("n_docs"))
    )


def length_histogram(counts: DataFrame) -> DataFrame:
    """For each length that occurs, taken as a context limit: what it keeps whole, and what it cuts.

    ``docs_longer`` and ``tokens_longer`` are suffix sums over greater lengths; ``tokens_truncated`` is
    the corpus size if every text is cut at this length; ``share_whole`` is the share of
    documents that fit.  There is one row per length, so the sort is as short as the longest text allows.
    """
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("length") * F.col("n_docs")
    return (
        counts.withColumn("docs_longer", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
        .withColumn("tokens_longer", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
        .withColumn("all_docs", F.sum("n_docs").over(everything))
        .withColumn("all_tokens", F.sum(tokens).over(everything))
        .withColumn(
            "tokens_truncated",
            F.col("all_tokens") - F.col("tokens_longer") + F.col("length") * F.col("docs_longer"),
        )
        .withColumn("share_whole", 1 - F.col("docs_longer") / F.col("all_docs"))
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Documents cut and tokens left for any context limits, whether or not a text has that length.

    An empty histogram gives no rows.
    """
    kept = F.least("length", "context_limit") * F.col("n_docs")
    return (
        histogram.select("length", "n_docs", F.explode(F.array(*[F.lit(n).cast("long") for n in limits])).alias("context_limit"))
        .groupBy("context_limit")
        .agg(
            F.sum(F.when(F.col("length") > F.col("context_limit"), F.col("n_docs")).otherwise(0)).alias("docs_cut"),
            F.sum(kept).alias("tokens_kept"),
        )
    )


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """The smallest length that holds each share of the documents whole."""
    share = F.explode(F.array(*[F.lit(float(s)) for s in shares])).alias("share")
    return (
        histogram.select("length", "share_whole", share).where("share_whole >= share - 1e-12")
        .groupBy("share").agg(F.min("length").alias("length"))
    )
