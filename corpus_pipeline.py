"""Turn raw documents into a training corpus, one stage after another.

Documents unlike labelled good text go, one text of each near-duplicate group stays, texts with
benchmark passages go, secrets are masked, and what is left is mixed to source weights.  Each stage
takes ``(spark, docs, folder)``; its result is written and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.llm import decontamination, mixing, near_dedup, resampling, secrets
from catalog_analytics.llm.tables import written
from catalog_analytics.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that importance resampling does not draw."""
    return resampling.good_documents(docs, read_table(spark, folder, "labels").where("quality = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_dedup.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a window of words with a benchmark item."""
    return decontamination.without_passages(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the text; every document stays."""
    return secrets.redacted(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their share of all words."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus that all stages make of the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
