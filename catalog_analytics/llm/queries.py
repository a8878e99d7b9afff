"""The operators over the tables of one folder: each function takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_analytics.llm import (
    decontamination,
    language,
    language_model,
    mixing,
    near_dedup,
    personal_data,
    resampling,
    secrets,
    token_lengths,
    toxicity,
    vector_codes,
    vector_search,
)
from catalog_analytics.llm.tables import written
from catalog_analytics.llm.vectors import whole_components
from catalog_analytics.sources.tables import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights 5, 2, 1 takes."""
    docs = read_table(spark, folder, "documents")
    sized = written(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.mix_copies(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many words of each lie in them."""
    found = decontamination.find_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items",
    )


def held_out(parts: int, remainder: int) -> Column:
    """Whether a document is kept from training: its id's CRC-32 leaves ``remainder`` when divided by ``parts``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == remainder


def resembling_good_text(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that importance resampling draws, with labelled good documents as its target."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    return resampling.resample(read_table(spark, folder, "documents"), good)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    apart = held_out(4, 2)
    found = language.identify(docs, language.fit(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score", "close")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens at, above and cut to every encoded length in the corpus."""
    return token_lengths.length_histogram(token_lengths.length_counts(read_table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = whole_components(read_table(spark, folder, "embeddings"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of them."""
    labels = read_table(spark, folder, "labels").where(~held_out(5, 0))
    found = toxicity.toxicity(read_table(spark, folder, "documents"), labels)
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted", "ratio")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of those that fixed patterns find."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("spans", lambda s: s["kind"] != secrets.LEARNED)
    return secrets.find_secrets(docs).select(
        "doc_id", *[count(kind) for kind in secrets.KINDS],
        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        count(secrets.LEARNED),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it is the one to keep."""
    found = near_dedup.near_duplicates(read_table(spark, folder, "documents"), words_per_shingle=4)
    return found.select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a latent-state model trained on nine tenths of them."""
    apart = held_out(10, 0)
    found = language_model.score_texts(read_table(spark, folder, "documents"), ~apart)
    return found.select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of those that fixed patterns find."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.concat(F.when(s["learned"], "learned-").otherwise(""), s["kind"]), s["start"].cast("string"), s["end"].cast("string")
    )), ",")
    by_pattern = F.filter("spans", lambda s: ~s["learned"])
    count = lambda kind: F.size(F.filter("spans", lambda s: ~s["learned"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return personal_data.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *[count(kind) for kind in personal_data.KINDS],
        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["learned"])).cast("long").alias("n_learned"),
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector in 16 parts with 64 entries each, and how far it is from what its code stands for."""
    coded, codebooks = vector_codes.compress(read_table(spark, folder, "embeddings"), "label")
    return vector_codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"), "label"
    )
