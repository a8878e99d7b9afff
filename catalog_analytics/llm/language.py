"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter trigrams, weighted by TF-IDF and scaled to length 1.  Each
language has a few centroids, found by spherical k-means over a bounded sample of its documents, so
that one language may hold several styles.  The language of the centroid with the highest
cosine wins.  A text further from it than nearly all the sample was is marked as not close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.hashing import unit_hash
from catalog_analytics.llm.text import byte_set, lower_table, pieces

DIMENSIONS = 4096
#: About so many documents of each language find its centroids.
SAMPLE = 1000
CENTROIDS = 3
#: The share of a centroid's own sample that may lie beyond its reach.
OUTSIDE = 0.005


def trigram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed letter trigrams per text; other ASCII characters count as one space each."""
    codes = np.where(byte_set(range(65, 91), range(97, 123), range(128, 256)), lower_table(), 32).astype(np.uint32)
    n_texts = len(bounds) - 1
    if len(data) < 3:
        return np.zeros((n_texts, DIMENSIONS), np.float32)
    letters = codes[data]
    first, middle, last = letters[:-2], letters[1:-1], letters[2:]
    bucket = (((first << np.uint32(16)) | (middle << np.uint32(8)) | last) * np.uint32(2654435769)) >> np.uint32(20)
    text = np.repeat(np.arange(n_texts), np.diff(bounds))
    inside = (text[:-2] == text[2:]) & (middle != 32)
    cells = text[:-2][inside] * DIMENSIONS + bucket[inside]
    return np.bincount(cells, minlength=n_texts * DIMENSIONS).reshape(n_texts, DIMENSIONS).astype(np.float32)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, texts = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        texts += batch.num_rows
        for _, data, bounds in pieces(batch.column("text")):
            found += (trigram_counts(data, bounds) > 0).sum(axis=0)
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(-1, DIMENSIONS), "n": np.concatenate([[texts], found])})


def fit(labelled: DataFrame, seed: int = 5) -> pd.DataFrame:
    """Centroids of every non-null ``lang`` in ``labelled``, which also has ``text`` and ``doc_id``.

    Document frequencies come from all rows, centroids from about ``SAMPLE`` rows a language.
    Returns ``lang``, ``centroid`` and ``reach`` (the least cosine of close texts); the IDF weights are in ``attrs``.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    seen = labelled.select("text").mapInArrow(_document_counts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(DIMENSIONS + 1)
    frequency[seen.bucket + 1] = seen.n
    idf = np.log((frequency[0] + 1) / (frequency[1:] + 1)).astype(np.float32) + np.float32(0.1)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        parts = [trigram_counts(d, b) for _, d, b in pieces(pa.array(group.text, pa.string()))]
        vectors = _vectors(np.concatenate(parts), idf)
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "reach": []})
        centres = vectors[:1]
        while len(centres) < min(CENTROIDS, len(vectors)):  # the text furthest from all centres so far
            centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
        nearest = None
        while True:
            now = (vectors @ centres.T).argmax(axis=1)
            if nearest is not None and (now == nearest).all():
                break
            nearest = now
            sums = np.stack([vectors[nearest == c].sum(axis=0) for c in range(len(centres))])
            filled = sums.any(axis=1)
            centres[filled] = sums[filled] / np.linalg.norm(sums[filled], axis=1, keepdims=True)
        close = (vectors @ centres.T).max(axis=1)
        reach = [float(np.quantile(close[nearest == c], OUTSIDE)) if (nearest == c).any() else 1.0 for c in range(len(centres))]
        return pd.DataFrame({"lang": group.lang[0], "centroid": [c.tolist() for c in centres], "reach": reach})

    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # one row per language
    if not sizes:
        return pd.DataFrame({"lang": [], "centroid": [], "reach": []}).set_axis(["lang", "centroid", "reach"], axis=1)
    rate = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE / n))])
    sample = labelled.where(unit_hash("doc_id", seed) < rate[F.col("lang")])
    model = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, reach double").toPandas()
    model = model.sort_values(["lang", "reach"], ignore_index=True)
    model.attrs["idf"] = idf
    return model


def identify(docs: DataFrame, model: pd.DataFrame) -> DataFrame:
    """``lang_pred``, ``score`` (cosine, 0 to 1) and ``close`` for every row of ``docs`` with its ``doc_id``.

    Texts that are null or hold no letter get ``und`` and 0, as does everything if nothing was learned.
    """
    names = np.array([*model.lang, "und"])
    centres = np.array(model.centroid.tolist(), np.float32).reshape(-1, DIMENSIONS)
    reach, idf = np.array([*model.reach, 1.0]), model.attrs.get("idf")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for row, data, bounds in pieces(batch.column("text")):
                if len(centres):
                    near = _vectors(trigram_counts(data, bounds), idf) @ centres.T
                    best[row : row + len(near)] = near.argmax(axis=1)
                    score[row : row + len(near)] = near.max(axis=1).clip(0, 1)
            letters = np.asarray(batch.column("letters").to_pylist(), bool)
            best[~letters], score[~letters] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array((score >= reach[best]) & letters)],
                ["doc_id", "lang_pred", "score", "close"],
            )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text", letters).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, close boolean"
    )
