"""Compress vectors to a few bytes: cut them into parts and keep the number of the nearest codebook entry for each.

The nearest entry is found with whole numbers only.  A Walsh-Hadamard transform of a part and of the
entries keeps all distances, up to a factor, and gathers most of a difference in its first coefficients.
Squared differences are added from the smoothest coefficient to the roughest, and an entry is
dropped as soon as its sum exceeds the distance of one that is known in full.

Codebooks start from the vectors with the smallest ids and move to the mean of the parts that chose them.
Sums are exact at any size, so codes do not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.llm.tables import written
from catalog_analytics.llm.vectors import MOST, matrix, whole_components

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Rows that are compared with a codebook at once.
ROWS = 4_096


def walsh_hadamard(parts: np.ndarray) -> np.ndarray:
    """The transform of each row, filled up with zeros to a power of two, from the fewest sign changes to the most."""
    size = 1 << (parts.shape[1] - 1).bit_length()
    found = np.zeros((len(parts), size), parts.dtype)
    found[:, : parts.shape[1]] = parts
    step = 1
    while step < size:
        pairs = found.reshape(len(parts), -1, 2, step)
        found = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(parts), size)
        step *= 2
    signs = np.array([[(i & j).bit_count() & 1 for j in range(size)] for i in range(size)])
    return found[:, np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and the squared distance."""
    width = 1 << (parts.shape[1] - 1).bit_length()
    largest = max(float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (parts, entries))
    if (2 * largest * width) ** 2 * width >= MOST / 2:  # Python's own whole numbers have no limit
        parts, entries = parts.astype(object), entries.astype(object)
    asked, stored = walsh_hadamard(parts), walsh_hadamard(entries)
    sums = (asked[:, :1] - stored[None, :, 0]) ** 2
    guess = sums.argmin(axis=1)
    known = ((asked - stored[guess]) ** 2).sum(axis=1)  # an entry's full distance; no farther one can be the nearest
    row, entry = np.nonzero(sums <= known[:, None])
    sums = sums[row, entry]
    for c in range(1, width):
        sums = sums + (asked[row, c] - stored[entry, c]) ** 2
        left = (sums <= known[row]).astype(bool)
        row, entry, sums = row[left], entry[left], sums[left]
    best = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(parts))))
    first = np.flatnonzero((sums == best[row]).astype(bool))
    first = first[np.unique(row[first], return_index=True)[1]]
    return entry[first], best // width


def _in_parts(vectors: pa.Array, codebooks: list[np.ndarray]) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """Rows in small slices: the first row, and for each part its values, codes and squared distances."""
    whole = matrix(vectors)
    for at in range(0, len(whole), ROWS):
        parts = np.split(whole[at : at + ROWS], len(codebooks), axis=1)
        yield at, [(part, *nearest(part, entries)) for part, entries in zip(parts, codebooks, strict=True)]


def _moved(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry replaced by the floor of the mean of the parts nearest to it; unused ones stay."""
    n_entries, width = codebooks[0].shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Components are added as upper and lower 32 bits, so that no sum leaves 64 bits.
        total = np.zeros((len(codebooks), n_entries, 1 + 2 * width), np.int64)
        for batch in batches:
            for _, found in _in_parts(batch.column("vector"), codebooks):
                for sums, (part, code, _) in zip(total, found, strict=True):
                    sums[:, 0] += np.bincount(code, minlength=n_entries)
                    for i, half in enumerate((*(part >> 32).T, *(part & 0xFFFFFFFF).T)):
                        sums[:, 1 + i] += np.bincount(code, half.astype(np.float64), n_entries).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "n": total.ravel()})

    sums = vectors.select("vector").mapInArrow(add, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(codebooks) * n_entries * (1 + 2 * width), np.int64)  # one row for each number in the codebooks
    total[sums.cell] = sums.n
    total = total.reshape(len(codebooks), n_entries, -1).astype(object)
    moved = []
    for entries, sums in zip(codebooks, total, strict=True):
        n = sums[:, :1]
        mean = (sums[:, 1 : 1 + width] * 2**32 + sums[:, 1 + width :]) // np.maximum(n, 1)
        moved.append(np.where(n > 0, mean, entries).astype(np.int64))
    return moved


def compress(vectors: DataFrame, *keep: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id``, the columns in ``keep``, ``code`` (two hexadecimal digits a part) and ``error``; and the codebook of each part.

    ``error`` is the squared distance between a vector and what its code stands for, in 256ths of a component.  Vectors that are null,
    empty or hold a null or non-finite component are left out.  If the length is no multiple of ``parts``, zeros are added
    at the end.  With fewer vectors than ``entries``, codebooks are as short.  No vectors give no rows and no codebooks.
    """
    whole = written(whole_components(vectors, *keep), "whole-vectors")
    fields = [f"{name} {kind}" for name, kind in whole.dtypes if name != "vector"]
    first = np.array([r.vector for r in whole.orderBy("vec_id").limit(entries).collect()], np.int64)
    schema = ", ".join([*fields, "code string", "error bigint"])
    if not len(first):
        return whole.sparkSession.createDataFrame([], schema), []
    if short := -first.shape[1] % parts:
        first = np.pad(first, ((0, 0), (0, short)))
        whole = whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), short)))
    codebooks = np.split(first, parts, axis=1)
    for _ in range(rounds):
        codebooks = _moved(whole, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.drop_columns(["vector"])
            for at, found in _in_parts(batch.column("vector"), codebooks):
                codes = np.stack([code for _, code, _ in found], axis=1).astype(np.uint8)
                error = np.minimum(sum(distance.astype(object) for *_, distance in found), MOST).astype(np.int64)
                rows = kept.slice(at, len(codes))
                columns = [*rows.columns, pa.array([row.tobytes().hex() for row in codes]), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "code", "error"])

    return whole.mapInArrow(encode, schema), codebooks


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def with_label_errors(coded: DataFrame, label: str = "label") -> DataFrame:
    """``coded`` with ``label_error``, the sum of ``error`` over all rows with the same ``label``; null counts as one label."""
    coded = written(coded, "vector-codes")
    sums = coded.groupBy(F.col(label).alias("of_label")).agg(F.coalesce(F.try_sum("error"), F.lit(MOST)).alias("label_error"))
    return coded.join(sums, coded[label].eqNullSafe(sums["of_label"])).drop("of_label")
