"""Vectors of whole numbers and their exact inner products, shared by the operators on embeddings.

Components and inner products beyond 64 bits count as the nearest 64-bit number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: Whole numbers up to this are exact as floating-point numbers.
EXACT = float(1 << 53)


def whole_components(vectors: DataFrame, *keep: str, scale: int = 256) -> DataFrame:
    """``vec_id``, the columns in ``keep`` and ``vector``, each component x as floor(scale * x).

    Vectors that are null or empty, or hold a null or non-finite component, are left out.  Shorter vectors than the longest are
    filled up with zeros.  If an id repeats, its smallest row stands for it.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
    short, long = rows.agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    if short != long:
        vector = F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.lit(long) - F.size("embedding")))
    rest = F.struct(*keep, vector.alias("vector"))
    return rows.select("vec_id", rest.alias("rest")).groupBy("vec_id").agg(F.min("rest").alias("rest")).select("vec_id", "rest.*")


def usual_range(vectors: DataFrame) -> tuple[int, int]:
    """Bounds that hold all components of nearly all vectors, so that a few huge ones do not stretch a grid over them."""
    low, high = vectors.agg(
        F.percentile_approx(F.array_min("vector"), 0.01), F.percentile_approx(F.array_max("vector"), 0.99)
    ).first()
    return low or 0, high or 0


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as one row each."""
    if not len(column):
        return np.zeros((0, 0), np.int64)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _within_64_bits(values: np.ndarray) -> np.ndarray:
    return np.clip(values, LEAST, MOST).astype(np.int64)


def _is_small(vectors: np.ndarray) -> np.ndarray:
    """Vectors whose products with each other stay exact in floating point."""
    return np.abs(vectors.astype(np.float64)).max(axis=1, initial=0) ** 2 * vectors.shape[1] < EXACT


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of every row of ``a`` with every row of ``b``."""
    found = np.zeros((len(a), len(b)), np.int64)
    small_a, small_b = _is_small(a), _is_small(b)
    found[np.ix_(small_a, small_b)] = a[small_a].astype(np.float64) @ b[small_b].astype(np.float64).T
    if not small_b.all():
        found[:, ~small_b] = _within_64_bits(a.astype(object) @ b[~small_b].astype(object).T)
    if not small_a.all():
        found[~small_a] = _within_64_bits(a[~small_a].astype(object) @ b.astype(object).T)
    return found


def row_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``a`` with the same row of ``b``."""
    small = _is_small(a) & _is_small(b)
    found = np.zeros(len(a), np.int64)
    found[small] = np.einsum("ij,ij->i", a[small], b[small])
    if not small.all():
        found[~small] = _within_64_bits((a[~small].astype(object) * b[~small].astype(object)).sum(axis=1))
    return found


def bounds(asked: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Between what values the inner products of each ``asked`` row with any vector between ``low`` and ``high`` lie.

    ``low`` and ``high`` hold one row for each box; rounding is allowed for.
    """
    asked, low, high = (x.astype(np.float64) for x in (asked, low, high))
    up, down = np.maximum(asked, 0), np.minimum(asked, 0)
    slack = 1e-12 * np.abs(asked) @ np.maximum(np.abs(low), np.abs(high)).T + 1e-6
    return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack
