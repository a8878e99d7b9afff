"""Exact top-k inner-product search by vector approximation.

Every vector is kept twice: exactly, and as cells of one byte per component.  A scan of the cells bounds each query's inner product
with each vector from below and above.  The exact vectors with the highest upper bounds are read first.  Their k-th best score is
then a limit: of the others, only vectors whose upper bound still reaches it are read, and the result is certain.

Queries and vectors meet in blocks of bounded size, spread over all tasks.  Of vectors that are
equal in every component only the k + 1 smallest ids are searched, since ties go to smaller
ids; a vector that occurs a million times costs no more than one that occurs six times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.llm.tables import written
from catalog_analytics.llm.vectors import bounds, matrix, row_products, usual_range

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048
#: Queries that are compared with a block at once.
QUERIES = 256
#: So many times k exact vectors are read before the limit is set.
FIRST_READ = 3


def _scores(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``query_id``, ``vec_id`` and the exact ``score`` of every pair."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = row_products(matrix(batch.column("asked")), matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), batch.column("vec_id"), pa.array(scores)], ["query_id", "vec_id", "score"])

    asked = vectors.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
    return (
        pairs.select("query_id", "vec_id").join(vectors.select("vec_id", "vector"), "vec_id").join(asked, "query_id")
        .mapInArrow(score, "query_id bigint, vec_id bigint, score bigint")
    )


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, itself left out.

    ``vectors`` has ``vec_id``, each once, and ``vector`` (whole numbers, all of one length); ``is_query`` marks the rows that ask.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer rows where fewer vectors exist.
    """
    vectors = written(vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    n, n_queries, least, most = vectors.agg(
        F.count("*"), F.count_if("is_query"), F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    ).first()
    low, high = usual_range(vectors)
    width = max(-(-(high - low + 1) // 256), 1)
    # The outer cells reach as far as any component does.
    lower, upper = (np.arange(256, dtype=np.float64) * width + low + edge for edge in (0, width - 1))
    last = (high - low) // width
    lower[0], upper[last] = min(least or 0, lower[0]), max(most or 0, upper[last])
    data_blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    equal = Window.partitionBy("vector").orderBy("vec_id")
    searched = vectors.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1)
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    cell = lambda x: F.floor((F.greatest(F.least(x, F.lit(high)), F.lit(low)) - low) / width).cast("smallint")
    cells = searched.select(
        "vec_id", F.transform("vector", cell).alias("cells"), block(data_blocks).alias("data_block"), every(query_blocks).alias("query_block"),
    )
    queries = vectors.where("is_query").select(
        F.col("vec_id").alias("query_id"), "vector", every(data_blocks).alias("data_block"), block(query_blocks).alias("query_block"),
    )

    def scan(asking: pa.Table, stored: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asking.num_rows and stored.num_rows:
            exact, inside = matrix(asking["vector"]), matrix(stored["cells"])
            query_ids, ids = asking["query_id"].to_numpy(), stored["vec_id"].to_numpy()
            from_below, from_above = lower[inside], upper[inside]
            for first in range(0, len(exact), QUERIES):
                part, part_ids = exact[first : first + QUERIES], query_ids[first : first + QUERIES]
                worst, best = bounds(part, from_below, from_above)
                own = part_ids[:, None] == ids
                worst[own] = best[own] = -np.inf
                sure = np.partition(worst, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
                q, v = np.nonzero((best >= sure) & ~own)
                found.append((part_ids[q], ids[v], best[q, v]))
        return pa.table(dict(zip(("query_id", "vec_id", "upper"), (np.concatenate(c) for c in zip(*found, strict=True)), strict=True)))

    keys = ["data_block", "query_block"]
    possible = queries.groupBy(*keys).cogroup(cells.groupBy(*keys)).applyInArrow(scan, "query_id bigint, vec_id bigint, upper double")
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id")
    possible = written(possible.withColumn("place", F.row_number().over(by_bound)), "possible-vectors")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda scored: scored.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    first = written(best(_scores(possible.where(F.col("place") <= FIRST_READ * k), vectors)), "first-vectors")
    limits = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("limit"))
    rest = possible.where(F.col("place") > FIRST_READ * k).join(limits, "query_id").where(F.col("upper") >= F.col("limit"))
    return best(first.drop("rank").unionByName(_scores(rest, vectors))).select("query_id", "rank", "vec_id", "score")
