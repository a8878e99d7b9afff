"""Mine hard negatives: rows of other labels that score high beside an anchor, yet clearly below its positives.

All rows are stored as Parquet blocks, by label and then along a Hilbert curve through the vectors, so that
a block holds rows that lie near each other.  Every block carries a zone map: the least and greatest value of each component
and of the label.  From these, interval arithmetic bounds the scores that any row of the block can have with
an anchor.  An anchor asks for scores within a window, and only blocks whose bounds reach into the window are read for it.

Positives come first: neighbours in the anchor's own block tell how high others must score.  The score of each
positive then sets the window for its negatives.  Anchors that lie near each other on the curve are
looked after together, in groups of bounded size, and meet the blocks in bounded numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.llm.tables import written
from catalog_analytics.llm.vectors import LEAST, MOST, bounds, matrix, products, usual_range, whole_components

BLOCK = 512
#: Blocks in a shelf; a task looks after the blocks of one shelf and the anchors of one group.
SHELF = 32
#: Anchors in a group, if they are spread evenly.
GROUP = 1_024
#: The curve runs through a grid of 2 to the power of this in every dimension.
GRID_BITS = 4

_ASKED = "anchor_id bigint, label bigint, vector array<bigint>, shelf bigint, positive_id bigint, low bigint, high bigint"


def curve_places(cells: np.ndarray, bits: int = GRID_BITS) -> list[bytes]:
    """Where each row of grid coordinates lies on a Hilbert curve through all dimensions, as bytes in the curve's order.

    From the coarsest grid to the finest, the coordinates of each half are turned so that the curve enters where it left the last one.
    """
    x = cells.T.astype(np.uint32).copy()
    for level in range(bits - 1, 0, -1):
        finer = np.uint32((1 << level) - 1)
        for i in range(len(x)):
            upper = (x[i] >> np.uint32(level)) & 1 == 1
            swapped = np.where(upper, np.uint32(0), (x[0] ^ x[i]) & finer)
            x[i] ^= swapped
            x[0] ^= np.where(upper, finer, swapped)
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint32(level)) & 1 == 1, (1 << level) - 1, 0).astype(np.uint32)
    x ^= turned
    levels = [(x >> np.uint32(level)) & 1 for level in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(levels).T.astype(np.uint8), axis=1)]


def _in_blocks(rows: DataFrame) -> DataFrame:
    """One row per block: its ``shelf`` and ``block`` number, its rows, and its zone map (``low``, ``high`` and the first and last label)."""
    low, high = usual_range(rows)
    width = max(-(-(high - low + 1) // (1 << GRID_BITS)), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip((matrix(batch.column("vector")) // width) - low // width, 0, (1 << GRID_BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve_places(cells), pa.binary())], [*batch.schema.names, "place"])

    columns = "vec_id bigint, label bigint, is_anchor boolean, vector array<bigint>"
    placed = written(rows.mapInArrow(place, f"{columns}, place binary"), "curve-places")
    order = ["label", "place", "vec_id"]
    shelves = -(-placed.count() // (BLOCK * SHELF)) or 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                vectors, labels = matrix(part.column("vector")), part.column("label").to_numpy()
                listed = lambda column: pa.ListArray.from_arrays([0, part.num_rows], column)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block]), listed(part.column("vec_id")), listed(part.column("label")), listed(part.column("is_anchor")),
                        listed(part.column("vector")), pa.array([vectors.min(axis=0)]), pa.array([vectors.max(axis=0)]),
                        pa.array([labels.min()]), pa.array([labels.max()]),
                    ],
                    ["block", "ids", "labels", "anchors", "vectors", "low", "high", "first_label", "last_label"],
                )
                block += 1

    blocks = written(
        placed.repartitionByRange(shelves, *order).sortWithinPartitions(*order).drop("place").mapInArrow(
            cut,
            "block bigint, ids array<bigint>, labels array<bigint>, anchors array<boolean>, vectors array<array<bigint>>, "
            "low array<bigint>, high array<bigint>, first_label bigint, last_label bigint",
        ).withColumn("part", F.spark_partition_id()),
        "vector-blocks",
    )
    # Spark may have dealt the rows to more parts than asked for.
    parts = blocks.agg(F.max("part") + 1).first()[0] or 1
    key = {"shelf": F.floor(F.col("part") * F.lit(shelves) / parts).cast("long"), "block": F.col("part").cast("long") * (1 << 32) + F.col("block")}
    return blocks.withColumns(key).drop("part")


def _first(keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores of each key are, ties by smaller id."""
    order = np.lexsort((ids, -scores, keys))
    place = np.arange(len(order)) - np.searchsorted(keys[order], keys[order])
    return order[place < k]


def _highest(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest ``allowed`` scores in each row, ties by smaller id; ``ids`` ascend."""
    scores = np.where(allowed, scores, LEAST)
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        above, level = scores > least, (scores == least) & allowed
        allowed = above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    return np.nonzero(allowed)


def _anchors(blocks: DataFrame, k: int) -> DataFrame:
    """All anchors, each with the least score that its ``k`` best rows of the same label can have, as its own block shows."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (batch.column(c)[i].values.to_numpy() for c in ("ids", "labels"))
                asking = np.flatnonzero(batch.column("anchors")[i].values.to_numpy(zero_copy_only=False))
                if not len(asking):
                    continue
                vectors = matrix(batch.column("vectors")[i].values)
                own = (labels[asking, None] == labels) & (ids[asking, None] != ids)
                scores = np.where(own, products(vectors[asking], vectors), LEAST)
                low = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(asking), LEAST)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[asking]), pa.array(labels[asking]), pa.array(list(vectors[asking]), pa.list_(pa.int64())),
                        pa.repeat(batch.column("shelf")[i], len(asking)), pa.array(ids[asking]), pa.array(low), pa.repeat(MOST, len(asking)),
                    ],
                    ["anchor_id", "label", "vector", "shelf", "positive_id", "low", "high"],
                )

    return blocks.select("shelf", "ids", "labels", "anchors", "vectors").mapInArrow(ask, _ASKED)


def _reached(asked: pa.Table, zones: pa.Table, own_label: bool) -> np.ndarray:
    """Which blocks (columns) may hold a row of the right label with a score within each asked window (rows)."""
    least, most = bounds(matrix(asked["vector"]), matrix(zones["low"]), matrix(zones["high"]))
    label, first, last = asked["label"].to_numpy()[:, None], zones["first_label"].to_numpy(), zones["last_label"].to_numpy()
    right = (first <= label) & (label <= last) if own_label else (first != label) | (last != label)
    return right & (most >= asked["low"].to_numpy()[:, None]) & (least <= asked["high"].to_numpy()[:, None])


def _search(asked: DataFrame, blocks: DataFrame, k: int, own_label: bool) -> DataFrame:
    """The ``k`` highest scores within each asked window: ``anchor_id``, ``positive_id``, ``vec_id``, ``score`` and ``rank``.

    Only rows with the anchor's own label count, or only others.
    """
    shelves, n_asked = blocks.agg(F.max("shelf") + 1).first()[0] or 1, asked.count()
    groups = min(-(-n_asked // GROUP) or 1, shelves)
    asked = written(asked.withColumn("group", F.floor(F.col("shelf") * groups / shelves)).drop("shelf"), "asked-windows")
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>")).alias("group")
    pages = -(-shelves // SHELF)
    all_pages = F.explode(F.sequence(F.lit(0), F.lit(pages - 1)).cast("array<bigint>")).alias("page")
    zones = blocks.select(every, F.floor(F.col("shelf") / SHELF).alias("page"), "shelf", "block", "low", "high", "first_label", "last_label")

    def choose(asking: pa.Table, listed: pa.Table) -> pa.Table:
        needed = np.zeros(listed.num_rows, bool)
        for at in range(0, asking.num_rows if listed.num_rows else 0, GROUP):
            needed |= _reached(asking.slice(at, GROUP), listed, own_label).any(axis=0)
        return listed.select(["group", "shelf", "block"]).filter(pa.array(needed))

    needed = written(
        asked.select("*", all_pages).groupBy("group", "page").cogroup(zones.groupBy("group", "page"))
        .applyInArrow(choose, "group bigint, shelf bigint, block bigint"),
        "needed-blocks",
    )

    def read(asking: pa.Table, stored: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        asking_ids = asking["anchor_id"].to_numpy()
        for i in range(stored.num_rows if asking.num_rows else 0):
            block = stored.slice(i, 1)
            ids, labels = (block[c][0].values.to_numpy() for c in ("ids", "labels"))
            order = np.argsort(ids, kind="stable")
            ids, labels, vectors = ids[order], labels[order], matrix(block["vectors"][0].values)[order]
            for at in range(0, asking.num_rows, GROUP):
                rows = at + np.flatnonzero(_reached(asking.slice(at, GROUP), block, own_label)[:, 0])
                if not len(rows):
                    continue
                part = asking.take(rows)
                anchors, first, of = np.unique(asking_ids[rows], return_index=True, return_inverse=True)
                scores = products(matrix(part["vector"].take(first)), vectors)[of]
                allowed = (labels == part["label"].to_numpy()[:, None]) == own_label
                allowed &= (ids != anchors[of, None]) & (scores >= part["low"].to_numpy()[:, None]) & (scores <= part["high"].to_numpy()[:, None])
                row, column = _highest(scores, ids, allowed, k)
                found.append((rows[row], scores[row, column], ids[column]))
        rows, scores, ids = (np.concatenate(parts) for parts in zip(*found, strict=True))
        best = _first(rows, scores, ids, k)
        return pa.table({
            "anchor_id": asking_ids[rows[best]], "positive_id": asking["positive_id"].to_numpy()[rows[best]], "vec_id": ids[best], "score": scores[best],
        })

    keys = ["group", "shelf"]
    asking = asked.join(needed.select(*keys).distinct(), "group")
    stored = blocks.select("shelf", "block", "ids", "labels", "vectors", "low", "high", "first_label", "last_label").join(needed, ["shelf", "block"])
    found = asking.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(
        read, "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: str = "0.3", most: str = "0.9"
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best rows of other labels
    whose score lies between ``least`` and ``most`` times the positive's.

    ``vectors`` has ``vec_id``, a whole-number ``label`` and ``embedding``; ``is_anchor`` marks the rows that ask.  Scores are inner products
    of components in whole 256ths; ties go to smaller ids.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; fewer rows where fewer qualify.  Rows without a label, and vectors that are null, empty or
    hold a null or non-finite component, take no part.  If an id repeats, its smallest row stands for it.
    """
    rows = whole_components(vectors.where("label is not null").withColumn("label", F.col("label").cast("long")), "label")
    blocks = _in_blocks(rows.select("vec_id", "label", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), "vector"))
    anchors = written(_anchors(blocks, positives), "anchors")
    near = written(_search(anchors, blocks, positives, own_label=True).drop("positive_id", "rank"), "positives")
    share = lambda of: F.col("score").cast("decimal(20,0)") * F.lit(Decimal(of))
    windows = (
        near.where("score >= 0")  # a negative score leaves no room between its shares
        .withColumns({"low": F.ceil(share(least)).cast("long"), "high": F.floor(share(most)).cast("long")})
        .join(anchors.drop("positive_id", "low", "high"), "anchor_id")
        .select("anchor_id", "label", "vector", "shelf", F.col("vec_id").alias("positive_id"), "low", "high")
    )
    return (
        _search(windows, blocks, negatives, own_label=False)
        .join(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "positive_id"])
        .select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )
