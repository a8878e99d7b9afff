"""Group near-duplicate texts: MinHash bands propose, odd sketches sift, full sets decide.

A text is its set of distinct runs of a few words (``SHINGLE`` unless told otherwise).  Texts with equal sets are one from the start.

1. ``SAMPLES`` MinHash samples of each set form ``BANDS`` band keys.  Sets with a similarity of
   ``SIMILAR`` share at least one band with a probability above 0.9999998.
2. The samples are also folded into an odd sketch: each flips one bit.  The number of bits in which
   two sketches differ estimates a high similarity closely.  Within a band, a search over sketches keeps only
   links between sets that may be similar, as a tree, so a band of n sets gives n - 1 links at most.
   A sketch turns down about one in 80 million pairs with a similarity of exactly ``SIMILAR``, so together with
   the bands at most 2 in 10 million such pairs are missed, and practically none that are more alike.
3. Connected links form clusters, each a superset of true groups.  Inside a cluster the full sets are
   compared, from text to text along confirmed links, until no member is within reach.

Large bands and clusters are cut into chunks that share some members, which tie them together.
Where a cut band or cluster still falls into several groups, all texts outside its largest group meet every
text of it, so no link depends on the cut, and a huge group of near copies is read twice at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.llm.tables import text_key, written
from catalog_analytics.llm.text import byte_set, lower_table, mixed, pieces, run_hashes, runs
from catalog_analytics.operators.components import connected_components

SHINGLE = 5
SIMILAR = 80  # per cent
BANDS, ROWS = 40, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Sketches may differ in as many bits as those of sets with this similarity do, far enough below ``SIMILAR`` for chance to hardly matter.
LEAST_ESTIMATE = 0.58
MOST_BITS = int(SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - LEAST_ESTIMATE) / SKETCH_BITS)))
#: Most members of a chunk, and about the most shingles that the texts of one hold.
CHUNK = 4_096
CHUNK_SHINGLES = 1 << 22
SHARED = 64


def shingle_sets(texts: pa.Array, words_per_shingle: int = SHINGLE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of runs of texts: first row, hashes sorted within each text, and each text's range."""
    words_kind = np.ones(256, np.uint8)
    words_kind[byte_set(" ", range(9, 14))] = 0
    for row, data, bounds in pieces(texts):
        starts, ends, own = runs(words_kind[data], bounds)
        words = run_hashes(lower_table()[data], starts, ends)
        count = np.diff(own)
        text = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(words)) - np.repeat(own[:-1], count)
        # A shingle starts at each word with enough words after it; a shorter text is one shingle.
        first = np.flatnonzero((place + words_per_shingle <= count[text]) | ((place == 0) & (count[text] > 0)))
        shingles = np.zeros(len(first), np.uint64)
        for step in range(words_per_shingle):
            there = first + step
            inside = there < own[text[first] + 1]
            word = np.where(inside, words[np.minimum(there, max(len(words) - 1, 0))], np.uint64(step))
            shingles = mixed(shingles * np.uint64(3) + word)
        order = np.lexsort((shingles, text[first]))
        shingles, text = shingles[order], text[first][order]
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
        yield row, shingles[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _seeds() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(41)
    return draw.integers(1, 2**32, SAMPLES, np.uint32), draw.integers(0, 2**31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)


def _signatures(batches: Iterator[pa.RecordBatch], words_per_shingle: int) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit key, band keys and odd sketch of every text's set."""
    flips, factors = _seeds()
    for batch in batches:
        for row, shingles, own in shingle_sets(batch.column("text"), words_per_shingle):
            n_texts, filled = len(own) - 1, np.diff(own) > 0
            at = own[:-1][filled]
            low = (shingles >> np.uint64(16)).astype(np.uint32)
            samples = np.zeros((SAMPLES, n_texts), np.uint32)
            keys = np.zeros((2, n_texts), np.uint64)
            if len(at):
                for i in range(SAMPLES):
                    value = (low ^ flips[i]) * factors[i]
                    samples[i, filled] = np.minimum.reduceat(value ^ (value >> np.uint32(15)), at)
                keys[0, filled] = np.add.reduceat(mixed(shingles), at)
                keys[1, filled] = np.bitwise_xor.reduceat(mixed(shingles + np.uint64(1)), at)
            numbered = mixed(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))[:, None])
            bands = np.zeros((BANDS, n_texts), np.uint64)
            for i in range(ROWS):
                bands = mixed(bands * np.uint64(5) + numbered[i::ROWS])
            bits = (numbered % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(n_texts) * SKETCH_BITS
            parity = np.bincount(bits.ravel(), minlength=n_texts * SKETCH_BITS) & 1
            sketch = np.packbits(parity.astype(np.uint8)).reshape(n_texts, -1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, n_texts), batch.column("text_key").slice(row, n_texts),
                    pa.array(np.diff(own)), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                    pa.array(list(bands.T.view(np.int64)) if n_texts else [], pa.list_(pa.int64())),
                    pa.array([s.tobytes() for s in sketch], pa.binary()),
                ],
                ["doc_id", "text_key", "n_shingles", "key_a", "key_b", "bands", "sketch"],
            )


def _search(n: int, linked) -> tuple[np.ndarray, np.ndarray]:
    """Grow groups along links: each member found and the one it was found from.

    ``linked(i, others)`` tells which of ``others`` are linked with ``i``; members already found are not asked again.
    """
    left, children, parents = np.arange(n), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            near = linked(i, left)
            found, left = left[near], left[~near]
            children.append(found)
            parents.append(np.full(len(found), i))
            queue.extend(found)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(none + children), np.concatenate(none + parents)


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between possibly similar sets of each band chunk; rows come sorted by ``band`` and ``chunk``."""

    def links(table: pa.Table) -> pa.RecordBatch:
        band, chunk, ids = (table[c].to_numpy() for c in ("band", "chunk", "set_id"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        change = np.flatnonzero((band[1:] != band[:-1]) | (chunk[1:] != chunk[:-1])) + 1
        first, last = np.concatenate([[0], change]), np.concatenate([change, [len(ids)]])
        pair = first[last - first == 2]
        similar = np.bitwise_count(sketch[pair] ^ sketch[pair + 1]).sum(axis=1) <= MOST_BITS
        a, b = [ids[pair[similar]]], [ids[pair[similar] + 1]]
        for start, stop in zip(first[last - first > 2], last[last - first > 2], strict=True):
            own = sketch[start:stop]
            child, parent = _search(
                stop - start, lambda i, others: np.bitwise_count(own[others] ^ own[i]).sum(axis=1) <= MOST_BITS
            )
            a.append(ids[start + child])
            b.append(ids[start + parent])
        return pa.RecordBatch.from_pydict({"src": np.concatenate(a), "dst": np.concatenate(b)})

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        band, chunk = table["band"].to_numpy(), table["chunk"].to_numpy()
        # The last chunk may go on in the next batch.
        inner = np.flatnonzero((band != band[-1]) | (chunk != chunk[-1])) if len(band) else []
        done = int(inner[-1]) + 1 if len(inner) else 0
        if done:
            yield links(table.slice(0, done))
        held = table.slice(done)
    if held is not None and held.num_rows:
        yield links(held)


def _confirm(members: pa.Table, words_per_shingle: int) -> pa.Table:
    """Links between texts of a cluster whose full sets are similar enough."""
    members = members.take(np.unique(members["set_id"].to_numpy(), return_index=True)[1])
    ids = members["set_id"].to_numpy()
    parts = list(shingle_sets(members["text"].combine_chunks(), words_per_shingle))
    shingles = np.unique(np.concatenate([s for _, s, _ in parts]), return_inverse=True)[1]
    sizes = np.concatenate([np.diff(own) for _, _, own in parts])
    start = np.cumsum(sizes) - sizes
    mark = np.zeros(int(shingles.max(initial=0)) + 1, np.int64)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        # Only sets of a similar size can be similar.
        near = (sizes[others] * 100 >= SIMILAR * sizes[i]) & (sizes[i] * 100 >= SIMILAR * sizes[others])
        asked = others[near]
        if len(asked):
            mark[shingles[start[i] : start[i] + sizes[i]]] = 1
            step = np.cumsum(sizes[asked]) - sizes[asked]
            at = np.arange(int(sizes[asked].sum())) + np.repeat(start[asked] - step, sizes[asked])
            both = np.add.reduceat(mark[shingles[at]], step)
            mark[shingles[start[i] : start[i] + sizes[i]]] = 0
            near[near] = 100 * both >= SIMILAR * (sizes[i] + sizes[asked] - both)
        return near

    child, parent = _search(len(ids), linked)
    return pa.table({"src": ids[child], "dst": ids[parent]})


def _chunks(order: Column, n: Column, chunks: Column) -> Column:
    """The chunks that a member of a group of ``n`` belongs to: one by its hash, or all if it is one of about ``SHARED``."""
    in_all = (chunks > 1) & (F.pmod(order, n) < SHARED)
    return F.when(in_all, F.sequence(F.lit(0).cast("long"), chunks - 1)).otherwise(F.array(F.pmod(order, chunks)))


def _parts(n: Column, size: Column) -> Column:
    """How many chunks hold ``n`` sets with ``size`` shingles to compare."""
    return F.ceil(F.greatest(n / CHUNK, size / CHUNK_SHINGLES))


def _across(grouped: DataFrame, whole: str, order: Column) -> tuple[DataFrame, DataFrame]:
    """Let all members outside the largest group of each cut ``whole`` meet every member of it.

    ``grouped`` has ``set_id``, ``whole``, ``n_shingles`` (to compare), ``parts`` and ``own``, the group of a member.  Returns the members of every
    ``whole`` with several groups, and the same with the pairs of ``chunk`` and ``apart`` in which they meet.
    """
    largest = (
        grouped.groupBy(whole, "own").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
        .groupBy(whole).agg(
            F.max_by("own", F.struct("n", "own")).alias("main"), (F.sum("n") - F.max("n")).alias("n_apart"),
            (F.sum("size") - F.max_by("size", F.struct("n", "own"))).alias("size_apart"),
        )
        .where("n_apart > 0")
        .select(whole, "main", _parts(F.col("n_apart"), F.col("size_apart")).alias("parts_apart"))
    )
    split = grouped.join(largest, whole)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asked = split.select("set_id", whole, F.pmod(order, "parts").alias("chunk"), every("parts_apart").alias("apart"))
    apart = split.where("own != main").select("set_id", whole, every("parts").alias("chunk"), F.pmod(order, "parts_apart").alias("apart"))
    return split, asked.unionByName(apart)


def _nodes(links: DataFrame) -> DataFrame:
    return links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()


def _clusters(banded: DataFrame, shared: DataFrame, sketches: DataFrame) -> DataFrame:
    """``set_id`` and ``cluster`` of all sets that may be similar to another one.

    ``banded`` has the ``band`` keys of each ``set_id``, ``shared`` those that ``n`` sets have, ``sketches`` the ``sketch`` of each ``set_id``.
    """

    def sifted(rows: DataFrame, *keys: str) -> DataFrame:
        dealt = rows.join(sketches, "set_id").select("band", F.xxhash64(*keys).alias("chunk"), "set_id", "sketch")
        dealt = dealt.repartition("band", "chunk").sortWithinPartitions("band", "chunk", "set_id")
        return written(dealt.mapInArrow(_sift, "src bigint, dst bigint").where("src != dst").distinct(), "possible-links")

    def connected(links: DataFrame) -> DataFrame:
        found = connected_components(_nodes(links), links)
        return written(found.select(F.col("node").alias("set_id"), F.col("label").alias("cluster")), "possible-clusters")

    order = F.xxhash64("set_id", "band")
    dealt = banded.join(shared.withColumn("parts", F.ceil(F.col("n") / CHUNK)), "band")
    possible = sifted(dealt.withColumn("chunk", F.explode(_chunks(order, F.col("n"), F.col("parts")))), "chunk")
    clusters = connected(possible)
    if shared.where(F.col("n") > CHUNK).isEmpty():
        return clusters
    # Sets of a cut band may be similar although no chunk of it, and no other band, brought them together.
    grouped = written(
        dealt.where("parts > 1").join(clusters, "set_id", "left")
        .select("set_id", "band", F.lit(0).alias("n_shingles"), "parts", F.coalesce("cluster", "set_id").alias("own")),
        "cut-bands",
    )
    across = sifted(_across(grouped, "band", order)[1], "chunk", "apart")
    return clusters if across.isEmpty() else connected(possible.unionByName(across).distinct())


def _confirmed_groups(members: DataFrame, texts: DataFrame, words_per_shingle: int) -> DataFrame:
    """``node`` and ``label`` of all texts with a confirmed link inside their cluster.

    ``members`` has ``set_id``, ``cluster`` and ``n_shingles``, ``texts`` has ``set_id`` and ``text``.
    """

    def confirm(rows: DataFrame, *keys: str) -> DataFrame:
        compare = lambda table: _confirm(table, words_per_shingle)
        return rows.join(texts, "set_id").groupBy(*keys).applyInArrow(compare, "src bigint, dst bigint")

    order = F.xxhash64("set_id")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    cut = members.join(sizes.withColumn("parts", _parts(F.col("n"), F.col("size"))), "cluster")
    chunked = cut.select("set_id", "cluster", F.explode(_chunks(order, F.col("n"), F.col("parts"))).alias("chunk"))
    links = written(confirm(chunked, "cluster", "chunk"), "links")
    groups = written(connected_components(_nodes(links), links), "groups")

    # Only clusters that were cut can miss a link, and only one between two of their groups.
    grouped = written(
        cut.where("parts > 1").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("set_id", "cluster", "n_shingles", "parts", F.coalesce("label", "set_id").alias("own")),
        "cut-clusters",
    )
    split, meetings = _across(grouped, "cluster", order)
    across = written(confirm(meetings, "cluster", "chunk", "apart"), "links-across")
    if across.isEmpty():
        return groups
    # Links across the cut join whole groups, so only the groups are searched again.
    group_of = lambda end: split.select(F.col("set_id").alias(end), F.col("own").alias(f"{end}_group"))
    between = (
        across.join(group_of("src"), "src").join(group_of("dst"), "dst")
        .select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")).where("src != dst").distinct()
    )
    between = written(between, "links-between-groups")
    joined = connected_components(_nodes(between), between).select(F.col("node").alias("label"), F.col("label").alias("joined"))
    members = groups.unionByName(split.select(F.col("set_id").alias("node"), F.col("own").alias("label"))).distinct()
    return members.join(joined, "label", "left").select("node", F.coalesce("joined", "label").alias("label"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` (the smallest id in reach) of every row of ``docs``.

    Ids are integers.  Texts that are null or hold no word have no shingles and are linked with nothing.  Rows that repeat
    an id and its text are linked like any equal texts; rows with a null id stay alone, with a null component.
    """
    signed = written(
        docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
            lambda batches: _signatures(batches, words_per_shingle),
            "doc_id bigint, text_key bigint, n_shingles bigint, key_a bigint, key_b bigint, bands array<bigint>, sketch binary",
        ),
        "signatures",
    )
    grouped = signed.where("n_shingles > 0 and doc_id is not null")
    # One representative for each distinct set: its smallest id.
    sets = written(
        grouped.groupBy("key_a", "key_b")
        .agg(F.min("doc_id").alias("set_id"), F.min_by("text_key", "doc_id").alias("set_text"), F.first("n_shingles").alias("n_shingles")),
        "sets",
    )
    same_set = ["doc_id", "text_key"]
    chosen = grouped.join(sets.select(F.col("set_id").alias("doc_id"), F.col("set_text").alias("text_key")), same_set, "left_semi")
    banded = chosen.select(F.col("doc_id").alias("set_id"), F.explode(F.array_distinct("bands")).alias("band"))
    shared = written(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "bands")
    clusters = _clusters(banded, shared, chosen.select(F.col("doc_id").alias("set_id"), "sketch").dropDuplicates(["set_id"]))
    touched = clusters.select("set_id")
    members = written(clusters.join(sets.select("set_id", "n_shingles").dropDuplicates(["set_id"]), "set_id"), "clusters")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("set_id"), text_key().alias("set_text"), "text").join(
        sets.select("set_id", "set_text").join(touched, "set_id"), ["set_id", "set_text"], "left_semi"
    ).dropDuplicates(["set_id"])
    labels = _confirmed_groups(members, texts.select("set_id", "text"), words_per_shingle)
    component = F.when(F.col("n_shingles") > 0, F.coalesce("label", "set_id")).otherwise(F.col("doc_id"))
    return (
        signed.join(sets.select("key_a", "key_b", "set_id"), ["key_a", "key_b"], "left")
        .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("doc_id", "text_key", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    )


def one_of_each(docs: DataFrame, words_per_shingle: int = SHINGLE) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group, with all their columns; one row of an id and text that repeat."""
    kept = (
        near_duplicates(docs, words_per_shingle).where("doc_id is null or doc_id = component_id").select("doc_id", "text_key").distinct()
    )
    key = text_key()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]) & (key == kept["text_key"]), "left_semi")
