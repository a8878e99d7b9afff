"""A hidden Markov language model of whole texts, trained by Baum-Welch over the full corpus.

A text is its words in lower case and one end token.  Latent states emit word classes (hashed last
letters, which carry grammar and language), and a class emits its words by their counts in
the training texts, so any vocabulary fits while the latent part stays one small table.

The corpus is first written as blocks of encoded texts.  Each training pass computes expected
counts block by block, and Spark sums them, until the likelihood of the training texts settles.  Word
counts come from a shuffle by word and go back to the blocks that hold the word, so no task or driver
holds the whole vocabulary.  Blocks are dealt into groups for that, and a word is counted in each group
first: one that every block holds meets about the square root of their number at a time.
A scaled forward recursion over all words of a text then gives its exact likelihood.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.llm.tables import written
from catalog_analytics.llm.text import byte_set, lower_table, pieces, run_hashes, runs

STATES = 8
CLASSES = 4_096
END = CLASSES
#: Letters at the end of a word that make its class.
ENDING = 3
#: Training ends with the pass that raises the mean log likelihood of a token (in nats) by less.
SETTLED = 0.002
#: Training reads texts in stretches of so many tokens, neighbours sharing one; scoring reads them whole.
STRETCH = 128
#: Stretches read side by side.
ABREAST = 4_096
BLOCK_BYTES = 1 << 23
#: Tasks hold all blocks of a file in memory as they write or read it.
BLOCKS_PER_FILE = 2
#: Added to every word count, and to that of one unknown word.
SMOOTHING = 0.1

_BLOCKS = (
    "block bigint, doc_id array<{id}>, learn array<boolean>, bounds binary, tokens binary, words binary, classes binary, n_learn binary"
)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as positions in their block's own list of distinct words."""
    kind = np.ones(256, np.uint8)
    kind[byte_set(" ", range(9, 14))] = 0
    for batch in batches:
        for row, _, block_bounds in pieces(batch.column("text"), BLOCK_BYTES):
            n_texts = len(block_bounds) - 1
            words, classes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint16)], []
            for _, data, bounds in pieces(batch.column("text").slice(row, n_texts)):
                starts, ends, own = runs(kind[data], bounds)
                lowered = lower_table()[data]
                words.append(run_hashes(lowered, starts, ends))
                endings = run_hashes(lowered, np.maximum(starts, ends - ENDING), ends)
                classes.append((endings % np.uint64(CLASSES)).astype(np.uint16))
                counts.append(np.diff(own))
            listed, first, tokens = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
            learn = batch.column("learn").slice(row, n_texts)
            chosen = np.repeat(learn.to_numpy(zero_copy_only=False).astype(bool), np.concatenate(counts))
            binary = lambda values, dtype: pa.array([values.astype(dtype).tobytes()], pa.binary())
            ids = batch.column("doc_id").slice(row, n_texts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([uuid.uuid4().int >> 65]), pa.ListArray.from_arrays([0, n_texts], ids),
                    pa.ListArray.from_arrays([0, n_texts], learn),
                    binary(np.concatenate([[0], np.cumsum(np.concatenate(counts))]), np.int64), binary(tokens, np.int32),
                    binary(listed, np.uint64), binary(np.concatenate(classes)[first], np.uint16),
                    binary(np.bincount(tokens[chosen], minlength=len(listed)), np.int32),
                ],
                ["block", "doc_id", "learn", "bounds", "tokens", "words", "classes", "n_learn"],
            )


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, words, classes, n in zip(*(batch.column(c).to_pylist() for c in ("block", "words", "classes", "n_learn")), strict=True):
            words = np.frombuffer(words, np.int64)
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(words), block), "place": np.arange(len(words), dtype=np.int32), "word": words,
                "class": np.frombuffer(classes, np.uint16).astype(np.int32), "n": np.frombuffer(n, np.int32).astype(np.int64),
            })


def _class_sequence(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a block as one sequence of word classes, each closed by the end class, and their bounds."""
    bounds = np.frombuffer(row["bounds"], np.int64)
    classes = np.frombuffer(row["classes"], np.uint16)[np.frombuffer(row["tokens"], np.int32)]
    return np.insert(classes, bounds[1:], END), bounds + np.arange(len(bounds))


def _stretches(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First token and length of stretches that cover every move inside each text, and which of them begin one."""
    sizes = np.diff(bounds)
    count = np.maximum(1, -(-(sizes - 1) // (STRETCH - 1)))
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    first = np.repeat(bounds[:-1], count) + place * (STRETCH - 1)
    return first, np.minimum(STRETCH, np.repeat(bounds[1:], count) - first), place == 0


def _expected_counts(
    model: tuple[np.ndarray, np.ndarray, np.ndarray], classes: np.ndarray, first: np.ndarray, length: np.ndarray, begins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One forward-backward pass over stretches, longest first: expected starts, moves and emissions, and the log likelihood.

    A stretch that goes on from another one enters with the usual mix of states, and its first token counts only there.
    """
    start, moves, emit = model
    usual = np.linalg.matrix_power(moves.astype(np.float64), 64)[0].astype(np.float32)
    running = np.searchsorted(-length, -np.arange(int(length[0])))  # stretches longer than t
    state = np.where(begins[:, None], start, usual)
    forward, scales = [], []
    for t, n in enumerate(running):
        state = (state if t == 0 else state[:n] @ moves) * emit[classes[first[:n] + t]]
        scales.append(state.sum(axis=1, keepdims=True))
        state = state / scales[t]
        forward.append(state)
    moved = np.zeros(moves.shape)
    after = np.ones((running[-1], len(start)), np.float32)
    for t in range(len(running) - 1, 0, -1):
        n = running[t]
        ahead = emit[classes[first[:n] + t]] * after / scales[t]
        moved += forward[t - 1][:n].T @ ahead
        after = np.ones((running[t - 1], len(start)), np.float32)
        after[:n] = ahead @ moves.T
        forward[t - 1] = forward[t - 1] * after  # now the probability of each state
    forward[0], scales[0] = forward[0][begins], scales[0][begins]
    cells = np.concatenate([classes[first[begins]], *(classes[first[:n] + t] for t, n in enumerate(running) if t)])
    held = np.concatenate(forward)
    emitted = np.stack([np.bincount(cells, held[:, s], minlength=len(emit)) for s in range(len(start))], axis=1)
    return forward[0].sum(axis=0), moved * moves, emitted, np.log(np.concatenate(scales)).sum(axis=0, dtype=np.float64)


def train(blocks: DataFrame, states: int = STATES, settled: float = SETTLED, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, move and emission probabilities by Baum-Welch over all texts marked ``learn``.

    Every pass raises the likelihood of these texts; the one that raises it by less than ``settled`` a token is the last.
    """
    draw = np.random.default_rng(seed)
    start = np.full(states, 1 / states, np.float32)
    moves = (np.full((states, states), 0.3 / states) + 0.7 * np.eye(states)).astype(np.float32)
    emit = draw.dirichlet(np.full(states, 2.0), CLASSES + 1).astype(np.float32)
    emit /= emit.sum(axis=0)
    shapes = [start.shape, moves.shape, emit.shape, (1,)]
    reached, gain = -np.inf, np.inf

    while gain >= settled:
        model = (start, moves, emit)

        def expect(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            total = [np.zeros(shape) for shape in shapes]
            for batch in batches:
                for at in range(batch.num_rows):
                    row = batch.slice(at, 1).to_pylist()[0]
                    classes, bounds = _class_sequence(row)
                    first, length, begins = _stretches(bounds)
                    learn = np.repeat(np.asarray(row["learn"], bool), np.diff(np.append(np.flatnonzero(begins), len(begins))))
                    order = np.flatnonzero(learn)[np.argsort(-length[learn], kind="stable")]
                    for some in np.split(order, range(ABREAST, len(order), ABREAST)) if len(order) else []:
                        found = _expected_counts(model, classes, first[some], length[some], begins[some])
                        for sums, part in zip(total, found, strict=True):
                            sums += part
            flat = np.concatenate([t.ravel() for t in total])
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(flat)), "n": flat})

        counts = (
            blocks.select("learn", "bounds", "tokens", "classes").mapInArrow(expect, "cell bigint, n double")
            .groupBy("cell").agg(F.sum("n").alias("n")).toPandas()  # one row per model parameter
        )
        sizes = [int(np.prod(shape)) for shape in shapes]
        flat = np.zeros(sum(sizes))
        flat[counts.cell] = counts.n
        starts, moved, emitted, likelihood = (p.reshape(s) for p, s in zip(np.split(flat, np.cumsum(sizes)[:-1]), shapes, strict=True))
        mean = likelihood[0] / max(emitted.sum(), 1)
        reached, gain = mean, mean - reached
        start = (starts + 1) / (starts + 1).sum()
        moves = (moved + 1) / (moved + 1).sum(axis=1, keepdims=True)
        emit = emitted + 0.05 + 0.01 * emitted.mean(axis=1, keepdims=True)  # no class is impossible in any state
        emit /= emit.sum(axis=0)
        start, moves, emit = (m.astype(np.float32) for m in (start, moves, emit))
    return start, moves, emit


def _log_likelihoods(model: tuple[np.ndarray, np.ndarray, np.ndarray], classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The log10 probability of each text's class sequence, all texts advanced together, longest first."""
    start, moves, emit = (m.astype(np.float64) for m in model)
    order = np.argsort(bounds[:-1] - bounds[1:], kind="stable")
    first, length = bounds[:-1][order], np.diff(bounds)[order]
    total = np.zeros(len(order))
    state = np.broadcast_to(start, (len(order), len(start)))
    running = np.searchsorted(-length, -np.arange(int(length.max(initial=0))))  # texts longer than t
    for t, n in enumerate(running):
        state = (state[:n] if t == 0 else state[:n] @ moves) * emit[classes[first[:n] + t]]
        scale = state.sum(axis=1)
        total[:n] += np.log10(scale)
        state = state / scale[:, None]
    found = np.empty(len(order))
    found[order] = total
    return found


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``), training on those that ``learn`` marks.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word counts alone) and ``score`` (by the model).  A null text is empty: only its end is scored.  Without any
    training text every token is unknown.
    """
    kind = dict(docs.dtypes)["doc_id"]
    blocks = written(
        docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(_encode, _BLOCKS.format(id=kind)),
        "text-blocks", BLOCKS_PER_FILE,
    )
    found = (
        blocks.select("block", "words", "classes", "n_learn")
        .mapInArrow(_word_counts, "block bigint, place int, word bigint, class int, n bigint")
        .withColumn("dealt", F.pmod("block", F.lit(math.isqrt(blocks.count()) + 1)))
    )
    by_word = Window.partitionBy("word")
    totals = (
        found.groupBy("word", "dealt").agg(F.sum("n").alias("n"), F.min("block").alias("block"))
        .select("word", "dealt", F.sum("n").over(by_word).alias("total"), F.min("block").over(by_word).alias("first_block"))
        .where("total > 0")
    )
    known = written(
        found.join(totals, ["word", "dealt"])
        .select("block", "place", "class", "total", (F.col("block") == F.col("first_block")).alias("first")),
        "word-counts",
    )
    per_class = known.where("first").groupBy("class").agg(F.sum("total").alias("n"), F.count("*").alias("types")).toPandas()
    n_texts = blocks.select(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    train_tokens = int(per_class.n.sum()) + n_texts
    n_types = int(per_class.types.sum()) + (n_texts > 0)
    mass = np.full(CLASSES + 1, SMOOTHING)
    mass[per_class["class"]] += per_class.n + SMOOTHING * per_class.types
    whole = train_tokens + SMOOTHING * (n_types + 1)
    model = train(blocks)

    def score(block: pa.Table, prices: pa.Table) -> pa.Table:
        parts = []
        for row in block.to_pylist():
            count = np.zeros(len(row["words"]) // 8)
            count[prices["place"].to_numpy()] = prices["total"].to_numpy()
            tokens, bounds = np.frombuffer(row["tokens"], np.int32), np.frombuffer(row["bounds"], np.int64)
            weight = np.log10(count + SMOOTHING)
            within = weight - np.log10(mass[np.frombuffer(row["classes"], np.uint16)])
            per_text = lambda values: (s := np.concatenate([[0.0], np.cumsum(values[tokens])]))[bounds[1:]] - s[bounds[:-1]]
            n_tokens = np.diff(bounds) + 1
            base = per_text(weight) + np.log10(n_texts + SMOOTHING) - n_tokens * np.log10(whole)
            found = _log_likelihoods(model, *_class_sequence(row)) + per_text(within)
            n_known = np.rint(per_text((count > 0).astype(float))).astype(np.int64) + (n_texts > 0)
            parts.append(pa.table({
                "doc_id": pa.array(row["doc_id"], block.schema.field("doc_id").type.value_type),
                "n_tokens": n_tokens, "n_known": n_known, "base_score": base, "score": found,
            }))
        return pa.concat_tables(parts)

    scored = blocks.groupBy("block").cogroup(known.select("block", "place", "total").groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))
