"""Toxicity by comparing two Kneser-Ney models, one of toxic and one of ordinary text.

The models give each word's probability after the word before it.  Each class's pair counts are discounted, and
the rest of the probability follows the pairs of both classes together, tilted by the class's own liking for the word.
That liking comes from how many different words a word follows, discounted in the same way.  A pair counts once per text
and equal texts count once.  Discounts grow with a count's own sampling error; what is too rare
to tell the classes apart is left to the shared part and is about equally likely in both.

The log-likelihood ratio per word is taken over short passages, longer ones and the whole text.  Of passages the
worst one counts, so an insult in a long text weighs as much as in a short one.  Only sure signs enter there, as
the worst of many picks out chance; over a whole text chance evens out, so there rare words count too.
A logistic curve, fitted on labelled texts that the models did not count, weighs these ratios and turns them into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.functions.hashing import unit_hash
from catalog_analytics.llm.tables import written
from catalog_analytics.llm.text import byte_set, lower_table, mixed, pieces, run_hashes, runs

#: At most so many labelled texts of each class are used.
MOST_PER_CLASS = 5_000
#: Standard errors taken off every count; a count up to the square of this is taken off whole.
DISCOUNT = 3.0
#: The same where all words of a text are weighed together, so that even a word that follows a single other one tells something.
FAINT_DISCOUNT = 0.75
#: Words in a short and in a longer passage.
PASSAGES = (2, 8)


def word_pairs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of the word before it (0 at a text's start), and each text's range of words."""
    letters = byte_set(range(65, 91), range(97, 123), range(128, 256)).astype(np.uint8)
    starts, ends, own = runs(letters[data], bounds)
    words = run_hashes(lower_table()[data], starts, ends)
    before = np.concatenate([np.zeros(1, np.uint64), words])[: len(words)]
    before[own[:-1][own[:-1] < len(words)]] = 0
    return words, before, own


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and in how many other texts each pair of words occurs."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for row, data, bounds in pieces(batch.column("text")):
            words, before, own = word_pairs(data, bounds)
            text = np.repeat(np.arange(len(own) - 1), np.diff(own))
            pairs = _pair_hashes(before, words)
            once = np.unique(mixed(pairs) ^ text.astype(np.uint64), return_index=True)[1]
            _, first, which = np.unique(pairs[once], return_index=True, return_inverse=True)
            n, n_toxic = np.bincount(which), np.bincount(which, toxic[row + text[once]], len(first)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "before": before[once][first].view(np.int64), "word": words[once][first].view(np.int64),
                "toxic": n_toxic, "plain": n - n_toxic,
            })


def _pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before) ^ words


@dataclass
class Ratios:
    """Log ratios of the toxic to the ordinary model by hash, and that of all other hashes."""

    keys: np.ndarray
    values: np.ndarray
    other: float = 0.0

    def __post_init__(self) -> None:
        order = np.argsort(self.keys)
        self.keys, self.values = self.keys[order], self.values[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ratio of each key, and whether it is listed."""
        if not len(self.keys):
            return np.full(len(keys), self.other), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        listed = self.keys[at] == keys
        return np.where(listed, self.values[at], self.other), listed


@dataclass
class Models:
    """Ratios of words by sure signs and by all signs, of words before as far as they change what follows, and of pairs."""

    words: Ratios
    faint: Ratios
    before: Ratios
    pairs: Ratios


def _word_chances(follows: pd.DataFrame, discount: float) -> tuple[dict[str, np.ndarray], dict[str, float]]:
    """How much likelier each class makes a word than both together do, for listed words and for all others."""
    liking, rest = {}, {}
    shared = follows.both.to_numpy(float) / max(follows.both.sum(), 1)
    for c in ("toxic", "plain"):
        n = follows[c].to_numpy(float)
        kept = np.maximum(n - discount * np.sqrt(n), 0)
        size = max(n.sum(), 1)
        rest[c] = max(1 - kept.sum() / size, 1e-6)
        liking[c] = kept / size / shared + rest[c]
    return liking, rest


def _models(pairs: DataFrame) -> Models:
    """Compare the models that the pair counts of both classes give.

    The driver gets the sample's distinct words, and of its pairs only those above the discount in a class: fewer than
    all pairs in its texts / ``DISCOUNT`` squared.
    """
    hashes = lambda column: column.to_numpy(np.int64).view(np.uint64)
    follows = (
        pairs.groupBy("word")
        .agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("plain") > 0).alias("plain"), F.count("*").alias("both"))
        .toPandas()
    )
    words, log_ratio = hashes(follows.word), lambda of: np.log(of["toxic"] / of["plain"])
    faint, faint_rest = _word_chances(follows, FAINT_DISCOUNT)
    liking, rest = _word_chances(follows, DISCOUNT)

    kept = {f"kept_{c}": F.greatest(F.col(c) - DISCOUNT * F.sqrt(c), F.lit(0.0)) for c in ("toxic", "plain")}
    counted = pairs.withColumns(kept)
    before = (
        counted.groupBy("before").agg(*[F.sum(c).alias(c) for c in ("toxic", "plain", *kept)])
        .where("kept_toxic + kept_plain > 0").toPandas()
    )
    listed = counted.where("kept_toxic + kept_plain > 0").toPandas()
    context = before.set_index("before").loc[listed.before]
    place = pd.Index(follows.word).get_indexer(listed.word)
    both = (listed.toxic + listed.plain).to_numpy(float) / (context.toxic + context.plain).to_numpy(float)
    left, chance = {}, {}
    for c in ("toxic", "plain"):
        size = np.maximum(context[c].to_numpy(float), 1)
        left[c] = np.maximum(1 - before[f"kept_{c}"].to_numpy(float) / np.maximum(before[c].to_numpy(float), 1), 1e-3)
        rest_here = np.maximum(1 - context[f"kept_{c}"].to_numpy(float) / size, 1e-3)
        chance[c] = listed[f"kept_{c}"].to_numpy(float) / size + rest_here * both * liking[c][place]
    return Models(
        Ratios(words, log_ratio(liking), float(log_ratio(rest))), Ratios(words, log_ratio(faint), float(log_ratio(faint_rest))),
        Ratios(hashes(before.before), log_ratio(left)),
        Ratios(_pair_hashes(hashes(listed.before), hashes(listed.word)), log_ratio(chance)),
    )


def _evidence(models: Models, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log ratios per word, one row per text; 0 for texts without words.

    They are those of the worst short passage by single words, of the worst passage of each length by words after the
    word before, and of the whole text by words after the word before and by single words with faint signs.
    """
    words, before, own = word_pairs(data, bounds)
    found = np.zeros((len(own) - 1, len(PASSAGES) + 3))
    filled = np.diff(own) > 0
    if not filled.any():
        return found
    text_start, text_end = np.repeat(own[:-1], np.diff(own)), np.repeat(own[1:], np.diff(own))
    total = lambda ratios: np.concatenate([[0.0], np.cumsum(ratios)])

    def worst(sums: np.ndarray, length: int) -> np.ndarray:
        stop = np.minimum(np.arange(len(words)) + length, text_end)
        begin = np.maximum(stop - length, text_start)  # the last passages of a text reach back
        return np.maximum.reduceat((sums[stop] - sums[begin]) / (stop - begin), own[:-1][filled])

    whole = lambda sums: ((sums[own[1:]] - sums[own[:-1]]) / np.maximum(np.diff(own), 1))[filled]
    single = models.words.find(words)[0]
    paired, listed = models.pairs.find(_pair_hashes(before, words))
    after = total(np.where(listed, paired, single + models.before.find(before)[0]))
    found[filled] = np.stack(
        [worst(total(single), PASSAGES[0]), *[worst(after, n) for n in PASSAGES], whole(after), whole(total(models.faint.find(words)[0]))],
        axis=1,
    )
    return found


def _ratios(docs: DataFrame, models: Models) -> DataFrame:
    """``docs`` (its first column and ``text``) with the text replaced by its ``ratios``."""
    name = docs.columns[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for _, data, bounds in pieces(batch.column("text")) for row in _evidence(models, data, bounds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], [name, "ratios"])

    return docs.mapInArrow(score, f"{name} {docs.dtypes[0][1]}, ratios array<double>")


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and intercept by Newton steps on the weighted likelihood, with a weak pull to 0."""
    inputs = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        gradient = inputs.T @ (weight * (y - p)) - 1e-2 * beta
        step = np.linalg.solve((inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(len(beta)), gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta[:-1], float(beta[-1])


def toxicity(docs: DataFrame, labelled: DataFrame, seed: int = 3) -> DataFrame:
    """``score`` (probability of being toxic), ``predicted`` and ``ratio`` for every row of ``docs``, with its ``doc_id``.

    ``ratio`` is the mean of the text's log-likelihood ratios per word, as the fitted curve weighs them.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1) of the documents to learn from; other labels are ignored.  Null and
    empty texts score like a text without any telling word.  If a class is missing, every score is near the share of toxic labels;
    without any label, or none left to fit the curve on, it is next to 0.
    """
    known = labelled.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    rate = {c: min(1.0, MOST_PER_CLASS / max(sizes.get(c, 0), 1)) for c in (0, 1)}
    wanted = F.when(F.col("toxic") == 1, rate[1]).otherwise(rate[0])
    chosen = written(known.where(unit_hash("doc_id", seed) < wanted).withColumn("fits", unit_hash("doc_id", seed + 1) < 0.25), "toxicity-labels")
    sample = written(docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "fits", "text"), "toxicity-sample")
    pairs = written(
        sample.where("not fits").select("toxic", "text").distinct()
        .mapInArrow(_count_pairs, "before bigint, word bigint, toxic bigint, plain bigint")
        .groupBy("before", "word").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")),
        "toxicity-pairs",
    )
    models = _models(pairs)
    fitted = _ratios(sample.where("fits").select("toxic", "text"), models).toPandas()
    weight = np.where(fitted.toxic == 1, 1 / rate[1], 1 / rate[0])  # as if no class had been thinned out
    slopes, intercept = np.zeros(len(PASSAGES) + 3), -30.0  # nothing to go by: no text counts as toxic
    if len(fitted):
        slopes, intercept = _logistic(np.stack(fitted.ratios), fitted.toxic.to_numpy(float), weight)
    slope = float(np.abs(slopes).sum())
    shares = slopes / slope if slope else np.full(len(slopes), 1 / len(slopes))
    ratio = sum(F.col("ratios")[i] * float(share) for i, share in enumerate(shares))
    score = 1 / (1 + F.exp(-(F.col("ratio") * slope + intercept)))
    return (
        _ratios(docs.select("doc_id", "text"), models).withColumn("ratio", ratio)
        .select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "ratio")
    )
