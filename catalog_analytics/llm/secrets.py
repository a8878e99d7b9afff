"""Find secrets in texts: fixed patterns, and a conditional random field that learns from them.

The patterns find assigned passwords and tokens, access keys, and long hexadecimal strings.  A
linear-chain conditional random field then tags every token as the begin, inside or outside of a
secret, from the token's shape, the words beside it and the make-up of its text, and adds what the
patterns miss, such as a mixed-case key after an unlisted name.  It is trained on a bounded sample
in which the patterns' own finds are the secrets; half of the training windows have their
neighbouring words hidden, so that shape alone can tell.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.llm.tables import written
from catalog_analytics.llm.text import byte_set, lower_table, pieces, run_hashes, runs

#: Kind of secret, its pattern, the group whose length counts, and that group's least length.
PATTERNS = (
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
KINDS = tuple(kind for kind, *_ in PATTERNS)
#: What a text with a long enough find of each kind holds, for Spark's own search.
HOLDS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    "access": "AKIA[A-Z0-9]{14}",
    "hex": "[0-9a-f]{16}",
}
#: What the field adds.
LEARNED = "learned"
#: So many texts with each kind of secret, and as many others, train the field.
SAMPLE = 400
WINDOW = 24
#: Windows that are trained on at once.
SLICE = 1_024
OUTSIDE, BEGIN, INSIDE = range(3)
#: Weights by feature and tag, and by pair of neighbouring tags.
Model = tuple[np.ndarray, np.ndarray] | None

#: Number of values of each token feature: length, alternation of letters and digits, characters
#: used, punctuation mark, words before and after by distance, and the text's make-up.
FEATURE_SIZES = (12, 6, 16, 64, 512, 512, 512, 512, 64)
NEIGHBOURS = {4: -1, 5: -2, 6: -3, 7: 1}


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """All finds of ``PATTERNS`` as (start, index of kind, end), in order; offsets are characters.

    Each pattern takes the leftmost matches that do not overlap, then drops those that are too short.
    """
    found = []
    for index, (_, pattern, group, least) in enumerate(PATTERNS):
        flags = re.IGNORECASE | re.ASCII if group else 0
        found += [(m.start(), index, m.end()) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return sorted(found)


def maybe_secret(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Texts that any of ``PATTERNS`` might match: those with a long hexadecimal run, or one of the other patterns' words."""
    hexadecimal = byte_set("0123456789abcdef").astype(np.uint8)
    starts, ends, own = runs(hexadecimal[data], bounds)
    long = np.concatenate([[0], np.cumsum(ends - starts >= PATTERNS[2][3])])
    maybe = long[own[1:]] > long[own[:-1]]
    whole, lowered = data.tobytes(), lower_table()[data].tobytes()
    for where, part in ((whole, b"AKIA"), (lowered, b"passw"), (lowered, b"secret"), (lowered, b"token"), (lowered, b"api")):
        at = where.find(part)
        while at >= 0:
            text = int(np.searchsorted(bounds, at, "right")) - 1
            maybe[text] = True
            at = where.find(part, int(bounds[text + 1]))
    return maybe


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens (runs of letters, digits and + / _ -, or of other marks) and their features, one column each."""
    upper, lower, digit = byte_set(range(65, 91)), byte_set(range(97, 123)), byte_set("0123456789")
    joint, beyond = byte_set("+/_-"), byte_set(range(128, 256))
    kind = np.where(upper | lower | digit | joint | beyond, 1, 2).astype(np.uint8)
    kind[byte_set(" ", range(9, 14))] = 0
    starts, ends, own = runs(kind[data], bounds)
    features = np.zeros((len(starts), len(FEATURE_SIZES)), np.int64)
    if not len(starts):
        return starts, ends, own, features
    count = lambda flags: (sums := np.concatenate([[0], np.cumsum(flags, dtype=np.int64)]))[ends] - sums[starts]
    length, is_digit = ends - starts - count((data & 0xC0) == 0x80), digit[data]  # in characters
    n_digit, is_word = count(is_digit), kind[data[starts]] == 1
    change = np.zeros(len(data), bool)
    change[1:] = is_digit[1:] != is_digit[:-1]
    change[starts] = False
    features[:, 0] = np.where(is_word, np.searchsorted((2, 4, 6, 8, 12, 16, 20, 28, 40), length, "right"), 10)
    features[:, 1] = np.searchsorted((1, 2, 4, 7), count(change), "right")
    features[:, 2] = (
        (n_digit > 0) + 2 * (count(upper[data]) > 1) + 4 * (count(lower[data]) > 0) + 8 * (count(beyond[data]) > 0)
    )
    features[:, 3] = np.where(is_word, 0, data[starts] % 63 + 1)
    words = (run_hashes(lower_table()[data], starts, np.minimum(ends, starts + 12)) % np.uint64(511)).astype(np.int64) + 1
    text = np.repeat(np.arange(len(own) - 1), np.diff(own))
    for column, step in NEIGHBOURS.items():
        there = np.arange(len(words)) + step
        inside = (there >= 0) & (there < len(words))
        inside[inside] = text[there[inside]] == text[inside]
        features[inside, column] = words[there[inside]]
    per_text = lambda values: np.bincount(text, values, minlength=len(own) - 1) / np.maximum(np.diff(own), 1)
    make_up = np.minimum(per_text(n_digit > 0) * 32, 7).astype(np.int64) * 8 + np.minimum(per_text(~is_word) * 16, 7).astype(np.int64)
    features[:, 8] = make_up[text]
    return starts, ends, own, features + np.concatenate([[0], np.cumsum(FEATURE_SIZES[:-1])])


def _expected(emission: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of every tag of every token, and how often each tag is expected to follow each other one."""
    n, length, _ = emission.shape
    chance, move = np.exp(emission - emission.max(axis=2, keepdims=True)), np.exp(moves)
    forward, scale = np.empty_like(chance), np.empty((length, n, 1))
    state = np.ones((n, 3))
    for t in range(length):
        state = (state if t == 0 else state @ move) * chance[:, t]
        scale[t] = state.sum(axis=1, keepdims=True)
        forward[:, t] = state = state / scale[t]
    pairs, after = np.zeros((3, 3)), np.ones((n, 3))
    for t in range(length - 1, 0, -1):
        ahead = chance[:, t] * after / scale[t]
        pairs += forward[:, t - 1].T @ ahead
        after = ahead @ move.T
        forward[:, t - 1] *= after
    return forward, pairs * move


def train(windows: np.ndarray, tags: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights by feature and tag, and by pair of neighbouring tags, at the highest penalised likelihood.

    ``windows`` is (window, token, feature), ``tags`` (window, token).  The gradient is what the data show less what
    forward-backward expects, summed over slices of the windows.
    """
    size = sum(FEATURE_SIZES)
    weights, moves = np.zeros((size, 3)), np.zeros((3, 3))
    moment = [np.zeros((size + 3, 3)), np.zeros((size + 3, 3))]
    for step in range(1, steps + 1):
        gradient = np.vstack([-0.1 * weights, -0.1 * moves])
        for at in range(0, len(windows), SLICE):
            part, seen = windows[at : at + SLICE], np.eye(3)[tags[at : at + SLICE]]
            expected, pairs = _expected(sum(weights[part[:, :, c]] for c in range(part.shape[2])), moves)
            gap = (seen - expected).reshape(-1, 3)
            for column in part.reshape(-1, part.shape[2]).T:
                for tag in range(3):
                    gradient[:size, tag] += np.bincount(column, gap[:, tag], size)
            gradient[size:] += np.einsum("nti,ntj->ij", seen[:, :-1], seen[:, 1:]) - pairs
        moment = [0.9 * moment[0] + 0.1 * gradient, 0.99 * moment[1] + 0.01 * gradient**2]
        change = 0.1 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
        weights, moves = weights + change[:size], moves + change[size:]
    return weights, moves


def _viterbi(emission: np.ndarray, first: np.ndarray, last: np.ndarray, moves: np.ndarray, open_end: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The best tags of the stretches ``first`` to ``last`` (exclusive), all advanced together.

    Neighbours of a stretch are outside, unless it begins or ends its text (``open_end``).
    """
    tags = np.zeros(len(emission), np.int8)
    order = np.argsort(first - last, kind="stable")  # longest first, so that those still running are a prefix
    first, length = first[order], (last - first)[order]
    starts_text, ends_text = open_end[0][order], open_end[1][order]
    score = emission[first] + np.where(starts_text[:, None], 0, moves[OUTSIDE])
    back = []
    for t in range(1, int(length.max(initial=0))):
        running = int(np.searchsorted(-length, -t))
        step = score[:running, :, None] + moves
        back.append(step.argmax(axis=1).astype(np.int8))
        score[:running] = step.max(axis=1) + emission[first[:running] + t]
    tag = (score + np.where(ends_text[:, None], 0, moves[:, OUTSIDE])).argmax(axis=1)
    for t in range(int(length.max(initial=0)) - 1, -1, -1):
        running = int(np.searchsorted(-length, -t))
        tags[first[:running] + t] = tag[:running]
        if t:
            tag[:running] = back[t - 1][np.arange(running), tag[:running]]
    return tags


def decode(features: np.ndarray, own: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The most likely tag sequence of every text.

    Where no choice of neighbouring tags could make up for another tag than outside, the tag is outside;
    only the stretches between such tokens need Viterbi's recursion.
    """
    emission = np.zeros((len(features), 3))
    for column in features.T:
        emission += weights[column]
    others = moves[:, 1:, None] + moves[None, 1:, :]  # from, tag, to
    most = max((others - (moves[:, OUTSIDE, None] + moves[None, OUTSIDE])[:, None]).max(), (moves[:, 1:] - moves[:, :1]).max(), (moves[1:] - moves[:1]).max(), 0)
    unsure = emission[:, OUTSIDE] - emission[:, 1:].max(axis=1) <= most
    first, last, _ = runs(unsure.astype(np.uint8), own)
    return _viterbi(emission, first, last, moves, (np.isin(first, own[:-1]), np.isin(last, own[1:])))


def _cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of tokens of every text, at most four around finds and two anywhere, with the kind of the find."""
    for batch in batches:
        found = {"kind": [], "features": [], "tags": []}
        for text in batch.column("text").to_pylist():
            data = np.frombuffer(text.encode(), np.uint8)
            starts, ends, _, features = tokens(data, np.array([0, len(data)]))
            if len(starts) < WINDOW:
                continue
            draw = np.random.default_rng(zlib.crc32(data))
            tag, places = np.zeros(len(starts), np.int8), {}
            first_bytes = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where each character begins
            for start, index, end in pattern_spans(text):
                if KINDS[index] == "assign":  # the value, without its name
                    start = re.compile(PATTERNS[index][1], re.IGNORECASE | re.ASCII).match(text, start).start(2)
                inside = np.flatnonzero((ends > first_bytes[start]) & (starts < first_bytes[end])) if len(places) < 4 else []
                tag[inside] = INSIDE
                tag[inside[:1]] = BEGIN
                places |= {int(at): KINDS[index] for at in inside[:1]}
            for place, kind in [*places.items(), *((int(at), None) for at in draw.integers(0, len(tag), 2))]:
                first = int(np.clip(place - draw.integers(4, WINDOW - 4), 0, len(tag) - WINDOW))
                found["kind"].append(kind)
                found["features"].append(features[first : first + WINDOW].astype(np.int16).tobytes())
                found["tags"].append(tag[first : first + WINDOW].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(found["kind"], pa.string()), *(pa.array(found[c], pa.binary()) for c in ("features", "tags"))], list(found))


def training_windows(docs: DataFrame, seed: int = 23) -> DataFrame:
    """Stretches of tokens to learn from, cut out of a bounded sample of texts: ``kind``, ``features`` and ``tags``."""
    texts = docs.select("doc_id", "text").where("text is not null")
    order = F.xxhash64(F.lit(seed), "doc_id")
    marked = written(texts.select("doc_id", *[F.col("text").rlike(HOLDS[kind]).alias(kind) for kind in KINDS]), "secret-kinds")
    first = lambda rows: rows.select("doc_id").orderBy(order, "doc_id").limit(SAMPLE)
    sample = first(marked)
    for kind in KINDS:  # each on its own, so that a common kind leaves room for a rare one
        sample = sample.union(first(marked.where(kind)))
    sample = written(sample.distinct(), "secret-sample")
    windows = texts.join(sample, "doc_id").select("text").mapInArrow(_cut_windows, "kind string, features binary, tags binary")
    return windows.distinct().orderBy("features", "tags", "kind").limit((len(KINDS) + 1) * SAMPLE * 6)


def learn(docs: DataFrame, seed: int = 23) -> Model:
    """Train on texts of ``docs`` with and without pattern finds; None if no text has one."""
    cut = written(training_windows(docs, seed), "secret-windows").toPandas()
    tags = np.frombuffer(b"".join(cut.tags), np.int8).reshape(-1, WINDOW)
    if not tags.any():
        return None
    found = np.frombuffer(b"".join(cut.features), np.int16).reshape(-1, WINDOW, len(FEATURE_SIZES))
    blank = np.concatenate([[0], np.cumsum(FEATURE_SIZES[:-1])])
    hidden = found.copy()
    hidden[:, :, list(NEIGHBOURS)] = blank[list(NEIGHBOURS)]
    return train(np.concatenate([found, hidden]), np.concatenate([tags, tags]))


def all_spans(texts: pa.Array, model: Model) -> list[list[tuple[int, int, int]]]:
    """For each text its spans as (start, index of kind, end) in order; learned ones come after all patterns."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for row, data, bounds in pieces(texts):
        for text in np.flatnonzero(maybe_secret(data, bounds)):
            found[row + text] = pattern_spans(texts[row + int(text)].as_py())
        if model is None:
            continue
        starts, ends, own, features = tokens(data, bounds)
        tags = decode(features, own, *model)
        for begin in np.flatnonzero(tags == BEGIN):
            text = int(np.searchsorted(own, begin, "right")) - 1
            stop = begin + 1
            while stop < own[text + 1] and tags[stop] == INSIDE:
                stop += 1
            first_bytes = (data[bounds[text] : ends[stop - 1]] & 0xC0) != 0x80  # one for each character
            start, end = int(first_bytes[: starts[begin] - bounds[text]].sum()), int(first_bytes.sum())
            if all(end <= s or start >= e for s, _, e in found[row + text]):
                found[row + text].append((start, len(KINDS), end))
    return [sorted(spans) for spans in found]


def find_secrets(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``spans``: structs of ``kind``, ``start`` and ``end`` for every secret in ``text``, by start.

    Offsets are characters, ends exclusive.  Pattern finds of different kinds may overlap; learned spans overlap none of
    them.  Null and empty texts have no spans, and without any pattern find in the corpus nothing is learned.
    ``known`` holds other texts to learn from; a small corpus needs them, as it would be learned by heart.
    """
    model, kinds = learn(docs if known is None else known), [*KINDS, LEARNED]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[{"kind": kinds[k], "start": s, "end": e} for s, k, e in spans] for spans in all_spans(texts, model)],
            pa.list_(span),
        )

    return docs.withColumn("spans", scan("text"))


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and other columns stay as they are.

    Overlapping spans are replaced together, once.
    """
    model = learn(docs)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, all_spans(texts, model), strict=True):
            text = text.as_py()
            if spans:
                parts, done = [], 0
                for start, _, end in spans:
                    if start >= done:
                        parts += [text[done:start], mark]
                    done = max(done, end)
                text = "".join([*parts, text[done:]])
            out.append(text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", clean("text"))
