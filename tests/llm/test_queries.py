"""The queries over a folder of tables, with odd rows in them, against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from catalog_analytics.llm import queries

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    return {r.doc_id: r for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def vectors(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    sound = [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    return {r.vec_id: ([math.floor(256 * x) for x in r.embedding], r.label) for r in sound}


def rows_of(query, spark, folder, key="doc_id"):
    return {r[key]: r for r in query(spark, folder).collect()}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def held_out(doc_id, parts, remainder):
    return zlib.crc32(str(doc_id).encode()) % parts == remainder


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_spans(spark, odd_dir, docs):
    patterns = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16),
    }
    got = rows_of(queries.secret_spans, spark, odd_dir)
    for i, row in docs.items():
        spans = [
            (m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(patterns.values())
            for m in re.finditer(pattern, row.text or "") if len(m[group]) >= least
        ]
        listed = [f"{list(patterns)[k]}:{start}:{end}" for start, k, end in sorted(spans)]
        counts = Counter(k for _, k, _ in spans)
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex, got[i].base_sha256) == (counts[0], counts[1], counts[2], sha(",".join(listed)))
        assert set(listed) <= set(got[i].spans.split(",")) | {""}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_spans(spark, odd_dir, docs):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 8 <= len(d) <= 15),
    }
    got = rows_of(queries.personal_data_spans, spark, odd_dir)
    assert got.keys() == docs.keys()
    for i, row in docs.items():
        spans = [
            (kind, m.start(), m.end()) for kind, (pattern, holds) in patterns.items()
            for m in re.finditer(pattern, row.text or "") if holds(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        counts = Counter(kind for kind, *_ in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert [got[i][f"n_{kind}"] for kind in patterns] == [counts[kind] for kind in patterns] and got[i].base_sha256 == sha(listed)


def test_source_mix(spark, odd_dir, docs):
    got = rows_of(queries.source_mix, spark, odd_dir)
    sizes = {i: len(re.findall(WORD, row.text or "")) for i, row in docs.items()}
    whole = Counter()
    for i, row in docs.items():
        whole[row.source] += sizes[i]
    order = sorted(whole, key=lambda s: (s is None, s))
    weight = {source: (5, 2, 1)[n % 3] for n, source in enumerate(order)}
    target, capped = {}, set()
    while True:  # what sources above three times their size leave over goes to the others
        left = sum(whole.values()) - sum(3 * whole[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        target = {s: 3 * whole[s] if s in capped else left * weight[s] / free for s in order}
        over = {s for s in order if s not in capped and target[s] > 3 * whole[s]}
        if not over:
            break
        capped |= over
    taken = Counter()
    for i, row in docs.items():
        taken[row.source] += got[i].taken
        assert (got[i]["size"], got[i].source_size) == (sizes[i], whole[row.source]) and got[i].taken <= 3 * sizes[i]
        assert got[i].target == pytest.approx(target[row.source])
    assert all(abs(taken[s] - target[s]) <= max(sizes.values()) for s in order)


def test_nearest_vectors(spark, odd_dir, vectors):
    want = set()
    for q in (i for i in vectors if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q][0], v)), i) for i, (v, _) in vectors.items() if i != q)
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in queries.nearest_vectors(spark, odd_dir).collect()} == want


def test_compressed_vectors(spark, odd_dir, vectors):
    got = rows_of(queries.compressed_vectors, spark, odd_dir, "vec_id")
    by_label = Counter()
    for i, (_, label) in vectors.items():
        by_label[label] += got[i].error
    assert got.keys() == vectors.keys() and len({r.codebooks_sha256 for r in got.values()}) == 1
    assert all(re.fullmatch("([0-3][0-9a-f]){16}", r.code) and r.label_error == by_label[vectors[i][1]] for i, r in got.items())


def test_near_duplicate_groups(spark, odd_dir, docs):
    sets, holders = {}, defaultdict(list)
    for i, row in docs.items():
        words = re.findall(WORD, lower(row.text))
        sets[i] = {tuple(words[n : n + 4]) for n in range(max(len(words) - 3, 1))} if words else set()
        for shingle in sets[i]:
            holders[shingle].append(i)
    label = {i: i for i in docs}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in docs:
        for j, both in Counter(j for shingle in sets[i] for j in holders[shingle] if j < i).items():
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    got = rows_of(queries.near_duplicate_groups, spark, odd_dir)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), root(i), root(i) == i) for i in docs}


def test_text_likelihoods(spark, odd_dir, docs):
    tokens = {i: [*re.findall(WORD, lower(row.text)), None] for i, row in docs.items()}  # None is the end
    seen = Counter(t for i in docs if not held_out(i, 10, 0) for t in tokens[i])
    whole = sum(seen.values())
    base = lambda words: sum(math.log10((seen[t] + 0.1) / (whole + 0.1 * (len(seen) + 1))) for t in words)
    for i, r in rows_of(queries.text_likelihoods, spark, odd_dir).items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(i, 10, 0), len(tokens[i]), sum(seen[t] > 0 for t in tokens[i]), whole)
        assert r.base_score == pytest.approx(base(tokens[i])) and r.score < 0


def test_predictions(spark, odd_dir, docs):
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    got = rows_of(queries.toxic_documents, spark, odd_dir)
    assert all(r.held_out == held_out(i, 5, 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for i, r in got.items())
    asked = [i for i in docs if got[i].held_out and toxic.get(i) is not None]
    assert sum(got[i].predicted == toxic[i] for i in asked) >= 0.9 * len(asked)
    got = rows_of(queries.languages, spark, odd_dir)
    assert all(r.held_out == held_out(i, 4, 2) and 0 <= r.score <= 1 for i, r in got.items())
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", docs[i].text or "")) for i, r in got.items())
    asked = [i for i, row in docs.items() if got[i].held_out and row.lang and got[i].lang_pred != "und"]
    assert sum(got[i].lang_pred == docs[i].lang for i in asked) >= 0.95 * len(asked)


def test_benchmark_passages(spark, odd_dir, docs):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect():
        if own := words(r.text):
            for n in range(max(len(own) - 9, 1)):
                windows[tuple(own[n : n + 10])].add(str(r.item_id))
    lengths = {len(w) for w in windows}
    got = rows_of(queries.benchmark_passages, spark, odd_dir)
    for i, row in docs.items():
        own, hit, items = words(row.text), set(), set()
        for size in lengths:
            for n in range(len(own) - size + 1):
                if found := windows.get(tuple(own[n : n + size])):
                    hit.update(range(n, n + size))
                    items |= found
        want = (len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256, got[i].contaminated) == want


def test_corpus_pipeline(spark, odd_dir, docs):
    kept = corpus_pipeline.run(spark, odd_dir)
    assert [c for c in kept.columns if c != "copy"] == next(iter(docs.values())).__fields__
    found = kept.collect()
    assert {r.doc_id for r in found} <= docs.keys() and len({r.doc_id for r in found}) > len(docs) / 2
    empty = tempfile.mkdtemp(prefix="empty-tables-")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(os.path.join(empty, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, empty).collect() == []
