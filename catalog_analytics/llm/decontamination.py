"""Find benchmark passages in documents by winnowed fingerprints.

A window is ``SPAN`` consecutive words of a benchmark item; an item with fewer words is one
window as a whole.  Both sides hash every run of ``GRAM`` words and keep the smallest hash of
each ``SPAN - GRAM + 1`` neighbouring runs, leftmost on ties.  Equal windows keep the
same run, so every shared window is met by a join on these fingerprints.  A hit is then
extended word by word to both sides, which drops chance matches and gives the exact words.
For items shorter than ``SPAN`` every run of their length is a fingerprint.

Only native expressions run.  Text is read once; the benchmark's fingerprints are written
first, so that Spark broadcasts them if they are small and shuffles them if not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.llm.tables import ascii_lower, let, text_key, written

SPAN = 10
GRAM = 5
#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A fingerprint's low bits hold its position, so that the leftmost of equal hashes is smallest.
POSITION_BITS = 28
REACH = SPAN - GRAM


def word_hashes(text: Column) -> Column:
    """The hashes of a text's words in order; none for null."""
    words = F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _run_hash(hashes: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(hashes, start + j) for j in range(length)])


def _winnowed(hashes: Column) -> Column:
    """Fingerprints of a text of ``SPAN`` words or more, with the words around each."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - GRAM),
        lambda i: F.shiftleft(_run_hash(hashes, i, GRAM), POSITION_BITS).bitwiseOR(i.cast("long")),
    )
    smallest = let(runs, lambda r: F.transform(
        F.sequence(F.lit(0), F.size(hashes) - SPAN),
        lambda i: F.least(*[F.get(r, i + j) for j in range(REACH + 1)]),
    ))
    edge = F.array_repeat(F.lit(0).cast("long"), REACH)
    return let(F.concat(edge, hashes, edge), lambda padded: F.transform(
        F.array_distinct(smallest),
        lambda packed: let(packed.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int"), lambda at: F.struct(
            F.lit(SPAN).alias("span"),
            F.shiftright(packed, POSITION_BITS).alias("print"),
            at.alias("at"),
            F.slice(padded, at + 1, GRAM + 2 * REACH).alias("around"),
        )),
    ))


def _whole_runs(hashes: Column, length: int) -> Column:
    """Every run of ``length`` words as a fingerprint."""
    return F.transform(F.sequence(F.lit(0), F.size(hashes) - length), lambda i: F.struct(
        F.lit(length).alias("span"),
        _run_hash(hashes, i, length).alias("print"),
        i.alias("at"),
        F.array().cast("array<bigint>").alias("around"),
    ))


def fingerprints(hashes: Column, short_spans: Sequence[int]) -> Column:
    """All fingerprints of a text: winnowed ones, and runs of each length in ``short_spans``."""
    none = F.array().cast("array<struct<span:int,print:bigint,at:int,around:array<bigint>>>")
    parts = [F.when(F.size(hashes) >= SPAN, _winnowed(hashes)).otherwise(none)]
    parts += [F.when(F.size(hashes) >= n, _whole_runs(hashes, n)).otherwise(none) for n in short_spans]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def _matching(around: Column, item: Column, item_at: Column, steps: Sequence[int]) -> Column:
    """How many of ``steps`` (offsets from the run's first word) agree before the first that does not."""
    count = F.lit(len(steps))
    for n, step in reversed(list(enumerate(steps))):
        inside = (item_at + step >= 0) & (item_at + step < F.size(item))
        same = inside & F.get(around, F.lit(step + REACH)).eqNullSafe(F.get(item, item_at + step))
        count = F.when(~same, F.lit(n)).otherwise(count)
    return count


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words inside benchmark windows, and the items they come from.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.  Returns
    ``doc_id``, ``text_key``, ``n_words``, ``n_hit``, and ``items`` (sorted item ids as strings).
    Rows that repeat both id and text give one row.  Null texts have no words; items
    without words occur nowhere; a null item id marks words but is not listed.
    """
    items = written(
        benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("item_key", F.xxhash64("item_id", "words")),
        "benchmark-words",
    ).dropDuplicates(["item_key"])
    lengths = items.select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct()
    short_spans = sorted(r.n for r in lengths.collect())  # at most SPAN - 1 numbers
    own_span = F.least(F.size("words"), F.lit(SPAN))
    item_prints = written(
        items.select("item_key", "item_id", own_span.alias("own"), F.explode(fingerprints(F.col("words"), short_spans)).alias("f"))
        .where("f.span = own")
        .select("item_key", "item_id", "f.span", "f.print", F.col("f.at").alias("item_at")),
        "benchmark-prints",
    )

    # One let for the whole row: the text is split and hashed once.
    read = let(word_hashes(F.col("text")), lambda h: F.struct(F.size(h).alias("n"), fingerprints(h, short_spans).alias("prints")))
    found = (
        docs.select("doc_id", text_key().alias("text_key"), read.alias("r"))
        .select("doc_id", "text_key", F.col("r.n").alias("n_words"), F.posexplode_outer("r.prints").alias("nth", "f"))
        .select("doc_id", "text_key", "n_words", "nth", "f.span", "f.print", "f.at", "f.around")
        .join(item_prints, ["span", "print"], "left")
        # A document's first fingerprint stays without a match too, so that every document has a row.
        .where(F.col("item_key").isNotNull() | F.coalesce(F.col("nth"), F.lit(0)).eqNullSafe(0))
        .join(items.select("item_key", "words"), "item_key", "left")
    )
    around, words, item_at = F.col("around"), F.col("words"), F.col("item_at")
    left = _matching(around, words, item_at, range(-1, -REACH - 1, -1))
    right = _matching(around, words, item_at, range(GRAM, GRAM + REACH))
    run = _matching(around, words, item_at, range(GRAM))
    long_hit = (F.col("span") == SPAN) & (run == GRAM) & (left + right >= REACH)
    hit = (
        F.when(words.isNull(), None)
        .when(long_hit, F.struct((F.col("at") - left).alias("start"), (F.col("at") + GRAM + right).alias("end")))
        .when(F.col("span") < SPAN, F.struct(F.col("at").alias("start"), (F.col("at") + F.col("span")).alias("end")))
    )
    # Ranges in order of their start: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, r: F.struct(
            F.greatest(a["end"], r["end"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(a["end"], r["start"]))).alias("n"),
        ),
        lambda a: a["n"].cast("long"),
    )
    return (
        found.withColumn("hit", hit)
        .groupBy("doc_id", "text_key", "n_words")
        .agg(
            F.collect_set("hit").alias("hits"),
            F.collect_set(F.when(F.col("hit").isNotNull(), F.col("item_id").cast("string"))).alias("items"),
        )
        .select(
            "doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"),
            covered.alias("n_hit"), F.array_sort("items").alias("items"),
        )
    )


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns."""
    hit = written(find_passages(docs, benchmark).where("n_hit > 0").select("doc_id", "text_key"), "contaminated")
    key = text_key()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["doc_id"]) & (key == hit["text_key"]), "left_anti")
