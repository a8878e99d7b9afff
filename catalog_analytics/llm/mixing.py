"""Mix sources to target shares by systematic sampling.

Each source gets a target number of words from its weight; a document's expected
number of copies is its source's target divided by the words the source has.
Walking a source from its longest to its shortest document, expected copies are summed
up from one seeded random offset, and a document is emitted once for each whole number
the running sum crosses.  Neighbours in that order have similar lengths, so the words
taken differ from the target by about the length of one document.

The running sum needs each document's position within its source.  Positions come
from counts per (source, size, hash bucket), so no task holds a whole source: only a
source's distinct sizes, or one bucket of equally long documents, are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_analytics.functions.hashing import unit_hash
from catalog_analytics.llm.tables import WORD, written

#: Equally long documents of one source are dealt over so many groups.
BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: float) -> DataFrame:
    """Words to take from each source of ``sizes`` (``source_key``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn.  A source gives at
    most ``most_copies`` times its size; what lies above is shared again by weight.
    There is one row per source, so these windows sort a short list.
    """
    in_order = Window.orderBy("source_key")
    place = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1
    everything = Window.partitionBy()
    # Sources fill up in the order of cap / weight.  Before each, `level` is what one unit of
    # weight would get if only the sources before it were full; the highest level is final.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before = lambda c: F.sum(c).over(filling) - F.col(c)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - before("cap"))
            / (F.sum("weight").over(everything) - before("weight")),
        )
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source_key", "source_size", "target")
    )


def mix_copies(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 17
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with ``doc_id``, ``source`` and ``size``.

    Every row comes back, repeated rows too; null sources form one source of their own.
    Documents of size 0 may get copies, which take no words.  The same rows give the
    same copies on every run.
    """
    # A null source sorts after every named one and equals none of them.
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))
    keyed = docs.withColumns({
        "source_key": key,
        "__order": F.xxhash64(F.lit(seed), "doc_id"),
    }).withColumn("__bucket", F.pmod("__order", F.lit(BUCKETS)))
    group = ["source_key", "size", "__bucket"]
    counts = written(keyed.groupBy(*group).agg(F.count("*").alias("n")), "mixing-counts")

    longer_first = Window.partitionBy("source_key").orderBy(F.desc("size"))
    by_size = counts.groupBy("source_key", "size").agg(F.sum("n").alias("n_size"))
    longer = by_size.withColumn("longer", F.sum("n_size").over(longer_first) - F.col("n_size")).drop("n_size")
    in_size = Window.partitionBy("source_key", "size").orderBy("__bucket")
    places = (
        counts.withColumn("earlier", F.sum("n").over(in_size) - F.col("n"))
        .join(longer, ["source_key", "size"])
        .select(*group, (F.col("longer") + F.col("earlier")).alias("__before"))
    )
    sizes = by_size.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n_size")).alias("source_size"))
    targets = source_targets(sizes, weights, most_copies)

    in_group = Window.partitionBy(*group).orderBy("__order", "doc_id")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("__before") + F.row_number().over(in_group)
    crossed = lambda n: F.floor(n * F.col("__expected") + unit_hash("source_key", seed))
    return (
        keyed.join(places, group)
        .withColumn("__place", place)
        .join(targets, "source_key")
        .withColumn("__expected", expected)
        .withColumn(
            "copies",
            F.least(crossed(F.col("__place")) - crossed(F.col("__place") - 1), F.ceil("__expected")),
        )
        .drop("source_key", "__order", "__bucket", "__before", "__place", "__expected")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as it was drawn, numbered in ``copy`` from 1.

    Takes the columns of ``docs`` (``doc_id``, ``text``, ``source`` and any others) and keeps them;
    working columns carry names that cannot clash with them.  A column that is called ``copy`` gives way.
    """
    names = docs.columns
    rows = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*[docs[c] for c in names]).alias("__row")
    )
    return (
        mix_copies(rows, **options)
        .where("copies > 0")
        .select("__row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("__copy"))
        .select(*[F.col("__row")[c].alias(c) for c in names if c != "copy"], F.col("__copy").alias("copy"))
    )
