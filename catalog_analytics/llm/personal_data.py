"""Find personal data in texts: fixed patterns, and wording learned from what they find.

Emails, IP addresses, card numbers and phone numbers in their usual form are the seeds.  The one or two
words before an item are a wording, such as ``phone:`` or ``reach me at``.  Wordings and items form a graph: a wording earns
trust for a kind if clearly most of the items it introduces are trusted to be of that kind, and an item that a
trusted wording introduces becomes trusted in turn.  This repeats until no wording is added.  Items
with digits that no fixed pattern knows, such as ``(555) 010-1234`` without a country code, are found that way.

All steps are Spark's own expressions, joins and grouped sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_analytics.llm.tables import let, text_key, written

# Each pattern finds what the plain one in its comment does, in time that grows with the text: a search starts only
# where a run of the first characters begins or the last find ended, and never tries shorter runs again.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++"
#: [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: [0-9]([\x20-]?[0-9])+ with 16 digits or more
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
#: \+[0-9][\x20().0-9-]+[0-9]
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: What may be an identifier of another form: five digits or more with separators, perhaps after a few capitals.
LOOSE = r"(?<![A-Za-z0-9])[(]?[A-Z]{0,4}[-/]?[0-9](?:[\x20()./-]{0,2}[A-Z]{0,2}[0-9]){4,}+(?![A-Za-z0-9])"


def _digits(item: Column) -> Column:
    return F.translate(item, " ().+-", "")


#: Kind, its pattern, a character that every find holds, and what a find must fulfil.
PATTERNS: tuple[tuple[str, str, str, Callable[[Column], Column]], ...] = (
    ("email", EMAIL, "@", lambda item: F.lit(True)),
    ("ip", IP, ".", lambda item: F.forall(F.split(item, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))),
    ("card", CARD, "", lambda item: F.char_length(_digits(item)).between(16, 19) & F.call_function("luhn_check", _digits(item))),
    ("phone", PHONE, "+", lambda item: F.char_length(_digits(item)).between(8, 15)),
)
KINDS = tuple(kind for kind, *_ in PATTERNS)

#: A wording is trusted for a kind if it introduces so many different items of it, and if those are
#: more than this share of all its items, chance (two standard errors) allowed for.
LEAST_ITEMS = 3
LEAST_SHARE = 0.5
#: Most rounds of the search for wordings; it ends earlier once a round adds none.
ROUNDS = 5

_MARK, _OTHER = "\x01", "\x02"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, ``combine`` over it and all before it; ``combine`` is a sum, maximum or minimum.

    Each step joins stretches twice as long as the last one did, so long arrays take n log n operations.
    """
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(values))
    joined = lambda sofar, step: F.transform(
        sofar, lambda x, i: F.when(i >= step, combine(x, F.get(sofar, i - step))).otherwise(x)
    )
    return F.aggregate(steps, values, joined)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches of ``pattern`` that do not overlap: structs of ``start``, ``end``, ``item`` and the text ``before`` it.

    Offsets are characters, ends exclusive.  ``before`` holds up to 64 characters since the last match.
    """
    # A character that marks the matches must not be in the text itself; the replacement has the same length.
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit(_OTHER)), pattern, f"{_MARK}$0{_MARK}")

    def located(parts: Column) -> Column:  # text between matches and matches take turns
        ends = running(F.transform(parts, F.char_length), lambda a, b: a + b)
        match = lambda stop: lambda i: F.struct(
            F.get(stop, i - 1).alias("start"), F.get(stop, i).alias("end"), F.get(parts, i).alias("item"),
            F.substring(F.get(parts, i - 1), -64, 64).alias("before"),
        )
        return let(ends, lambda stop: F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), match(stop)))

    return let(F.split(marked, _MARK), lambda parts: F.when(F.size(parts) > 1, located(parts)))


def _that_hold(found: Column, holds: Callable[[Column], Column]) -> Column:
    return F.filter(found, lambda m: holds(m["item"]))


def _apart(loose: Column, known: Column) -> Column:
    """The ``loose`` matches that overlap none of the ``known`` ones."""
    mark = lambda found, sure: F.transform(
        found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lit(sure).alias("sure"), m["item"].alias("item"), m["before"].alias("before"))
    )
    far = F.lit(2**31 - 1)

    def free(both: Column) -> Column:
        reached = running(F.transform(both, lambda m: F.when(m["sure"], m["end"]).otherwise(0)), F.greatest)
        ahead = F.reverse(running(F.reverse(F.transform(both, lambda m: F.when(m["sure"], m["start"]).otherwise(far))), F.least))
        return let(F.struct(reached.alias("reached"), ahead.alias("ahead")), lambda known: F.filter(
            both, lambda m, i: ~m["sure"] & (F.get(known["reached"], i) <= m["start"]) & (F.get(known["ahead"], i) >= m["end"])
        ))

    return let(F.array_sort(F.concat(mark(known, True), mark(loose, False))), free)


def _wordings(before: Column) -> Column:
    """The last word and the last two words before an item, in lower case."""
    words = F.filter(F.split(F.lower(before), r"\s+"), lambda w: w != "")
    return let(words, lambda w: F.filter(
        F.array(F.get(w, F.size(w) - 1), F.when(F.size(w) > 1, F.concat_ws(" ", F.slice(w, -2, 2)))),
        lambda x: x.isNotNull(),
    ))


def _trusted_wordings(slots: DataFrame) -> DataFrame:
    """``wording`` and the ``kind`` of the items it introduces.

    ``slots`` has every ``wording`` with each ``item`` after it, and the item's ``kind`` if a fixed pattern tells it.
    """
    # A wording of few items can never be trusted, so the graph holds only the others.
    common = slots.groupBy("wording").agg(F.count_distinct("item").alias("n")).where(F.col("n") >= LEAST_ITEMS)
    graph = written(slots.join(common.select("wording"), "wording").groupBy("wording", "item").agg(F.min("kind").alias("kind")), "wordings")
    items = graph.where("kind is null").select("item", "kind").limit(0)
    n_trusted = 0
    for _ in range(ROUNDS):
        now = graph.join(items.withColumnRenamed("kind", "learned"), "item", "left")
        kind = F.coalesce("kind", "learned")
        counts = now.groupBy("wording").agg(F.count("*").alias("n"), *[F.count_if(kind == k).alias(k) for k in KINDS])
        most = F.greatest(*KINDS)
        share = most / F.col("n")
        least = (share + 2 / F.col("n") - 2 * F.sqrt(share * (1 - share) / F.col("n") + 1 / F.col("n") ** 2)) / (1 + 4 / F.col("n"))
        kind_of_most = F.coalesce(*[F.when(F.col(k) == most, k) for k in KINDS])
        trusted = written(
            counts.where((most >= LEAST_ITEMS) & (least > LEAST_SHARE)).select("wording", kind_of_most.alias("kind"), least.alias("trust")),
            "trusted-wordings",
        )
        before, n_trusted = n_trusted, trusted.count()
        if n_trusted == before:
            break
        items = written(
            graph.where("kind is null").select("wording", "item").join(trusted, "wording")
            .groupBy("item").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind")),
            "learned-items",
        )
    return trusted.select("wording", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with its ``spans``: structs of ``learned``, ``kind``, ``start`` and ``end``.

    Spans come by kind in the order of ``KINDS``, then by start, those of fixed patterns first.  Offsets are characters,
    ends exclusive.  Fixed patterns of different kinds may overlap; learned spans overlap nothing.
    Null and empty texts have no spans.  Rows that repeat are each returned.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,item:string,before:string>>")
    found = docs.select(
        "doc_id", text_key().alias("text_key"), F.crc32(text.cast("binary")).alias("text_crc"),
        *[
            F.coalesce(F.when(F.contains(text, F.lit(needs)), _that_hold(matches(text, pattern), holds)), none).alias(kind)
            for kind, pattern, needs, holds in PATTERNS
        ],
        F.coalesce(matches(text, LOOSE), none).alias("loose"),
    )
    found = written(found.withColumn("loose", F.when(F.size("loose") > 0, _apart(F.col("loose"), F.concat(*KINDS)))), "identifiers")

    slots = lambda items, kind: found.select(F.explode(items).alias("m")).select(
        F.explode(_wordings(F.col("m.before"))).alias("wording"), "m.item", F.lit(kind).cast("string").alias("kind")
    )
    seen = slots("loose", None)
    for k in KINDS:
        seen = seen.unionByName(slots(k, k))
    trusted = _trusted_wordings(seen.distinct())

    same_text = ["text_key", "text_crc"]
    learned = (
        found.select(*same_text, F.explode("loose").alias("m"))
        .select(*same_text, "m.start", "m.end", F.explode(_wordings(F.col("m.before"))).alias("wording"))
        .join(trusted, "wording")
        .groupBy(*same_text, "start", "end").agg(F.max_by("kind", F.struct(F.length("wording"), "kind")).alias("kind"))
        .groupBy(*same_text).agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    )

    def spans(items: Column, kind: str, is_learned: bool) -> Column:
        return F.transform(items, lambda m: F.struct(
            F.lit(is_learned).alias("learned"), F.lit(kind).alias("kind"), m["start"].cast("long").alias("start"), m["end"].cast("long").alias("end")
        ))

    def of_kind(kind: str) -> Column:
        return F.array_sort(F.filter("more", lambda m: m["kind"] == kind))

    fixed = F.concat(*[spans(F.col(kind), kind, False) for kind in KINDS])
    more = F.concat(*[spans(of_kind(kind), kind, True) for kind in KINDS])
    return found.join(learned, same_text, "left").select("doc_id", F.when(F.col("more").isNull(), fixed).otherwise(F.concat(fixed, more)).alias("spans"))
