"""What each of several text filters removes alone, together and in every order.

Every document gets the set of filters that it fails, as a sum of bits.  Most
filters look at the document alone.  The last one removes repeated texts: a
left-semi join finds the documents whose hash and text also stand under a smaller
id.  Their ids are united with the other failures, and from then on only the
counts of each combination of filters matter, which are few.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from reelscope.llm.exact import flag_repeats, repeat_filter
from reelscope.llm.tables import MOST_HOT, WORD, saved

#: Conditions under which a document fails, given its text and its words.
Tests = tuple[Callable[[Column, Column], Column], ...]


def _capitals(text: Column) -> Column:
    return sf.length(text) - sf.length(sf.regexp_replace(text, "[A-Z]+", ""))


#: Under 50 words; under 65 % different words; over 5 % capitals; symbols of markup or code.
FORM_TESTS: Tests = (
    lambda text, words: sf.size(words) < 50,
    lambda text, words: 100 * sf.size(sf.array_distinct(words)) < 65 * sf.size(words),
    lambda text, words: 100 * _capitals(text) > 5 * sf.length(text),
    lambda text, words: text.rlike(r"[#$%&*|]"),
)


def later_copies(texts: DataFrame, sizes: DataFrame, total: int) -> DataFrame:
    """The rows of ``texts`` (id, digest, text, ...) whose text also stands under a
    smaller id, without the text.  ``sizes`` (digest, rows) has the number of rows
    of each digest, ``total`` is that of all.

    Each text is searched for by its smallest id only.  The rows of a digest that
    more than ``total / MOST_HOT`` share are dealt out over several tasks, each of
    which gets that id."""
    deals = sf.ceil(sf.col("rows") * MOST_HOT / total)
    hot = sf.broadcast(sizes.where(sf.col("rows") > total / MOST_HOT).select("digest", deals.alias("deals")))
    dealt = texts.join(hot, "digest", "left").withColumn("deals", sf.coalesce("deals", sf.lit(1).cast("long")))
    first = dealt.groupBy("digest", "text", "deals").agg(sf.min("id").alias("first"))
    first = first.withColumn("deal", sf.explode(sf.sequence(sf.lit(0).cast("long"), sf.col("deals") - 1))).alias("first")
    rows = dealt.withColumn("deal", sf.pmod(sf.xxhash64("id"), sf.col("deals"))).alias("rows")
    same = [sf.col(f"rows.{c}") == sf.col(f"first.{c}") for c in ("digest", "deal", "text")]
    return rows.join(first, [*same, sf.col("first.first") < sf.col("rows.id")], "left_semi").drop("text", "deal", "deals")


def failure_counts(
    docs: DataFrame,
    labels: DataFrame,
    tests: Tests = FORM_TESTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """``part``, ``failed``, ``rows``, ``good`` and ``toxic``: for each part of the
    documents and each combination of failed filters, the number of documents, and
    of those that ``labels`` (``id_col``, quality, toxic) marks with 1.  Bit k of
    ``failed`` is the k-th of ``tests``; the bit after them marks repeated texts.

    A null text counts as empty, a null part as an empty string.  Only a smaller id
    makes a copy of a text, so rows that repeat both do not mark each other, and a
    row without an id is no copy and has none.  If an id has several labels, a 1
    among them counts.  An empty table gives an empty result."""
    text = sf.coalesce(sf.col(text_col), sf.lit(""))
    part = sf.coalesce(sf.col(part_col), sf.lit(""))
    named = docs.select(sf.col(id_col).alias("id"), part.alias("part"), sf.xxhash64(text).alias("digest"), text.alias("text"))
    split = named.withColumn("words", sf.regexp_extract_all("text", sf.lit(f"({WORD})"), 1))
    bits = [sf.when(test(sf.col("text"), sf.col("words")), 1 << bit).otherwise(0) for bit, test in enumerate(tests)]
    tested = saved(split.select("id", "part", "digest", sum(bits, sf.lit(0)).alias("failed")))

    total = tested.count()
    bloom, blocks = repeat_filter(tested, total)
    sizes = tested.groupBy("digest").agg(sf.count("*").alias("rows"))
    suspects = flag_repeats(named.where("id is not null"), bloom, blocks).where("repeated").drop("repeated")
    copies = later_copies(suspects, sizes, total)

    # an id and a digest name one text, so all rows that share them fail alike
    ids = ["id", "part", "digest"]
    failures = tested.select(*ids, "failed", sf.lit(1).alias("rows")).unionByName(
        copies.select(*ids, sf.lit(1 << len(tests)).alias("failed"), sf.lit(0).alias("rows"))
    )
    documents = saved(failures.groupBy(*ids).agg(sf.bit_or("failed").alias("failed"), sf.sum("rows").alias("rows")))
    marks = labels.groupBy(sf.col(id_col).alias("id")).agg(*(sf.max((sf.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    none = sf.lit(0).cast("long")
    labelled = documents.join(marks, "id").select(
        "part", "failed", none.alias("rows"), (sf.col("rows") * sf.col("quality")).alias("good"), (sf.col("rows") * sf.col("toxic")).alias("toxic")
    )
    counted = documents.select("part", "failed", "rows", none.alias("good"), none.alias("toxic")).unionByName(labelled)
    return counted.groupBy("part", "failed").agg(*(sf.coalesce(sf.sum(c), none).alias(c) for c in ("rows", "good", "toxic")))


def filter_orders(counts: DataFrame, filters: int = len(FORM_TESTS) + 1) -> DataFrame:
    """What every filter does at its place in every order, from the result of
    :func:`failure_counts`.  Filters are named A, B, C and so on, by their bit.

    One row for each ``part``, ``filter_order`` and ``step`` counts documents of
    that part: ``kept`` after the step; ``removed`` by it; ``redundant``, which fail
    its filter but went earlier; ``unique_fails``, which fail no other filter;
    ``good_lost`` and ``toxic_lost``, the labelled ones among the removed; and
    ``shapley``, what its filter removes over all orders together."""
    letters = ascii_uppercase[:filters]
    orders = sf.lit(["".join(p) for p in permutations(letters)])
    steps = (
        counts.groupBy("part")
        .agg(sf.collect_list(sf.struct("failed", "rows", "good", "toxic")).alias("found"))
        .withColumn("filter_order", sf.explode(orders))
        .withColumn("step", sf.explode(sf.sequence(sf.lit(1), sf.lit(filters))))
    )
    place = {1 << bit: sf.instr("filter_order", letter) for bit, letter in enumerate(letters)}
    steps = steps.withColumns(
        {
            "own": sum((sf.when(at == sf.col("step"), bit).otherwise(0) for bit, at in place.items()), sf.lit(0)),
            "earlier": sum((sf.when(at < sf.col("step"), bit).otherwise(0) for bit, at in place.items()), sf.lit(0)),
        }
    )

    def total(which: Callable[[Column], Column], value: Callable[[Column], Column] = lambda found: found["rows"]) -> Column:
        return sf.aggregate("found", sf.lit(0).cast("long"), lambda s, f: s + sf.when(which(f["failed"]), value(f)).otherwise(0).cast("long"))

    own, earlier = sf.col("own"), sf.col("earlier")
    fails = lambda failed: failed.bitwiseAND(own) != 0
    open_ = lambda failed: failed.bitwiseAND(earlier) == 0
    removed = lambda failed: fails(failed) & open_(failed)
    # of a document's failed filters, each is the first in an equal share of the orders
    share = lambda found: found["rows"] * factorial(filters) / sf.bit_count(found["failed"])
    return steps.select(
        "part",
        "filter_order",
        "step",
        total(lambda failed: open_(failed) & ~fails(failed)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda failed: fails(failed) & ~open_(failed)).alias("redundant"),
        total(lambda failed: failed == own).alias("unique_fails"),
        total(removed, lambda found: found["good"]).alias("good_lost"),
        total(removed, lambda found: found["toxic"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )
