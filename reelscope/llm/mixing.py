"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of words its source has served up to its
end, divided by the source's target.  At time 1 every source has served its
target, and so the whole budget; the mix is everything that finishes by then,
topped up to the budget with the documents that finish soonest after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as sf

from reelscope.llm.tables import MOST_HOT, WORD, saved, whole_row


def word_count(text: str) -> Column:
    """Number of words; a null text has none."""
    return sf.coalesce(sf.regexp_count(sf.col(text), sf.lit(WORD)), sf.lit(0)).cast("long")


def _row_key(id_col: str, text_col: str, source_col: str, seed: int) -> Column:
    return sf.xxhash64(sf.lit(seed), sf.col(id_col), sf.col(source_col), sf.col(text_col))


def cyclic_weights(docs: DataFrame, source_col: str = "source", weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``source`` and ``weight`` of every source: ``weights`` in turn, over the
    sources by code point with null last."""
    sources = docs.select(sf.col(source_col).alias("source")).distinct()
    turn = sf.row_number().over(Window.orderBy(sf.col("source").asc_nulls_last())) - 1
    return sources.select("source", sf.get(sf.array(*map(sf.lit, weights)), turn % len(weights)).cast("double").alias("weight"))


def share_out(sources: DataFrame, passes: int = 3, budget: float | None = None) -> DataFrame:
    """Adds ``target`` to ``sources`` (source, source_size, weight): the budget
    (by default all words) shared by weight, where no source is asked for more
    than ``passes`` times its size and the excess is shared among the others by
    weight until no target is above that.

    With limits ``passes * size`` there is one level L for which every target
    is min(limit, L * weight).  Sources reach their limits in the order of
    limit / weight, so L is the largest level that does not exceed the ratio
    of the first source still below its limit.  A source without weight or
    words gets 0.  The window holds one row for each source.
    """
    order = Window.orderBy("ratio", sf.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = sf.col("source_size") * float(passes)
    total = sf.sum("source_size").over(everything) if budget is None else sf.lit(float(budget))
    rated = sources.withColumns(
        {"limit": limit, "ratio": sf.when(sf.col("weight") > 0, limit / sf.col("weight")), "total": total}
    )
    open_ = rated.where("ratio > 0")
    level = (sf.col("total") - sf.coalesce(sf.sum("limit").over(order), sf.lit(0.0))) / (
        sf.sum("weight").over(everything) - sf.coalesce(sf.sum("weight").over(order), sf.lit(0.0))
    )
    levels = open_.withColumn("level", level)
    reached = sf.max(sf.when(sf.col("level") <= sf.col("ratio"), sf.col("level"))).over(everything)
    targets = levels.select(
        "source",
        "source_size",
        "weight",
        sf.least(sf.col("limit"), sf.coalesce(reached * sf.col("weight"), sf.col("limit"))).alias("target"),
    )
    none = rated.where("ratio is null or ratio <= 0").select("source", "source_size", "weight", sf.lit(0.0).alias("target"))
    return targets.unionByName(none)


def mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    passes: int = 3,
    budget: float | None = None,
    seed: int = 0,
    rows_in_slice: int = 4_000,
) -> DataFrame:
    """For each document: ``id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words its source should give), ``copies`` (how often the mix
    takes the document, up to ``passes``), ``served`` (words of its source up to
    its end, in shuffled order) and ``key`` (identifies the row).

    ``weights`` has one row (source, weight) for each source; sources it lacks
    weigh nothing.  The order depends on the rows and ``seed`` alone, so a
    rerun gives the same mix.  A null text has no words, a null source is a
    source of its own, and exact repeats of a row are taken equally often.
    An empty table gives an empty plan.

    A source may hold any share of the rows: its queue is cut into slices of
    about ``rows_in_slice`` documents, each counted by its own task, and only
    the slices' sums are added up along the source.
    """
    sized = saved(
        docs.select(
            sf.col(id_col).alias("id"),
            sf.col(source_col).alias("source"),
            word_count(text_col).alias("size"),
            _row_key(id_col, text_col, source_col, seed).alias("key"),
        )
    )
    counted = saved(sized.groupBy("source").agg(sf.count("*").alias("rows"), sf.sum("size").alias("source_size")))
    total = counted.agg(sf.sum("rows")).first()[0] or 0
    in_slice = max(rows_in_slice, total / MOST_HOT)
    large = counted.where(sf.col("rows") > in_slice).select(
        sf.col("source").alias("large"), sf.ceil(sf.col("rows") / in_slice).alias("slices")
    )
    sliced = sized.join(sf.broadcast(large), sf.col("source").eqNullSafe(sf.col("large")), "left").withColumn(
        "slice", sf.pmod("key", sf.coalesce("slices", sf.lit(1)))
    )

    shares = share_out(
        counted.join(weights.select(sf.col("source").alias("named"), "weight"), sf.col("source").eqNullSafe(sf.col("named")), "left")
        .select("source", "source_size", sf.coalesce("weight", sf.lit(0.0)).alias("weight")),
        passes,
        budget,
    ).select(sf.col("source").alias("named"), "source_size", "target")
    along = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sliced.groupBy("source", "slice")
        .agg(sf.sum("size").alias("words"))
        .withColumn("before", sf.coalesce(sf.sum("words").over(along), sf.lit(0)))
        .join(shares, sf.col("source").eqNullSafe(sf.col("named")))
        .select(sf.col("source").alias("named"), sf.col("slice").alias("part"), "before", "source_size", "target")
    )
    within = Window.partitionBy("source", "slice").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    served = sf.col("before") + sf.col("inside")
    #: Passes over the source in which this document finishes by time 1.
    in_time = sf.floor((sf.col("target") - sf.col("served")) / sf.col("source_size")) + 1
    queued = saved(
        sliced.withColumn("inside", sf.sum("size").over(within))
        .join(slices, sf.col("source").eqNullSafe(sf.col("named")) & (sf.col("slice") == sf.col("part")))
        .withColumn("served", served)
        .withColumn("copies", sf.when(sf.col("source_size") > 0, sf.greatest(sf.lit(0), sf.least(sf.lit(passes), in_time))).otherwise(0))
        .select("id", "source", "size", "source_size", "target", "copies", "served", "key")
    )

    # At most one document of each source is being served at time 1.
    end = sf.col("served") + sf.col("copies") * sf.col("source_size")
    serving = queued.where((sf.col("copies") < passes) & (end > sf.col("target")) & (end - sf.col("size") < sf.col("target")))
    soonest = Window.orderBy("finish", "key").rowsBetween(Window.unboundedPreceding, 0)
    spent, words = queued.agg(sf.sum(sf.col("size") * sf.col("copies")), sf.sum("size")).first()
    left = (words if budget is None else budget) - spent if words else 0
    topped_up = (
        serving.select("key", "size", (end / sf.col("target")).alias("finish"))
        .withColumn("more", sf.sum("size").over(soonest))
        .where(sf.col("more") <= left)
        .select("key", sf.lit(1).alias("extra"))
        .distinct()
    )
    return queued.join(topped_up, "key", "left").withColumn(
        "copies", (sf.col("copies") + sf.coalesce("extra", sf.lit(0))).cast("int")
    ).drop("extra")


def mixed_documents(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    passes: int = 3,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_plan`
    takes it, sorted by virtual finish time over all partitions, so that every
    stretch of the output holds the sources in about the target proportions."""
    plan = (
        mix_plan(docs, weights, id_col, text_col, source_col, passes, budget, seed)
        .where("copies > 0")
        .groupBy("key")
        .agg(*(sf.max(c).alias(c) for c in ("copies", "served", "source_size", "target")))
    )
    turn = sf.explode(sf.sequence(sf.lit(0), sf.col("copies") - 1))
    return (
        docs.select(whole_row(), _row_key(id_col, text_col, source_col, seed).alias("key"))
        .join(plan, "key")
        .select("row", "key", "served", "source_size", "target", turn.alias("turn"))
        .withColumn("finish", (sf.col("served") + sf.col("turn") * sf.col("source_size")) / sf.col("target"))
        .orderBy("finish", "key")
        .select("row.*")
    )
