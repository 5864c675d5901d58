"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from reelscope.llm.tables import saved


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(sf.count("*"), sf.sum(sf.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every
    node of ``edges`` (a, b) that is not its own root.

    Alternates two rewritings that keep the components and turn them into
    stars: each node links its larger neighbours to its smallest one, then its
    smaller neighbours and itself.  Both only move edges, so their number
    never grows by more than the nodes', and long chains shrink by a constant
    factor.  Each round is saved; nothing but two numbers reaches the driver.
    """
    pairs = edges.select(sf.greatest("a", "b").alias("a"), sf.least("a", "b").alias("b")).where("a > b").distinct()
    pairs = saved(pairs)
    before = _state(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(sf.col("b").alias("a"), sf.col("a").alias("b")))
        lowest = both.groupBy("a").agg(sf.least(sf.col("a"), sf.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(sf.col("b").alias("a"), sf.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(sf.min("b").alias("low"))
        small = large.join(lowest, "a").where("b > low").select(sf.col("b").alias("a"), sf.col("low").alias("b"))
        own = lowest.select("a", sf.col("low").alias("b"))
        pairs = saved(small.unionByName(own).distinct())
        after = _state(pairs)
        if after == before:
            break
        before = after
    return pairs.select(sf.col("a").alias("node"), sf.col("b").alias("root"))
