"""Approximate top keys in bounded memory (Misra-Gries summaries).

Exact top-k needs a count for every distinct key.  For catalogs with very
many distinct names this operator instead keeps at most ``capacity`` counters
per dimension in each task:

1. Each partition streams its Arrow batches through a Misra-Gries summary:
   the batch's exact counts are added to the counters, and whenever more than
   ``capacity`` keys are held, the (capacity+1)-th largest count is subtracted
   from the ``capacity`` largest and the rest are dropped.  Memory per task is
   O(capacity) whatever the number of distinct keys.
2. Spark adds the partition summaries per key (a small shuffle: at most
   ``capacity`` rows per dimension per partition) and ranks them.

Every summed counter underestimates the key's true count by at most
N / (capacity + 1), N being the number of input rows (the errors of the
partition summaries add up to at most that).  With the default capacity of
4095 that is under 0.025% of N, which also bounds how far the returned keys
can be from the exact top k.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.report import dimension_key, rank_counts
from reelscope.profiles import TYPED, Profile

DEFAULT_CAPACITY = 4095


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep a Misra-Gries summary within ``capacity`` counters per dimension:
    subtract the (capacity+1)-th largest count from the ``capacity`` largest
    and drop the rest.  Counters that reach zero are kept (as candidates
    with estimate 0), so a summary never holds fewer keys than
    min(capacity, distinct keys seen) even when counts are flat."""
    pruned = []
    for _, group in counts.groupby(level=0, sort=False):
        if len(group) > capacity:
            top = group.nlargest(capacity + 1)
            group = top.iloc[:capacity] - top.iloc[-1]
        pruned.append(group)
    return pd.concat(pruned) if pruned else counts


def _summarize(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            exact = batch.groupby(["dimension", "key"], sort=False).size().astype("int64")
            summary = exact if summary.empty else summary.add(exact, fill_value=0).astype("int64")
            summary = _prune(summary, capacity)
        if not summary.empty:
            out = summary.rename("count").reset_index()
            out.columns = ["dimension", "key", "count"]
            yield out

    return run


def approx_top_keys(
    df: DataFrame,
    dimensions: Iterable[str] = ("director", "country"),
    k: int = 5,
    capacity: int = DEFAULT_CAPACITY,
    profile: Profile = TYPED,
) -> DataFrame:
    """(dimension, rank, value, estimated_count) for up to ``k`` keys per
    dimension by estimated count descending, ties to the smaller key."""
    dimensions = tuple(dimensions)
    keyed = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), dimension_key(profile, d, F.col(d)).alias("key"))
                    for d in dimensions
                ]
            )
        )
    ).where(F.col("key").isNotNull())
    summaries = keyed.mapInPandas(_summarize(capacity), "dimension string, key string, count long")
    merged = summaries.groupBy("dimension", "key").agg(F.sum("count").alias("count"))
    ranked = rank_counts(merged.withColumn("profile", F.lit(profile.name)), k)
    return ranked.select(
        "dimension",
        F.col("rank").cast("int").alias("rank"),
        F.col("key").alias("value"),
        F.col("count").alias("estimated_count"),
    )
