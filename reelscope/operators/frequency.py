"""Frequency tables and rankings over single report dimensions.

Each operator is a slice of the report engine in ``reelscope.operators.report``
restricted to the dimensions it needs, so it shares the same key rules,
partial aggregation and shuffle-safe top-k.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import is_unknown, strip_ws
from reelscope.operators.report import dimension_counts, rank_counts
from reelscope.profiles import DIMENSIONS, LENIENT, TYPED, Profile

# The typed key rule without the type allow-list: every non-missing value is a
# key as written.
TYPED_ALL_TYPES = TYPED.replace(type_allow=None)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of input rows, whatever they hold."""
    return df.agg(F.count(F.lit(1)).alias("total"))


def value_counts(df: DataFrame, dimensions: Iterable[str] = DIMENSIONS, profile: Profile = TYPED_ALL_TYPES) -> DataFrame:
    """Full frequency table of each dimension: (dimension, value, count), one
    row per distinct non-missing value, without any limit."""
    counts = dimension_counts(df, (profile,), dimensions, measures=False)
    return counts.select("dimension", F.col("key").alias("value"), "count")


def top_keys(
    df: DataFrame,
    dimension: str,
    profiles: Sequence[Profile] = (TYPED, LENIENT),
    limits: dict[str, int] | None = None,
) -> DataFrame:
    """The most frequent keys of one dimension under each profile:
    (profile, rank, <dimension>, count), ranks 1..k where k is the profile's
    limit for that dimension unless ``limits`` (by profile name) overrides it.

    All profiles are counted in one scan of ``df``."""
    k = {p.name: (limits or {}).get(p.name, p.limit(dimension)) for p in profiles}
    counts = dimension_counts(df, profiles, (dimension,), measures=False)
    ranked = rank_counts(counts, max(k.values()))
    bound = F.lit(None).cast("int")
    for name, limit in k.items():
        bound = F.when(F.col("profile") == name, F.lit(limit)).otherwise(bound)
    return ranked.where(F.col("rank") <= bound).select(
        "profile",
        F.col("rank").cast("int").alias("rank"),
        F.col("key").alias(dimension),
        "count",
    )


def busiest_day(df: DataFrame, profiles: Sequence[Profile] = (TYPED, LENIENT)) -> DataFrame:
    """The date_added text with the most rows under each profile, with that
    count: (profile, date_added, additions).  No row for a profile that has
    no dates.  Dates are grouped as text and never parsed."""
    top = top_keys(df, "date_added", profiles, {p.name: 1 for p in profiles})
    return top.select("profile", "date_added", F.col("count").alias("additions"))


def type_counts(df: DataFrame, profile: Profile = TYPED) -> DataFrame:
    """Rows per allowed type (exact text); an absent type has no row."""
    allowed = profile.type_allow or ()
    counts = dimension_counts(df, (profile,), ("type",), measures=False)
    if allowed:
        counts = counts.where(F.col("key").isin(*allowed))
    return counts.select(F.col("key").alias("type"), "count")


def type_counts_limited(df: DataFrame, profile: Profile = LENIENT, k: int | None = None) -> DataFrame:
    """Type counts without an allow-list, keeping the ``k`` largest groups
    (the profile's type limit by default): (rank, type, count)."""
    k = profile.limit("type") if k is None else k
    top = top_keys(df, "type", (profile,), {profile.name: k})
    return top.select("rank", "type", "count")


def top_directors(df: DataFrame, profiles: Sequence[Profile] = (TYPED, LENIENT), k: int | None = None) -> DataFrame:
    """The most frequent director values (5 by default) under each profile."""
    return top_keys(df, "director", profiles, None if k is None else {p.name: k for p in profiles})


def top_countries(df: DataFrame, profiles: Sequence[Profile] = (TYPED, LENIENT), k: int | None = None) -> DataFrame:
    """The most frequent country values (5 by default) under each profile."""
    return top_keys(df, "country", profiles, None if k is None else {p.name: k for p in profiles})


def top_release_years(df: DataFrame, profiles: Sequence[Profile] = (TYPED, LENIENT), k: int | None = None) -> DataFrame:
    """The most frequent release years (50 typed, 40 lenient by default),
    keys compared as text."""
    return top_keys(df, "release_year", profiles, None if k is None else {p.name: k for p in profiles})


def country_mentions(df: DataFrame, column: str = "country") -> DataFrame:
    """Titles per single country, each country of a comma-separated
    co-production list counting once for the row: (country, titles).

    Names are stripped; empty names and 'unknown' in any case are left out.
    The report's own country ranking keeps a list as one key; this table
    answers the other question, how many titles involve each country."""
    names = F.transform(F.split(F.col(column), ","), strip_ws)
    kept = F.array_distinct(F.filter(names, lambda n: (n != F.lit("")) & ~is_unknown(n)))
    exploded = df.select(F.explode(kept).alias("country"))
    return exploded.groupBy("country").agg(F.count(F.lit(1)).alias("titles"))
