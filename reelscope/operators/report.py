"""The catalog report, computed in one scan of the input.

The report folds five frequency rankings, two duration means and a row count
into one record.  Computing each metric as its own query would scan the input
once per metric; instead every input row is expanded into one (dimension, key)
row per dimension plus one measures row, and a single grouped aggregation
counts all of them at once:

1. ``dimension_counts``: expand and aggregate.  The result is a *counts table*
   keyed by (profile, dimension, key).  Partial aggregation happens before the
   shuffle, so a hot key (one country holding a tenth of all rows) is reduced
   to one row per task long before it can skew a reducer.  Counts tables are
   additive, so ``merge_counts`` combines tables computed over different
   inputs (incremental runs, streaming state).
2. ``rank_counts``: number the keys of each dimension by count descending then
   key ascending and keep the first ``max_rank``.  The bound is a literal, so
   Spark plans a partial ``WindowGroupLimit`` before the window's shuffle and
   a dimension with millions of distinct keys never lands whole on one task.
3. ``assemble_report``: one final aggregate over at most a few hundred ranked
   rows builds the maps (in rank order), the busiest day, means and total.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions import durations
from reelscope.functions.text import UNKNOWN, is_missing, is_unknown, strip_ws
from reelscope.profiles import DIMENSIONS, LENIENT, TYPED, Profile

# The dimension name of the per-row entry that carries the duration measures
# and counts every row.
ROWS = "*rows"

# Report field holding each dimension's ranking.
REPORT_FIELDS = {
    "country": "top_countries",
    "director": "top_directors",
    "date_added": "day_with_more_additions",
    "type": "total_types",
    "release_year": "releases",
}

_SUM_TYPE = "decimal(38,0)"


def dimension_key(profile: Profile, dimension: str, value: Column) -> Column:
    """The ranking key of one value under a profile, or NULL when the value
    does not count for that dimension."""
    text = value.cast("string")
    if profile.lenient_keys:
        key = strip_ws(text)
        if dimension == "release_year":
            keep = ~is_missing(key) & (key != F.lit(UNKNOWN))
        else:
            keep = ~is_missing(key) & ~is_unknown(key)
    else:
        key = text
        keep = ~is_missing(key)
    if dimension == "type" and profile.type_allow is not None:
        keep = keep & key.isin(*profile.type_allow)
    return F.when(keep, key)


def duration_measures(profile: Profile, duration: Column) -> tuple[Column, Column]:
    """(minutes, seasons) of a duration text under a profile, as bigint."""
    if profile.duration_rule == "typed":
        return (
            durations.typed_minutes(duration).cast("bigint"),
            durations.typed_seasons(duration).cast("bigint"),
        )
    return durations.lenient_minutes(duration), durations.lenient_seasons(duration)


def _entry(profile: str, dimension: str, key: Column, minutes: Column, seasons: Column) -> Column:
    return F.struct(
        F.lit(profile).alias("profile"),
        F.lit(dimension).alias("dimension"),
        key.alias("key"),
        minutes.alias("minutes"),
        seasons.alias("seasons"),
    )


def keyed_rows(
    df: DataFrame,
    profiles: Sequence[Profile] = (TYPED,),
    dimensions: Iterable[str] = DIMENSIONS,
    by: Sequence[str] = (),
    measures: bool = True,
) -> DataFrame:
    """Expand each input row into one entry per (profile, dimension) whose key
    counts, plus one measures entry per profile when ``measures`` is set.

    Keys and measures are computed in a projection first, where code
    generation shares common subexpressions (one strip per value, one parse
    per duration); the expansion then only references the results."""
    dimensions = tuple(dimensions)
    computed = [F.col(c) for c in by]
    for pi, profile in enumerate(profiles):
        for di, dim in enumerate(dimensions):
            computed.append(dimension_key(profile, dim, F.col(dim)).alias(f"_k{pi}_{di}"))
        if measures:
            minutes, seasons = duration_measures(profile, F.col("duration"))
            computed += [minutes.alias(f"_m{pi}"), seasons.alias(f"_s{pi}")]
    keyed = df.select(*computed)

    no_value = F.lit(None).cast("bigint")
    entries = []
    for pi, profile in enumerate(profiles):
        for di, dim in enumerate(dimensions):
            entries.append(_entry(profile.name, dim, F.col(f"_k{pi}_{di}"), no_value, no_value))
        if measures:
            entries.append(_entry(profile.name, ROWS, F.lit(""), F.col(f"_m{pi}"), F.col(f"_s{pi}")))
    expanded = keyed.select(*[F.col(c) for c in by], F.inline(F.array(*entries)))
    return expanded.where(F.col("key").isNotNull())


def dimension_counts(
    df: DataFrame,
    profiles: Sequence[Profile] = (TYPED,),
    dimensions: Iterable[str] = DIMENSIONS,
    by: Sequence[str] = (),
    measures: bool = True,
) -> DataFrame:
    """Counts table: one row per (by..., profile, dimension, key) with its row
    count and, on measures rows, the sum and non-NULL count of each measure.

    Measure sums are exact decimals so that extreme durations cannot overflow.
    """
    rows = keyed_rows(df, profiles, dimensions, by, measures)
    return rows.groupBy(*by, "profile", "dimension", "key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col("minutes").cast(_SUM_TYPE)).alias("minutes_sum"),
        F.count("minutes").alias("minutes_n"),
        F.sum(F.col("seasons").cast(_SUM_TYPE)).alias("seasons_sum"),
        F.count("seasons").alias("seasons_n"),
    )


def merge_counts(*tables: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add counts tables together (they are additive in every column)."""
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return union.groupBy(*by, "profile", "dimension", "key").agg(
        F.sum("count").alias("count"),
        F.sum("minutes_sum").cast(_SUM_TYPE).alias("minutes_sum"),
        F.sum("minutes_n").alias("minutes_n"),
        F.sum("seasons_sum").cast(_SUM_TYPE).alias("seasons_sum"),
        F.sum("seasons_n").alias("seasons_n"),
    )


def rank_counts(counts: DataFrame, max_rank: int, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` (1 = largest count, ties to the smaller key by code point)
    within each (by..., profile, dimension) and keep ranks up to ``max_rank``."""
    order = Window.partitionBy(*by, "profile", "dimension").orderBy(F.desc("count"), F.asc("key"))
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(max_rank))


def _top_map(dimension: str, k: int) -> Column:
    chosen = (F.col("dimension") == dimension) & (F.col("rank") <= k)
    entries = F.collect_list(F.when(chosen, F.struct("rank", "key", "count")))
    ordered = F.array_sort(entries)
    return F.map_from_entries(F.transform(ordered, lambda e: F.struct(e["key"], e["count"])))


def _mean(profile: Profile, measure: str) -> Column:
    return F.coalesce(F.max(F.when(F.col("dimension") == ROWS, _row_mean(profile, measure))), F.lit(0.0))


def assemble_report(ranked: DataFrame, profile: Profile = TYPED, by: Sequence[str] = ()) -> DataFrame:
    """Fold ranked rows of one profile into report rows (one per ``by`` group,
    or exactly one row when ``by`` is empty, also for empty input)."""
    rows = ranked.where(F.col("profile") == profile.name)
    return rows.groupBy(*by).agg(
        _top_map("country", profile.limit("country")).alias("top_countries"),
        _top_map("director", profile.limit("director")).alias("top_directors"),
        F.max(F.when((F.col("dimension") == "date_added") & (F.col("rank") == 1), F.col("key"))).alias(
            "day_with_more_additions"
        ),
        _top_map("type", profile.limit("type")).alias("total_types"),
        _top_map("release_year", profile.limit("release_year")).alias("releases"),
        F.struct(
            _mean(profile, "minutes").alias("duration"),
            _mean(profile, "seasons").alias("seasons"),
        ).alias("means"),
        F.coalesce(F.max(F.when(F.col("dimension") == ROWS, F.col("count"))), F.lit(0)).cast("bigint").alias("total"),
    )


def catalog_report(df: DataFrame, profile: Profile = TYPED, by: Sequence[str] = ()) -> DataFrame:
    """The catalog report of ``df`` (columns type, director, country,
    date_added, release_year, duration) under ``profile``.

    With ``by`` empty the result is exactly one row, also for empty input
    (zero total, empty maps, NULL day, zero means).  With grouping columns it
    is one report row per group.
    """
    counts = dimension_counts(df, (profile,), DIMENSIONS, by)
    return assemble_report(rank_counts(counts, profile.max_limit, by), profile, by)


def catalog_report_typed(df: DataFrame) -> DataFrame:
    """The typed report of a catalog with named columns."""
    return catalog_report(df, TYPED)


def catalog_report_lenient(records: DataFrame) -> DataFrame:
    """The lenient report of catalog records (see
    ``reelscope.sources.csv.lenient_catalog`` for raw export lines)."""
    return catalog_report(records, LENIENT)


def report_per_batch(df: DataFrame, batch_column: str = "source_file", profile: Profile = TYPED) -> DataFrame:
    """One typed report per landing file, each over only that file's rows."""
    return catalog_report(df, profile, by=(batch_column,))


def _row_mean(profile: Profile, measure: str) -> Column:
    """Mean of one measure computed from a measures row of a counts table."""
    summed = F.col(f"{measure}_sum").cast("double")
    if profile.means_over_all_rows:
        value = F.coalesce(summed, F.lit(0.0)) / F.nullif(F.col("count"), F.lit(0))
    else:
        value = summed / F.nullif(F.col(f"{measure}_n"), F.lit(0))
    return F.coalesce(value, F.lit(0.0))


def _metric_entries(profile: Profile) -> tuple[Column, Column]:
    """(keep, entries) for ranked rows of one profile: which rows belong to its
    report, and the (metric, key, value) entries each of them contributes."""
    dims = F.col("dimension")
    keep = F.lit(False)
    for dim in DIMENSIONS:
        keep = keep | ((dims == dim) & (F.col("rank") <= profile.limit(dim)))
    keep = (F.col("profile") == profile.name) & (keep | (dims == ROWS))
    metric = F.lit(None).cast("string")
    for dim, field in REPORT_FIELDS.items():
        metric = F.when(dims == dim, F.lit(field)).otherwise(metric)
    entry = F.array(F.struct(metric.alias("metric"), F.col("key"), F.col("count").cast("double").alias("value")))
    means = F.array(
        F.struct(F.lit("means").alias("metric"), F.lit("duration").alias("key"), _row_mean(profile, "minutes").alias("value")),
        F.struct(F.lit("means").alias("metric"), F.lit("seasons").alias("key"), _row_mean(profile, "seasons").alias("value")),
    )
    return keep, F.when(dims == ROWS, means).otherwise(entry)


def report_profile_diff(df: DataFrame, typed: Profile = TYPED, lenient: Profile = LENIENT) -> DataFrame:
    """Both profiles' report entries side by side, one row per (metric, key)
    present on either side; the missing side is NULL.

    Both profiles are counted in a single scan of ``df``; the comparison then
    works on at most a few hundred ranked rows.
    """
    counts = dimension_counts(df, (typed, lenient))
    ranked = rank_counts(counts, max(typed.max_limit, lenient.max_limit))
    keep_typed, typed_entries = _metric_entries(typed)
    keep_lenient, lenient_entries = _metric_entries(lenient)
    entries = ranked.where(keep_typed | keep_lenient).select(
        F.col("profile"),
        F.inline(F.when(F.col("profile") == typed.name, typed_entries).otherwise(lenient_entries)),
    )
    return entries.groupBy("metric", "key").agg(
        F.max(F.when(F.col("profile") == typed.name, F.col("value"))).alias("typed_value"),
        F.max(F.when(F.col("profile") == lenient.name, F.col("value"))).alias("lenient_value"),
    )
