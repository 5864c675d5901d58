"""Dashboard-ready tables derived from report rows.

Every operator here works within one report row (``posexplode``, sorting a
small array, summing a map's values), so none of them shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Chart series drawn as pies, by report column.
CATEGORY_SERIES = (("countries", "top_countries"), ("directors", "top_directors"), ("types", "total_types"))

_LONG_RANGE = 2.0**63


def round_half_up(x: Column) -> Column:
    """Nearest integer with halves toward +infinity (2.5 -> 3, -2.5 -> -2);
    NULL when the value is NULL or outside the bigint range."""
    # Adding 0.5 first would round once more where doubles are that far apart.
    low = F.floor(x)
    up = F.when(x - low.cast("double") >= F.lit(0.5), 1).otherwise(0)
    return F.when((x >= F.lit(-_LONG_RANGE)) & (x < F.lit(_LONG_RANGE)), low.cast("bigint") + up)


def kpi_summary(reports: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Headline cards per report: total, busiest day, mean minutes and
    seasons rounded to integers, and their labels."""
    minutes = round_half_up(F.col("means.duration"))
    seasons = round_half_up(F.col("means.seasons"))
    return reports.select(
        *keep,
        F.col("total"),
        F.col("day_with_more_additions").alias("busiest_day"),
        minutes.alias("minutes"),
        seasons.alias("seasons"),
        F.concat(minutes.cast("string"), F.lit(" minuto(s)")).alias("minutes_label"),
        F.concat(seasons.cast("string"), F.lit(" temporada(s)")).alias("seasons_label"),
    )


def category_series(reports: DataFrame, keep: Sequence[str] = ("doc_id",), series=CATEGORY_SERIES) -> DataFrame:
    """One row per entry of each pie series: (keep..., series, position,
    label, value, share).  Position follows the stored order of the map; share
    is the value over the series' sum in that report (NULL if the sum is 0)."""
    pies = reports.select(
        *keep,
        F.inline(F.array(*[F.struct(F.lit(name).alias("series"), F.col(col).alias("m")) for name, col in series])),
    )
    total = F.aggregate(F.map_values("m"), F.lit(0.0), lambda acc, v: acc + v.cast("double"))
    with_total = pies.select(*keep, "series", total.alias("series_total"), F.posexplode("m"))
    return with_total.select(
        *keep,
        "series",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("key").alias("label"),
        F.col("value"),
        (F.col("value").cast("double") / F.nullif(F.col("series_total"), F.lit(0.0))).alias("share"),
    )


def _is_year_like(key: Column) -> Column:
    """Keys a browser enumerates first and numerically: canonical non-negative
    integers below 2**32 - 1."""
    return key.rlike(r"^(0|[1-9][0-9]{0,9})\z") & (key.try_cast("bigint") < F.lit(4294967295))


def release_series(reports: DataFrame, keep: Sequence[str] = ("doc_id",), column: str = "releases") -> DataFrame:
    """Bar series of release counts: year-like keys in ascending numeric
    order, then the other keys in stored order; gaps are not filled."""
    entries = F.transform(
        F.map_entries(F.col(column)),
        lambda e, i: F.struct(
            F.when(_is_year_like(e["key"]), F.lit(0)).otherwise(F.lit(1)).alias("group"),
            F.when(_is_year_like(e["key"]), e["key"].try_cast("bigint")).otherwise(i.cast("bigint")).alias("order"),
            e["key"].alias("label"),
            e["value"].alias("value"),
        ),
    )
    exploded = reports.select(*keep, F.posexplode(F.sort_array(entries)).alias("pos", "e"))
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.label").alias("label"),
        F.col("e.value").alias("value"),
    )
