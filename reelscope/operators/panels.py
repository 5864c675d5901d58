"""Further dashboard panels: genres, growth, and headline cards for every filter.

``genre_report`` and ``catalog_growth`` describe titles, each in its latest
version; ``dashboard_drilldown`` counts catalog rows, as the report does.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.durations import typed_minutes, typed_seasons
from reelscope.functions.text import is_missing, strip_ws
from reelscope.operators.arrivals import parse_added_date
from reelscope.operators.upsert import latest_versions
from reelscope.profiles import TYPED

FILTERS = ("type", "country", "release_year")


def _of_type(name: str) -> Column:
    return F.count_if(F.coalesce(F.col("type") == F.lit(name), F.lit(False)))


def _mean(column: str) -> Column:
    return F.coalesce(F.avg(column), F.lit(0.0))


def genre_report(titles: DataFrame, details: DataFrame) -> DataFrame:
    """Genres ranked by their number of titles, with movies, shows and typed mean
    durations.  A genre counts once per title, however many details name it.

    The ranking's window holds one row per genre."""
    current = latest_versions(titles).select(
        "show_id", "type", typed_minutes("duration").alias("minutes"), typed_seasons("duration").alias("seasons")
    )
    names = F.filter(F.transform(F.split("genres", ","), strip_ws), lambda name: name != F.lit(""))
    genres = details.select("show_id", F.explode(names).alias("genre")).distinct()
    counted = genres.join(current, "show_id").groupBy("genre").agg(
        F.count("*").alias("titles"),
        _of_type("Movie").alias("movies"),
        _of_type("TV Show").alias("shows"),
        _mean("minutes").alias("duration"),
        _mean("seasons").alias("seasons"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("titles"), "genre"))
    return counted.select(rank.alias("rank"), "genre", "titles", "movies", "shows", "duration", "seasons")


def catalog_growth(titles: DataFrame) -> DataFrame:
    """Titles added per calendar month and the size the catalog had reached, months
    without additions included.  Titles without a readable date form a row with
    a NULL month, whose size is that of the whole catalog.

    All after the first aggregation works on one row per month."""
    current = latest_versions(titles).select("type", F.trunc(parse_added_date("date_added"), "month").alias("month"))
    monthly = current.groupBy("month").agg(
        F.count("*").alias("added"), _of_type("Movie").alias("movies"), _of_type("TV Show").alias("shows")
    )
    # The aggregate of no dated title is one NULL range, which explodes to nothing.
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    gaps = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")).select(
        "month", *[F.lit(0).cast("bigint").alias(c) for c in ("added", "movies", "shows")]
    )
    filled = monthly.unionByName(gaps).groupBy("month").agg(*[F.sum(c).alias(c) for c in ("added", "movies", "shows")])
    # NULL comes last, so the undated row adds up to the whole catalog.
    so_far = Window.orderBy(F.asc_nulls_last("month")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("catalog_size", F.sum("added").over(so_far))


def dashboard_drilldown(titles: DataFrame) -> DataFrame:
    """The four headline cards (total, busiest day, mean minutes and seasons) for
    every choice of type, country and release year that some row has; a filter
    not in use is NULL.  A row without a valid value for a filter counts only
    where that filter is not in use.

    Rows are counted by filter values and day first; the eight sets of filters
    then share those counts, and nothing is ranked."""
    valid = {c: ~is_missing(F.col(c)) for c in (*FILTERS, "date_added")}
    valid["type"] = F.col("type").isin(*TYPED.type_allow)
    rows = titles.select(
        *[F.when(test, F.col(c)).alias(c) for c, test in valid.items()],
        typed_minutes("duration").alias("minutes"),
        typed_seasons("duration").alias("seasons"),
    )
    sums = ("total", "minutes_sum", "minutes_n", "seasons_sum", "seasons_n")
    counted = rows.groupBy(*FILTERS, "date_added").agg(
        F.count("*").alias("total"),
        F.sum("minutes").alias("minutes_sum"),
        F.count("minutes").alias("minutes_n"),
        F.sum("seasons").alias("seasons_sum"),
        F.count("seasons").alias("seasons_n"),
    )
    used = [[*chosen, "date_added"] for size in range(len(FILTERS) + 1) for chosen in combinations(FILTERS, size)]
    by_day = counted.groupingSets([[F.col(c) for c in chosen] for chosen in used], *FILTERS, "date_added").agg(
        F.grouping_id().alias("filters"),
        *[F.grouping(c).alias(f"no_{c}") for c in FILTERS],
        *[F.sum(c).alias(c) for c in sums],
    )
    for c in FILTERS:
        by_day = by_day.where((F.col(f"no_{c}") == 1) | F.col(c).isNotNull())
    # The least of (-count, day) is the most frequent day, ties to the smaller text.
    day = F.min(F.when(F.col("date_added").isNotNull(), F.struct((-F.col("total")).alias("count"), "date_added")))
    cards = by_day.groupBy("filters", *FILTERS).agg(day.alias("day"), *[F.sum(c).alias(c) for c in sums])
    return cards.select(
        *FILTERS,
        "total",
        F.col("day.date_added").alias("day_with_more_additions"),
        *[
            F.coalesce(F.col(f"{m}_sum") / F.nullif(F.col(f"{m}_n"), F.lit(0)), F.lit(0.0)).alias(name)
            for m, name in (("minutes", "duration"), ("seasons", "seasons"))
        ],
    )
