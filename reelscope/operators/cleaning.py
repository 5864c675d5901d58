"""One clean, typed row per title, for analysts and for jobs that need single names.

Every title counts in its latest version.  Lists are split, dates and numbers
read, and a duration that slipped into the rating is put back.  What cannot be read
becomes NULL and is kept beside the row, so it can be followed up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.text import is_unknown, strip_ws
from reelscope.operators.arrivals import parse_added_date
from reelscope.operators.upsert import latest_versions

_YEAR = r"^[0-9]{4}(\.0)?\z"
_MINUTES = r"^(?:([0-9]+) *h *)?([0-9]+)(?:\.[0-9]+)? *mins?\z"
_SEASONS = r"^([0-9]+) *(?:seasons?|series|temporadas?)\z"


def _value(text: Column) -> Column:
    """Stripped text; NULL if it is blank or 'unknown' in any case."""
    stripped = strip_ws(text)
    return F.when((stripped != F.lit("")) & ~is_unknown(stripped), stripped)


def _names(text: str) -> Column:
    """The different values between the commas of a list, in their order."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), ","), _value)
    return F.array_distinct(F.filter(parts, lambda name: name.isNotNull()))


def _minutes(text: str) -> Column:
    low = F.lower(text)
    hours = F.coalesce(F.nullif(F.regexp_extract(low, _MINUTES, 1), F.lit("")), F.lit("0")).try_cast("int")
    rest = F.regexp_extract(low, _MINUTES, 2).try_cast("int")
    return (hours.cast("bigint") * 60 + rest).try_cast("int")


def _seasons(text: str) -> Column:
    return F.regexp_extract(F.lower(text), _SEASONS, 1).try_cast("int")


def clean_titles(titles: DataFrame) -> DataFrame:
    """The latest version of each title, cleaned: show_id, type, title, directors,
    credits, countries, date_added, release_year, rating, minutes, seasons.
    ``unreadable`` lists the column and text of each date, year and duration that
    has a value but cannot be read."""
    latest = latest_versions(titles)
    kind = _value(F.col("type"))
    texts = latest.select(
        "show_id",
        F.when(F.lower(kind) == "movie", "Movie").when(F.lower(kind) == "tv show", "TV Show").otherwise(kind).alias("type"),
        F.nullif(strip_ws("title"), F.lit("")).alias("title"),
        _names("director").alias("directors"),
        _names("credits").alias("credits"),
        _names("country").alias("countries"),
        *[_value(F.col(c)).alias(c) for c in ("date_added", "release_year", "rating", "duration")],
    )
    shifted = F.col("duration").isNull() & F.coalesce(_minutes("rating"), _seasons("rating")).isNotNull()
    placed = texts.withColumn("shifted", shifted).withColumns(
        {"duration": F.when(F.col("shifted"), F.col("rating")).otherwise(F.col("duration")),
         "rating": F.when(~F.col("shifted"), F.col("rating"))}
    )
    year = F.when(F.col("release_year").rlike(_YEAR), F.left("release_year", F.lit(4)).cast("int"))
    read = placed.withColumns(
        {"added": parse_added_date("date_added"), "year": year, "minutes": _minutes("duration"), "seasons": _seasons("duration")}
    )
    results = {"date_added": F.col("added"), "release_year": F.col("year"), "duration": F.coalesce("minutes", "seasons")}
    failures = [
        F.when(F.col(c).isNotNull() & value.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, value in results.items()
    ]
    return read.select(
        "show_id", "type", "title", "directors", "credits", "countries", F.col("added").alias("date_added"),
        F.col("year").alias("release_year"), "rating", "minutes", "seasons", F.array_compact(F.array(*failures)).alias("unreadable"),
    )


def title_genres(details: DataFrame) -> DataFrame:
    """``show_id`` and its different ``genres`` in order, from all of its details."""
    names = F.filter(F.transform(F.split("genres", ","), strip_ws), lambda name: name != F.lit(""))
    single = details.select("show_id", F.explode(names).alias("genre")).distinct()
    return single.groupBy("show_id").agg(F.array_sort(F.collect_list("genre")).alias("genres"))


def write_clean_catalog(spark: SparkSession, titles: DataFrame, details: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Write the clean catalog with the genres of ``details`` to ``output``, and
    show_id, column_name and value of all that cannot be read to ``quarantine``;
    both replace what was there.  Returns the catalog.

    The titles are cleaned once: the quarantine is taken from what was written."""
    genres = F.coalesce("genres", F.expr("cast(array() as array<string>)"))
    joined = clean_titles(titles).join(title_genres(details), "show_id", "left").withColumn("genres", genres)
    joined.write.mode("overwrite").parquet(output)
    written = spark.read.parquet(output)
    written.select("show_id", F.inline("unreadable")).write.mode("overwrite").parquet(quarantine)
    return written.select(
        "show_id", "type", "title", "directors", "credits", "countries", "genres", "date_added", "release_year", "rating",
        "minutes", "seasons",
    )
