"""Duration measures as columns, totals and means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions import durations


def duration_columns_typed(df: DataFrame, column: str = "duration") -> DataFrame:
    """Add int ``minutes`` and ``seasons`` by the typed rule."""
    d = F.col(column)
    return df.withColumn("minutes", durations.typed_minutes(d)).withColumn("seasons", durations.typed_seasons(d))


def duration_columns_lenient(df: DataFrame, column: str = "duration", on_error: str = "null") -> DataFrame:
    """Add bigint ``minutes`` and ``seasons`` by the lenient rule; an
    unreadable number is NULL, or fails the job with ``on_error="raise"``."""
    d = F.col(column)
    return df.withColumn("minutes", durations.lenient_minutes(d, on_error)).withColumn(
        "seasons", durations.lenient_seasons(d, on_error)
    )


def _measured(df: DataFrame, column: str, rule: str) -> DataFrame:
    """(minutes, seasons) of every row, computed in a projection so that code
    generation shares the parsing between the two measures."""
    d = F.col(column)
    if rule == "typed":
        return df.select(durations.typed_minutes(d).alias("minutes"), durations.typed_seasons(d).alias("seasons"))
    return df.select(durations.lenient_minutes(d).alias("minutes"), durations.lenient_seasons(d).alias("seasons"))


def duration_means_typed(df: DataFrame, column: str = "duration") -> DataFrame:
    """One row (duration, seasons): the mean of each typed measure over the
    rows carrying that unit; 0.0 when there is none."""
    return _measured(df, column, "typed").agg(
        F.coalesce(F.avg("minutes"), F.lit(0.0)).alias("duration"),
        F.coalesce(F.avg("seasons"), F.lit(0.0)).alias("seasons"),
    )


def _exact_sum(name: str):
    return F.sum(F.col(name).cast("decimal(38,0)"))


def duration_totals(df: DataFrame, column: str = "duration") -> DataFrame:
    """One row (minutes, seasons): the sums of the lenient measures, NULLs
    skipped, 0 when nothing is summed.  Summed exactly, then returned as
    bigint (NULL only if a total leaves the 64-bit range)."""
    return _measured(df, column, "lenient").agg(
        F.coalesce(_exact_sum("minutes"), F.lit(0)).try_cast("bigint").alias("minutes"),
        F.coalesce(_exact_sum("seasons"), F.lit(0)).try_cast("bigint").alias("seasons"),
    )


def duration_means_lenient(df: DataFrame, column: str = "duration") -> DataFrame:
    """One row (duration, seasons): the lenient totals divided by the number
    of all rows; 0.0 for no rows."""
    n = F.count(F.lit(1))

    def mean(name):
        total = F.coalesce(_exact_sum(name), F.lit(0)).cast("double")
        return F.coalesce(total / F.nullif(n, F.lit(0)), F.lit(0.0))

    return _measured(df, column, "lenient").agg(mean("minutes").alias("duration"), mean("seasons").alias("seasons"))


def duration_parse_failures(df: DataFrame, column: str = "duration") -> DataFrame:
    """Rows whose duration is present but whose number the lenient rule cannot
    read.  Such rows only lose their measure in the report; this isolates them
    so they can be written to a quarantine table."""
    return df.where(durations.lenient_parse_failure(F.col(column)))
