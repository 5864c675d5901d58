"""The catalog report as it stood at the end of each month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.operators.history import merge_history
from reelscope.operators.report import assemble_report, dimension_counts, rank_counts
from reelscope.profiles import DIMENSIONS, TYPED, Profile
from reelscope.sources.sinks import json_dataset_sink

_SUMS = ("count", "minutes_sum", "minutes_n", "seasons_sum", "seasons_n")


def utc_month(moment: str) -> Column:
    """The first day of the calendar month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(moment) / F.lit(86400)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def report_timeline(history: DataFrame, last: dt.date, profile: Profile = TYPED) -> DataFrame:
    """One report per calendar month from the first version in ``history`` to that
    beginning on ``last``, over the versions that were valid when the month ended.

    A version adds to the counts in the month it came and takes from them in the
    month it was replaced.  Running sums of these changes give the counts of every
    month, so the work grows with the changes and keys, not with titles times months.
    A count holds until the next change.  Cut at the ends of years, keys whose counts
    hold for the same months are ranked once for all of these months, and only those
    that lead there are ranked month by month."""
    month, replaced = utc_month("valid_from"), utc_month("valid_to")
    change = F.array(
        F.struct(month.alias("month"), F.lit(1).alias("sign")),
        F.struct(replaced.alias("month"), F.lit(-1).alias("sign")),
    )
    # a version replaced in the month it came is in no report
    changes = history.where(F.col("valid_to").isNull() | (month < replaced)).select("*", F.inline(change)).where("month is not null")
    counts = dimension_counts(changes, (profile,), DIMENSIONS, by=("month", "sign"))
    of_key = Window.partitionBy("profile", "dimension", "key").orderBy("month")
    monthly = counts.groupBy("month", "profile", "dimension", "key").agg(
        *[F.sum(F.coalesce(c, F.lit(0)) * F.col("sign")).alias(c) for c in _SUMS]
    )
    after_last = F.add_months(F.lit(last), 1)
    running = monthly.select(
        "profile", "dimension", "key", "month",
        F.coalesce(F.lead("month").over(of_key), after_last).alias("next"),
        *[F.sum(c).over(of_key).alias(c) for c in _SUMS],
    ).where("count > 0")
    last_month = F.add_months("next", -1)
    years = F.sequence(F.trunc("month", "year"), F.trunc(last_month, "year"), F.expr("interval 1 year"))
    pieces = running.withColumn("year", F.explode(years)).withColumns(
        {"month": F.greatest("month", "year"), "next": F.least("next", F.add_months("year", 12))}
    )
    leading = rank_counts(pieces, profile.max_limit, ("month", "next"))
    months = F.sequence("month", last_month, F.expr("interval 1 month"))
    each = leading.withColumn("month", F.explode(months)).drop("next", "year", "rank")
    return assemble_report(rank_counts(each, profile.max_limit, ("month",)), profile, ("month",))


def run_timeline(spark: SparkSession, batch: DataFrame, table: str, publish_uri: str) -> DataFrame:
    """One scheduled run: merge a batch of title rows into the observations kept at
    ``table``, then publish the monthly reports as JSON Lines in the folder
    ``publish_uri``, replacing the earlier ones.  Returns the reports."""
    history = merge_history(spark, batch, table)
    last = spark.read.parquet(table).agg(F.max("ingested_at").alias("latest")).select(utc_month("latest")).first()[0]
    reports = report_timeline(history, last)
    json_dataset_sink(reports, publish_uri)
    return spark.read.schema(reports.schema).json(publish_uri)
