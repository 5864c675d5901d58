"""Every version of every title, with the time it was valid.

A landed row is an observation of a title.  Observations with the same content
as the one before continue a version, others start a new one, so a title that
returns to an earlier state gets a further version.  A late row can fall between
two observations and split a version.  The persistent table therefore keeps the
observations, and versions are derived from them: merging is appending, never
rewrites what is there, and gives the same history in any order and grouping of
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.schemas import CATALOG_COLUMNS
from reelscope.sources import filesystem

#: What makes two rows of a title the same version.
CONTENT = CATALOG_COLUMNS[1:]


def observations(df: DataFrame) -> DataFrame:
    """One row per (show_id, ingested_at): of several, the one with the greatest
    source_file, then the greatest content column by column (NULL lowest)."""
    seen = df.groupBy("show_id", "ingested_at").agg(F.max(F.struct("source_file", *CONTENT)).alias("row"))
    return seen.select("show_id", "ingested_at", "row.*")


def title_history(df: DataFrame) -> DataFrame:
    """One row per version of each title: its number, the time from which it was
    valid, the time of the next version (NULL for the last), its content and the
    file that brought it.

    Repeated deliveries are reduced before the window, whose groups hold the
    distinct arrivals of a single title."""
    of_title = Window.partitionBy("show_id").orderBy("ingested_at")
    content = F.struct(*CONTENT)
    started = observations(df).withColumn("same", F.lag(content).over(of_title).eqNullSafe(content)).where(~F.col("same"))
    return started.select(
        "show_id",
        F.row_number().over(of_title).alias("version"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(of_title).alias("valid_to"),
        *CONTENT,
        "source_file",
    )


def merge_history(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Add a batch of title rows to the observations kept at ``table`` and return
    the history.  Observations already there are not added again, so a batch merged
    twice, or once more after a failure, leaves the table as it was.  Only
    observations from the batch's span of time are compared."""
    seen = observations(batch)
    if filesystem.exists(spark, table):
        first, last = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        known = spark.read.schema(seen.schema).parquet(table).where(F.col("ingested_at").between(F.lit(first), F.lit(last)))
        added = seen.join(known, [seen[name].eqNullSafe(known[name]) for name in seen.columns], "left_anti").persist()
        if not added.isEmpty():
            added.write.mode("append").parquet(table)
        added.unpersist()
    else:
        seen.write.mode("append").parquet(table)
    # reduced when they were added, so dealing them out by title once serves both steps of the history
    return title_history(spark.read.schema(seen.schema).parquet(table).repartition("show_id"))


def catalog_at(history: DataFrame, moment) -> DataFrame:
    """The catalog as it was at ``moment``: the version of each title valid then."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
