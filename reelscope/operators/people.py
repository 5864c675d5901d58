"""Filmographies: figures for every single director and cast member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def people_report(catalog: DataFrame) -> DataFrame:
    """One row per name in the ``directors`` and ``credits`` of a clean catalog: its
    titles, how many it directed and acted in, the years these span, and its
    ``partner``, whoever else is in the credits of most titles that it directed.

    Everything is a count or an extreme, so a name with very many titles is summed
    up within each task."""

    def role(directs: Column, acts: Column):
        return lambda name: F.struct(name.alias("name"), directs.alias("directs"), acts.alias("acts"))

    yes, no = F.lit(True), F.lit(False)
    roles = F.concat(
        F.transform(F.array_except("directors", "credits"), role(yes, no)),
        F.transform(F.array_intersect("directors", "credits"), role(yes, yes)),
        F.transform(F.array_except("credits", "directors"), role(no, yes)),
    )
    figures = (
        catalog.select("release_year", F.inline(roles))
        .groupBy("name")
        .agg(
            F.count("*").alias("titles"),
            F.count_if("directs").alias("directed"),
            F.count_if("acts").alias("acted"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
    )
    pairs = (
        catalog.select(F.explode("directors").alias("name"), "credits")
        .select("name", F.explode("credits").alias("partner"))
        .where("name <> partner")
        .groupBy("name", "partner")
        .agg((-F.count("*")).alias("rank"))
    )
    # the least of (-count, name) is the most frequent one, ties to the smaller name
    partners = pairs.groupBy("name").agg(F.min(F.struct("rank", "partner")).alias("best"))
    return figures.join(partners, "name", "left").select(
        *figures.columns, F.col("best.partner").alias("partner"), (-F.col("best.rank")).alias("partner_titles")
    )
