"""Report documents that are nearly, but not quite, what they should be."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelscope.operators.filters import filter_suffix
from reelscope.operators.series import round_half_up


def documents(spark, bodies):
    rows = [(i, "a", f"2020-01-{i + 1:02d} 00:00:00", body) for i, body in enumerate(bodies)]
    table = spark.createDataFrame(rows, "doc_id long, object_name string, at string, body string")
    return table.withColumn("published_at", F.to_timestamp("at")).drop("at")


def test_rounding_where_doubles_are_coarse(spark):
    values = {0.49999999999999994: 0, 0.5: 1, 2.5: 3, -2.5: -2, 4503599627370497.0: 4503599627370497, 9.21e18: 9210000000000000000, 1e19: None}
    table = spark.createDataFrame([(v,) for v in values], "x double")
    assert {r.x: r.y for r in table.select("x", round_half_up(F.col("x")).alias("y")).collect()} == values


def test_suffix_filter_reaches_the_scan(spark, sf0001):
    titles = spark.read.parquet(f"{sf0001}/titles.parquet")
    plan = filter_suffix(titles)._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(duration,min)" in plan
