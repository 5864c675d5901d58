"""Lateness of landed rows and per-country mentions, on small built rows."""

from __future__ import annotations

import datetime as dt

from reelscope.operators.arrivals import late_arrivals, parse_added_date
from reelscope.operators.frequency import country_mentions


def test_added_dates_in_both_spellings(spark):
    texts = ["November 1, 2019", " 2019-11-01", "november 1, 2019", "unknown", "", None, "2019-11-1",
             "February 30, 2020", "Nov 1, 2019", "November 1, 19"]
    df = spark.createDataFrame([(t,) for t in texts], "date_added string")
    got = [r.d for r in df.select(parse_added_date("date_added").alias("d")).collect()]
    nov1 = dt.date(2019, 11, 1)
    assert got == [nov1, nov1, nov1, None, None, None, None, None, None, None]


def test_late_rows_per_file(spark):
    rows = [
        ("a", "November 1, 2019", dt.datetime(2019, 11, 2, 8)),
        ("a", "November 1, 2019", dt.datetime(2019, 12, 1, 0, 0, 1)),
        ("a", "unknown", dt.datetime(2020, 6, 1)),
        ("b", "2019-11-01", dt.datetime(2019, 12, 1)),
        ("b", "2019-11-01", dt.datetime(2019, 10, 30)),
        ("c", None, dt.datetime(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "source_file string, date_added string, ingested_at timestamp")
    got = {r.source_file: tuple(r)[1:] for r in late_arrivals(df).collect()}
    assert got == {"a": (3, 2, 1, 30), "b": (2, 2, 0, 30), "c": (1, 0, 0, None)}


def test_country_lists_are_split(spark):
    rows = [("Aldoria, Bexmoor",), ("Aldoria",), (" Aldoria ,",), ("unknown",), ("Bexmoor, bexmoor, Bexmoor",), (None,), ("",)]
    df = spark.createDataFrame(rows, "country string")
    got = {r.country: r.titles for r in country_mentions(df).collect()}
    assert got == {"Aldoria": 3, "Bexmoor": 2, "bexmoor": 1}
