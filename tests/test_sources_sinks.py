"""Sinks round trips, report document parsing, and header handling."""

from __future__ import annotations

import json
import os

from reelscope.operators import report
from reelscope.profiles import TYPED
from reelscope.sources import csv, sinks


def sample_report(spark, day="May 2, 2020"):
    """A report row built by Spark, so its maps keep the written order."""
    day_sql = "CAST(NULL AS STRING)" if day is None else f"'{day}'"
    return spark.sql(
        f"""SELECT map('Japan', 3L, 'Brazil', 1L) AS top_countries, map('Ana', 2L) AS top_directors,
                   {day_sql} AS day_with_more_additions, map('Movie', 3L, 'TV Show', 1L) AS total_types,
                   map('2019', 2L, '2001', 2L) AS releases,
                   named_struct('duration', 97.5D, 'seasons', 1.25D) AS means, 4L AS total"""
    )


def test_json_dataset_sink_round_trip_and_replace(spark, scratch):
    folder = os.path.join(scratch, "reports")
    first = sample_report(spark)
    sinks.json_dataset_sink(first, folder)
    second = sample_report(spark, day=None)
    sinks.json_dataset_sink(second, folder)
    back = sinks.read_json_dataset(spark, folder).collect()
    assert back == second.collect()
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.startswith("part-"))
    assert '"day_with_more_additions":null' in text


def test_json_document_sink_is_one_document_replaced_in_place(spark, scratch):
    path = os.path.join(scratch, "out", "report.json")
    os.makedirs(os.path.dirname(path))
    sinks.json_document_sink(sample_report(spark), path)
    sinks.json_document_sink(sample_report(spark, day=None), path)
    assert os.path.isfile(path)
    doc = json.load(open(path, encoding="utf-8"))
    assert doc["day_with_more_additions"] is None
    assert doc["means"] == {"duration": 97.5, "seasons": 1.25}
    assert list(doc["top_countries"]) == ["Japan", "Brazil"]
    assert sinks.read_json_document(spark, path).collect() == sample_report(spark, day=None).collect()
    leftovers = [n for n in os.listdir(os.path.dirname(path)) if not n.startswith((".report.json", "report.json"))]
    assert leftovers == []


def test_report_survives_a_document_round_trip(spark, scratch, sf0001):
    titles = spark.read.parquet(f"{sf0001}/titles.parquet")
    r = report.catalog_report(titles, TYPED)
    path = os.path.join(scratch, "r.json")
    sinks.json_document_sink(r, path)
    assert sinks.read_json_document(spark, path).collect() == r.collect()


# Report documents made up for the test, including broken and oddly typed ones.
DOCS = [
    (1, '{"top_countries": {"A": 3, "B": 1}, "day_with_more_additions": "May 2, 2020", "total": 4}'),
    (2, '{"data": {"top_countries": {"Z": 2, "A": 1}, "total": 3}}'),
    (3, '{"top_countries": {"A": 3, "B": 1.5}, "day_with_more_additions": 5, "total": "4"}'),
    (4, '{"top_countries": {"A": 3'),
    (5, '[1, 2]'),
    (6, '{"means": {"duration": 100, "seasons": 2.5}, "releases": {"2019": 4, "unknown": 1, "2019": 7}}'),
    (7, '{"data": {"x": 1}, "total": 2}'),
    (8, '{"data": 5}'),
    (9, '{"top_countries": {"A": 3, "B": null}, "total_types": {}, "total": 1}'),
]


def test_header_filter_keeps_blank_lines_and_bom_headers(spark):
    lines = ["show_id,type", "", "s1,Movie", " show_id ,x", "﻿show_id,type", '"show_id",type']
    df = csv.csv_scan_lenient(spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string"))
    kept = sorted(r.line_id for r in csv.header_row_filter(df).collect())
    assert kept == [1, 2, 4]


def test_document_sink_refuses_several_rows(spark, scratch):
    import pytest

    two = sample_report(spark).unionByName(sample_report(spark, day=None))
    with pytest.raises(ValueError):
        sinks.json_document_sink(two, os.path.join(scratch, "two.json"))
    assert not os.path.exists(os.path.join(scratch, "two.json"))
