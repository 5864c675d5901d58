"""Clean titles, filmographies and monthly reports on small built rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from reelscope.operators.cleaning import clean_titles, write_clean_catalog
from reelscope.operators.history import title_history
from reelscope.operators.people import people_report
from reelscope.operators.report import catalog_report
from reelscope.operators.timeline import report_timeline, run_timeline, utc_month
from reelscope.plans import jobs
from tests.compare import rows_of_spark
from tests.test_history_panels import COLUMNS, catalog
from tests.test_plans import plan_text


def row(show_id, when=dt.datetime(2020, 1, 5), kind="Movie", name="T", director=None, credits=None, country="A",
        added="May 1, 2020", year="2019", rating="PG", duration="90 min"):
    return (show_id, kind, name, director, credits, country, added, year, rating, duration, "f", when)


def test_durations_are_read_and_put_back(spark):
    cases = {  # rating, duration: rating, minutes, seasons
        ("PG", "90min"): ("PG", 90, None), ("PG", " 90.5 MINS"): ("PG", 90, None), ("PG", "1 h 30 min"): ("PG", 90, None),
        ("PG", "2 temporadas"): ("PG", None, 2), ("PG", "3Series"): ("PG", None, 3), ("PG", "1 SEASON"): ("PG", None, 1),
        ("74 min", None): (None, 74, None), ("2 Seasons", "unknown"): (None, None, 2), ("74 min", "80 min"): ("74 min", 80, None),
        ("PG", "-5 min"): ("PG", None, None), ("PG", "99999999999 min"): ("PG", None, None), ("99999999999 min", None): ("99999999999 min", None, None),
        ("PG", "min"): ("PG", None, None), (None, None): (None, None, None), ("PG", "2147483647 h 1 min"): ("PG", None, None),
    }
    rows = [row(f"s{i}", rating=rating, duration=duration) for i, (rating, duration) in enumerate(cases)]
    found = {r.show_id: r for r in clean_titles(catalog(spark, *rows)).collect()}
    for i, (given, expected) in enumerate(cases.items()):
        r = found[f"s{i}"]
        assert (r.rating, r.minutes, r.seasons) == expected, given
        unread = given[1] is not None and given[1] != "unknown" and r.minutes is None and r.seasons is None
        assert [u.column_name for u in r.unreadable] == ["duration"] * unread


def test_clean_catalog_and_its_quarantine(spark, scratch):
    titles = catalog(
        spark,
        row("s1", kind=" tv SHOW", name=" unknown ", director="Ann,, Bo ,Ann,UNKNOWN", country="unknown", added="soon", year="2019.0"),
        row("s1", when=dt.datetime(2019, 1, 1), name="older"),
        row("s2", kind="Special", name="　", added="2020-02-30", year="20", duration="long"),
    )
    details = spark.createDataFrame([("s1", "b, a,,b"), ("s1", "B"), ("s1", None), ("s9", "x")], "show_id string, genres string")
    for _ in range(2):  # a second run replaces the first
        clean = {r.show_id: r for r in write_clean_catalog(spark, titles, details, f"{scratch}/clean", f"{scratch}/bad").collect()}
    first = clean["s1"]
    assert (first.type, first.title, first.directors, first.countries, first.genres) == ("TV Show", "unknown", ["Ann", "Bo"], [], ["B", "a", "b"])
    assert (first.date_added, first.release_year) == (None, 2019)
    assert (clean["s2"].type, clean["s2"].title, clean["s2"].genres, len(clean)) == ("Special", None, [], 2)
    bad = {tuple(r) for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert bad == {("s1", "date_added", "soon"), ("s2", "date_added", "2020-02-30"), ("s2", "release_year", "20"), ("s2", "duration", "long")}


def test_filmographies(spark):
    titles = catalog(
        spark,
        row("s1", director="Ann", credits="Ann, Bo, Cy", year="2001"),
        row("s2", director="Ann, Bo", credits="Cy, Bo", year="1999"),
        row("s3", director="Di", credits="Di", year="x"),
        row("s4"),
    )
    found = {r.name: tuple(r)[1:] for r in people_report(clean_titles(titles)).collect()}
    assert found == {
        "Ann": (2, 2, 1, 1999, 2001, "Bo", 2),  # Bo and Cy are in both; the smaller name counts
        "Bo": (2, 1, 2, 1999, 2001, "Cy", 1),
        "Cy": (2, 0, 2, 1999, 2001, None, None),
        "Di": (1, 1, 1, None, None, None, None),
    }
    assert people_report(clean_titles(catalog(spark))).count() == 0


def test_monthly_reports_follow_corrections(spark, scratch):
    rows = [
        row("s1", dt.datetime(2020, 1, 31, 23, 59), country="A"),
        row("s1", dt.datetime(2020, 3, 1), country="B"),  # replaces the first as February ends
        row("s2", dt.datetime(2020, 3, 5), country="C", duration="10 min"),
        row("s2", dt.datetime(2020, 3, 6), country="B", duration="30 min"),  # C is in no report
        row("s2", dt.datetime(2020, 5, 2), country="B", duration="30 min"),  # the same again
    ]
    expected = [(1, {"A": 1}, 90.0, 1), (2, {"A": 1}, 90.0, 1), (3, {"B": 2}, 60.0, 2), (4, {"B": 2}, 60.0, 2), (5, {"B": 2}, 60.0, 2)]
    for name, batches in (("ahead", [rows]), ("late", [rows[2:], rows[:1], rows[1:3]])):
        for batch in batches:
            reports = run_timeline(spark, catalog(spark, *batch), f"{scratch}/{name}-history", f"{scratch}/{name}")
        found = sorted((r.month.month, dict(r.top_countries.items()), r.means.duration, r.total) for r in reports.collect())
        assert found == expected


def test_monthly_reports_equal_reports_of_each_month(spark):
    """Over three years, with more keys than a report ranks, ties and missing values."""
    draw = random.Random(5)
    start = dt.datetime(2019, 11, 3)
    titles = [
        row(f"s{draw.randrange(150)}", start + dt.timedelta(days=draw.randrange(800)), director=draw.choice([None, "", *"ABCDEFGH"]),
            country=f"C{draw.randrange(80)}", year=draw.choice([None, *map(str, range(1950, 2015))]), added=f"May {draw.randrange(70)}",
            duration=draw.choice([None, "2 Seasons", "80 min", "95 min"]))
        for _ in range(400)
    ]
    history = title_history(catalog(spark, *titles)).cache()
    last = dt.date(2022, 2, 1)
    until = F.coalesce(utc_month("valid_to"), F.lit(dt.date(2022, 3, 1)))
    months = F.sequence(utc_month("valid_from"), F.lit(last), F.expr("interval 1 month"))
    valid = history.withColumn("month", F.explode(months)).where(F.col("month") < until)
    assert rows_of_spark(report_timeline(history, last)) == rows_of_spark(catalog_report(valid, by=("month",)))


def test_only_leading_keys_are_repeated_for_every_month(spark):
    text = plan_text(report_timeline(title_history(catalog(spark)), dt.date(2022, 2, 1))).split("\n\n", 1)[1]
    assert 0 < text.index(" WindowGroupLimit\n") < text.index("INTERVAL '1' MONTH")


def test_clean_and_timeline_jobs(spark, scratch):
    titles = spark.createDataFrame([row("s1", duration="?")], COLUMNS)
    titles.write.parquet(f"{scratch}/titles")
    jobs.main(["--job", "clean", "--input", f"{scratch}/titles", "--output", f"{scratch}/clean"])
    assert spark.read.parquet(f"{scratch}/clean").first().genres == []
    assert spark.read.parquet(f"{scratch}/clean.unreadable").first().value == "?"
    jobs.main(["--job", "timeline", "--input", f"{scratch}/titles", "--state", f"{scratch}/seen", "--output", f"{scratch}/reports"])
    assert spark.read.json(f"{scratch}/reports").first().total == 1 and os.path.isdir(f"{scratch}/seen")
