"""Title versions, genres, growth, filters and deliveries on small built rows."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from reelscope.operators.history import catalog_at, merge_history, title_history
from reelscope.operators.panels import catalog_growth, dashboard_drilldown, genre_report
from tests.compare import rows_of_spark
from tests.test_plans import plan_text

COLUMNS = (
    "show_id string, type string, title string, director string, credits string, country string, date_added string, "
    "release_year string, rating string, duration string, source_file string, ingested_at timestamp"
)


def title(show_id, day, name="T", kind="Movie", country="A", added="May 1, 2020", year="2019", duration="90 min", file="f"):
    return (show_id, kind, name, None, "", country, added, year, "PG", duration, file, dt.datetime(2020, 1, day))


def catalog(spark, *rows):
    return spark.createDataFrame(list(rows), COLUMNS)


def versions(df):
    return sorted((r.show_id, r.version, r.title, r.valid_from.day, r.valid_to and r.valid_to.day, r.source_file) for r in df.collect())


ARRIVALS = [
    title("s1", 1, "old"),
    title("s1", 3, "old", file="g"),  # delivered again: the same version
    title("s1", 5, "new", file="h"),
    title("s1", 7, "old", file="i"),  # back to the first state: a third version
    title("s2", 2, "x", file="a"),
    title("s2", 2, "y", file="b"),  # at one time the greatest file counts
]
HISTORY = [("s1", 1, "old", 1, 5, "f"), ("s1", 2, "new", 5, 7, "h"), ("s1", 3, "old", 7, None, "i"), ("s2", 1, "y", 2, None, "b")]


def test_versions_of_titles(spark):
    history = title_history(catalog(spark, *ARRIVALS))
    assert versions(history) == HISTORY
    then = catalog_at(history, dt.datetime(2020, 1, 6)).collect()
    assert sorted((r.show_id, r.title) for r in then) == [("s1", "new"), ("s2", "y")]
    assert title_history(catalog(spark)).count() == 0


def test_history_is_the_same_in_any_order_of_batches(spark, scratch):
    batches = [ARRIVALS[:1] + ARRIVALS[3:5], ARRIVALS[1:3], ARRIVALS[5:]]
    for place, order in enumerate(itertools.permutations(batches)):
        for batch in (*order, order[0]):  # the first one arrives twice
            merged = merge_history(spark, catalog(spark, *batch), f"{scratch}/{place}")
        assert versions(merged) == HISTORY


def test_kept_history_shuffles_once_and_keeps_odd_rows(spark, scratch):
    odd = [title(None, 1), title(None, 1), title(None, 2, name=None), title(None, 3, name=None), title("s1", 4, name=None), title("", 4)]
    rows = ARRIVALS + odd
    for batch in (rows[::2], rows[1::2], rows[:0]):
        merged = merge_history(spark, catalog(spark, *batch), f"{scratch}/kept")
    assert plan_text(merged).split("\n\n", 1)[1].count(" Exchange\n") == 1
    assert rows_of_spark(merged) == rows_of_spark(title_history(catalog(spark, *rows)))


def test_first_batch_is_written_without_a_cached_copy(spark, scratch, monkeypatch):
    """Also an empty one, after which the table is there."""
    batch, none = catalog(spark, *ARRIVALS), catalog(spark)
    with monkeypatch.context() as patch:
        patch.setattr(type(batch), "persist", lambda *args: pytest.fail("cached"))
        assert versions(merge_history(spark, batch, f"{scratch}/rows")) == HISTORY
        assert versions(merge_history(spark, none, f"{scratch}/none")) == []
    assert versions(merge_history(spark, batch, f"{scratch}/none")) == HISTORY


def test_genres_count_once_per_title(spark):
    titles = catalog(spark, title("s1", 1, kind="TV Show", duration="2 Seasons"), title("s1", 2), title("s2", 1, kind=None, duration=None))
    details = spark.createDataFrame(
        [("s1", "Drama, Drama ,"), ("s1", "Drama,Crime"), ("s2", "Drama"), ("s2", None), ("s9", "Lost")], "show_id string, genres string"
    )
    got = sorted(map(tuple, genre_report(titles, details).collect()))
    assert got == [(1, "Drama", 2, 1, 0, 90.0, 0.0), (2, "Crime", 1, 1, 0, 90.0, 0.0)]


def test_growth_fills_months_and_adds_up(spark):
    rows = [title("a", 1, added="January 31, 2020"), title("b", 1, added=" 2020-03-01", kind="TV Show"), title("c", 1, added="unknown")]
    got = catalog_growth(catalog(spark, *rows)).collect()
    assert {r.month and r.month.month: tuple(r)[1:] for r in got} == {1: (1, 1, 0, 1), 2: (0, 0, 0, 1), 3: (1, 0, 1, 2), None: (1, 1, 0, 3)}
    assert [tuple(r) for r in catalog_growth(catalog(spark, rows[2])).collect()] == [(None, 1, 1, 0, 1)]
    assert catalog_growth(catalog(spark)).count() == 0


def test_drilldown_has_every_choice_of_filters(spark):
    rows = [
        title("a", 1, added="y", duration="90 min"),
        title("b", 1, added="x", duration="100 min"),
        title("c", 1, kind="Special", country="", added="", year=None, duration="3 Seasons"),
    ]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in dashboard_drilldown(catalog(spark, *rows)).collect()}
    both = (2, "x", 95.0, 0.0)
    choices = itertools.product(("Movie", None), ("A", None), ("2019", None))
    assert got == {c: both for c in choices} | {(None, None, None): (3, "x", 95.0, 3.0)}
