"""Filters, projections and counts with their results written out."""

from __future__ import annotations

from reelscope.operators import filters, frequency, measures


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def one(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_filters_keep_exact_values(spark):
    df = one(spark, "A", "", None, " ", "a")
    assert rows(filters.filter_not_null(df, "v")) == [(" ",), ("A",), ("a",)]
    types = one(spark, "Movie", "movie", " TV Show", "TV Show", None)
    assert rows(filters.filter_in_list(types, "v", ("Movie", "TV Show"))) == [("Movie",), ("TV Show",)]
    durations = one(spark, "90 min", "90 MIN", "1 Season", "2 Seasons", "2 Seasons ", "min", None, "")
    assert rows(filters.filter_suffix(durations, "v")) == [
        ("1 Season", "season"),
        ("2 Seasons", "season"),
        ("90 min", "min"),
        ("min", "min"),
    ]


def test_missing_fields_become_unknown_and_are_dropped(spark):
    df = spark.createDataFrame([(1, ["s1", "", "x"]), (2, ["s2"]), (3, ["s3", "UNKNOWN", "unknown"])], "id int, fields array<string>")
    named = filters.project_with_default(df, "fields", (("type", 1), ("release_year", 2)), keep=("id",))
    assert rows(named) == [(1, "Unknown", "x"), (2, "Unknown", "Unknown"), (3, "UNKNOWN", "unknown")]
    # a year is a placeholder only in exactly this spelling
    assert rows(filters.filter_sentinel(named, ("id",), ("type", "release_year"))) == [
        (1, "release_year", "x"),
        (3, "release_year", "unknown"),
    ]


def test_counts_and_totals(spark):
    catalog = spark.createDataFrame(
        [("Movie", "90 min"), ("Movie", " 10 MIN"), ("Special", "2 Seasons"), ("TV Show", "3 seasons"), ("TV Show", "1 h 30 min"), (None, None)],
        "type string, duration string",
    )
    assert rows(frequency.row_count(catalog)) == [(6,)]
    assert rows(frequency.value_counts(catalog, ("type",))) == [("type", "Movie", 2), ("type", "Special", 1), ("type", "TV Show", 2)]
    assert rows(frequency.type_counts_limited(catalog)) == [(1, "Movie", 2), (2, "TV Show", 2)]
    assert rows(measures.duration_totals(catalog)) == [(100, 5)]
