"""Current catalog merges, the quality audit and approximate top keys."""

from __future__ import annotations

import collections
import datetime as dt
import random


from reelscope.operators import approx, audit, upsert

COLUMNS = "show_id string, type string, title string, source_file string, ingested_at timestamp"


def batch(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def test_upsert_order_and_grouping_do_not_matter(spark, scratch):
    t = [dt.datetime(2020, 1, d) for d in range(1, 6)]
    rows = [
        ("s1", "Movie", "A", "f1", t[0]),
        ("s1", "Movie", "A2", "f2", t[1]),
        ("s1", "Movie", "A3", "f1", t[1]),
        ("s2", "TV Show", "B", "f1", t[2]),
        ("s2", "TV Show", None, "f1", t[2]),
        ("s3", "Movie", "C", "f3", t[4]),
        ("s3", "Movie", "C", "f3", t[4]),
    ]
    expected = {("s1", "A2"), ("s2", "B"), ("s3", "C")}
    rng = random.Random(3)
    for trial in range(3):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        table = f"{scratch}/catalog{trial}"
        cut = rng.randint(1, len(rows) - 1)
        upsert.upsert_catalog(spark, batch(spark, shuffled[:cut]), table)
        result = upsert.upsert_catalog(spark, batch(spark, shuffled[cut:]), table)
        assert {(r.show_id, r.title) for r in result.collect()} == expected
        again = upsert.upsert_catalog(spark, batch(spark, shuffled[cut:]), table)
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, result.collect()))
    assert len(upsert.committed_snapshots(spark, f"{scratch}/catalog0")) == 3


def test_quality_audit_counts(spark):
    # Made-up values covering NULL, blank, padded and sentinel cases.
    rows = [("Movie",), (" Movie",), ("",), ("　",), (None,), ("UNKNOWN ",), ("unknown",)]
    df = spark.createDataFrame(rows, "type string")
    r = audit.catalog_quality_audit(df, ("type",)).first()
    assert (r.column_name, r.rows, r.nulls, r.empties, r.sentinels, r.padded) == ("type", 7, 1, 2, 2, 2)


def test_approx_top_keys_against_exact_counts(spark):
    rng = random.Random(11)
    # Skewed made-up names: one hot value holds a third of the rows, a long
    # tail of rare names forces the summaries to prune.
    names = ["Hot"] * 20000 + [f"Mid{i % 12}" for i in range(12000)] + [f"Rare{rng.randint(0, 20000)}" for _ in range(28000)]
    rng.shuffle(names)
    df = spark.createDataFrame([(n, n[::-1]) for n in names], "director string, country string").repartition(8)
    got = approx.approx_top_keys(df, ("director", "country"), k=5, capacity=200).collect()
    n = len(names)
    for dim, values in (("director", names), ("country", [x[::-1] for x in names])):
        exact = collections.Counter(values)
        fifth = sorted(exact.values(), reverse=True)[4]
        rows = [r for r in got if r.dimension == dim]
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
        for r in rows:
            assert exact[r.value] - n / 201 <= r.estimated_count <= exact[r.value]
            assert exact[r.value] >= fifth - 0.002 * n
        returned = {r.value for r in rows}
        for key, c in exact.items():
            if c > fifth + 0.002 * n:
                assert key in returned


def test_approx_top_keys_with_flat_counts_still_returns_five(spark):
    # Made-up names, every one twice: no key stands out, and each partition
    # holds far more distinct names than the summary has counters.
    names = [f"Name{i}" for i in range(3000)] * 2
    df = spark.createDataFrame([(n, "X") for n in names], "director string, country string").repartition(4)
    got = approx.approx_top_keys(df, ("director", "country"), k=5, capacity=50).collect()
    directors = [r for r in got if r.dimension == "director"]
    assert [r.rank for r in directors] == [1, 2, 3, 4, 5]
    for r in directors:
        assert 2 - len(names) / 51 <= r.estimated_count <= 2
    assert [(r.value, r.estimated_count) for r in got if r.dimension == "country"] == [("X", 6000)]
