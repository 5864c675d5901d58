"""The report against a straightforward Python computation of both
profiles, on random catalogs full of odd values.  All values are made up
for the test."""

from __future__ import annotations

import collections
import random
import re

import pytest

from reelscope.functions.text import WHITESPACE
from reelscope.operators import report
from reelscope.profiles import LENIENT, TYPED

COLUMNS = ("type", "director", "country", "date_added", "release_year", "duration")
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)

NAMES = ["Ana Reis", "Bo Chen", "Cy Diaz", "Dé Öl", "ana reis", "Ana Reis, Bo Chen"]
SENTINELS = ["unknown", "Unknown", "UNKNOWN", " unknown　", "", None]
PADS = ["", " ", "　", "\t", " ", "  "]
DURATIONS = ["90 min", "1 Season", "4 Seasons", "90min", "60 MIN", "2 seasons", " 90 min", "90 min ", "-5 min",
             "99999999999 min", "n/a", "1.5 min", "1 h 30 min", "min", "90 mins", "2Seasons", "2 Series", "Seasons",
             "+7 min", "5. min", "unknown", "", None, "3 Seasons", "120 min"]


def padded(rng, value):
    if value is None or rng.random() < 0.7:
        return value
    return rng.choice(PADS) + value + rng.choice(PADS)


def random_rows(seed, n):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        pick = lambda pool: padded(rng, rng.choice(pool + SENTINELS if rng.random() < 0.15 else pool))
        rows.append((
            pick(["Movie", "TV Show", "movie", "Special"]),
            pick(NAMES),
            pick(["Aldoria", "Bexmoor", "Aldoria, Bexmoor", "aldoria"]),
            pick(["November 1, 2019", "May 2, 2020", "2019-11-01", "June 3, 2021"]),
            pick([str(y) for y in range(2015, 2021)] + ["2019.0"]),
            rng.choice(DURATIONS),
        ))
    return rows


def typed_number(token):
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", token):
        return None
    v = int(re.match(r"[+-]?[0-9]+", token).group())
    return v if -(2**31) <= v < 2**31 else None


def lenient_number(text):
    text = text.strip(WHITESPACE)
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def measures(profile, d):
    if profile is TYPED:
        if d is None:
            return None, None
        token = d.split(" ", 1)[0]
        minutes = typed_number(token) if d.endswith("min") else None
        seasons = typed_number(token) if d.endswith(("Season", "Seasons")) else None
        return minutes, seasons
    if d is None or d.strip(WHITESPACE).lower() in ("", "unknown"):
        return None, None
    d = d.strip(WHITESPACE).lower()
    if "min" in d:
        return lenient_number(d.replace("min", "")), 0
    if "season" in d:
        return 0, lenient_number(d.replace("seasons", "").replace("season", ""))
    return 0, 0


def key(profile, dim, value):
    if profile is TYPED:
        if value in (None, ""):
            return None
        if dim == "type" and value not in ("Movie", "TV Show"):
            return None
        return value
    k = (value or "").strip(WHITESPACE) or "Unknown"
    if dim == "release_year":
        return None if k == "Unknown" else k
    return None if k.lower() == "unknown" else k


def expected_report(rows, profile):
    counts = {dim: collections.Counter() for dim in COLUMNS[:5]}
    minutes, seasons = [], []
    for row in rows:
        values = dict(zip(COLUMNS, row))
        for dim in counts:
            k = key(profile, dim, values[dim])
            if k is not None:
                counts[dim][k] += 1
        m, s = measures(profile, values["duration"])
        minutes.append(m)
        seasons.append(s)

    def top(dim):
        ranked = sorted(counts[dim].items(), key=lambda kv: (-kv[1], kv[0]))
        return ranked[: profile.limit(dim)]

    def mean(values):
        present = [v for v in values if v is not None]
        if profile.means_over_all_rows:
            return sum(present) / len(values) if values else 0.0
        return sum(present) / len(present) if present else 0.0

    day = top("date_added")
    return {
        "top_countries": top("country"),
        "top_directors": top("director"),
        "day_with_more_additions": day[0][0] if day else None,
        "total_types": top("type"),
        "releases": top("release_year"),
        "means": (mean(minutes), mean(seasons)),
        "total": len(rows),
    }


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("profile", [TYPED, LENIENT], ids=["typed", "lenient"])
def test_report_matches_brute_force(spark, seed, profile):
    from pyspark.sql import functions as F

    rows = random_rows(seed, 500)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = report.catalog_report(df, profile)
    ordered = got.select(
        *[F.map_entries(c).alias(c) for c in ("top_countries", "top_directors", "total_types", "releases")],
        "day_with_more_additions", "means", "total",
    ).first()
    want = expected_report(rows, profile)
    for c in ("top_countries", "top_directors", "total_types", "releases"):
        assert [(e["key"], e["value"]) for e in ordered[c]] == want[c], c
    assert ordered.day_with_more_additions == want["day_with_more_additions"]
    assert ordered.total == want["total"]
    assert (ordered.means.duration, ordered.means.seasons) == pytest.approx(want["means"], rel=1e-12)
