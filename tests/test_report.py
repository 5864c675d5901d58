"""Golden catalogs through both profiles, and properties of the report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelscope.operators import frequency, measures, report
from reelscope.profiles import LENIENT, TYPED
from reelscope.schemas import CATALOG_CSV_SCHEMA
from reelscope.sources.csv import csv_scan_inferred, lenient_catalog, read_export_lines

CLEAN = """id,type,title,director,credits,country,date_added,release_year,rating,duration
s1,Movie,Alpha,Ana Reis,,Brazil,"January 1, 2020",2018,PG,90 min
s2,Movie,"Beta, Again",Ana Reis,"P, Q",Brazil,"January 1, 2020",2018,R,120 min
s3,Movie,Gamma,"Ana Reis, Zoë Lim",,"Brazil, Japan","March 5, 2021",2019,PG,100 min
s4,TV Show,Delta,,,Japan,"January 1, 2020",2019,G,1 Season
s5,TV Show,Epsilon,,,Japan,"March 5, 2021",2018,G,4 Seasons
s6,Movie,Zeta,Zoë Lim,,,,2001,R,92 min
"""

# Made up for the test: padding, sentinels, a quoted empty field, a blank
# line, a repeated header, a short row, unit spellings, doubled quotes and a
# quoted line break.
DIRTY = """id,type,title,director,credits,country,date_added,release_year,rating,duration
d1,Movie,Padded, Ana Reis ,,Brazil," May 2, 2020",2018,PG,90 min
d2,Movie,Sentinel,unknown,,Unknown,"May 2, 2020",unknown,PG,60 MIN
d3,Movie,Glued,Ana Reis,,"","May 2, 2020",2018,PG,30min

id,type,title,director,credits,country,date_added,release_year,rating,duration
d4,TV Show,Short
d5,TV Show,Lower,Bo Chen,,Japan,"June 3, 2021",2019,G,2 seasons
d6,Movie,"Say ""hi, there"" now",Bo Chen,,Japan,"May 2, 2020",2019,G,80 min
d7,Movie,"Two
lines",Cy Diaz,,Chile,"July 4, 2019",2017,R,70 min
"""

HEADER_ONLY = CLEAN.splitlines()[0] + "\n"


def write_csv(folder: str, text: str, name: str = "catalog.csv") -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def typed_report(spark, path, schema=None):
    catalog = csv_scan_inferred(spark, path, schema)
    return report.catalog_report(catalog, TYPED).first()


def lenient_report(spark, path):
    records = lenient_catalog(read_export_lines(spark, path), token="id")
    return report.catalog_report(records, LENIENT).first()


def as_map(row, field):
    return dict(row[field])


def test_clean_catalog_both_profiles(spark, scratch):
    path = write_csv(scratch, CLEAN)
    for r in (typed_report(spark, path), lenient_report(spark, path)):
        assert r.total == 6
        assert as_map(r, "top_countries") == {"Brazil": 2, "Japan": 2, "Brazil, Japan": 1}
        assert as_map(r, "top_directors") == {"Ana Reis": 2, "Ana Reis, Zoë Lim": 1, "Zoë Lim": 1}
        assert r.day_with_more_additions == "January 1, 2020"
        assert as_map(r, "total_types") == {"Movie": 4, "TV Show": 2}
        assert as_map(r, "releases") == {"2018": 3, "2019": 2, "2001": 1}
    typed, lenient = typed_report(spark, path), lenient_report(spark, path)
    assert (typed.means.duration, typed.means.seasons) == (100.5, 2.5)
    assert (lenient.means.duration, lenient.means.seasons) == (402 / 6, 5 / 6)


def test_dirty_catalog_typed(spark, scratch):
    r = typed_report(spark, write_csv(scratch, DIRTY))
    assert r.total == 9
    assert as_map(r, "top_countries") == {"2017": 1, "Brazil": 1, "Japan": 1, "Unknown": 1, "country": 1}
    assert as_map(r, "top_directors") == {" Ana Reis ": 1, ' there"" now"': 1, "Ana Reis": 1, "Bo Chen": 1, "Chile": 1}
    assert r.day_with_more_additions == "May 2, 2020"
    assert as_map(r, "total_types") == {"Movie": 5, "TV Show": 2}
    assert as_map(r, "releases") == {
        "2018": 2, "2019": 1, "70 min": 1, "May 2, 2020": 1, "release_year": 1, "unknown": 1,
    }
    assert (r.means.duration, r.means.seasons) == (90.0, 0.0)


def test_dirty_catalog_lenient(spark, scratch):
    r = lenient_report(spark, write_csv(scratch, DIRTY))
    assert r.total == 9
    assert as_map(r, "top_countries") == {"Japan": 2, "Brazil": 1}
    assert as_map(r, "top_directors") == {"Ana Reis": 2, "Bo Chen": 2}
    assert r.day_with_more_additions == "May 2, 2020"
    assert as_map(r, "total_types") == {"Movie": 5, "TV Show": 2}
    assert as_map(r, "releases") == {"2018": 2, "2019": 2, "unknown": 1}
    assert (r.means.duration, r.means.seasons) == (260 / 9, 2 / 9)


@pytest.mark.parametrize("build", ["typed", "lenient"])
def test_header_only_gives_one_empty_report(spark, scratch, build):
    path = write_csv(scratch, HEADER_ONLY)
    r = typed_report(spark, path) if build == "typed" else lenient_report(spark, path)
    assert r.total == 0
    assert r.top_countries == {} and r.top_directors == {} and r.total_types == {} and r.releases == {}
    assert r.day_with_more_additions is None
    assert (r.means.duration, r.means.seasons) == (0.0, 0.0)


def test_blank_dates_and_durations(spark, scratch):
    lines = CLEAN.splitlines()
    blanked = [lines[0]] + [",".join(_blank(line)) for line in lines[1:]]
    path = write_csv(scratch, "\n".join(blanked) + "\n")
    for r in (typed_report(spark, path, CATALOG_CSV_SCHEMA), lenient_report(spark, path)):
        assert r.total == 6
        assert r.day_with_more_additions is None
        assert (r.means.duration, r.means.seasons) == (0.0, 0.0)
        assert as_map(r, "total_types") == {"Movie": 4, "TV Show": 2}


def _blank(line: str) -> list[str]:
    import csv

    fields = next(csv.reader([line]))
    fields[6], fields[9] = "", ""
    return ['"' + f.replace('"', '""') + '"' if "," in f else f for f in fields]


def test_report_maps_are_in_rank_order(spark, scratch):
    catalog = csv_scan_inferred(spark, write_csv(scratch, CLEAN))
    df = report.catalog_report(catalog, TYPED)
    keys = df.select(F.map_keys("top_countries").alias("k"), F.map_keys("releases").alias("y")).first()
    assert keys.k == ["Brazil", "Japan", "Brazil, Japan"]
    assert keys.y == ["2018", "2019", "2001"]


def test_report_does_not_depend_on_partitioning(spark, sf0001):
    titles = spark.read.parquet(f"{sf0001}/titles.parquet")
    one = report.catalog_report(titles.coalesce(1), TYPED).first()
    many = report.catalog_report(titles.repartition(13, "show_id"), TYPED).first()
    assert one == many


def test_fused_report_equals_standalone_operators(spark, sf0001):
    titles = spark.read.parquet(f"{sf0001}/titles.parquet")
    r = report.catalog_report(titles, TYPED).first()
    top = frequency.top_keys(titles, "country", (TYPED,)).orderBy("rank").collect()
    assert as_map(r, "top_countries") == {x.country: x["count"] for x in top}
    years = frequency.top_keys(titles, "release_year", (TYPED,)).collect()
    assert as_map(r, "releases") == {x.release_year: x["count"] for x in years}
    day = frequency.busiest_day(titles, (TYPED,)).first()
    assert r.day_with_more_additions == day.date_added
    types = {x.type: x["count"] for x in frequency.type_counts(titles).collect()}
    assert as_map(r, "total_types") == types
    means = measures.duration_means_typed(titles).first()
    assert (r.means.duration, r.means.seasons) == pytest.approx((means.duration, means.seasons))
    assert r.total == titles.count()


def test_lenient_means_over_all_rows(spark):
    # One 90 min movie and one show with 2 seasons.
    df = spark.createDataFrame([("Movie", "90 min"), ("TV Show", "2 Seasons")], "type string, duration string")
    m = measures.duration_means_lenient(df).first()
    assert (m.duration, m.seasons) == (45.0, 1.0)


def test_report_per_batch_equals_report_of_each_file(spark, sf0001):
    titles = spark.read.parquet(f"{sf0001}/titles.parquet")
    per_batch = {r.source_file: r for r in report.report_per_batch(titles).collect()}
    files = sorted(per_batch)
    assert len(files) == titles.select("source_file").distinct().count()
    for name in files[:3] + files[-2:]:
        alone = report.catalog_report(titles.where(F.col("source_file") == name), TYPED).first()
        assert tuple(per_batch[name])[1:] == tuple(alone)


def test_profile_diff_lines_up_both_profiles(spark):
    rows = [
        ("Movie", " Ana Reis ", "Japan", "May 2, 2020", "2018", "90 min"),
        ("Movie", "Ana Reis", " Japan", "May 2, 2020", "2018", "60 MIN"),
        ("TV Show", "unknown", "Unknown", " May 2, 2020", "unknown", "2 seasons"),
    ]
    df = spark.createDataFrame(rows, "type string, director string, country string, date_added string, "
                                     "release_year string, duration string")
    diff = {(r.metric, r.key): (r.typed_value, r.lenient_value) for r in report.report_profile_diff(df).collect()}
    assert diff[("top_countries", "Japan")] == (1.0, 2.0)
    assert diff[("top_countries", " Japan")] == (1.0, None)
    assert diff[("top_countries", "Unknown")] == (1.0, None)
    assert diff[("top_directors", "Ana Reis")] == (1.0, 2.0)
    assert diff[("top_directors", "unknown")] == (1.0, None)
    assert diff[("day_with_more_additions", "May 2, 2020")] == (2.0, 3.0)
    assert diff[("releases", "unknown")] == (1.0, 1.0)
    assert diff[("total_types", "TV Show")] == (1.0, 1.0)
    assert diff[("means", "duration")] == (90.0, 50.0)
    assert diff[("means", "seasons")] == (0.0, 2 / 3)
    assert len(diff) == 13
