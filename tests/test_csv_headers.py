"""Exports with differing headers read together, with exact rows and types."""

from __future__ import annotations

from reelscope.sources.csv import csv_scan_inferred

# The later files have another order of columns, or more of them.
FILES = {
    "a narrow.csv": "show_id,type,year\ns1,Movie,2019\ns2,,2020\n",
    "b.csv": 'SHOW_ID,"type",year\r\ns3,Movie,2021\r\n',
    "c.csv": "year,show_id,type,genres\nunknown,s4,TV Show,Drama\n",
    "d.csv": "type,show_id,rank\nMovie,s5,7\n",
}


def test_fields_are_taken_by_name(spark, scratch):
    for name, text in FILES.items():
        with open(f"{scratch}/{name}", "w", newline="") as file:
            file.write(text)
    got = csv_scan_inferred(spark, scratch)
    assert got.schema.simpleString() == "struct<show_id:string,type:string,year:string,genres:string,rank:int>"
    assert sorted(map(tuple, got.collect())) == [
        ("s1", "Movie", "2019", None, None),
        ("s2", None, "2020", None, None),
        ("s3", "Movie", "2021", None, None),
        ("s4", "TV Show", "unknown", "Drama", None),
        ("s5", "Movie", None, None, 7),
    ]
    chosen = csv_scan_inferred(spark, scratch, "type string, rank long")
    assert sorted(map(tuple, chosen.collect()), key=str) == sorted([("Movie", None)] * 2 + [(None, None), ("TV Show", None), ("Movie", 7)], key=str)


def test_types_stay_when_headers_agree(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write(FILES["a narrow.csv"])
    assert csv_scan_inferred(spark, scratch).schema["year"].dataType.simpleString() == "int"


def test_types_are_inferred_over_all_files(spark, scratch):
    """A column that is empty in all files of one header, or whole in one and
    decimal in another, has the type of all its values."""
    for name, text in {"a": "id,year\n1,\n2,\n", "b": "year,id\n2019,3\n", "c": "id,year,note\n4,2019.5,\n"}.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    got = csv_scan_inferred(spark, scratch)
    assert got.schema.simpleString() == "struct<id:int,year:double,note:string>"
    assert sorted(map(tuple, got.select("id", "year").collect())) == [(1, None), (2, None), (3, 2019.0), (4, 2019.5)]


def test_one_header_for_all_files_needs_no_search(spark, scratch, monkeypatch):
    columns = {
        "whole": ["1", "+2", ""], "long": ["5000000000", "1", "2"], "real": ["1e3", ".5", "7"], "day": ["2019-02-28", "2020-02-29", ""],
        "no_day": ["2019-02-30", "2019-02-28", ""], "moment": ["2019-02-28 10:00:00", "2019-02-28T10:00:00.5", ""],
        "flag": ["true", "FALSE", ""], "padded": [" 1", "2", "3"], "mixed": ["1", "true", "2019-02-28"],
    }
    for k in range(3):
        with open(f"{scratch}/{k}.csv", "w") as file:
            file.write(",".join(columns) + "\n" + ",".join(values[k] for values in columns.values()) + "\n")
    monkeypatch.setattr("reelscope.sources.csv.files_by_header", None)
    got = csv_scan_inferred(spark, scratch, same_header=True)
    kinds = "int bigint double date string timestamp boolean string string".split()
    assert [f.dataType.simpleString() for f in got.schema] == kinds
    rows = got.collect()
    for name, values in columns.items():
        assert sum(row[name] is None for row in rows) == values.count("")
