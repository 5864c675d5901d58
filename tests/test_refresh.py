"""The scheduled refresh: differing headers, odd records, reruns."""

from __future__ import annotations

import json
import os

from reelscope.plans import jobs
from reelscope.plans.refresh import read_landed, read_refreshed, refresh_catalog
from reelscope.sources.exports import EXPORT_COLUMNS, bad_records, catalog_records, parse_exports
from tests.conftest import data_root


def parsed_by_hand(lines: list[str]) -> tuple[list[tuple], list[int]]:
    """Records (line number, fields by name) and first lines of bad records of one
    file, read character by character."""

    def fields(text: str) -> list[str] | None:
        found, inside, place = [""], False, 0
        while place < len(text):
            char = text[place]
            if inside and text[place : place + 2] == '""':
                found[-1] += '"'
                place += 1
            elif char == '"':
                inside = not inside
            elif char == "," and not inside:
                found.append("")
            else:
                found[-1] += char
            place += 1
        return None if inside else found

    lines = [line.removesuffix("\r") for line in lines]
    good, bad, header, place = [], [], None, 0
    while place < len(lines):
        first, found = place + 1, fields(lines[place])
        if found is None and place + 1 < len(lines):
            found = fields(lines[place] + "\n" + lines[place + 1])
            place += found is not None
        place += 1
        if found is None:
            bad.append(first)
        elif lines[first - 1]:
            names = [name.lower() for name in (found[0].lstrip("\ufeff"), *found[1:])]
            header = header or names
            if names != header:
                if len(found) == len(header):
                    record = dict(zip(header, found))
                    good.append((first, *(record.get(c) or None for c in EXPORT_COLUMNS)))
                else:
                    bad.append(first)
    return good, bad


def test_every_landed_file_is_read_by_its_header(spark):
    """All files of the landing table against the plain reader above."""
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.001", "landing_lines.parquet"))
    records = parse_exports(lines).cache()
    files: dict[str, list] = {}
    for row in lines.orderBy("file_name", "line_no").collect():
        files.setdefault(row.file_name, []).append(row)
    good, bad = set(), set()
    for name, rows in files.items():
        found, wrong = parsed_by_hand([r.value for r in rows])
        good |= {(rows[number - 1].line_id, name, rows[number - 1].landed_at, *fields) for number, *fields in found}
        bad |= {(name, number) for number in wrong}
    got = [tuple(r) for r in catalog_records(records).collect()]
    assert len(got) == len(good) and set(got) == good and bad
    assert {(r.file_name, r.line_no) for r in bad_records(records).collect()} == bad


NARROW = "show_id,type,title\ns1,Movie,One\n\ns2,Movie\nshow_id,type,title\n"
WIDE = '\ufeff"Title","SHOW_ID",shelf_code,genres,type\r\n"Two, ""too""\r\nlong",s3,x,Drama,TV Show\r\ns4,"open,,,\r\n'


def test_runs_take_each_file_once(spark, scratch):
    landing, table, out = f"{scratch}/landing", f"{scratch}/catalog", f"{scratch}/report.json"
    os.makedirs(landing)
    assert refresh_catalog(spark, f"{landing}/*.csv", table, out) is None

    def land(name: str, text: str) -> None:
        with open(f"{landing}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
        jobs.main(["--job", "refresh", "--input", f"{landing}/*.csv", "--output", out, "--state", table])

    land("a.csv", NARROW)
    # A run that failed before its marker: nobody reads what it wrote.
    os.makedirs(f"{table}/run=000000000002-failed/catalog")
    with open(f"{landing}/a.csv", "w") as file:
        file.write("show_id\nnot read again\n")
    land("b.csv", WIDE)
    got = read_refreshed(spark, table).select("show_id", "type", "title", "director", "genres").collect()
    assert sorted(map(tuple, got)) == [
        ("s1", "Movie", "One", None, None),
        ("s3", "TV Show", 'Two, "too"\nlong', None, "Drama"),
    ]
    bad = read_refreshed(spark, table, "bad").collect()
    assert sorted((r.file_name[-5:], r.line_no, r.problem) for r in bad) == [
        ("a.csv", 4, "number of fields"),
        ("b.csv", 4, "open quote"),
    ]
    with open(out, encoding="utf-8") as file:
        report = json.load(file)
    assert report["total"] == 2 and report["total_types"] == {"Movie": 1, "TV Show": 1}


def test_files_are_read_in_blocks(spark, scratch):
    """Lines keep their numbers and quoted line breaks stay whole where a file is cut."""
    records = [(f"s{k}", f"Part {k},\nsecond line" if k % 3 else f"Title {k}") for k in range(200)]
    for name in ("a", "b"):
        with open(f"{scratch}/{name}.csv", "w", newline="") as file:
            file.write("show_id,title\n" + "".join(f'{k},"{title}"\n' for k, title in records))
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        lines = read_landed(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv"])
        found = lines.orderBy("file_name", "line_no").collect()
        got = catalog_records(parse_exports(lines)).select("show_id", "title").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    with open(f"{scratch}/a.csv", newline="") as file:
        expected = file.read().removesuffix("\n").split("\n")
    assert [(r.line_no, r.value) for r in found] == [*enumerate(expected, 1)] * 2
    assert sorted(map(tuple, got)) == sorted(records * 2)
