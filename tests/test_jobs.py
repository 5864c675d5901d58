"""Both batch jobs end to end through their command-line entry."""

from __future__ import annotations

import json
import os

from reelscope.plans import jobs
from reelscope.sources.sinks import read_json_dataset
from tests.test_report import CLEAN, DIRTY, write_csv


def test_typed_job_publishes_document_and_audit(spark, scratch):
    path = write_csv(os.path.join(scratch), CLEAN, "export-1.csv")
    out = os.path.join(scratch, "reports", "catalog.json")
    os.makedirs(os.path.dirname(out))
    jobs.main(["--input", path, "--output", out, "--profile", "typed", "--schema", "text"])
    doc = json.load(open(out, encoding="utf-8"))
    assert doc["total"] == 6 and doc["top_countries"] == {"Brazil": 2, "Japan": 2, "Brazil, Japan": 1}
    assert doc["means"] == {"duration": 100.5, "seasons": 2.5}
    audit = {r.column_name: r for r in spark.read.json(out + ".audit").collect()}
    assert audit["director"].nulls == 2 and audit["director"].rows == 6


def test_lenient_job_writes_folder_and_quarantine(spark, scratch):
    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    write_csv(exports, DIRTY.replace("id,type", "show_id,type") + 'd8,Movie,Odd,,,,,,,1 h 30 min\n', "a.csv")
    out, quarantine = os.path.join(scratch, "lenient"), os.path.join(scratch, "quarantine")
    jobs.main(["--input", exports, "--output", out, "--profile", "lenient", "--quarantine", quarantine,
               "--header-token", "auto"])
    report = read_json_dataset(spark, out).first()
    assert report.total == 10
    assert dict(report.top_countries) == {"Japan": 2, "Brazil": 1}
    failed = spark.read.parquet(quarantine).collect()
    assert [(r.show_id, r.duration) for r in failed] == [("d8", "1 h 30 min")]


def test_load_reports_job_splits_valid_and_invalid(spark, scratch):
    import datetime as dt

    # Made-up report documents, one of them truncated.
    docs = spark.createDataFrame(
        [(1, "r.json", dt.datetime(2020, 1, 1), '{"total": 3, "top_countries": {"A": 3}}'),
         (2, "r.json", dt.datetime(2020, 1, 2), '{"total": ')],
        "doc_id long, object_name string, published_at timestamp, body string",
    )
    source, out, quarantine = f"{scratch}/docs", f"{scratch}/reports", f"{scratch}/bad"
    docs.write.parquet(source)
    jobs.main(["--job", "load-reports", "--input", source, "--output", out, "--quarantine", quarantine])
    assert [(r.doc_id, r.total) for r in spark.read.parquet(out).collect()] == [(1, 3)]
    assert [r.doc_id for r in spark.read.parquet(quarantine).collect()] == [2]


def test_upsert_and_stream_jobs(spark, scratch, sf0001):
    from pyspark.sql import functions as F

    from reelscope.operators.report import catalog_report
    from reelscope.profiles import TYPED

    titles = spark.read.parquet(f"{sf0001}/titles.parquet")
    titles.where(F.col("ingested_at") < "2020-01-01").write.parquet(f"{scratch}/landing/a")
    titles.where(F.col("ingested_at") >= "2020-01-01").write.parquet(f"{scratch}/landing/b")
    for part in ("a", "b", "a"):
        jobs.main(["--job", "upsert", "--input", f"{scratch}/landing/{part}", "--output", f"{scratch}/catalog"])
    from reelscope.operators.upsert import latest_versions, read_catalog

    current = read_catalog(spark, f"{scratch}/catalog")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, latest_versions(titles).collect()))

    out = f"{scratch}/report.json"
    jobs.main(["--job", "stream", "--input", f"{scratch}/landing/*", "--output", out, "--state", f"{scratch}/state",
               "--trigger", "available-now", "--schema-from", f"{sf0001}/titles.parquet"])
    doc = json.load(open(out, encoding="utf-8"))
    expected = catalog_report(titles, TYPED).first()
    assert doc["total"] == expected.total and doc["top_countries"] == dict(expected.top_countries)


def test_history_job_repeats_without_a_trace(spark, scratch, sf0001):
    """A batch merged again leaves the kept observations as they were."""
    from pyspark.sql import functions as F

    from reelscope.operators.history import title_history

    titles = spark.read.parquet(f"{sf0001}/titles.parquet")
    for part, early in (("a", True), ("b", False)):
        titles.where((F.col("ingested_at") < "2020-01-01") == early).write.parquet(f"{scratch}/{part}")
    files = []
    for part in ("a", "b", "a", "b"):
        jobs.main(["--job", "history", "--input", f"{scratch}/{part}", "--state", f"{scratch}/seen", "--output", f"{scratch}/versions"])
        files.append(sorted(os.listdir(f"{scratch}/seen")))
    assert files[1] == files[2] == files[3] != files[0]
    versions = spark.read.parquet(f"{scratch}/versions")
    assert sorted(map(str, versions.collect())) == sorted(map(str, title_history(titles).collect()))
