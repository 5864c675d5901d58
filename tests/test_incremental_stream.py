"""Incremental runs and the streaming report end where the batch report is."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelscope.operators import report
from reelscope.plans.incremental import committed_runs, run_incremental_report
from reelscope.profiles import TYPED
from reelscope.sources.sinks import read_json_document
from reelscope.streaming.report_stream import start_report_stream


def test_incremental_runs_read_only_new_files(spark, scratch, sf0001):
    titles = spark.read.parquet(f"{sf0001}/titles.parquet")
    landing, state, published = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/report.json"
    for part, year in enumerate(("2018", "2021")):
        early = F.col("ingested_at") < year
        titles.where(early if part == 0 else ~early).write.parquet(f"{landing}/{part}")
        if part == 0:
            run_incremental_report(spark, f"{landing}/*/*.parquet", state, published)
            for name in os.listdir(f"{landing}/0"):  # unreadable from now on
                open(f"{landing}/0/{name}", "w").close()
            titles.where(~early & (F.col("ingested_at") < "2021")).write.parquet(f"{landing}/between")
    out = run_incremental_report(spark, f"{landing}/*/*.parquet", state, published)
    assert out.collect() == report.catalog_report(titles, TYPED).collect()
    runs, folders = committed_runs(spark, state), sorted(os.listdir(state))
    again = run_incremental_report(spark, f"{landing}/*/*.parquet", state, published)
    assert again.collect() == out.collect()
    assert committed_runs(spark, state) == runs and sorted(os.listdir(state)) == folders


def test_incremental_rerun_after_failure_is_idempotent(spark, scratch, sf0001):
    titles = spark.read.parquet(f"{sf0001}/titles.parquet")
    landing, state, published = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/report.json"
    titles.where(F.col("ingested_at") < "2020").write.parquet(f"{landing}/a")
    run_incremental_report(spark, f"{landing}/*/*.parquet", state, published)
    # A failed run leaves an uncommitted run folder behind.
    os.makedirs(f"{state}/run=000000000002-failed/files")
    open(f"{state}/run=000000000002-failed/files/part-junk.parquet", "w").close()
    titles.where(F.col("ingested_at") >= "2020").write.parquet(f"{landing}/b")
    out = run_incremental_report(spark, f"{landing}/*/*.parquet", state, published)
    assert out.collect() == report.catalog_report(titles, TYPED).collect()


def test_stream_survives_a_restart(spark, scratch, sf0001):
    titles = spark.read.parquet(f"{sf0001}/titles.parquet")
    landing, state, published = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/report.json"
    cut = "2020-06-01"
    titles.where(F.col("ingested_at") < cut).coalesce(1).write.parquet(f"{landing}/a")

    def catch_up():
        rows = spark.readStream.schema(titles.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        start_report_stream(rows, state, published, trigger={"availableNow": True}).awaitTermination()

    catch_up()
    partial = read_json_document(spark, published).collect()
    assert partial == report.catalog_report(titles.where(F.col("ingested_at") < cut), TYPED).collect()
    titles.where(F.col("ingested_at") >= cut).repartition(2).write.parquet(f"{landing}/b")
    catch_up()
    assert read_json_document(spark, published).collect() == report.catalog_report(titles, TYPED).collect()


def test_stream_replays_a_batch_that_was_published_but_not_committed(spark, scratch, sf0001):
    titles = spark.read.parquet(f"{sf0001}/titles.parquet")
    landing, state, published = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/report.json"

    def catch_up():
        rows = spark.readStream.schema(titles.schema).parquet(f"{landing}/*")
        start_report_stream(rows, state, published, trigger={"availableNow": True}).awaitTermination()

    for part, early in (("a", True), ("b", False)):
        titles.where((F.col("ingested_at") < "2020") == early).write.parquet(f"{landing}/{part}")
        catch_up()
    # As after a crash between the publication and Spark's own commit of batch 1.
    for name in ("1", ".1.crc"):
        os.remove(f"{state}/checkpoint/commits/{name}")
    catch_up()
    versions = [n.split("-")[0] for n in os.listdir(f"{state}/leaderboard")]
    assert versions.count("batch=000000000001") == 2
    assert read_json_document(spark, published).collect() == report.catalog_report(titles, TYPED).collect()


def test_stream_keeps_only_recent_leaderboards_it_wrote(spark, scratch, sf0001):
    titles = spark.read.parquet(f"{sf0001}/titles.parquet")
    landing, state, published = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/report.json"
    for i, (low, high) in enumerate([("2000", "2018"), ("2018", "2020"), ("2020", "2022"), ("2022", "2100")]):
        part = titles.where((F.col("ingested_at") >= low) & (F.col("ingested_at") < high))
        part.coalesce(1).write.parquet(f"{landing}/{i}")
    rows = spark.readStream.schema(titles.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    start_report_stream(rows, state, published, trigger={"availableNow": True}).awaitTermination()
    versions = sorted(n.split("-")[0] for n in os.listdir(f"{state}/leaderboard") if n.startswith("batch="))
    assert versions == ["batch=000000000002", "batch=000000000003"]
    assert read_json_document(spark, published).collect() == report.catalog_report(titles, TYPED).collect()
