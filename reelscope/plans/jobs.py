"""Batch jobs: catalog exports in, one published report out.

Run with ``spark-submit`` (or ``python -m reelscope``)::

    spark-submit reelscope/__main__.py --input hdfs:///landing/exports/ \\
        --output gs://bucket/reports/catalog.json --profile typed

``typed`` (default)
    Reads headed CSV exports (types inferred unless ``--schema text`` gives
    every column as text and saves the inference pass), writes the quality
    audit beside the report (``<output>.audit``), and publishes the report as
    one indented JSON document at exactly ``--output``.

``lenient``
    Reads the exports as raw text lines, splits them with the lenient quote
    rule, drops header lines wherever they occur, and writes the report as a
    JSON Lines folder at ``--output``, replacing earlier content.  Rows whose
    duration cannot be read are written to ``--quarantine`` if given; they
    only lose their duration measure in the report.

``--input-format parquet`` reads a table with the catalog columns instead of
CSV exports (typed profile).

Other jobs (``--job``):

``load-reports``
    Reads published report documents (a Parquet table with doc_id,
    object_name, published_at and body), writes the valid ones as typed report
    rows to ``--output`` and the documents that are not valid JSON objects to
    ``--quarantine`` (by default ``<output>.invalid``).

``upsert``
    Merges a batch of title rows (Parquet) into the current catalog table at
    ``--output``, keeping the latest row of every show_id.

``history``
    Merges a batch of title rows (Parquet) into the observations kept at
    ``--state`` and writes every version of every title, with the time it was
    valid, to ``--output``.

``timeline``
    Merges a batch like ``history`` does, then publishes the report as it stood at
    the end of each month, as a JSON Lines folder at ``--output``.

``clean``
    Writes one cleaned, typed row per title to ``--output``, with the genres of the
    table at ``--details``, and all values that cannot be read to ``--quarantine``
    (by default ``<output>.unreadable``).

``incremental``
    Adds the title files that landed under ``--input`` (a pattern of Parquet
    files) since the last run to the typed report at ``--output``, with the
    counts so far under ``--state``.

``refresh``
    Loads the CSV exports that landed under ``--input`` (a file pattern) since the
    last run, whatever columns they have, into the catalog table at ``--state``,
    with its bad records, and republishes the typed report at ``--output``.

``stream``
    Keeps the typed report at ``--output`` current from title files landing
    under ``--input`` (Parquet), with progress and state under ``--state``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelscope.operators.audit import catalog_quality_audit
from reelscope.operators.cleaning import write_clean_catalog
from reelscope.operators.history import merge_history
from reelscope.operators.measures import duration_parse_failures
from reelscope.operators.report import catalog_report
from reelscope.operators.timeline import run_timeline
from reelscope.operators.upsert import upsert_catalog
from reelscope.plans.incremental import run_incremental_report
from reelscope.plans.refresh import refresh_catalog
from reelscope.profiles import LENIENT, TYPED
from reelscope.schemas import CATALOG_CSV_SCHEMA
from reelscope.sources.csv import (
    HEADER_TOKEN,
    csv_scan_inferred,
    detect_header_token,
    lenient_catalog,
    read_export_lines,
)
from reelscope.sources.reports import report_json_scan, report_quarantine
from reelscope.sources.sinks import json_dataset_sink, json_document_sink
from reelscope.streaming.report_stream import start_report_stream


def run_typed_job(
    spark: SparkSession,
    input_uri: str,
    output_path: str,
    infer_schema: bool = True,
    input_format: str = "csv",
    audit_path: str | None = None,
) -> DataFrame:
    """Typed report of CSV exports (or a Parquet table), published as one
    JSON document; the quality audit is written first, beside it."""
    if input_format == "parquet":
        catalog = spark.read.parquet(input_uri)
    else:
        catalog = csv_scan_inferred(spark, input_uri, None if infer_schema else CATALOG_CSV_SCHEMA)
    audit = catalog_quality_audit(catalog)
    audit.write.mode("overwrite").json(audit_path or f"{output_path}.audit")
    report = catalog_report(catalog, TYPED)
    json_document_sink(report, output_path)
    return report


def run_lenient_job(
    spark: SparkSession,
    input_uri: str,
    output_uri: str,
    token: str = HEADER_TOKEN,
    quarantine_uri: str | None = None,
) -> DataFrame:
    """Lenient report of raw export lines, written as a JSON Lines folder.
    ``token="auto"`` takes the header token from the first line read."""
    if token == "auto":
        token = detect_header_token(spark, input_uri)
    lines = read_export_lines(spark, input_uri)
    records = lenient_catalog(lines, token, keep=("file_name",), with_id=True)
    if quarantine_uri:
        failures = duration_parse_failures(records).select("file_name", "show_id", "duration")
        failures.write.mode("overwrite").parquet(quarantine_uri)
    report = catalog_report(records, LENIENT)
    json_dataset_sink(report, output_uri)
    return report


def run_load_reports_job(
    spark: SparkSession, input_uri: str, output_uri: str, quarantine_uri: str | None = None
) -> None:
    """Published documents to typed report rows; invalid ones are quarantined,
    by default beside the output."""
    docs = spark.read.parquet(input_uri)
    report_quarantine(docs).write.mode("overwrite").parquet(quarantine_uri or f"{output_uri.rstrip('/')}.invalid")
    report_json_scan(docs).write.mode("overwrite").parquet(output_uri)


def run_upsert_job(spark: SparkSession, input_uri: str, table: str) -> DataFrame:
    """Merge a batch of title rows into the current catalog table."""
    return upsert_catalog(spark, spark.read.parquet(input_uri), table)


def run_stream_job(
    spark: SparkSession, input_uri: str, publish_path: str, state_dir: str, trigger: str | None, schema_uri: str | None
) -> None:
    """Start the streaming report and wait for it (until the landing area is
    caught up with ``trigger="available-now"``, else until stopped)."""
    schema = spark.read.parquet(schema_uri or input_uri).schema
    rows = spark.readStream.schema(schema).parquet(input_uri)
    if trigger == "available-now":
        when = {"availableNow": True}
    elif trigger:
        when = {"processingTime": trigger}
    else:
        when = None
    start_report_stream(rows, state_dir, publish_path, TYPED, when).awaitTermination()


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="reelscope", description="Reduce a title catalog to one report.")
    parser.add_argument("--job", choices=("report", "load-reports", "upsert", "history", "timeline", "clean", "incremental", "refresh", "stream"), default="report")
    parser.add_argument("--input", required=True, help="catalog exports (file, folder or glob, any Hadoop URI)")
    parser.add_argument("--output", required=True, help="report location (typed: a file path; lenient: a folder)")
    parser.add_argument("--profile", choices=("typed", "lenient"), default="typed")
    parser.add_argument("--schema", choices=("inferred", "text"), default="inferred", help="typed: column types")
    parser.add_argument("--input-format", choices=("csv", "parquet"), default="csv")
    parser.add_argument(
        "--header-token", default=HEADER_TOKEN, help="lenient: first field of header lines, or 'auto' to read it"
    )
    parser.add_argument("--audit", default=None, help="typed: where to write the quality audit")
    parser.add_argument("--quarantine", default=None, help="where to write rows or documents that cannot be read")
    parser.add_argument("--state", default=None, help="incremental, stream: state folder; refresh: catalog table; history, timeline: kept observations")
    parser.add_argument("--details", default=None, help="clean: a Parquet table with show_id and genres")
    parser.add_argument("--trigger", default=None, help="stream: interval such as '1 minute', or 'available-now'")
    parser.add_argument("--schema-from", default=None, help="stream: a Parquet path whose schema the landing files share")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"reelscope-{args.job}").getOrCreate()
    if args.job == "load-reports":
        run_load_reports_job(spark, args.input, args.output, args.quarantine)
    elif args.job == "upsert":
        run_upsert_job(spark, args.input, args.output)
    elif args.job in ("history", "timeline", "incremental", "refresh", "stream") and not args.state:
        raise SystemExit(f"--state is required for the {args.job} job")
    elif args.job == "history":
        merge_history(spark, spark.read.parquet(args.input), args.state).write.mode("overwrite").parquet(args.output)
    elif args.job == "timeline":
        run_timeline(spark, spark.read.parquet(args.input), args.state, args.output)
    elif args.job == "clean":
        details = spark.read.parquet(args.details) if args.details else spark.createDataFrame([], "show_id string, genres string")
        quarantine = args.quarantine or f"{args.output.rstrip('/')}.unreadable"
        write_clean_catalog(spark, spark.read.parquet(args.input), details, args.output, quarantine)
    elif args.job == "incremental":
        run_incremental_report(spark, args.input, args.state, args.output)
    elif args.job == "refresh":
        refresh_catalog(spark, args.input, args.state, args.output)
    elif args.job == "stream":
        run_stream_job(spark, args.input, args.output, args.state, args.trigger, args.schema_from)
    elif args.profile == "typed":
        run_typed_job(spark, args.input, args.output, args.schema == "inferred", args.input_format, args.audit)
    else:
        run_lenient_job(spark, args.input, args.output, args.header_token, args.quarantine)


if __name__ == "__main__":
    main()
