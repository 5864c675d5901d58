"""Ready-made catalog queries over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder holding the catalog
tables (``titles``, ``catalog_lines``, ``report_documents``, ``title_details``, one
Parquet dataset each) and returns a lazy ``DataFrame``.  Queries that write (sinks,
persistent tables) put their output in a fresh folder below the session's
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import (
    approx,
    arrivals,
    audit,
    cleaning,
    filters,
    frequency,
    history,
    measures,
    panels,
    people,
    report,
    series,
    timeline,
    upsert,
)
from reelscope.operators.filters import FIELD_POSITIONS
from reelscope.profiles import LENIENT, TYPED
from reelscope.sources import csv, filesystem, sinks

REPORT_DIMENSIONS = ("type", "director", "country", "date_added", "release_year")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "titles")


def catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "catalog_lines")


def report_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "report_documents")


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv.csv_scan_lenient(catalog_lines(spark, tables_dir))


# Counting and ranking -------------------------------------------------------


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records before any metric filter: all titles rows, and the export lines
    that are not header lines."""
    t = frequency.row_count(titles(spark, tables_dir)).select(F.lit("titles").alias("source"), "total")
    kept = csv.header_row_filter(catalog_lines(spark, tables_dir))
    c = frequency.row_count(kept).select(F.lit("catalog_lines").alias("source"), "total")
    return t.unionByName(c)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full typed frequency table of type, director, country, date_added and release_year: (dimension, value, count)."""
    return frequency.value_counts(titles(spark, tables_dir), REPORT_DIMENSIONS)


def type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per allowed type ('Movie', 'TV Show'), exact text: (type, count)."""
    return frequency.type_counts(titles(spark, tables_dir), TYPED)


def type_counts_limited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient type counts without an allow-list, the two largest groups: (rank, type, count)."""
    return frequency.type_counts_limited(titles(spark, tables_dir), LENIENT)


def top_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent directors under each profile: (profile, rank, director, count)."""
    return frequency.top_directors(titles(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent countries under each profile: (profile, rank, country, count)."""
    return frequency.top_countries(titles(spark, tables_dir))


def top_release_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent release years, 50 typed and 40 lenient: (profile, rank, release_year, count)."""
    return frequency.top_release_years(titles(spark, tables_dir))


def busiest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date_added text with the most titles under each profile: (profile, date_added, additions)."""
    return frequency.busiest_day(titles(spark, tables_dir))


def country_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per single country, co-production lists split: (country, titles)."""
    return frequency.country_mentions(titles(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, how many rows land more than 30 days after their date_added."""
    return arrivals.late_arrivals(titles(spark, tables_dir))


def approx_top_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top-5 directors and countries in bounded memory: (dimension, rank, value, estimated_count)."""
    return approx.approx_top_keys(titles(spark, tables_dir), ("director", "country"))


# Durations ------------------------------------------------------------------


def duration_means_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed mean minutes and seasons, each over the rows carrying that unit."""
    return measures.duration_means_typed(titles(spark, tables_dir))


def duration_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient total minutes and seasons over all titles rows."""
    return measures.duration_totals(titles(spark, tables_dir))


def duration_means_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient totals divided by the number of all titles rows."""
    return measures.duration_means_lenient(titles(spark, tables_dir))


def duration_columns_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every titles row with its typed minutes and seasons."""
    t = titles(spark, tables_dir).select("show_id", "ingested_at", "duration")
    return measures.duration_columns_typed(t)


def duration_columns_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every titles row with its lenient minutes and seasons."""
    t = titles(spark, tables_dir).select("show_id", "ingested_at", "duration")
    return measures.duration_columns_lenient(t)


def duration_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles rows whose duration is present but unreadable by the lenient rule."""
    t = titles(spark, tables_dir).select("show_id", "ingested_at", "source_file", "duration")
    return measures.duration_parse_failures(t)


# Filters and projections ----------------------------------------------------


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles rows that have a director (neither NULL nor '')."""
    t = titles(spark, tables_dir).select("show_id", "ingested_at", "director")
    return filters.filter_not_null(t, "director")


def filter_in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles rows whose type is exactly 'Movie' or 'TV Show'."""
    t = titles(spark, tables_dir).select("show_id", "ingested_at", "type")
    return filters.filter_in_list(t, "type", TYPED.type_allow)


def filter_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles rows whose duration ends in a minutes or seasons unit, with the unit."""
    t = titles(spark, tables_dir).select("show_id", "ingested_at", "duration")
    return filters.filter_suffix(t, "duration")


def project_with_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's fields by position from every export line, 'Unknown' when absent or blank."""
    return filters.project_with_default(split_lines(spark, tables_dir), "fields", FIELD_POSITIONS, keep=("line_id",))


def filter_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-field candidates of every export line without 'unknown' placeholders."""
    projected = project_with_default(spark, tables_dir)
    return filters.filter_sentinel(projected, ("line_id",), [name for name, _ in FIELD_POSITIONS])


# Sources and sinks ----------------------------------------------------------


def csv_scan_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line split into stripped fields with the lenient quote rule."""
    return split_lines(spark, tables_dir).select("line_id", "fields")


def header_row_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines that are not header lines (first field not 'show_id')."""
    return csv.header_row_filter(catalog_lines(spark, tables_dir)).select("line_id", "file_name", "line_no")


def json_dataset_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lenient report of the export lines as JSON Lines and read the
    folder back."""
    folder = filesystem.work_dir(spark, "json-dataset")
    sinks.json_dataset_sink(catalog_report_lenient(spark, tables_dir), folder)
    return sinks.read_json_dataset(spark, folder)


def json_document_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the typed report of titles as one JSON document and read the
    document back."""
    path = f"{filesystem.work_dir(spark, 'json-document')}/report.json"
    sinks.json_document_sink(catalog_report_typed(spark, tables_dir), path)
    return sinks.read_json_document(spark, path)


# Reports --------------------------------------------------------------------


def catalog_report_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed catalog report of the titles table."""
    return report.catalog_report_typed(titles(spark, tables_dir))


def catalog_report_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient catalog report of the raw export lines."""
    return report.catalog_report_lenient(csv.lenient_catalog(catalog_lines(spark, tables_dir)))


def report_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed report per landing file."""
    return report.report_per_batch(titles(spark, tables_dir), "source_file", TYPED)


def report_profile_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and lenient report entries side by side, per (metric, key)."""
    return report.report_profile_diff(titles(spark, tables_dir))


def catalog_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per titles column: rows, NULLs, blank values, sentinels and padded values."""
    return audit.catalog_quality_audit(titles(spark, tables_dir))


def current_catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all titles rows into a new persistent catalog table."""
    folder = filesystem.work_dir(spark, "current-catalog")
    return upsert.upsert_catalog(spark, titles(spark, tables_dir), folder)


def title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each title with the time it was valid, kept in a new
    persistent table."""
    folder = filesystem.work_dir(spark, "title-history")
    return history.merge_history(spark, titles(spark, tables_dir), folder)


def report_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as it stood at the end of each month, published from a new history."""
    folder = filesystem.work_dir(spark, "timeline")
    return timeline.run_timeline(spark, titles(spark, tables_dir), f"{folder}/history", f"{folder}/reports")


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned, typed row per title; unreadable values go to a quarantine table."""
    folder = filesystem.work_dir(spark, "clean-catalog")
    details = table(spark, tables_dir, "title_details")
    return cleaning.write_clean_catalog(spark, titles(spark, tables_dir), details, f"{folder}/catalog", f"{folder}/unreadable")


def people_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filmography figures of every director and cast member."""
    return people.people_report(cleaning.clean_titles(titles(spark, tables_dir)))


# Dashboard ------------------------------------------------------------------


def genre_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres ranked by number of titles, with movies, shows and mean durations."""
    return panels.genre_report(titles(spark, tables_dir), table(spark, tables_dir, "title_details"))


def catalog_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles added per month and the catalog size reached."""
    return panels.catalog_growth(titles(spark, tables_dir))


def dashboard_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline cards for every choice of type, country and release year."""
    return panels.dashboard_drilldown(titles(spark, tables_dir))
