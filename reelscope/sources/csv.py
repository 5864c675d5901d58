"""Catalog CSV sources.

Two ways to read an export:

* ``csv_scan_inferred``: Spark's CSV reader with a header, empty fields read
  as NULL and types inferred (or a given schema, which saves the inference
  pass).  Feeds the typed profile.
* raw lines (``read_export_lines``) split by ``csv_scan_lenient`` with the
  lenient quote rule, with ``header_row_filter`` dropping header lines
  wherever they occur.  Feeds the lenient profile.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelscope.functions.text import (
    UNKNOWN,
    WHITESPACE,
    clean_field,
    lenient_first_field,
    lenient_raw_fields,
    lenient_split,
)
from reelscope.operators.filters import FIELD_POSITIONS

# First header field of a catalog export.
HEADER_TOKEN = "show_id"


def files_by_header(spark: SparkSession, uri: str | list[str]) -> list[list[str]]:
    """The files under ``uri``, those with the same header line together and the
    group of the first file by path first.  Headers are compared without
    quotes and letter case.  Only paths and header lines reach the driver."""
    lines = spark.read.text(uri).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value"
    )
    # Lines of one split come in order, and the first split holds the header.
    placed = lines.where("start = 0").withColumn("place", F.monotonically_increasing_id())
    first = placed.groupBy("path").agg(F.min_by("value", "place").alias("header"))
    header = F.lower(F.regexp_replace("header", '["\r\ufeff]', ""))
    groups = first.groupBy(header).agg(F.array_sort(F.collect_list("path")).alias("paths"))
    # Spark reports paths with special characters in percent form.
    return sorted([unquote(path) for path in row["paths"]] for row in groups.select("paths").toLocalIterator())


#: Types that a column can have, narrowest first, and what their values look like.
#: Text that matches must also be a value of the type: 2019-02-30 is no date.
VALUE_FORMS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "date": r"\d{4}-\d{2}-\d{2}",
    "timestamp": r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?",
    "boolean": r"(?i)true|false",
}


def column_types(rows: DataFrame) -> dict[str, str]:
    """For every text column of ``rows`` the first type of ``VALUE_FORMS`` that all
    its values have, or string; NULL fits any type, and a column without values is
    text.  One aggregation over all rows; a single row reaches the driver."""

    def fits_all(value: Column, kind: str, form: str) -> Column:
        fits = value.rlike(f"\\A({form})\\z") & value.try_cast(kind).isNotNull()
        return F.bool_and(F.when(value.isNotNull(), fits))

    tests = [fits_all(F.col(f"`{name}`"), kind, form) for name in rows.columns for kind, form in VALUE_FORMS.items()]
    results = iter(rows.agg(*(test.alias(f"t{k}") for k, test in enumerate(tests))).first())
    fits = {name: [kind for kind in VALUE_FORMS if next(results)] for name in rows.columns}
    return {name: kinds[0] if kinds else "string" for name, kinds in fits.items()}


def csv_scan_inferred(
    spark: SparkSession,
    uri: str | list[str],
    schema: StructType | str | None = None,
    same_header: bool = False,
    **options,
) -> DataFrame:
    """Read headed CSV files; empty fields become NULL.  Without ``schema`` the
    column types are inferred from all files together, which reads them an extra
    time.

    Files may differ in their columns and in the order of these: fields are
    taken by name, and a column that a file lacks is NULL in its rows.  With a
    ``schema``, other columns are left out.  Finding the headers reads the files
    once more; ``same_header`` states that all files have the header of the first,
    and saves that.

    Further reader options (``multiLine``, ``escape``, ...) pass through; the
    defaults keep files splittable."""
    reader = {"header": True, "nullValue": "", **options}
    groups = [uri] if same_header else files_by_header(spark, uri)
    if not groups:
        return spark.read.options(**reader).csv(uri, schema=schema)
    headers = [spark.read.options(**reader).csv(paths).schema.names for paths in groups]

    def rows_as(wanted: StructType) -> DataFrame:
        """The rows of all files with the columns ``wanted``."""
        kinds = {field.name.lower(): field.dataType for field in wanted}
        parts = []
        for paths, names in zip(groups, headers):
            own = StructType([StructField(name, kinds.get(name.lower(), StringType())) for name in names])
            found = {name.lower(): F.col(f"`{name}`") for name in names}
            columns = [found.get(f.name.lower(), F.lit(None).cast(f.dataType)).alias(f.name) for f in wanted]
            parts.append(spark.read.options(**reader).schema(own).csv(paths).select(columns))
        return reduce(DataFrame.unionByName, parts)

    if schema is None:
        names = {name.lower(): name for header in reversed(headers) for name in header}
        order = dict.fromkeys(name.lower() for header in headers for name in header)
        texts = rows_as(StructType([StructField(names[name], StringType()) for name in order]))
        schema = ", ".join(f"`{name}` {kind}" for name, kind in column_types(texts).items())
    return rows_as(StructType.fromDDL(schema) if isinstance(schema, str) else schema)


def read_export_lines(spark: SparkSession, uri: str | list[str]) -> DataFrame:
    """Physical lines of export files: (file_name, value)."""
    lines = spark.read.text(uri)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))


def csv_scan_lenient(lines: DataFrame, value: str = "value", fields: str = "fields") -> DataFrame:
    """Add ``fields``: the line split at commas outside quotes, quotes
    removed and each field stripped (see ``lenient_split``)."""
    return lines.withColumn(fields, lenient_split(value))


def clean_token(token: str) -> str:
    """A header token cleaned like a field, so that it compares equal to the
    first field of a header line."""
    return token.replace('"', "").strip(WHITESPACE)


def header_row_filter(
    df: DataFrame, token: str = HEADER_TOKEN, fields: str = "fields", value: str = "value"
) -> DataFrame:
    """Drop every line whose first lenient field equals ``token``
    (case-sensitive), so headers repeated mid-file go too.  Blank lines stay
    (their first field is '').  A data line whose first field equals the
    token is dropped too.

    Uses the split ``fields`` column when present; otherwise reads only the
    first field of the raw ``value``."""
    first = F.get(F.col(fields), 0) if fields in df.columns else lenient_first_field(value)
    return df.where(first != F.lit(clean_token(token)))


def detect_header_token(spark: SparkSession, uri: str) -> str:
    """First field of the first line of the first file by path under ``uri``, for
    exports whose header does not start with the usual token."""
    lines = spark.read.text(uri)
    path = lines.select(F.min("_metadata.file_path")).first()[0]
    first = spark.read.text(path).select(lenient_first_field("value").alias("t")).first() if path else None
    return first["t"] if first else HEADER_TOKEN


def lenient_catalog(
    lines: DataFrame, token: str = HEADER_TOKEN, value: str = "value", keep=(), with_id: bool = False
) -> DataFrame:
    """Raw export lines to lenient catalog records: split, drop header lines,
    then pick the report's fields by position with 'Unknown' for absent or
    blank fields.  Blank lines remain as records of 'Unknown' fields.

    Only the fields the report uses are cleaned (field 0 for the header test,
    and the positions in ``FIELD_POSITIONS``); ``keep`` names input columns
    to carry along, and ``with_id`` adds field 0 as ``show_id``."""
    # Filtering on the first field of the raw line keeps the costly split out
    # of the filter, which Spark would otherwise repeat there.
    kept = lines.where(lenient_first_field(value) != F.lit(clean_token(token))).select(
        *keep, lenient_raw_fields(value).alias("_raw")
    )
    first = clean_field(F.get(F.col("_raw"), 0))
    picked = [
        F.coalesce(F.nullif(clean_field(F.get(F.col("_raw"), i)), F.lit("")), F.lit(UNKNOWN)).alias(name)
        for name, i in FIELD_POSITIONS
    ]
    ids = [first.alias("show_id")] if with_id else []
    return kept.select(*keep, *ids, *picked)
