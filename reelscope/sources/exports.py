"""CSV exports read by the header of each file.

The lines of many files are parsed in one job, whatever columns each file has.
A double quote opens quoting and the next one closes it; inside, commas and
doubled quotes are text.  A record may span two lines if a quote is left open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.text import lenient_raw_fields
from reelscope.schemas import CATALOG_COLUMNS

#: Columns of the catalog table; those that a file lacks are NULL.
EXPORT_COLUMNS = (*CATALOG_COLUMNS, "genres", "synopsis")


def unquoted(raw: Column) -> Column:
    """The text of a raw field: quotes around sections dropped, doubled ones
    inside a section made single."""
    sections = F.regexp_replace(raw, '"((?:[^"]++|"")*+)"', "$1")
    return F.when(raw.contains('"'), F.replace(sections, F.lit('""'), F.lit('"'))).otherwise(raw)


def parse_exports(lines: DataFrame) -> DataFrame:
    """The records in ``lines`` (line_id, file_name, landed_at, line_no, value):
    ``fields``, the lower-case ``header`` of their file and ``problem``, NULL for
    a good record.  Each has the number and id of its first line.

    An open line joins the next one if that closes the quote; else it is bad.
    So of open lines in a row, every other one starts a record.  Empty lines and
    repeated headers are left out.  The lines of a file stay together."""
    in_file = Window.partitionBy("file_name").orderBy("line_no")
    text = F.regexp_replace("value", "\r\\z", "")
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    marked = lines.withColumn("text", text).withColumn("open", quotes % 2 == 1)
    stretch = marked.withColumn("closed_before", F.count_if(~F.col("open")).over(in_file))
    of_stretch = Window.partitionBy("file_name", "closed_before", "open").orderBy("line_no")
    paired = (
        stretch.withColumn("starts", F.row_number().over(of_stretch) % 2 == 1)
        .withColumn("next", F.lead("text").over(of_stretch))
        .where((~F.col("open") & (F.col("text") != "")) | (F.col("open") & F.col("starts")))
    )
    whole = F.when(F.col("open"), F.concat("text", F.lit("\n"), "next")).otherwise(F.col("text"))
    records = paired.select("line_id", "file_name", "landed_at", "line_no", F.coalesce(whole, "text").alias("text"),
                            (F.col("open") & F.col("next").isNull()).alias("unclosed"))
    split = records.withColumn("fields", F.when(~F.col("unclosed"), F.transform(lenient_raw_fields("text"), unquoted)))
    names = F.transform("fields", lambda name, i: F.lower(F.when(i == 0, F.ltrim(name, F.lit("\ufeff"))).otherwise(name)))
    named = split.withColumn("names", names)
    headed = named.withColumn("header", F.first("names", ignorenulls=True).over(in_file))
    problem = F.when(F.col("unclosed"), "open quote").when(F.size("fields") != F.size("header"), "number of fields")
    return headed.where(F.col("unclosed") | (F.col("names") != F.col("header"))).select(
        "line_id", "file_name", "landed_at", "line_no", "text", "fields", "header", problem.alias("problem")
    )


def catalog_records(records: DataFrame) -> DataFrame:
    """The good ones of :func:`parse_exports` with their fields by name; empty
    fields are NULL and columns the catalog does not have are left out."""

    def field(name: str) -> Column:
        place = F.array_position("header", F.lit(name)).cast("int")
        return F.nullif(F.get("fields", place - 1), F.lit("")).alias(name)

    return records.where(F.col("problem").isNull()).select("line_id", "file_name", "landed_at", *map(field, EXPORT_COLUMNS))


def bad_records(records: DataFrame) -> DataFrame:
    """The bad ones of :func:`parse_exports`: where they begin, what is wrong, text."""
    return records.where(F.col("problem").isNotNull()).select("file_name", "line_no", "problem", "text")
