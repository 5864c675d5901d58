"""Schemas of the catalog's inputs and of the published report."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# The ten columns of a catalog CSV export, all read as text.  Passing this to
# the CSV source skips schema inference, which costs a second pass over the
# files.
CATALOG_COLUMNS = (
    "show_id",
    "type",
    "title",
    "director",
    "credits",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
)
CATALOG_CSV_SCHEMA = StructType([StructField(c, StringType(), True) for c in CATALOG_COLUMNS])

COUNTS = MapType(StringType(), LongType(), True)
MEANS = StructType([StructField("duration", DoubleType(), True), StructField("seasons", DoubleType(), True)])

REPORT_SCHEMA = StructType(
    [
        StructField("top_countries", COUNTS, True),
        StructField("top_directors", COUNTS, True),
        StructField("day_with_more_additions", StringType(), True),
        StructField("total_types", COUNTS, True),
        StructField("releases", COUNTS, True),
        StructField("means", MEANS, True),
        StructField("total", LongType(), True),
    ]
)
REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)
