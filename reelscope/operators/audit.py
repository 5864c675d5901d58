"""Catalog quality audit: how much of each column the report cannot use as is.

All counts for all columns come from one global aggregate (one scan, no
shuffle beyond the final merge of per-task partial counts); the single result
row is then unpivoted to one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import is_unknown, strip_ws

AUDITED_COLUMNS = (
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


def catalog_quality_audit(df: DataFrame, columns: Sequence[str] = AUDITED_COLUMNS) -> DataFrame:
    """Per column: rows, NULL values, empties ('' or only whitespace),
    sentinels ('unknown' in any case once stripped) and padded values
    (leading or trailing whitespace around a non-blank value).

    Each value is stripped once, in a projection ahead of the aggregate; the
    aggregate then only counts flags."""
    flags = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("string")
        stripped = strip_ws(v)
        flags += [
            v.isNull().alias(f"n{i}"),
            (stripped == F.lit("")).alias(f"e{i}"),
            is_unknown(stripped).alias(f"s{i}"),
            ((stripped != F.lit("")) & (stripped != v)).alias(f"p{i}"),
        ]
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, _ in enumerate(columns):
        counts += [F.count_if(F.col(f"{k}{i}")).alias(f"{k}{i}") for k in "nesp"]
    totals = df.select(*flags).agg(*counts)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"e{i}").alias("empties"),
                F.col(f"s{i}").alias("sentinels"),
                F.col(f"p{i}").alias("padded"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return totals.select(F.inline(per_column))
