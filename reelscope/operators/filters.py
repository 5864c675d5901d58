"""Row filters and projections used on the way to the report.

All of them are plain ``where``/``select`` expressions, so Catalyst pushes
the predicates it can (IsNotNull, In, EndsWith) into the file scan and prunes
unread columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import UNKNOWN, field_or_unknown

# Positions of the report's fields in a catalog export line (0-based).
FIELD_POSITIONS = (
    ("type", 1),
    ("director", 3),
    ("country", 5),
    ("date_added", 6),
    ("release_year", 7),
    ("duration", 9),
)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` has a value (neither NULL nor '').  Applied
    per metric, so a row without a director still counts for its country."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != F.lit("")))


def filter_in_list(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` exactly."""
    return df.where(F.col(column).isin(*values))


def suffix_unit(column: str | Column, units: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Name of the first unit one of whose suffixes ends the text, or NULL.
    The test is case-sensitive and on the untrimmed text."""
    c = F.col(column) if isinstance(column, str) else column
    unit = F.lit(None).cast("string")
    for name, suffixes in reversed(units):
        test = F.lit(False)
        for s in suffixes:
            test = test | c.endswith(s)
        unit = F.when(test, F.lit(name)).otherwise(unit)
    return unit


DURATION_UNITS = (("min", ("min",)), ("season", ("Season", "Seasons")))


def filter_suffix(df: DataFrame, column: str = "duration", units=DURATION_UNITS) -> DataFrame:
    """Keep rows whose ``column`` ends in one of the units' suffixes and tag
    the unit in a ``unit`` column."""
    ends = [F.col(column).endswith(suffix) for _, suffixes in units for suffix in suffixes]
    return df.where(reduce(Column.__or__, ends)).withColumn("unit", suffix_unit(column, units))


def project_with_default(
    df: DataFrame,
    fields: str = "fields",
    positions: Sequence[tuple[str, int]] = FIELD_POSITIONS,
    default: str = UNKNOWN,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Pick named columns from a split line by position; an absent or empty
    field becomes ``default``.  Fields are expected to be stripped already
    (``lenient_split`` does that)."""
    return df.select(*keep, *[field_or_unknown(fields, i, default).alias(name) for name, i in positions])


def filter_sentinel(
    df: DataFrame,
    id_columns: Sequence[str],
    dimensions: Sequence[str],
    exact_only: Iterable[str] = ("release_year",),
    sentinel: str = UNKNOWN,
) -> DataFrame:
    """Unpivot ``dimensions`` to (ids..., dimension, value) and drop sentinel
    values: ``sentinel`` in any letter case, except for the dimensions in
    ``exact_only`` where only the exact text is dropped."""
    exact_only = set(exact_only)
    long = df.select(
        *id_columns,
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])),
    )
    is_exact = F.col("dimension").isin(*exact_only) if exact_only else F.lit(False)
    value = F.col("value")
    sentinel_hit = F.when(is_exact, value == F.lit(sentinel)).otherwise(F.lower(value) == F.lit(sentinel.lower()))
    return long.where(~F.coalesce(sentinel_hit, F.lit(False)))
