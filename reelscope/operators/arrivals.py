"""How late catalog rows land, per landing file.

``date_added`` is text ('November 1, 2019', sometimes '2019-11-01', padded or
a sentinel).  A row is late when it landed (``ingested_at``) more than
``days`` days after midnight UTC of its parsed ``date_added``.  The figures
size the lateness a time-windowed consumer of the landing stream would have
to tolerate before finalizing a day.

One grouped aggregate per landing file; partial aggregation absorbs a file
holding a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import col_of, strip_ws

# Accepted spellings of date_added: full English month name, day, four-digit
# year; or ISO year-month-day.
_LONG_DATE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_DAY = 86400


def parse_added_date(text: str | Column) -> Column:
    """The date of a ``date_added`` text, or NULL when it is missing, a
    sentinel or not a valid date in one of the two accepted spellings."""
    s = strip_ws(col_of(text))
    return F.when(s.rlike(_LONG_DATE), F.try_to_date(s, "MMMM d, yyyy")).when(
        s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd")
    )


def late_arrivals(df: DataFrame, days: int = 30, file_column: str = "source_file") -> DataFrame:
    """Per landing file: rows, rows with a readable date_added, rows landing
    more than ``days`` days after it, and the largest lateness in whole days
    (NULL when no date is readable).  Time-zone independent: both instants
    are compared in seconds since the epoch."""
    added = parse_added_date("date_added")
    landed = F.unix_seconds(F.col("ingested_at"))
    midnight = F.unix_date(added).cast("bigint") * F.lit(_DAY)
    rows = df.select(
        F.col(file_column),
        added.isNotNull().alias("dated"),
        (landed > midnight + F.lit(days * _DAY)).alias("late"),
        F.floor((landed - midnight) / F.lit(_DAY)).cast("bigint").alias("days_late"),
    )
    return rows.groupBy(file_column).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("dated").alias("dated_rows"),
        F.count_if(F.coalesce(F.col("late"), F.lit(False))).alias("late_rows"),
        F.max("days_late").alias("max_days_late"),
    )
