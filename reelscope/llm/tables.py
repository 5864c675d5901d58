"""What the text operators share: the word rule, saved intermediate tables and
joins that one very large group cannot stall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from reelscope.sources.filesystem import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: At most so many groups can each hold more than 1/MOST_HOT of all rows, so
#: a table with one row for each of them is safe to broadcast.
MOST_HOT = 10_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, with A-Z in lower case.  ``bytes.split``
    and ``bytes.lower`` know ASCII only, which is exactly the word rule."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the session's checkpoint folder, which
    every executor reaches: later steps survive the loss of an executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each value
    of ``key`` and its number of rows in ``size``; ``total`` is the number of
    all rows.

    Groups above ``total / MOST_HOT`` rows are broadcast, so their rows are
    never gathered in one task; there are fewer than MOST_HOT of them.  The
    rest is joined by a shuffle in which no key is large.  ``rows`` is read
    twice and should be a saved table.  A null key matches nothing.
    """
    hot = sf.broadcast(groups.where(sf.col(size) > total / MOST_HOT))
    cold = groups.where(sf.col(size) <= total / MOST_HOT)
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(cold, key))


def whole_row() -> Column:
    """All columns as one, so that added columns never clash with them."""
    return sf.struct("*").alias("row")


def without_ids(rows: DataFrame, ids: DataFrame, id_col: str, most: int = 1_000_000) -> DataFrame:
    """``rows`` less those whose id is in ``ids``.  Up to ``most`` ids are
    broadcast, so the rows are not shuffled; more are joined by a shuffle."""
    ids = saved(ids.where(sf.col(id_col).isNotNull()).distinct())
    return rows.join(sf.broadcast(ids) if ids.count() <= most else ids, id_col, "left_anti")
