"""The current catalog: the latest version of every title.

``latest_versions`` picks, per show_id, the row with the greatest
(ingested_at, source_file); rows tied on both are ordered by their remaining
columns, so the choice is deterministic.  It is a single grouped ``max``: partial
aggregation runs before the shuffle, so a show_id delivered millions of
times is reduced within each task and never skews a reducer.  Because the
choice is a maximum, merging is associative, commutative and idempotent:
applying batches in any order or grouping, or applying one twice, gives the
same table.

``upsert_catalog`` keeps that table persistent as numbered snapshots.  Each
merge reads the latest committed snapshot, merges the batch into it and
writes the next snapshot into a new folder, then a commit marker.  A failed
merge leaves no marker and is simply redone; nothing it wrote is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.sources import filesystem

_SNAPSHOT = "snapshot="


def latest_versions(
    df: DataFrame,
    key: str = "show_id",
    order: Sequence[str] = ("ingested_at", "source_file"),
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, all
    columns unchanged.  Rows tied on ``order`` are ranked by their other
    columns in schema order (NULL lowest), so every grouping of merges picks
    the same row."""
    columns = df.columns
    rank = [*order, *[c for c in columns if c not in order and c != key]]
    latest = df.groupBy(key).agg(F.max(F.struct(*rank)).alias("row"))
    return latest.select(*[F.col(c) if c == key else F.col(f"row.{c}").alias(c) for c in columns])


def committed_snapshots(spark: SparkSession, table: str) -> list[int]:
    return sorted(filesystem.committed_versions(spark, table, _SNAPSHOT))


def read_catalog(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest committed snapshot of the catalog table, or None."""
    versions = filesystem.committed_versions(spark, table, _SNAPSHOT)
    return spark.read.parquet(versions[max(versions)]) if versions else None


def upsert_catalog(spark: SparkSession, batch: DataFrame, table: str, key: str = "show_id") -> DataFrame:
    """Merge ``batch`` into the catalog table at ``table`` and return the new
    current table (read back from the committed snapshot)."""
    versions = filesystem.committed_versions(spark, table, _SNAPSHOT)
    latest = max(versions) if versions else 0
    current = spark.read.parquet(versions[latest]) if versions else None
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    target = filesystem.new_version(table, _SNAPSHOT, latest + 1)
    latest_versions(rows, key).write.mode("errorifexists").parquet(target)
    filesystem.commit(spark, target)
    return spark.read.parquet(target)
