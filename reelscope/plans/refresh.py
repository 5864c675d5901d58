"""Scheduled catalog refresh: newly landed CSV exports into one catalog table.

Each run

1. lists the landing area and takes the files that no earlier run has taken;
2. reads them by their own headers, so files may differ in their columns and in
   the order of these;
3. writes the records, the bad records with file and line, and the names of the
   files into a new run folder, then a commit marker;
4. adds the counts of the new records to those kept by the last run, and republishes
   the typed report over the whole table from them.

The catalog table is what all committed runs wrote.  A run that fails leaves no
marker, so the next one takes its files again and nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.operators.report import dimension_counts, merge_counts
from reelscope.plans.incremental import new_files, publish_counts
from reelscope.profiles import DIMENSIONS, TYPED
from reelscope.sources import filesystem
from reelscope.sources.exports import bad_records, catalog_records, parse_exports

_RUN = "run="


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of text files of any size: file_name, landed_at, line_no, value.

    Tasks read blocks of a file.  Lines are numbered within each block, and the
    lines of the blocks before it are added."""
    read = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("place"),  # the lines of a block come in order
        "value",
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = read.groupBy("file_name", "block").agg(F.count("*").alias("lines"))
    before = blocks.select("file_name", "block", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("place"))
    return (
        read.withColumn("within", within)
        .join(before, ["file_name", "block"])
        .select("file_name", "landed_at", (F.col("before") + F.col("within")).alias("line_no"), "value")
    )


def read_landed(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of landed files: line_id, file_name, landed_at, line_no, value.
    Parquet files hold these columns; any others are read as CSV text that landed
    when it was last changed."""
    columns = ["line_id", "file_name", "landed_at", "line_no", "value"]
    tables = [path for path in paths if path.endswith(".parquet")]
    texts = [path for path in paths if not path.endswith(".parquet")]
    found = []
    if tables:
        found.append(spark.read.parquet(*tables).select(columns))
    if texts:
        found.append(numbered_lines(spark, texts).withColumn("line_id", F.xxhash64("file_name", "line_no")).select(columns))
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])


def read_refreshed(spark: SparkSession, table: str, part: str = "catalog") -> DataFrame | None:
    """The catalog table at ``table``, or with ``part="bad"`` its quarantined
    records; None before the first run."""
    runs = filesystem.committed_versions(spark, table, _RUN)
    return spark.read.parquet(*[f"{folder}/{part}" for folder in runs.values()]) if runs else None


def _counted(catalog: DataFrame) -> DataFrame:
    return dimension_counts(catalog, (TYPED,), DIMENSIONS)


def refresh_catalog(spark: SparkSession, landing: str, table: str, publish_path: str) -> DataFrame | None:
    """One scheduled run over the files that match ``landing``.  Returns the
    catalog table, or None if nothing has landed yet.

    Files are known by their path and must not change once they have landed."""
    runs = filesystem.committed_versions(spark, table, _RUN)
    new = new_files(spark, landing, read_refreshed(spark, table, "files"))
    counts = None
    if runs:
        last = f"{runs[max(runs)]}/counts"
        # a table begun before counts were kept is counted once
        counts = spark.read.parquet(last) if filesystem.exists(spark, last) else _counted(read_refreshed(spark, table))
    if new:
        target = filesystem.new_version(table, _RUN, max(runs, default=0) + 1)
        records = parse_exports(read_landed(spark, new))
        catalog_records(records).write.parquet(f"{target}/catalog")
        bad_records(records).write.parquet(f"{target}/bad")
        spark.createDataFrame([(path,) for path in new], "file string").write.parquet(f"{target}/files")
        added = _counted(spark.read.parquet(f"{target}/catalog"))
        (merge_counts(counts, added) if counts is not None else added).write.parquet(f"{target}/counts")
        filesystem.commit(spark, target)
        counts = spark.read.parquet(f"{target}/counts")
    if counts is None:
        return None
    publish_counts(spark, counts, TYPED, publish_path)
    return read_refreshed(spark, table)
