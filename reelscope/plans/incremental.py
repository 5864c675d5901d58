"""Scheduled incremental report runs over a growing landing area.

Each run:

1. reads the counts table of everything processed so far from the last committed
   run;
2. lists the landing area and reads only the files that no committed run names;
3. counts them with the report engine and adds the result to the previous
   counts table (counts tables are additive);
4. writes the new counts table and the names of the new files into a new run
   folder, then a commit marker, and republishes the report from the counts.

The final report is the same whatever the grouping of files into runs,
because counting is additive.  A run that fails before its commit marker
leaves no trace the next run would read; rerunning recomputes the same
result.  A run that finds no new file republishes the report from the last
committed counts, which leaves it unchanged.

Each run reads and rewrites the whole counts table (one row per distinct
key, far smaller than the catalog), never the processed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelscope.operators.report import assemble_report, dimension_counts, merge_counts, rank_counts
from reelscope.profiles import DIMENSIONS, TYPED, Profile
from reelscope.schemas import CATALOG_CSV_SCHEMA
from reelscope.sources import filesystem
from reelscope.sources.sinks import json_document_sink, read_json_document

_RUN = "run="


def _hidden(path: str) -> bool:
    """Markers and unfinished files, which Spark does not read as data either."""
    return path.rsplit("/", 1)[-1].startswith(("_", "."))


def committed_runs(spark: SparkSession, state_dir: str) -> list[int]:
    return sorted(filesystem.committed_versions(spark, state_dir, _RUN))


def new_files(spark: SparkSession, landing: str, taken: DataFrame | None) -> list[str]:
    """The files that match ``landing`` and are not in ``taken`` (file), by path.  The
    names of earlier files are compared by Spark and never gathered."""
    landed = [(path,) for path in filesystem.glob_files(spark, landing) if not _hidden(path)]
    if taken is None or not landed:
        return [path for path, in landed]
    fresh = spark.createDataFrame(landed, "file string").join(taken, "file", "left_anti")
    return sorted(row["file"] for row in fresh.toLocalIterator())


def publish_counts(spark: SparkSession, counts: DataFrame, profile: Profile, publish_path: str) -> None:
    report = assemble_report(rank_counts(counts, profile.max_limit), profile)
    json_document_sink(report, publish_path)


def run_incremental_report(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    publish_path: str,
    profile: Profile = TYPED,
    schema: StructType | str | None = None,
) -> DataFrame:
    """One scheduled run over the landing area ``landing`` (a path pattern of
    Parquet files with the catalog columns).  Returns the published report.

    Files are known by their path and must not change once they have landed.
    ``schema`` saves reading it from a file, and is needed for a first run over
    an empty landing area."""
    runs = filesystem.committed_versions(spark, state_dir, _RUN)
    previous = spark.read.parquet(f"{runs[max(runs)]}/counts") if runs else None
    taken = spark.read.parquet(*[f"{folder}/files" for folder in runs.values()]) if runs else None
    new = new_files(spark, landing, taken)
    reader = spark.read if schema is None else spark.read.schema(schema)
    if not new:
        if previous is None:
            previous = dimension_counts(spark.createDataFrame([], schema or CATALOG_CSV_SCHEMA), (profile,), DIMENSIONS)
        publish_counts(spark, previous, profile, publish_path)
        return read_json_document(spark, publish_path)

    target = filesystem.new_version(state_dir, _RUN, (max(runs) if runs else 0) + 1)
    spark.createDataFrame([(path,) for path in new], "file string").write.mode("errorifexists").parquet(f"{target}/files")
    delta = dimension_counts(reader.parquet(*new), (profile,), DIMENSIONS)
    counts = delta if previous is None else merge_counts(previous, delta)
    counts.write.mode("errorifexists").parquet(f"{target}/counts")
    filesystem.commit(spark, target)
    publish_counts(spark, spark.read.parquet(f"{target}/counts"), profile, publish_path)
    return read_json_document(spark, publish_path)
