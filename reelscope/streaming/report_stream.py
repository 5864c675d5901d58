"""Keep the catalog report current while title rows keep landing.

The stream runs the report engine's counting step as a Structured Streaming
aggregation: per (profile, dimension, key) it keeps the row count and the
measure sums in Spark's checkpointed state store, and emits in *update* mode
only the keys whose totals changed in each micro-batch, with their new
absolute values.

Each micro-batch then refreshes a small *leaderboard*: the current top-k
candidates of every dimension plus the measures row.  Counts only grow, so a
key outside the previous top k that was not updated cannot have overtaken any
of the previous top k; the new top k therefore lies within the previous
leaderboard plus the updated keys.  A trigger costs O(updated keys), however
many distinct keys the catalog holds.  The refreshed report is then published
as one JSON document, replacing the previous one.

Restarts: Spark replays an unfinished micro-batch with the same batch id and
the state of the batch before it.  Leaderboard version ``n`` is derived only
from the committed version before ``n`` and batch ``n``'s updates, so a
replay yields the same leaderboard and report; it is written to a new folder
and committed with a marker, never over an earlier attempt.
Nothing is dropped for lateness: there is no watermark, and late rows count
like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscope.operators.report import ROWS, assemble_report, dimension_counts, rank_counts
from reelscope.profiles import DIMENSIONS, TYPED, Profile
from reelscope.sources import filesystem
from reelscope.sources.sinks import json_document_sink

_VERSION = "batch="
_MEASURES = ("count", "minutes_sum", "minutes_n", "seasons_sum", "seasons_n")


class LeaderboardPublisher:
    """``foreachBatch`` function: merge updated counts into the leaderboard
    and republish the report."""

    def __init__(self, leaderboard_dir: str, publish_path: str, profile: Profile = TYPED):
        self.leaderboard_dir = leaderboard_dir
        self.publish_path = publish_path
        self.profile = profile
        self._written: list[tuple[int, str]] = []

    def _previous(self, spark: SparkSession, batch_id: int) -> str | None:
        """The latest committed leaderboard before ``batch_id``.  The folder
        stays small: each run keeps only its last two versions."""
        committed = filesystem.committed_versions(spark, self.leaderboard_dir, _VERSION)
        earlier = [n for n in committed if n < batch_id]
        return committed[max(earlier)] if earlier else None

    def merge(self, spark: SparkSession, updates: DataFrame, batch_id: int) -> DataFrame:
        """The leaderboard after ``updates`` (absolute values) of batch ``batch_id``."""
        fresh = updates.select("profile", "dimension", "key", *_MEASURES).withColumn("fresh", F.lit(1))
        previous = self._previous(spark, batch_id)
        if previous is not None:
            old = spark.read.parquet(previous).select("profile", "dimension", "key", *_MEASURES)
            fresh = fresh.unionByName(old.withColumn("fresh", F.lit(0)))
        newest = fresh.groupBy("profile", "dimension", "key").agg(
            F.max_by(F.struct(*_MEASURES), F.col("fresh")).alias("m")
        )
        current = newest.select("profile", "dimension", "key", *[F.col(f"m.{c}").alias(c) for c in _MEASURES])
        ranked = rank_counts(current, self.profile.max_limit)
        bound = F.lit(1)
        for dim in DIMENSIONS:
            bound = F.when(F.col("dimension") == dim, F.lit(self.profile.limit(dim))).otherwise(bound)
        return ranked.where((F.col("rank") <= bound) | (F.col("dimension") == ROWS))

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        target = filesystem.new_version(self.leaderboard_dir, _VERSION, batch_id)
        self.merge(spark, updates, batch_id).write.mode("errorifexists").parquet(target)
        filesystem.commit(spark, target)
        leaderboard = spark.read.parquet(target)
        json_document_sink(assemble_report(leaderboard, self.profile), self.publish_path)
        self._forget_older_versions(spark, batch_id, target)

    def _forget_older_versions(self, spark: SparkSession, batch_id: int, folder: str) -> None:
        """Delete leaderboard versions this publisher wrote that no replay can
        need any more: a replay of batch n reads version n-1, so versions
        below n-1 go."""
        self._written.append((batch_id, folder))
        for old in [w for w in self._written if w[0] < batch_id - 1]:
            filesystem.delete_created(spark, old[1])
            self._written.remove(old)


def start_report_stream(
    rows: DataFrame,
    state_dir: str,
    publish_path: str,
    profile: Profile = TYPED,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the streaming report over ``rows`` (a streaming DataFrame with
    the catalog columns).  Progress and state are checkpointed below
    ``state_dir``; the report is republished at ``publish_path`` after every
    micro-batch.  ``trigger`` is passed to ``DataStreamWriter.trigger`` (for
    example ``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``).
    """
    counts = dimension_counts(rows, (profile,), DIMENSIONS)
    publisher = LeaderboardPublisher(f"{state_dir}/leaderboard", publish_path, profile)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(publisher)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
