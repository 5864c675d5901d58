"""Exact duplicates, found with two passes over a Bloom filter.

The first pass turns each normalised text into a digest and records which
filter positions are hit by more than one digest occurrence.  The second pass
looks every digest up: a text with a position that was hit only once is
certainly alone and goes straight to the result.  Only the others, the true
copies and a few false alarms, are shuffled and compared by their full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf

from reelscope.llm.tables import SPACE, join_groups, saved, whole_row

#: Bits in one block of the filter, as ``bitmap_construct_agg`` makes them.
BLOCK_BITS = 32_768


def text_digest(text: str) -> Column:
    """SHA-256 of the text in UTF-8 with each run of white space as one space."""
    return sf.sha2(sf.regexp_replace(sf.coalesce(sf.col(text), sf.lit("")), SPACE, " "), 256)


def _positions(digest: str, blocks: int) -> tuple[Column, Column, Column]:
    """The filter block of a digest and its two bit positions inside it."""
    h = sf.xxhash64(digest)
    bits = sf.lit(BLOCK_BITS - 1).cast("long")
    return (
        h.bitwiseAND(sf.lit(blocks - 1).cast("long")),
        sf.shiftrightunsigned(h, 32).bitwiseAND(bits),
        sf.shiftrightunsigned(h, 47).bitwiseAND(bits),
    )


def _has(bitmap: str, position: str) -> Column:
    """Whether the bit at ``position`` of a binary bitmap is set."""
    byte = sf.substring(sf.col(bitmap), (sf.col(position) / 8).cast("int") + 1, sf.lit(1))
    return sf.getbit(sf.conv(sf.hex(byte), 16, 10).cast("long"), (sf.col(position) % 8).cast("int")) == 1


def repeat_filter(digests: DataFrame, rows: int, filter_mb: int = 64) -> tuple[DataFrame, int]:
    """The filter over the ``digest`` column of ``digests``, and its number of
    blocks.  It has 16 bits for each row, up to ``filter_mb``; a fuller filter
    only sends more rows through the shuffle, it never misses a copy."""
    blocks = 1
    while blocks * BLOCK_BITS < 16 * rows and blocks * BLOCK_BITS * 2 <= filter_mb * 8 * 2**20:
        blocks *= 2
    block, one, two = _positions("digest", blocks)
    hits = digests.select(block.alias("block"), sf.explode(sf.array_distinct(sf.array(one, two))).alias("position"))
    repeated = hits.groupBy("block", "position").count().where("count > 1")
    return repeated.repartition("block").groupBy("block").agg(sf.bitmap_construct_agg("position").alias("bitmap")), blocks


def flag_repeats(rows: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """``rows`` with the boolean ``repeated``: false if the digest is certainly
    the only one of its kind.  The filter is broadcast; its size is bounded by
    ``filter_mb``."""
    block, one, two = _positions("digest", blocks)
    return (
        rows.withColumns({"block": block, "one": one, "two": two})
        .join(sf.broadcast(bloom), "block", "left")
        .withColumn("repeated", sf.coalesce(_has("bitmap", "one") & _has("bitmap", "two"), sf.lit(False)))
        .drop("block", "one", "two", "bitmap")
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_mb: int = 64) -> DataFrame:
    """One row for each document: ``id_col``, ``keep_id`` (the id of the row
    that stays of its group of equal texts), ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are equal if they are identical once each run of white space is one
    space; a null text counts as empty.  The smallest id stays, null ids come
    last, and of rows that repeat the smallest id exactly one is kept.  An
    empty table gives an empty result; other columns are ignored.
    """
    digests = saved(
        docs.select(
            sf.col(id_col).alias("id"), text_digest(text_col).alias("digest"), sf.monotonically_increasing_id().alias("tag")
        )
    )
    total = digests.count()
    bloom, blocks = repeat_filter(digests, total, filter_mb)
    flagged = saved(flag_repeats(digests, bloom, blocks))
    alone = flagged.where(~sf.col("repeated"))
    shared = flagged.where("repeated")
    groups = shared.groupBy("digest").agg(
        sf.min(sf.struct(sf.col("id").isNull().alias("unnamed"), "id", "tag")).alias("first"), sf.count("*").alias("size")
    )
    grouped = join_groups(shared, groups, "digest", "size", total)
    return alone.select(
        sf.col("id").alias(id_col),
        sf.col("id").alias("keep_id"),
        sf.lit(1).cast("long").alias("group_size"),
        sf.lit(True).alias("kept"),
        sf.col("digest").alias("text_sha256"),
    ).unionByName(
        grouped.select(
            sf.col("id").alias(id_col),
            sf.col("first.id").alias("keep_id"),
            sf.col("size").alias("group_size"),
            (sf.col("tag") == sf.col("first.tag")).alias("kept"),
            sf.col("digest").alias("text_sha256"),
        )
    )


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_mb: int = 64
) -> DataFrame:
    """The rows of ``docs`` with one row left of each group of equal texts: that
    with the smallest id, as in :func:`exact_copies`.  All columns are kept.

    Rows that are certainly alone pass without a shuffle.  Possible copies are
    reduced to one row for each text in every task before they are shuffled,
    so a text with very many copies costs no more than others.
    """
    digests = saved(docs.select(text_digest(text_col).alias("digest")))
    bloom, blocks = repeat_filter(digests, digests.count(), filter_mb)
    named = docs.select(
        whole_row(),
        text_digest(text_col).alias("digest"),
        sf.struct(sf.col(id_col).isNull().alias("unnamed"), sf.col(id_col).alias("id")).alias("rank"),
    )
    flagged = flag_repeats(named, bloom, blocks)
    alone = flagged.where(~sf.col("repeated")).select("row.*")
    first = flagged.where("repeated").groupBy("digest").agg(sf.min_by("row", "rank").alias("row"))
    return alone.unionByName(first.select("row.*"))
