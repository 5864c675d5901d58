"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in a
few bits, and everything reachable over such links.

Two fingerprints that differ in at most ``radius`` bits agree on at least one of
``radius + 1`` blocks of bits, so comparing the fingerprints that share a block
finds every link.  Only distinct fingerprints are compared, by bit planes
(:mod:`reelscope.llm.bitplanes`), and a bucket returns one link for each member
rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf
from pyspark.sql.types import LongType, StructField, StructType

from reelscope.llm.bitplanes import groups
from reelscope.llm.components import components
from reelscope.llm.tables import join_groups, saved, without_ids, words_of


def simhash(text: str | None, shingle: int = 4) -> int:
    """Bit b is 1 if it is set in over half of the shingles' XXH64 values.
    Shorter texts are one shingle; a text without words has fingerprint 0."""
    words = words_of(text)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # the bits take eight times the room
        some = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = 2 * ones > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``id`` and ``print``, the fingerprint as a signed 64-bit number."""
    chosen = docs.select(sf.col(id_col).alias("id"), sf.col(text_col).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle) for t in batch.column("text")), "<u8", batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view("<i8"))], names=["id", "print"])

    return chosen.mapInArrow(scan, StructType([chosen.schema["id"], StructField("print", LongType())]))


def _masks(blocks: int, radius: int) -> list[int]:
    """Bit masks such that two 64-bit values that differ in ``radius`` bits or
    fewer agree under at least one: all choices of ``blocks - radius`` blocks."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def _buckets(prints: DataFrame, masks: list[int]) -> DataFrame:
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [sf.struct(sf.lit(k).alias("mask"), sf.col("print").bitwiseAND(sf.lit(m)).alias("bits")) for k, m in enumerate(signed)]
    return prints.select("print", sf.explode(sf.array(*keys)).alias("key")).select("print", "key.mask", "key.bits")


def _bucket_links(buckets: DataFrame, radius: int) -> DataFrame:
    """One link (a, b) for each member of a bucket that is near another one."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; a bucket may go on in the next batch."""
        rest = np.empty((3, 0), "<i8")
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = np.hstack([rest, [batch.column(c).to_numpy() for c in ("mask", "bits", "print")]])
            n = rest.shape[1]
            starts = np.flatnonzero((rest[:2, 1:] != rest[:2, :-1]).any(axis=0)) + 1
            ends = [*starts.tolist(), *([n] if batch is None else [])]
            a, b, start = [], [], 0
            for end in ends:
                if end - start > 1:
                    prints = rest[2, start:end]
                    labels = groups(prints.view("<u8"), radius)
                    moved = labels != np.arange(len(labels))
                    a.append(prints[moved])
                    b.append(prints[labels[moved]])
                start = end
            rest = rest[:, start:]
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    placed = buckets.select(sf.col("mask").cast("long"), "bits", "print").repartition("mask", "bits")
    return placed.sortWithinPartitions("mask", "bits").mapInArrow(link, "a long, b long")


def _tiles(buckets: DataFrame, crowded: int) -> DataFrame:
    """``buckets`` with those above ``crowded`` members cut into tiles of half that.
    Every two tiles of a bucket become a bucket of their own, so all members still
    meet, but never more than about ``crowded`` of them in one task."""
    sizes = buckets.groupBy("mask", "bits").count().where(sf.col("count") > crowded)
    tiles = sizes.select("mask", "bits", sf.ceil(sf.col("count") / (crowded / 2)).alias("tiles"))
    dealt = buckets.join(tiles, ["mask", "bits"], "left").withColumn("tile", sf.pmod(sf.xxhash64("print"), "tiles"))
    other = sf.explode_outer(sf.sequence(sf.lit(0).cast("long"), sf.col("tiles") - 1))
    met = dealt.withColumn("other", other)
    pair = sf.least("tile", "other") * sf.col("tiles") + sf.greatest("tile", "other") + 1
    # masks are numbered below 2**16
    return met.select((sf.col("mask") + sf.coalesce(pair, sf.lit(0)) * 2**16).alias("mask"), "bits", "print")


def near_links(prints: DataFrame, total: int, radius: int = 4, crowded: int = 20_000) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``print`` that connect
    exactly the fingerprints connected by steps of at most ``radius`` bits.

    ``total`` fingerprints are bucketed by ``blocks - radius`` of their blocks,
    with enough blocks to keep the mean bucket small.  Buckets above ``crowded``
    members, such as a large family of near copies, are dealt out once more
    under finer masks; any number of blocks above the radius finds all links.
    What is crowded even then is compared tile by tile.
    """
    blocks = radius + 1
    while total >> (64 * (blocks - radius) // blocks) > crowded // 4:
        blocks += 1
    buckets = saved(_buckets(prints, _masks(blocks, radius)))
    full = saved(buckets.groupBy("mask", "bits").count().where(sf.col("count") > crowded).drop("count"))
    if full.isEmpty():
        return _bucket_links(buckets, radius)
    usual = _bucket_links(buckets.join(full, ["mask", "bits"], "left_anti"), radius)
    again = buckets.join(full, ["mask", "bits"]).select("print").distinct()
    finer = saved(_buckets(again, _masks(blocks + 2, radius)))
    return usual.unionByName(_bucket_links(_tiles(finer, crowded), radius))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """One row for each document: ``id_col``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over fingerprints that differ
    in at most ``radius`` bits, its own included.

    Null and empty texts have fingerprint 0 and are linked like any others.
    Null ids never name a component unless it has no other id.  Repeated rows
    share their component; an empty table gives an empty result.
    """
    scanned = saved(fingerprints(docs, id_col, text_col, shingle))
    distinct = saved(scanned.groupBy("print").agg(sf.min("id").alias("first"), sf.count("*").alias("size")))
    total, rows = distinct.agg(sf.count("*"), sf.sum("size")).first()
    roots = components(near_links(distinct.select("print"), total, radius))
    rooted = saved(
        distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
            "root", sf.coalesce("root", "print")
        )
    )
    named = rooted.groupBy("root").agg(sf.min("first").alias("component_id"), sf.count("*").alias("members"))
    members = saved(join_groups(rooted, saved(named), "root", "members", total).select("print", "size", "component_id"))
    return join_groups(scanned, members, "print", "size", rows or 0).select(
        sf.col("id").alias(id_col), sf.lower(sf.lpad(sf.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """The rows of ``docs`` with one document left of each component of
    :func:`near_duplicates`, that with the smallest id.  Rows without an id stay;
    rows that share an id are one document and stay or go together."""
    found = near_duplicates(docs, id_col, text_col, shingle, radius)
    gone = found.where(sf.col(id_col) != sf.col("component_id")).select(id_col)
    return without_ids(docs, gone, id_col)
