"""Test items of a benchmark inside documents, by MinHash containment search.

An item counts as contained if a document holds at least ``threshold`` of its
distinct word shingles.  A document that holds that many must hold one of any
``(1 - threshold) * n + 1`` of an item's n shingles, so the MinHash sketch of an
item is that many of its smallest shingle hashes: its length follows the item's
size, and looking it up in a document of any length misses nothing.  Items
whose sketch is hit are verified by exact shingle containment.

Items are partitioned by size: those shorter than a shingle form classes of
their own, in which a shingle is the whole item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from reelscope.llm.mixing import word_count
from reelscope.llm.tables import words_of


class ItemIndex:
    """A block of test items, searchable by the words of a document."""

    def __init__(self, texts: list[str | None], shingle: int, threshold: float):
        self.vocabulary: dict[bytes, int] = {}
        self.least: list[int] = []  # shingles that a document must share
        self.shingles: list[int] = []
        self.sketch: dict[int, dict[tuple[int, ...], list[int]]] = defaultdict(dict)
        self.all: dict[int, dict[tuple[int, ...], list[int]]] = defaultdict(dict)
        for item, text in enumerate(texts):
            words = words_of(text)
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            width = min(shingle, len(words))
            found = sorted(
                {(xxhash.xxh64_intdigest(b" ".join(words[k : k + width]), 42), tuple(ids[k : k + width])) for k in range(len(words) - width + 1)}
            ) if words else []
            least = ceil(threshold * len(found) - 1e-9)
            self.least.append(least)
            self.shingles.append(len(found))
            for k, (_, gram) in enumerate(found):
                self.all[width].setdefault(gram, []).append(item)
                if k <= len(found) - least:
                    self.sketch[width].setdefault(gram, []).append(item)
        #: Sorted keys of the sketches, for a first look at a whole document.
        self.keys = {width: np.unique(self._keys(np.array(list(grams), "<u8"))) for width, grams in self.sketch.items()}

    @staticmethod
    def _keys(grams: np.ndarray) -> np.ndarray:
        """A 64-bit key for each row of word numbers."""
        return reduce(lambda key, column: key * np.uint64(0x9E3779B97F4A7C15) + column, grams.T, np.zeros(len(grams), "<u8"))

    def search(self, text: str | None) -> list[tuple[int, int]]:
        """(item, shingles shared) of the items contained in the text."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), "<u8", len(words))
        hits: list[tuple[int, int]] = []
        for width, keys in self.keys.items():
            if len(ids) < width:
                continue
            # only runs of words that occur in items can hold a shingle
            known = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(ids > 0, width).all(axis=1))
            grams = ids[known[:, None] + np.arange(width)]
            if not len(grams) or not np.isin(self._keys(grams), keys).any():
                continue
            present = set(map(tuple, grams.tolist()))
            sketch, everything = self.sketch[width], self.all[width]
            candidates = {item for gram in present for item in sketch.get(gram, ())}
            if candidates:
                shared: dict[int, int] = defaultdict(int)
                for gram in present:
                    for item in everything.get(gram, ()):
                        shared[item] += 1
                hits += [(item, shared[item]) for item in sorted(candidates) if shared[item] >= self.least[item]]
        return hits


def _blocks(items: DataFrame, size: int) -> Iterator[list]:
    """The items in blocks of about ``size`` characters; one is held at a time."""
    block, held = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        held += len(row["text"] or "")
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle: int = 5,
    threshold: float = 0.8,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """One row for each document and test item found in it: ``id_col``,
    ``item_id_col``, ``shared`` (distinct item shingles in the document),
    ``shingles`` (of the item) and ``containment`` (their ratio).

    Words are compared with A-Z in lower case.  Items and documents without
    words match nothing; repeated rows are each reported.  Empty tables give
    an empty result.  Documents are read once for each block of items and are
    never shuffled; a block has a fixed size, so sending it to every task is
    safe for benchmarks of any size.
    """
    spark: SparkSession = docs.sparkSession
    chosen = docs.select(sf.col(id_col).alias("id"), sf.col(text_col).alias("text"))
    wanted = items.select(sf.col(item_id_col).alias("item"), sf.col(item_text_col).alias("text"))
    item_type = wanted.limit(0).toArrow().schema.field("item").type
    schema = StructType(
        [
            StructField(id_col, chosen.schema["id"].dataType),
            StructField(item_id_col, wanted.schema["item"].dataType),
            StructField("shared", LongType()),
            StructField("shingles", LongType()),
            StructField("containment", DoubleType()),
        ]
    )
    found = spark.createDataFrame([], schema)
    for block in _blocks(wanted, block_chars):
        names = [row["item"] for row in block]
        index = spark.sparkContext.broadcast(ItemIndex([row["text"] for row in block], shingle, threshold))

        def scan(batches: Iterator[pa.RecordBatch], names=names, index=index) -> Iterator[pa.RecordBatch]:
            items = index.value
            for batch in batches:
                hits = [(k, *hit) for k, text in enumerate(batch.column("text")) for hit in items.search(text.as_py())]
                if hits:
                    rows, numbers, shared = map(list, zip(*hits))
                    sizes = [items.shingles[n] for n in numbers]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("id").take(pa.array(rows)),
                            pa.array([names[n] for n in numbers], item_type),
                            pa.array(shared, pa.int64()),
                            pa.array(sizes, pa.int64()),
                            pa.array([a / b for a, b in zip(shared, sizes)], pa.float64()),
                        ],
                        names=schema.names,
                    )

        found = found.unionByName(chosen.mapInArrow(scan, schema))
    return found


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_text_col: str = "text",
    shingle: int = 5,
    threshold: float = 0.8,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """The rows of ``docs`` whose text contains no test item, as
    :func:`contained_items` finds them, in one pass without a shuffle.  Items of
    fewer words than a shingle, such as the answer 'the', are in many texts that
    never saw the benchmark, so no document goes for them."""
    wanted = items.select(sf.col(item_text_col).alias("text")).where(word_count("text") >= shingle)
    for block in _blocks(wanted, block_chars):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([row["text"] for row in block], shingle, threshold))

        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.value.search(t.as_py()) for t in batch.column(text_col)], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
