"""A quality classifier: gradient-boosted trees over statistics of the text.

The statistics describe form, not content: character classes, word and line
lengths, repetition.  They are computed over the whole text in one pass per
document; the trees are trained on a bounded sample of labelled documents and
scored for a batch of documents at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf
from pyspark.sql.types import DoubleType, StructField, StructType

from reelscope.llm.boosting import Forest, train

#: Character classes by UTF-8 byte; every other byte is class 0.
CLASSES = {
    1: b"abcdefghijklmnopqrstuvwxyz",
    2: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    3: b"0123456789",
    4: b" \t\v\f\r",
    5: b"\n",
    6: b".,;:'",
    7: b"!?",
    8: b"|<>{}[]\\/=_",
    9: b"#$%&*@~^+",
    10: bytes(range(128, 256)),
}
_CLASS = np.zeros(256, np.uint8)
for _number, _members in CLASSES.items():
    _CLASS[list(_members)] = _number

FEATURES = len(CLASSES) + 1 + 11


def statistics(text: str | None) -> np.ndarray:
    """The features of one text; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), data.split(b"\n")
    size, count = max(len(data), 1), max(len(words), 1)
    classes = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=len(CLASSES) + 1) / size
    kinds = Counter(words)
    return np.array(
        [
            *classes,
            np.log1p(len(words)),
            np.log1p(len(data)),
            len(data) / count,
            len(kinds) / count,
            max(kinds.values(), default=0) / count,
            sum(map(eq, words, words[1:])) / count,
            len(set(zip(words, words[1:]))) / count,
            len(set(lines)) / len(lines),
            np.log1p(len(data) / len(lines)),
            np.log1p(max(map(len, words), default=0)),
            sum(map(bytes.isupper, words)) / count,
        ]
    )


def held_out(id_col: str, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is in the fold kept from training, by crc32 of its id as
    text.  Documents without an id are not."""
    return sf.coalesce(sf.crc32(sf.col(id_col).cast("string").cast("binary")) % folds == fold, sf.lit(False))


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = 20_000
) -> Forest:
    """Trees fitted to at most ``sample`` labelled documents, chosen by a hash of
    their id.  ``labels`` has the columns ``id_col`` and ``label_col``; rows
    with a null in either teach nothing.  Features are computed by the
    executors; the sample's features alone reach this process."""
    known = labels.select(sf.col(id_col).alias("id"), sf.col(label_col).cast("double").alias("label")).dropna()
    chosen = known.orderBy(sf.xxhash64("id"), "id").limit(sample)
    texts = docs.select(sf.col(id_col).alias("id"), sf.col(text_col).alias("text")).join(sf.broadcast(chosen), "id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(values, pa.list_(pa.float64()))], names=["label", "values"])

    rows = texts.select("text", "label").mapInArrow(measure, "label double, values array<double>").toArrow()
    values = np.array(rows["values"].to_pylist(), float).reshape(-1, FEATURES)
    # the order of the executors' results must not change the trees
    order = np.lexsort(values.T)
    return train(values[order], rows["label"].to_numpy()[order])


def _scores(texts: pa.Array, model: Forest) -> np.ndarray:
    return model.scores(np.array([statistics(t.as_py()) for t in texts], float).reshape(-1, FEATURES))


def quality_scores(docs: DataFrame, model: Forest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher for better text) of every
    document.  Null texts score as empty ones, repeated rows score alike."""
    chosen = docs.select(sf.col(id_col), sf.col(text_col).alias("text to score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(batch.column(1), shared.value))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=[id_col, "score"])

    return chosen.mapInArrow(scan, StructType([chosen.schema[id_col], StructField("score", DoubleType())]))


def drop_low_quality(docs: DataFrame, model: Forest, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``.  Each row is
    judged by its own text, whatever its id, in one pass without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text_col), shared.value) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
