"""Toxicity by learning from confirmed toxic texts and unlabelled ones.

Few toxic documents are confirmed and the others are not known to be clean, so
the classifier minimises the non-negative positive-unlabelled risk: the share
``prior`` of toxic texts among the unlabelled ones is subtracted from their loss,
and that difference, an estimate of the loss on clean texts, is kept from going
below zero, which would be overfitting.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf
from pyspark.sql.types import DoubleType, StructField, StructType

from reelscope.llm.tables import saved

LEVELS = (1, 2, 4)
LETTERS = re.compile(r"[^\W\d_]+")


def stems(word: str) -> list[int]:
    """Numbers of the word and of its first 4 to 7 letters, which inflected
    forms share."""
    cuts = (b"^" + word[:k].encode("utf-8", "surrogatepass") for k in range(4, 8) if len(word) >= k)
    return [crc32(word.encode("utf-8", "surrogatepass")), *map(crc32, cuts)]


def features(counts: Counter) -> list[int]:
    """Features of a text in whose different words each stem occurs so often: that
    it is there, and that it is there in at least 2 and 4 words."""
    return [f | level << 32 for f, n in counts.items() for level, least in enumerate(LEVELS) if n >= least]


def words_in(text: str | None) -> set[str]:
    return set(LETTERS.findall(text.lower())) if text else set()


def finder(wanted: Iterable[int]) -> Callable[[str | None], list[int]]:
    """A function from a text to its features, as far as their stems are among those
    of ``wanted``.  It remembers which of these stems each word has."""
    useful = {f & 0xFFFFFFFF: f & 0xFFFFFFFF for f in wanted}

    class Known(dict):
        def __missing__(known, word: str) -> list[int]:
            if len(known) > 500_000:
                known.clear()
            known[word] = found = [useful[f] for f in stems(word) if f in useful]
            return found

    known = Known()
    return lambda text: features(Counter(chain.from_iterable(map(known.__getitem__, words_in(text)))))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the presence of features."""

    weights: dict[int, float]
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a text to its probability of being toxic."""
        present = finder(self.weights)

        def score(text: str | None) -> float:
            total = self.bias + sum(self.weights.get(f, 0.0) for f in sorted(present(text)))
            return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))

        return score


def train_nnpu(
    rows: np.ndarray, columns: np.ndarray, positive: np.ndarray, width: int, prior: float, steps: int = 400, rate: float = 0.05
) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier under the non-negative risk

        prior * P[loss(+)] + max(0, U[loss(-)] - prior * P[loss(-)])

    with the logistic loss, by Adam over all samples.  Sample ``rows[i]`` has the
    feature ``columns[i]``; ``positive`` marks the confirmed samples."""
    share = np.where(positive, 1 / max(positive.sum(), 1), 1 / max((~positive).sum(), 1))
    weights, first, second = (np.zeros(width + 1) for _ in range(3))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        score = weights[-1] + np.bincount(rows, weights[columns], len(positive))
        p = 1 / (1 + np.exp(-np.clip(score, -35, 35)))
        negative_loss = np.logaddexp(0, score) * share
        clean = negative_loss[~positive].sum() - prior * negative_loss[positive].sum()
        # slope of the loss as a negative: p; as a positive: p - 1
        as_clean = np.where(positive, -prior, 1.0) * p * share
        slope = -as_clean if clean < 0 else as_clean + np.where(positive, prior * (p - 1) * share, 0)
        gradient = np.append(np.bincount(columns, slope[rows], width), slope.sum()) + 1e-5 * np.append(weights[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def background_counts(texts: DataFrame, wanted: DataFrame) -> tuple[DataFrame, int]:
    """``feature`` and ``others``, the number of all ``texts`` that have it, for the
    features in ``wanted``; and the number of texts.  The features wanted are those
    of a bounded sample, so every task can hold them and its counts."""
    known = np.unique(wanted.select(sf.col("feature").bitwiseAND(0xFFFFFFFF).alias("stem")).toArrow()["stem"].to_numpy())
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {stem: k for k, stem in enumerate(shared.value.tolist())}

        class Places(dict):
            def __missing__(places, word: str) -> np.ndarray:
                if len(places) > 500_000:
                    places.clear()
                places[word] = found = np.array([place[f] for f in stems(word) if f in place], np.int32)
                return found

        places, rows, counts = Places(), 0, np.zeros((len(LEVELS), len(place)), np.int64)
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column("text"):
                if words := words_in(text.as_py()):
                    found, often = np.unique(np.concatenate([places[word] for word in words]), return_counts=True)
                    for level, least in enumerate(LEVELS):
                        counts[level, found[often >= least]] += 1
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([rows], pa.int64())], names=["feature", "n"])
        for level, row in enumerate(counts):
            some = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array(shared.value[some] | level << 32), pa.array(row[some])], names=["feature", "n"])

    counted = texts.mapInArrow(count, "feature long, n long").groupBy("feature").agg(sf.sum("n").alias("others"))
    counted = saved(counted)
    rows = counted.where("feature is null").first()
    return counted.where("feature is not null"), rows["others"] if rows else 0


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_confirmed: int = 6_000,
    most_unlabelled: int = 20_000,
    most_features: int = 8_000,
) -> ToxicityModel:
    """Learns from the documents named in ``confirmed`` (``id_col``), all toxic, and
    from ``docs``, whose labels are unknown; ``prior`` is the share of toxic
    documents among them.

    Features that are at least three times as frequent in the confirmed texts as in
    all of ``docs``, and by far more than chance would make them, are kept, up to
    ``most_features``.  Only the weights are fitted to samples, which are bounded
    and chosen by a hash of the id.  Without confirmed texts every text scores
    ``prior``."""
    prior = min(max(prior, 1e-3), 0.999)
    order = sf.xxhash64("id"), "id"
    toxic = confirmed.select(sf.col(id_col).alias("id")).dropna().distinct().orderBy(*order).limit(most_confirmed)
    others = docs.select(sf.col(id_col).alias("id")).dropna().distinct().orderBy(*order).limit(most_unlabelled)
    chosen = toxic.withColumn("positive", sf.lit(True)).unionByName(others.withColumn("positive", sf.lit(False)))
    texts = docs.select(sf.col(id_col).alias("id"), sf.col(text_col).alias("text")).join(sf.broadcast(chosen), "id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(Counter(chain.from_iterable(map(stems, words_in(t.as_py()))))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("positive"), pa.array(found, pa.list_(pa.int64()))], names=["positive", "features"])

    samples = saved(
        texts.select("text", "positive").mapInArrow(measure, "positive boolean, features array<long>").select(
            sf.monotonically_increasing_id().alias("sample"), "positive", "features"
        )
    )
    kinds = dict(samples.groupBy("positive").count().collect())
    if not kinds.get(True):
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    present = samples.select("sample", "positive", sf.explode("features").alias("feature"))
    counts = saved(present.where("positive").groupBy("feature").agg(sf.count("*").alias("toxic")).where("toxic >= 3"))
    background, size = background_counts(docs.select(sf.col(text_col).alias("text")), counts)
    toxic_share, share = sf.col("toxic") / kinds[True], sf.greatest("others", sf.lit(1)) / max(size, 1)
    chance = sf.sqrt(share / kinds[True])  # how far the toxic share strays if the feature tells nothing
    telling = (
        counts.join(background, "feature", "left")
        .where((toxic_share >= 3 * share) & (toxic_share - share >= 8 * chance))
        .orderBy(sf.desc("toxic"), "feature")
        .limit(most_features)
        .select("feature")
    )
    pairs = present.join(sf.broadcast(telling), "feature").select("sample", "feature").toArrow()
    names = samples.select("sample", "positive").orderBy("sample").toArrow()
    numbers, columns = np.unique(pairs["feature"].to_numpy(), return_inverse=True)
    rows = np.searchsorted(names["sample"].to_numpy(), pairs["sample"].to_numpy())
    weights, bias = train_nnpu(rows, columns, names["positive"].to_numpy(), len(numbers), prior)
    return ToxicityModel(dict(zip(numbers.tolist(), weights.tolist())), bias)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher for toxic text) of every document.
    Null texts score as empty ones, repeated rows score alike."""
    chosen = docs.select(sf.col(id_col), sf.col(text_col).alias("text to score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in batches:
            scores = pa.array([score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=[id_col, "score"])

    return chosen.mapInArrow(scan, StructType([chosen.schema[id_col], StructField("score", DoubleType())]))
