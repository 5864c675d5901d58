"""Language-model scores: how probable each text is under a model of the corpus.

Two models are learnt from the training documents in one pass: byte contexts for
the PPM model (:mod:`reelscope.llm.ppm`) and word counts for a unigram baseline
that the scores can be compared with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from reelscope.llm.ppm import END, Frequent, Model, grams, tally
from reelscope.llm.tables import saved, words_of

#: Bytes of text that are handled as one block, which bounds the memory.
BLOCK = 2_000_000
#: Bytes of text that a task counts at least, so that what repeats is summed up
#: before the shuffle even if a table comes in many small files.
TASK_TEXT = 16_000_000


def _blocks(texts: Iterator[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of each text, in blocks of about BLOCK bytes."""
    block, size = [], 0
    for text in texts:
        block.append(words_of(text))
        size += len(text or "")
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def word_keys(texts: list[list[bytes]]) -> np.ndarray:
    """A 64-bit hash of every word of the texts and of the end after each text."""
    every = [word for text in texts for word in (*text, END)]
    return np.fromiter(map(xxhash.xxh64_intdigest, every), "<u8", len(every))


def gather(docs: DataFrame, text_col: str = "text", order: int = 6) -> DataFrame:
    """``word`` (boolean), ``key`` and ``count`` of every word and every byte with
    its context in ``docs``.  Words are counted with an end after each text and
    named by a 64-bit hash.  Each task sums up before the shuffle, so Spark adds
    the counts after it only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(word: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), word)), pa.array(keys.astype("<i8")), pa.array(counts.astype("<i8"))],
                names=["word", "key", "count"],
            )

        none = np.zeros(0, "<u8"), np.zeros(0, "<i8")
        sums = {True: none, False: none}
        for block in _blocks(t.as_py() for batch in batches for t in batch.column(0)):
            parts = grams([b" ".join(text) for text in block], order)
            for word, more in ((True, tally(word_keys(block))), (False, tally(parts))):
                sums[word] = tally(*map(np.concatenate, zip(sums[word], more)))
                if len(sums[word][0]) > 2_000_000:
                    yield rows(word, *sums[word])
                    sums[word] = none
        for word, found in sums.items():
            yield rows(word, *found)

    found = docs.select(text_col).mapInArrow(count, "word boolean, key long, count long")
    return found.repartition("word", "key").groupBy("word", "key").agg(sf.sum("count").alias("count"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``count``, at most ``most``: rows of one
    count are taken or left together, as are those of counts above 8,191 that share
    their first 13 binary digits."""
    digits = counts.select("count", sf.greatest(sf.length(sf.bin("count")) - 13, sf.lit(0)).alias("rest"))
    classes = digits.groupBy(sf.expr("shiftleft(shiftright(count, rest), rest)").alias("count")).agg(sf.count("*").alias("rows"))
    least, taken = None, 0
    for row in classes.orderBy(sf.desc("count")).toLocalIterator():  # 4,096 more at most each time the counts double
        taken += row["rows"]
        if taken > most:
            break
        least = row["count"]
    return counts.where(sf.lit(False) if least is None else sf.col("count") >= least)


def followers(counts: DataFrame) -> DataFrame:
    """``context`` and ``after``, a map from each byte that followed it to its count,
    from ``part`` (a context and the byte after it) and ``count``."""
    pair = sf.struct(sf.col("part").bitwiseAND(255).alias("byte"), "count")
    return saved(
        counts.groupBy(sf.shiftrightunsigned("part", 8).alias("context")).agg(sf.map_from_entries(sf.collect_list(pair)).alias("after"))
    )


def _total(after: Column) -> Column:
    return sf.aggregate(sf.map_values(after), sf.lit(0).cast("long"), lambda a, b: a + b)


def _entries(level: DataFrame) -> DataFrame:
    """The ``part`` and ``count`` that ``level`` was made of, and the ``total`` of the context."""
    each = level.select("context", _total(sf.col("after")).alias("total"), sf.explode("after").alias("byte", "count"))
    return each.select(sf.shiftleft("context", 8).bitwiseOR(sf.col("byte")).alias("part"), "count", "total")


def context_costs(keys: DataFrame, longest: DataFrame, order: int) -> DataFrame:
    """``key`` and ``cost`` (-log10 of its probability, as :class:`Model` has it) of
    every different ``key`` in ``keys``.  ``longest`` has the :func:`followers` of
    the longest contexts.

    The model stays distributed: a key is looked up by joins, first with its longest
    context and, as long as its byte never followed, with the one a byte shorter.
    """
    none = sf.expr("cast(array() as array<bigint>)")
    left = keys.select("key").distinct().select("key", sf.col("key").alias("part"), sf.lit(0.0).alias("cost"), none.alias("passed"))
    level, costs = longest, []
    for length in range(order, -1, -1):
        shorter = (1 << 8 * length) - 1
        context = sf.shiftrightunsigned("part", 8).alias("context")
        # at most 257 contexts are shorter than two bytes
        joined = left.select("*", context).join(sf.broadcast(level) if length < 2 else level, "context", "left")
        own = sf.try_element_at("after", sf.col("part").bitwiseAND(255))
        joined = joined.withColumns(
            {"own": own, "new": sf.map_filter("after", lambda byte, _: ~sf.array_contains("passed", byte))}
        ).withColumn("total", _total(sf.col("new")))
        step = (
            sf.when(sf.col("own").isNotNull(), sf.log10("total") - sf.log10(sf.col("own") - 0.5))
            .when(sf.col("total") > 0, sf.log10(2 * sf.col("total") / sf.size("new")))
            .otherwise(0.0)
        )
        walked = saved(
            joined.select(
                "key",
                sf.col("part").bitwiseAND(shorter).alias("part"),
                (sf.col("cost") + step).alias("cost"),
                sf.coalesce(sf.map_keys("after"), "passed").alias("passed"),
                sf.col("own").isNotNull().alias("seen"),
            )
        )
        costs.append(walked.where("seen").select("key", "cost"))
        left = walked.where("not seen").drop("seen")
        if length:
            parts = _entries(level).groupBy(sf.col("part").bitwiseAND(shorter).alias("part"))
            level = followers(parts.agg(sf.count("*").alias("count")))
    # all bytes that never occurred are equally likely
    found = left.select("key", (sf.col("cost") + sf.log10(256 - sf.size("passed"))).alias("cost"))
    for some in costs:
        found = found.unionByName(some)
    return found


def text_scores(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 6,
    model_size: int = 1_000_000,
    common_words: int = 200_000,
) -> DataFrame:
    """For every document: ``id_col``, ``held_out``, ``n_tokens`` (its words and
    one end), ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word counts) and ``score``
    (log10 probability of the text by the PPM model).

    The models learn from the documents for which ``held_out`` is false; all
    counts cover all of them.  A PPM model of up to ``model_size`` entries is sent
    to every task.  Of a larger one, the most frequent entries are, with their
    costs under the whole model, and all other bytes are looked up by joins;
    the scores are the same.  Likewise the most common words are looked up in
    place, the others by a join.  A text is its words, A-Z in lower case, with
    single spaces; a null or empty text has only its end.  Without training
    documents every byte is equally likely.
    """
    chosen = docs.select(
        sf.col(id_col).alias("id"), sf.col(text_col).alias("text"), sf.coalesce(held_out, sf.lit(False)).alias("held_out")
    )
    size = chosen.agg(sf.sum(sf.octet_length("text"))).first()[0] or 0
    training = chosen.where(~sf.col("held_out")).coalesce(max(1, size // TASK_TEXT))
    gathered = saved(gather(training, "text", order))
    words = gathered.where("word").select("key", "count")
    total, kinds = words.agg(sf.coalesce(sf.sum("count"), sf.lit(0)), sf.count("*")).first()
    entries = gathered.where(~sf.col("word")).select(sf.col("key").alias("part"), "count")
    longest = followers(entries) if entries.count() > model_size else None
    if longest is None:
        contexts = entries.toArrow()
        predictor = Model(contexts["part"].to_numpy().astype("<u8"), contexts["count"].to_numpy(), order)
    else:
        cost = sf.log10("total") - sf.log10(sf.col("count") - 0.5)
        contexts = most_frequent(_entries(longest), model_size).select("part", cost.alias("cost")).toArrow()
        predictor = Frequent(contexts["part"].to_numpy().astype("<u8"), contexts["cost"].to_numpy())
    common = most_frequent(words, common_words).toArrow()

    context = docs.sparkSession.sparkContext
    model = context.broadcast(predictor)
    known = context.broadcast(Frequent(common["key"].to_numpy().astype("<u8"), np.log10(common["count"].to_numpy() + 1.0)))

    def look_up(table: Model | Frequent, keys: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sum of each text's costs, the keys that have none, and how many of those
        each text has.  ``sizes`` has the number of keys of each text."""
        cost = table.costs(keys)
        open_ = np.isnan(cost)
        starts = np.cumsum([0, *sizes[:-1]])
        return np.add.reduceat(np.where(open_, 0.0, cost), starts), keys[open_], np.add.reduceat(open_.astype("<i8"), starts)

    def columns(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[pa.Array, pa.Array]:
        sums, keys, counts = map(np.concatenate, zip(*found))
        ends = np.cumsum(np.append(0, counts))
        return pa.array(sums), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.astype("<i8")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0), np.zeros(0, "<u8"), np.zeros(0, "<i8")
        for batch in batches:
            sizes, words, parts = [], [none], [none]
            for block in _blocks(t.as_py() for t in batch.column("text")):
                texts = [b" ".join(text) for text in block]
                tokens = [len(text) + 1 for text in block]
                sizes += tokens
                words.append(look_up(known.value, word_keys(block), tokens))
                parts.append(look_up(model.value, grams(texts, order), [len(text) + 1 for text in texts]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(sizes, pa.int64()), *columns(words), *columns(parts)],
                names=schema.names,
            )

    schema = StructType(
        [
            chosen.schema["id"],
            StructField("held_out", BooleanType()),
            StructField("n_tokens", LongType()),
            StructField("common", DoubleType()),
            StructField("rare", ArrayType(LongType())),
            StructField("bytes", DoubleType()),
            StructField("unknown", ArrayType(LongType())),
        ]
    )
    scanned = saved(chosen.mapInArrow(scan, schema).withColumn("row", sf.monotonically_increasing_id()))
    others = (
        scanned.select("row", sf.explode("rare").alias("key"))
        .join(words, "key")
        .groupBy("row")
        .agg(sf.sum(sf.log10(sf.col("count") + 1)).alias("others"), sf.count("*").alias("found"))
    )
    scored = scanned.join(others, "row", "left")
    if longest is None:
        scored = scored.withColumn("cost", sf.lit(0.0))
    else:
        # the longest contexts know every byte they were learnt from; only held-out texts have others
        learnt = _entries(longest).select(sf.col("part").alias("key"), cost.alias("cost"))
        unknown = scanned.select("row", "held_out", sf.explode("unknown").alias("key"))
        new = unknown.where("held_out").select("row", "key")
        costs = (
            unknown.where("not held_out")
            .select("row", "key")
            .join(learnt.hint("shuffle_hash"), "key")
            .unionByName(new.join(context_costs(new, longest, order).hint("shuffle_hash"), "key"))
        )
        scored = scored.join(costs.groupBy("row").agg(sf.sum("cost").alias("cost")), "row", "left")
    return scored.select(
        sf.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (sf.col("n_tokens") - sf.size("rare") + sf.coalesce("found", sf.lit(0))).alias("n_known"),
        sf.lit(total).cast("long").alias("train_tokens"),
        (sf.col("common") + sf.coalesce("others", sf.lit(0.0)) - sf.col("n_tokens") * float(np.log10(total + kinds + 1))).alias(
            "base_score"
        ),
        (-sf.col("bytes") - sf.coalesce("cost", sf.lit(0.0))).alias("score"),
    )
