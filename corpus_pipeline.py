"""Prepares a text collection for training: drops low-quality documents, exact
and near copies and documents that hold benchmark items, then mixes the rest.

    from corpus_pipeline import run
    mixed = run(spark, "s3a://bucket/tables")

The folder holds the tables ``documents``, ``labels`` and ``benchmark``.  Each
stage reads what the one before it wrote, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.llm.decontamination import drop_contaminated
from reelscope.llm.exact import drop_exact_copies
from reelscope.llm.mixing import cyclic_weights, mixed_documents
from reelscope.llm.quality import drop_low_quality, held_out, train_quality
from reelscope.llm.queries import table
from reelscope.llm.simhash import drop_near_duplicates
from reelscope.sources.filesystem import work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the labels of
    the original documents."""
    labels = table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    return drop_low_quality(docs, train_quality(table(spark, tables_dir, "documents"), labels))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for."""
    return mixed_documents(docs, cyclic_weights(docs))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", keep_one_exact_copy),
    ("near dedup", keep_one_near_copy),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below the
    session's checkpoint folder and read again by the next stage."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        folder = work_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
