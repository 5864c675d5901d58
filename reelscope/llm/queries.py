"""Ready-made runs of the text operators over a folder of tables.

Each takes the session and the folder, which holds ``documents``, ``labels``,
``pages``, ``benchmark`` and ``conversations`` as Parquet, and reads its tables
in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as sf

from reelscope.llm.chat import perspectives
from reelscope.llm.decontamination import contained_items
from reelscope.llm.exact import exact_copies
from reelscope.llm.extraction import extract_pages
from reelscope.llm.language import text_scores
from reelscope.llm.mixing import cyclic_weights, mix_plan
from reelscope.llm.overlap import failure_counts, filter_orders
from reelscope.llm.quality import held_out, quality_scores, train_quality
from reelscope.llm.rules import language_references, quality_rules
from reelscope.llm.simhash import near_duplicates
from reelscope.llm.toxicity import toxicity_scores, train_toxicity
from reelscope.llm.wordpiece import token_counts


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh
    1, 2, 3 in turn and together give as many words as all documents hold."""
    docs = table(spark, tables_dir, "documents")
    plan = mix_plan(docs, cyclic_weights(docs))
    return plan.select(
        sf.col("id").alias("doc_id"), "size", "source_size", "target", (sf.col("size") * sf.col("copies")).alias("taken"), "source"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document.  A fifth of the labelled documents is
    held out from training, to measure the scores on."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = train_quality(docs, labels.where(~held_out("doc_id")))
    return quality_scores(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (sf.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of every document, by a public vocabulary."""
    return token_counts(table(spark, tables_dir, "documents"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under a model of the collection.  A seventh of
    the documents is held out from training, to measure the model on."""
    return text_scores(table(spark, tables_dir, "documents"), held_out("doc_id", 7, 2))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(table(spark, tables_dir, "pages"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    return exact_copies(table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document.  A fifth of the documents is held out
    from training, to measure the scores on; of the labels, only those of toxic
    documents teach, and the share of toxic ones among all."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    training = labels.where(~held_out("doc_id"))
    share = training.agg(sf.avg("toxic")).first()[0] or 0.0
    model = train_toxicity(docs.where(~held_out("doc_id")), training.where("toxic = 1"), share)
    return toxicity_scores(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (sf.col("score") >= 0.5).cast("int").alias("predicted")
    )


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a chat record for each of its speakers."""
    return perspectives(table(spark, tables_dir, "conversations"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items they contain."""
    return contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the numbers they are based on."""
    docs = table(spark, tables_dir, "documents")
    return quality_rules(docs, language_references(docs))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order in
    which they can be applied."""
    return filter_orders(failure_counts(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")))
