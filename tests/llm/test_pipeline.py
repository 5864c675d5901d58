"""The corpus pipeline on the small tables and on documents made up here."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_pipeline_keeps_columns_and_drops_copies(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf0001)
    assert mixed.columns == docs.columns
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()


def prose(rng: random.Random, n: int) -> str:
    """Invented sentences of ten words."""
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n)]
    return " ".join(w.capitalize() if k % 10 == 0 else w + "." if k % 10 == 9 else w for k, w in enumerate(words))


def junk(rng: random.Random, n: int) -> str:
    return " ".join(f"{w}{rng.choice('#$%') * 3}" for w in prose(rng, n).upper().split())


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string"


def write_tables(spark, folder: str, rows: list[tuple], labels: list[tuple], items: list[str]) -> None:
    spark.createDataFrame([(k, t, "en", "web", len(t or ""), 1, "r") for k, t in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_drops_its_documents_only(spark, scratch):
    """One document for each reason to go, and their like that must stay."""
    rng = random.Random(6)
    good = [(k, prose(rng, rng.randint(60, 200))) for k in range(200)]
    bad = [(k, junk(rng, rng.randint(60, 200))) for k in range(200, 300)]
    item = prose(rng, 12)
    long = prose(rng, 4_000)
    odd = [
        (900, junk(rng, 90)),
        (7, junk(rng, 90)),  # shares its id with a good document
        (901, good[3][1].replace(" ", " \n ")),
        (902, long),
        (903, long + " more"),
        (904, f"{prose(rng, 80)} {item.upper()} {prose(rng, 80)}"),
        (905, f"{prose(rng, 80)} river {prose(rng, 80)}"),
    ]
    labels = [(k, 1, 0) for k, _ in good if k != 7] + [(k, 0, 0) for k, _ in bad]
    write_tables(spark, scratch, good + bad + odd, labels, [item, "river", ""])
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left, gone = sorted(r.doc_id for r in docs.collect()), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [field.split(" ")[0] for field in SCHEMA.split(", ")]
        now = sorted(r.doc_id for r in docs.collect())
        gone[name] = sorted((Counter(left) - Counter(now)).elements())
        assert not Counter(now) - Counter(left)
        left = now
    assert gone == {
        "quality classifier": [7, *range(200, 300), 900],
        "exact dedup": [901],
        "near dedup": [903],
        "decontamination": [904],
        "mixing": [],  # a single source gives all it has, once
    }
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == left


def test_pipeline_of_empty_tables(spark, scratch):
    write_tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
