"""Spelling variants, quality rules and the filter overlap against brute-force
versions, on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from reelscope.llm import overlap, rules, spelling, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns whose names clash with the operators' own.
EXTRA = "id long, word string, n long, digest string, failed int, part string, rows long, item string"


def slow_one_edit(a: str, b: str) -> bool:
    def shorter(w):
        return {w[:k] + w[k + 1 :] for k in range(len(w))}

    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return replaced or a in shorter(b) or b in shorter(a)


@pytest.fixture(scope="module")
def vocabulary() -> dict[str, int]:
    """Invented words of few letters, so that many are near or share all letter
    counts, with slips, accents and very long ones."""
    rng = random.Random(4)
    found = {"".join(rng.choices("aeth", k=rng.randint(1, 9))) for _ in range(500)}
    found |= {"é" * 20, "é" * 21, "a" * 700, "a" * 699, "b" + "a" * 699, "ébcdefg", "èbcdefg", "xyzxyzx", "÷abcdef"}
    return {w: rng.choice([1, 2, 2, 30, 400, 5000]) for w in found}


@pytest.mark.parametrize("cell_words", [20_000, 40, 5])
def test_near_words_match_all_pairs(spark, vocabulary, cell_words):
    """Also when the trie is cut into many cells, and words of equal counts into tiles."""
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n long")
    found = Counter(tuple(r) for r in spelling.near_words(words, cell_words).collect())
    expected = {(a, b, vocabulary[b]) for a in vocabulary for b in vocabulary if slow_one_edit(a, b) and a != b}
    assert found == Counter(expected)


def test_variants_follow_forms_to_the_end(spark, vocabulary):
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n long")
    form = {}
    for w, n in vocabulary.items():
        near = [v for v in vocabulary if slow_one_edit(w, v) and v != w]
        best = min(near, key=lambda v: (-vocabulary[v], v), default=None)
        form[w] = (best if near and vocabulary[best] >= 10 * n else None, len(near))

    def root(w):
        return root(form[w][0]) if form[w][0] else w

    expected = {(w, f, root(w), vocabulary[w], near, vocabulary.get(f)) for w, (f, near) in form.items()}
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == expected
    assert any(root(w) != f for w, (f, _) in form.items() if f)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_vocabulary_counts_letter_runs(spark):
    texts = ["Éclairs éclairs ÉCLAIRS, don't", None, "", "abcdefg-ABCDEFG1abcdefg 漢abcdefg", "once-only short"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word long")
    assert {tuple(r) for r in spelling.vocabulary(docs, held=2).collect()} == {("abcdefg", 4), ("Éclairs", 2)}


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(9)

    def prose(n):
        return " ".join(rng.choice(["the", "of", "and", "Hill", "river", "stone", "a", "walked"]) for _ in range(n))

    plain = [prose(rng.choice([3, 19, 20, 49, 50, 300])) for _ in range(60)]
    varied = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in (8, 50, 51, 200)]
    run = " ".join(f"r{k}" for k in range(9))
    odd = [None, "", " \n \n", "A", f"{run} x {run}", f"{run} {run} {run}", "a " * 40, "x\n\nx\n x\nx ", "# $ | <b>", "É É É x", "LOUD " * 60, "word " * 30_000]
    rows = [*plain, *varied, *odd, *plain[:9], *odd[:4], plain[0]]
    return [(k, t, rng.choice(["a", "b", None, ""]), rng.choice(["en", None, "xx"])) for k, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*t, 1, "w", 2, "d", 3, "p", 4, "i") for t in texts], f"doc_id long, text string, source string, lang string, {EXTRA}")


def test_rule_numbers_match_plain_counts(docs, texts):
    expected = {}
    for k, text, *_ in texts:
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        expected[k] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed)
    found = rules.quality_rules(docs, rules.language_references(docs)).collect()
    assert {r[0]: tuple(r[1:7]) for r in found} == expected
    assert len(found) == len(texts)
    assert not any(r.kept and r.base_failed for r in found)


def test_texts_far_from_their_language_go(spark):
    rng = random.Random(1)
    common = ["the", "of", "and", "to", "in", "is", "was"]

    def prose(n):
        return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("etaoinshr", k=6)) for _ in range(n))

    good = [(k, prose(rng.randint(60, 400)), "en") for k in range(150)]
    shouted = (900, prose(200).upper(), "en")
    symbols = (901, " ".join(f"{w}{'#$%'[k % 3] * 3}" for k, w in enumerate(prose(200).split())), None)
    rare = (902, " ".join(f"щ{k}" for k in range(100)), "xx")
    short = (903, " ".join(f"щ{k}" for k in range(30)), "en")
    docs = spark.createDataFrame([*good, shouted, symbols, rare, short], "doc_id long, text string, lang string")
    judged = {r.doc_id: r.kept for r in rules.quality_rules(docs, rules.language_references(docs)).collect()}
    assert [k for k, kept in judged.items() if not kept] == [900, 901]
    # with no document there is no reference, and only the base rules hold
    assert rules.language_references(docs.limit(0)) is None
    assert rules.quality_rules(docs, None).where("kept").count() == len(judged)


def test_distance_of_equal_and_disjoint_histograms():
    shares = np.array([[0.5, 0.5, 0.0], [0.0, 0.0, 1.0]])
    assert rules.distances(np.array([[7, 7, 0]]), shares).tolist() == [0.0, 1.0]


@pytest.mark.parametrize("hot", [10_000, 3])
def test_filter_orders_match_filtering_one_by_one(spark, docs, texts, monkeypatch, hot):
    """Also when the copies of a frequent text are dealt out over tasks."""
    monkeypatch.setattr(overlap, "MOST_HOT", hot)
    marks = {k: (k % 2, k % 3 == 0) for k in range(0, len(texts), 2)} | {10_000: (1, 1)}
    labels = spark.createDataFrame([(k, q, int(t), 5) for k, (q, t) in marks.items()], "doc_id long, quality int, toxic int, failed int")
    parts, first = defaultdict(list), {}
    for k, text, source, _ in texts:
        text = text or ""
        words = WORD.findall(text)
        failed = "A" if len(words) < 50 else ""
        failed += "B" if 100 * len(set(words)) < 65 * len(words) else ""
        failed += "C" if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else ""
        failed += "D" if re.search(r"[#$%&*|]", text) else ""
        failed += "E" if first.setdefault(text, k) < k else ""
        parts[source or ""].append((failed, *marks.get(k, (0, 0))))
    expected = {}
    for part, rows in parts.items():
        over_all = Counter()
        for order in map("".join, permutations("ABCDE")):
            left, gone = rows, []
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                redundant, alone = sum(name in r[0] for r in gone), sum(r[0] == name for r in rows)
                gone = gone + removed
                over_all[name] += len(removed)
                lost = sum(r[1] == 1 for r in removed), sum(r[2] == 1 for r in removed)
                expected[part, order, step] = [len(left), len(removed), redundant, alone, *lost]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(over_all[order[step - 1]])
    found = overlap.filter_orders(overlap.failure_counts(docs, labels)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == expected
    assert len(found) == len(expected)


def test_filter_counts_of_repeated_and_missing_ids(spark):
    """Rows that repeat an id and its text are counted apart but are no copies of each other."""
    rows = [(3, "a"), (3, "a"), (1, "a"), (None, "a"), (None, None), (5, None), (5, "b")]
    docs = spark.createDataFrame([(k, t, "s") for k, t in rows], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    never = (lambda text, words: text == "b",)
    found = {tuple(r) for r in overlap.failure_counts(docs, labels, never).collect()}
    assert found == {("s", 0, 4, 0, 0), ("s", 1, 1, 0, 0), ("s", 2, 2, 2, 0)}
    assert overlap.failure_counts(docs.limit(0), labels).count() == 0


def test_background_counts_match_plain_counts(spark):
    texts = ["walking walked walks", "Walked home", None, "", "talk talking talks talked talkers", "walking " * 50]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    plain = Counter(f for t in texts for f in toxicity.features(Counter(s for w in toxicity.words_in(t) for s in toxicity.stems(w))))
    wanted = spark.createDataFrame([(f,) for f in plain if f % 3], "feature long")
    counts, size = toxicity.background_counts(table, wanted)
    found = {r.feature: r.others for r in counts.collect()}
    assert size == len(texts) and {f: found.get(f) for f in plain if f % 3} == {f: n for f, n in plain.items() if f % 3}
