"""The text operators against brute-force versions and held-out accuracy, on small
rows made up here, with nulls, empty texts, ties, repeated rows and columns whose
names clash with the operators' own."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from reelscope.llm import bitplanes, chat, decontamination, exact, extraction, language, mixing, ppm, quality, simhash, toxicity, wordpiece
from reelscope.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, digest string, size long, row string, id long, key long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented documents: near and exact copies, odd white space, a null, empty
    texts and a very long one."""
    rng = random.Random(5)
    base = [" ".join(words(rng, rng.randint(1, 120))) for _ in range(60)]
    near = [t.replace(t.split(" ")[-1], "zzz") for t in base[:25]]
    spaced = [t.replace(" ", "\n\t ", 3) for t in base[:10]]
    odd = [None, "", " ", " ", "É É", " ".join(words(rng, 30_000)), base[0], base[0]]
    rows = [(i, t, rng.choice(["a", "b", None, "B"])) for i, t in enumerate([*base, *near, *spaced, *odd])]
    return [(i, t, s, "x", 7, "r", 0, 1) for i, t, s in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def test_exact_copies_match_a_plain_grouping(docs, texts):
    def digest(text):
        return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()

    groups: dict[str, list[int]] = {}
    for row in texts:
        groups.setdefault(digest(row[1]), []).append(row[0])
    expected = {(i, ids[0], len(ids), i == ids[0], d) for d, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact.exact_copies(docs).collect()} == expected
    left = exact.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(ids[0] for ids in groups.values())


def test_one_of_repeated_rows_is_kept(spark):
    rows = spark.createDataFrame([(3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = exact.exact_copies(rows).collect()
    assert Counter((r.text_sha256, r.kept) for r in found if r.kept).most_common(1)[0][1] == 1
    assert exact.drop_exact_copies(rows).count() == 2


def test_bit_planes_match_plain_distances():
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 2**63, 150).astype("<u8") ^ np.uint64(1))
    prints = np.unique(np.append(prints, prints[:70] ^ np.uint64(0b1011)))
    for n in (1, 2, 64, 65, len(prints)):
        some = prints[:n]
        for radius in (0, 2, 4, 7):
            found = np.unpackbits(bitplanes.near(some, bitplanes.planes_of(some), radius).view(np.uint8), axis=1, bitorder="little")
            assert (found[:, :n] == (np.bitwise_count(some[:, None] ^ some) <= radius)).all()


def slow_simhash(text: str | None) -> int:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(found[k : k + 4]) for k in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_all_pairs(docs, texts):
    prints = {row[0]: slow_simhash(row[1]) for row in texts}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    root = plain_components(list(prints), links)
    expected = {(i, f"{p:016x}", root[i]) for i, p in prints.items()}
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == expected
    left = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(root.values()))


def test_crowded_buckets_lose_no_link(spark):
    """A family of near fingerprints that share most of their bits."""
    rng = random.Random(2)
    family = {0x0F0F << 40}
    while len(family) < 150:
        family.add(rng.choice(sorted(family)) ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)))
    table = spark.createDataFrame([(p,) for p in family], "print long")
    found = [(r.a, r.b) for r in simhash.near_links(table, len(family), crowded=10).collect()]
    links = [(a, b) for a, b in itertools.combinations(family, 2) if (a ^ b).bit_count() <= 4]
    assert plain_components(family, found) == plain_components(family, links)


def test_no_task_compares_more_than_a_crowd(spark, monkeypatch):
    """A family of which most members agree under the finest masks too: all links are
    found although no bucket is compared whole."""
    family = sorted({(0x5A5A << 40) ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)})
    table = spark.createDataFrame([(p,) for p in family], "print long")
    finer = simhash._buckets(table, simhash._masks(7, 4))
    assert finer.groupBy("mask", "bits").count().agg({"count": "max"}).first()[0] == len(family)
    tiles = simhash._tiles(finer, 16)
    assert tiles.groupBy("mask", "bits").count().agg({"count": "max"}).first()[0] < 40
    pairs = {frozenset(p) for _, bucket in tiles.toPandas().groupby(["mask", "bits"]) for p in itertools.combinations(bucket["print"], 2)}
    assert pairs == {frozenset(p) for p in itertools.combinations(family, 2)}
    found = [(r.a, r.b) for r in simhash.near_links(table, len(family), crowded=16).collect()]
    assert len(set(plain_components(family, found).values())) == 1


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(-5, 7), (7, 7), (200, 200)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: -5 for k in range(41)}, **{k: 100 for k in range(101, 120)}}


def test_mix_follows_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, rng.randint(1, 9))), rng.choice(["a", "a", "a", "b", None])) for i in range(3000)]
    rows += [(5, None, "a"), (5, "", "only empty"), (5, "", "only empty")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(table, mixing.cyclic_weights(table), rows_in_slice=100).collect()
    assert len(plan) == len(rows) and all(0 <= r.copies <= 3 for r in plan)
    size, taken, target = Counter(), Counter(), {}
    for r in plan:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert sum(taken.values()) <= sum(size.values())
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source, wanted in target.items():
        assert wanted <= 3 * size[source] and abs(taken[source] - wanted) <= 9
    again = mixing.mix_plan(table.repartition(5), mixing.cyclic_weights(table), rows_in_slice=70).collect()
    assert sum(r.size * r.copies for r in again) == pytest.approx(sum(taken.values()), abs=20)
    mixed = mixing.mixed_documents(table, mixing.cyclic_weights(table))
    assert mixed.columns == table.columns and mixed.count() > 2000


def test_targets_stop_at_three_sizes(spark):
    sources = spark.createDataFrame([("a", 100, 3.0), ("b", 900, 1.0), ("c", 0, 2.0)], "source string, source_size long, weight double")
    assert {r.source: r.target for r in mixing.share_out(sources).collect()} == {"a": 300.0, "b": 700.0, "c": 0.0}


def test_items_inside_documents_match_plain_containment(spark):
    rng = random.Random(8)
    items = [" ".join(words(rng, n)) for n in (3, 6, 12, 40, 40)] + [None, ""]
    spoilt = items[3].split(" ")
    spoilt[20] = "changed"
    inside = [items[0], items[1].upper(), items[2], " ".join(spoilt), " ".join(items[4].split(" ")[:25]), ""]
    rows = [(i, " ".join([*words(rng, 50), t, *words(rng, 900)])) for i, t in enumerate(inside)] + [(99, None), (98, ""), (0, "one two")]

    def shingles(text, width):
        found = WORD.findall((text or "").lower())
        return {tuple(found[k : k + width]) for k in range(len(found) - width + 1)} if found else set()

    expected = set()
    for (i, text), (k, item) in itertools.product(rows, enumerate(items)):
        width = min(5, len(WORD.findall(item or "")))
        own = shingles(item, width)
        if own and len(own & shingles(text, width)) >= 0.8 * len(own):
            expected.add((i, k))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (1, 4_000_000):  # one item at a time, and all together
        found = decontamination.contained_items(table, tests, block_chars=block)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert {i for i, _ in expected} >= {0, 1, 2, 3}
    assert decontamination.contained_items(table, tests.limit(0)).count() == 0


def test_token_counts_match_greedy_cutting(spark):
    rng = random.Random(4)
    pieces = {b" ", b" a", b" ab", b"abc", b"b", b"c", b"bcab", b"a", b" abca", b"d"} | {w.encode() for w in words(rng, 60)}

    def greedy(word: bytes) -> int | None:
        count = 0
        while word:
            size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
            if not size:
                return None
            word, count = word[size:], count + 1
        return count

    matcher = wordpiece.build(pieces)
    for word in words(rng, 3000):
        assert matcher.count(b" " + word.encode()) == greedy(b" " + word.encode())
    rows = spark.createDataFrame([(1, "abc  ab\nxyz"), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in wordpiece.token_counts(rows, pieces).collect()}
    assert found == {1: (3, greedy(b" abc") + greedy(b" ab") + 1, 1), 2: (0, 0, 0), 3: (0, 0, 0)}


def test_language_model_probabilities_sum_to_one():
    rng = random.Random(6)
    keys, counts = ppm.tally(ppm.grams([" ".join(words(rng, 200)).encode() for _ in range(5)], 3))
    for least in (1, 3):
        model = ppm.Model(keys[counts >= least], counts[counts >= least], 3)
        for context in (b"\n\n\n", b"ab ", b"zzz", b"a z", b"h a"):
            every = np.uint64(int.from_bytes(context, "big") << 8) + np.arange(256, dtype="<u8")
            assert (10 ** -model.costs(every)).sum() == pytest.approx(1)
    assert (10 ** -ppm.Model(keys[:0], counts[:0], 3).costs(np.arange(256, dtype="<u8"))).sum() == pytest.approx(1)


def test_language_model_matches_a_naive_one():
    """Byte by byte from the longest context down, with the excluded bytes in a set."""
    rng, order = random.Random(16), 3
    learnt = [" ".join(words(rng, 60)).encode() for _ in range(8)] + [b""]
    seen = [defaultdict(Counter) for _ in range(order + 1)]
    for text in learnt:
        whole = ppm.START * order + text + ppm.END
        for i in range(order, len(whole)):
            seen[order][whole[i - order : i]][whole[i]] += 1
    for length in range(order, 0, -1):
        for context, after in seen[length].items():
            seen[length - 1][context[1:]].update(after.keys())

    def probability(context: bytes, byte: int) -> float:
        chance, excluded = 1.0, set()
        for length in range(order, -1, -1):
            after = seen[length].get(context[order - length :], {})
            new = {b: n for b, n in after.items() if b not in excluded}
            if byte in new:
                return chance * (new[byte] - 0.5) / sum(new.values())
            if new:
                chance *= len(new) / 2 / sum(new.values())
                excluded |= new.keys()
        return chance / (256 - len(excluded))

    model = ppm.Model(*ppm.tally(ppm.grams(learnt, order)), order)
    for text in (learnt[0], b"", " ".join(words(rng, 80)).encode(), "Zürich hab xyz".encode()):
        whole = ppm.START * order + text + ppm.END
        expected = [-np.log10(probability(whole[i - order : i], whole[i])) for i in range(order, len(whole))]
        assert model.costs(ppm.grams([text], order)) == pytest.approx(expected)


def test_word_scores_match_plain_counts(spark, docs, texts):
    held = {row[0] for row in texts if row[0] % 4 == 1}
    counts = Counter()
    tokens = {row[0]: [*WORD.findall((row[1] or "").lower()), ""] for row in texts}
    for i, found in tokens.items():
        if i not in held:
            counts.update(found)
    total = sum(counts.values())
    scored = language.text_scores(docs, docs["doc_id"] % 4 == 1, common_words=50).collect()
    assert len(scored) == len(texts)
    for r in scored:
        own = tokens[r.doc_id]
        expected = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own) and r.base_score == pytest.approx(expected) and r.score < 0


def test_most_frequent_keeps_its_bound_for_large_counts(spark):
    counts = spark.createDataFrame([(n,) for n in (1, 2, 2, 9_000, 20_000, 50_000, 3_000_000_000, 2**50)], "count long")
    for most, expected in ((0, 0), (1, 1), (3, 3), (5, 5), (6, 5), (8, 8)):
        assert language.most_frequent(counts, most).count() == expected


def test_text_scores_use_every_context(docs, texts):
    """A model too large to be sent whole scores as one that is not."""
    held = docs["doc_id"] % 4 == 1
    learnt = [" ".join(WORD.findall((r[1] or "").lower())).encode() for r in texts if r[0] % 4 != 1]
    model = ppm.Model(*ppm.tally(ppm.grams(learnt, 6)), 6)
    expected = Counter((r[0], round(-model.costs(ppm.grams([" ".join(WORD.findall((r[1] or "").lower())).encode()], 6)).sum(), 5)) for r in texts)
    for size in (0, 500, 1_000_000):
        found = language.text_scores(docs, held, model_size=size).collect()
        assert Counter((r.doc_id, round(r.score, 5)) for r in found) == expected


def test_only_held_out_texts_need_shorter_contexts(docs, texts, monkeypatch):
    """What the model was learnt from is found with its longest context, in one join."""
    held = docs["doc_id"] % 4 == 1
    own = [" ".join(WORD.findall((r[1] or "").lower())).encode() for r in texts if r[0] % 4 == 1]
    asked, walk = [], language.context_costs
    monkeypatch.setattr(language, "context_costs", lambda keys, *rest: asked.append(keys) or walk(keys, *rest))
    language.text_scores(docs, held, model_size=500)
    found = {row["key"] for row in asked[0].select("key").distinct().collect()}
    assert found and found <= set(ppm.grams(own, 6).tolist())


def test_quality_trees_learn_form(spark):
    """Clean and shouted texts, invented, with every fifth document held out."""
    rng = random.Random(7)
    rows = [(i, " ".join(words(rng, 40)).upper() if i % 3 == 0 else " ".join(words(rng, 40))) for i in range(600)] + [(9000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = quality.train_quality(table, labels.where(~quality.held_out("doc_id")))
    scores = {r.doc_id: r.score for r in quality.quality_scores(table, model).collect()}
    assert len(scores) == 601 and all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(600))
    assert quality.train_quality(table, labels.limit(0)).scores(np.zeros((1, quality.FEATURES)))[0] == pytest.approx(0.5)


def test_toxicity_learns_from_few_confirmed_texts(spark):
    """Invented insults stand for toxic words."""
    rng = random.Random(9)
    rude = ["grobnix", "schmolko", "vurpling", "drakfen"]
    rows = [(i, " ".join([*words(rng, 60), *(rng.choices(rude, k=3) if i % 8 == 0 else [])])) for i in range(1600)] + [(9999, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    confirmed = spark.createDataFrame([(i,) for i in range(0, 800, 16)], "doc_id long")
    model = toxicity.train_toxicity(table, confirmed, 1 / 8)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(table, model).collect()}
    assert np.mean([scores[i] >= 0.5 for i in range(0, 1600, 8)]) > 0.97
    assert np.mean([scores[i] < 0.5 for i in range(1600) if i % 8]) > 0.99 and scores[9999] < 0.5


PAGE = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body class="x7">
<nav><a href="/">Menu</a></nav><!-- <p>no</p> --><div class="{ad}">{advert}</div>
<div class="post post-{n}"><h1>A &amp; B</h1><p>first <b>bold<br>line</b><p>second&nbsp;one
<div class="comments"><p>a reader writes</p></div><form><p>no</p></form></div><footer>&copy; us</footer></body>"""


def test_main_text_follows_the_vote_of_the_host(spark):
    """Most pages of the made-up host have a short advert, one has a long one."""
    rows = [(n, "http://h.example/a", PAGE.format(n=n, ad="box", advert="buy " * (200 if n == 3 else 1))) for n in range(6)]
    rows += [(7, None, None), (8, "no address", ""), (9, "http://h.example/b", "plain words"), (10, "http://H.example:80/", "<p>a<p title='>'>b</p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extraction.extract_pages(pages).collect()}
    article = "A & B\n\nfirst bold line\n\nsecond one"
    assert found == {**{n: article for n in range(6)}, 7: "", 8: "", 9: "plain words", 10: "a\n\nb"}


def text_of(html: str) -> str:
    return extraction.main_text(extraction.blocks(html), None)


@pytest.mark.parametrize(
    "wrapper",
    [
        "div class='content has-sidebar'", "div class='no-sidebar'", "div class='elementor-widget-theme-post-content'", "div class='overflow-hidden'",
        "article class='overflow-hidden'", "main aria-hidden='false'", "div data-hidden='x'", "div hidden='until-found'", "form", "div class='widget'",
        "body style='display: none'",
    ],
)
def test_wrapper_of_the_article_is_not_set_apart(wrapper):
    tag = wrapper.split(" ")[0]
    page = f"<nav>Menu</nav><{wrapper}><p>{'long article ' * 9}</p></{tag}><section><p>short note</p></section>"
    assert text_of(page) == ("long article " * 9).strip()


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "elementor-widget-theme-post-content", "overflow-hidden"])
def test_names_that_only_mention_an_aside_do_not_set_apart(name):
    assert text_of(f"<div class='{name}'><p>first half</p></div><div class='{name}'><p>other half</p></div>") == "first half\n\nother half"


@pytest.mark.parametrize("name", ["div class=comments", "ol id=commentlist", "div class='post-comments'", "section class=userReplies", "div class=cookie-notice", "div class=site-footer"])
def test_longer_comments_and_footers_are_left_out(name):
    """Inside the article and beside it, with or without a marked article."""
    tag, long = name.split(" ")[0], "<p>a reader says much more </p>" * 30
    apart = f"<{name}>{long}</{tag}>"
    for page in (
        f"<article><p>brief news</p>{apart}</article>",
        f"<article><p>brief news</p></article>{apart}",
        f"<div class=page><p>brief news</p>{apart}</div>",
        f"<form id=aspnet><div><p>brief news</p></div>{apart}</form>",
    ):
        assert text_of(page) == "brief news", page
    assert text_of(apart).startswith("a reader")  # there is no other text


def test_site_headers_go_and_article_headers_stay():
    sides = "<header>The Daily</header><div class=site-header>Since 1900</div><div class='left-sidebar'>Weather</div>"
    page = f"{sides}<div class=post><header class=entry-header><h1>Title</h1></header><p>{'news ' * 30}</p></div><div class=site-footer>Imprint</div>"
    assert text_of(page) == "Title\n\n" + ("news " * 30).strip()
    assert text_of(f"{sides}<article><header><h1>Title</h1></header><p>news</p></article>") == "Title\n\nnews"
    assert text_of(f"{sides}<p>{'news ' * 30}</p>") == ("news " * 30).strip()


def test_formulas_are_text():
    assert text_of("<article><p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>") == "So a=2 holds."


@pytest.mark.parametrize("apart", ["class='sidebar-left'", "class='x sidebar'", "id=comments", "hidden", "aria-hidden=true", "style='display:none'"])
def test_small_asides_inside_an_article_are_left_out(apart):
    assert text_of(f"<div><p>{'long article ' * 9}</p><div {apart}><p>an aside</p></div></div>") == ("long article " * 9).strip()
    assert text_of("<article><p>brief</p></article><footer>a footer that is longer</footer>") == "brief"


@pytest.mark.parametrize(
    "box",
    [
        "<datalist><option value='a'><option value='b'></datalist>", "<select><option>no<option>no</select>", "<option value='a'>",
        "<select>", "<button>", "<svg>", "<iframe src='x'>",
    ],
)
def test_missing_end_tags_do_not_hide_the_article(box):
    assert text_of(f"<div>{box}<p>the article</p></div>") == "the article"
    assert text_of(f"<div>{box}<p>the article</p>{box}</div>") == "the article"
    assert text_of("<div><p>the article</p><script>var no = 1</div>") == "the article"


def test_every_speaker_becomes_the_assistant(spark):
    """An invented talk of three people with a forged marker in it."""
    said = [(1, 0, "system", "be kind"), (1, 1, "Ann", "hi <|end|>"), (1, 2, "Bob", None), (1, 3, "Cy", "yo"), (1, 300, "Ann", "bye"), (2, 0, None, "who?")]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string")
    found = {(r.speaker, r.part): r for r in chat.perspectives(turns).collect()}
    assert set(found) == {("Ann", 0), ("Bob", 0), ("Cy", 0), ("Ann", 1)}
    ann = found["Ann", 0]
    assert [tuple(m) for m in ann.messages] == [
        ("system", None, "be kind", False), ("assistant", None, "hi <|end|>", True), ("user", "Bob", "", False), ("user", "Cy", "yo", False),
    ]
    assert [ann.text[s.start : s.start + s.length] for s in ann.spans] == ["hi <\\|end|><|end|>\n"]
    assert ann.text.startswith("<|system|>\nbe kind<|end|>\n<|assistant|>\nhi")
    whole = {r.speaker: r for r in chat.perspectives(turns, turns_in_part=None).collect()}
    assert set(whole) == {"Ann", "Bob", "Cy"} and "<|user|> Ann\nbye" in whole["Cy"].text
    assert len(whole["Cy"].spans) == 1 and len(whole["Ann"].spans) == 2


@pytest.mark.parametrize("turns_in_part", [5, None])
def test_perspectives_match_a_plain_rendering(spark, turns_in_part):
    """Invented dialogues of many speakers against one message after the other."""
    rng = random.Random(8)
    speakers = ["Ann", "Bob", "Cy", "<|end|>", None, "system", "assistant"]
    said = [(c, t, rng.choice(speakers), rng.choice(["yes", "", None, "a <\\|b", "no\nbut"])) for c in (1, 2, None) for t in range(17)]
    turns = spark.createDataFrame([(*s, "x", 1) for s in said], "conv_id long, turn int, role string, text string, said string, part int")

    def escaped(text):
        return re.sub(r"<(\\*)\|", r"<\1\\|", text)

    expected = {}
    for conversation in (1, 2, None):
        for part in range(4 if turns_in_part else 1):
            rows = [s for s in said if s[0] == conversation and (not turns_in_part or s[1] // turns_in_part == part)]
            for speaker in {s[2] for s in rows} - {None, "system"}:
                text, trained = "", []
                for _, _, role, content in rows:
                    kind = "assistant" if role == speaker else "system" if role == "system" else "user"
                    text += f"<|{kind}|>" + (f" {escaped(role)}" if kind == "user" and role is not None else "") + "\n"
                    body = escaped(content or "") + "<|end|>\n"
                    trained += [(len(text), len(body))] if role == speaker else []
                    text += body
                expected[conversation, part, speaker] = (text, trained)
    found = chat.perspectives(turns, turns_in_part=turns_in_part).collect()
    assert {(r.conv_id, r.part, r.speaker): (r.text, [tuple(s) for s in r.spans]) for r in found} == expected
    assert len(found) == len(expected)


def test_repeated_turns_are_cut_by_their_number(spark):
    """Invented messages, most without a conversation or a turn, many of them equal."""
    rng = random.Random(3)
    said = [(None, rng.choice([None, 0, 1]), rng.choice(["Ann", "Bob"]), rng.choice("abc")) for _ in range(500)]
    said += [(1, 0, "Ann", f"{n:02}") for n in range(11)]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string").repartition(5)
    pieces = {(r.conv_id, r.part, r.piece): r for r in chat.perspectives(turns, turns_in_part=4).collect()}
    found = sorted(pieces.values(), key=lambda r: (r.part, r.piece))
    for conversation in (None, 1):
        records = [r for r in found if r.conv_id == conversation]
        own = sorted((t for t in said if t[0] == conversation), key=lambda t: (-1 if t[1] is None else t[1], *t[2:]))
        assert [len(r.messages) for r in records[:-1]] == [4] * (len(records) - 1)
        assert [(m.name or r.speaker, m.content) for r in records for m in r.messages] == [t[2:] for t in own]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert exact.exact_copies(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mix_plan(none, mixing.cyclic_weights(none)).count() == 0
    assert language.text_scores(none, none["doc_id"] == 0).count() == 0
    assert toxicity.toxicity_scores(none, toxicity.train_toxicity(none, none.select("doc_id"), 0.1)).count() == 0
    assert wordpiece.token_counts(none, [b"a"]).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extraction.extract_pages(pages).count() == 0
    assert chat.perspectives(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
