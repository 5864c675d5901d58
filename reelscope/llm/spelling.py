"""Groups of spelling variants: words one edit apart, led by the frequent form.

Words are arranged in a trie of letter counts: level by level it branches on how
often the letters of one group occur.  One edit adds a letter, removes one or
does both, so a search for near words goes down every branch that the counts
allow with one letter too many and one too few.  Only the words of the leaves it
reaches are compared letter by letter.

The upper part of the trie cuts the vocabulary into cells, each searched by a
task of its own; words are sent to all cells that their search enters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf

from reelscope.llm.tables import saved

#: The groups of letters whose counts the levels of the trie branch on; letters
#: in none of them form a last one.
GROUPS = ("e", "t", "i", "n", "a", "o", "r", "s", "l", "h", "du", "cm", "gpb", "fvkwyjqxz")
LEVELS = len(GROUPS) + 1
_GROUP = np.full(256, LEVELS - 1)
for _level, _letters in enumerate(GROUPS):
    _GROUP[list(_letters.encode())] = _level

#: Latin-1 letters, with A-Z in lower case; every other byte becomes a space.
_LETTERS = bytes(b if b >= 0xC0 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

#: Nodes of the trie with at most so many words are leaves.
LEAF = 64
#: So many letters at either end of two words are compared for many pairs at once.
ENDS = 16


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF in Latin-1, with
    A-Z in lower case.  A null text has none."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split() if text else []


def vocabulary(docs: DataFrame, text_col: str = "text", shortest: int = 7, least: int = 2, held: int = 300_000) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all texts, for every run of
    at least ``shortest`` letters found at least ``least`` times.  A task hands
    its counts on whenever it holds ``held`` different words."""

    def batch_of(counts: Counter[bytes]) -> pa.RecordBatch:
        long = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= shortest}
        return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array(long.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(letter_runs(text.as_py()))
                if len(counts) >= held:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    counted = docs.select(sf.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(sf.sum("n").alias("n")).where(sf.col("n") >= least)


def letter_counts(words: list[str]) -> np.ndarray:
    """The counts of all letter groups of each word as one number: four bits for
    each level of the trie, the first one highest, so the leading bits name a
    node.  More than 15 letters count as 15, which separates no near words."""
    data = np.frombuffer("".join(words).encode("latin-1", "replace"), np.uint8)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.minimum(np.bincount(row * LEVELS + _GROUP[data], minlength=len(words) * LEVELS), 15)
    return counts.reshape(-1, LEVELS) @ (1 << 4 * np.arange(LEVELS)[::-1])


def _count_at(keys: np.ndarray, level: int) -> np.ndarray:
    return keys >> 4 * (LEVELS - 1 - level) & 15


def _entering(more: np.ndarray, spent: np.ndarray) -> np.ndarray:
    """Which searches may enter a branch with ``more`` letters than their words
    have.  They have spent nothing, their surplus letter (1) or also the missing
    one (2).  The surplus comes first: the reverse case is the same pair met from
    the other word, so each pair of different counts is found once."""
    return (more == 0) | (more == 1) & (spent == 0) | (more == -1) & (spent == 1)


def candidates(tree: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, tree word) whose letter counts allow one edit, as arrays of
    positions; pairs of equal counts come from both sides.  ``tree`` is sorted,
    so a node of the trie is a range of it; all queries go down together, depth
    first."""
    stack = [(0, len(tree), 0, np.arange(len(queries)), np.zeros(len(queries), np.int8))]
    while stack:
        low, high, level, who, spent = stack.pop()
        if high - low <= LEAF or level == LEVELS:
            for first in range(low, high, LEAF):
                for part in range(0, len(who), 4096):
                    query, word = _in_leaf(tree[first : min(first + LEAF, high)], queries[who[part : part + 4096]])
                    yield who[part + query], first + word
            continue
        counts, wanted = _count_at(tree[low:high], level), _count_at(queries[who], level)
        starts = np.flatnonzero(np.diff(counts, prepend=-1))
        for start, end in zip(starts, [*starts[1:], high - low]):
            more = counts[start] - wanted
            enter = _entering(more, spent)
            if enter.any():
                stack.append((low + start, low + end, level + 1, who[enter], (spent + (more != 0))[enter]))


def _in_leaf(leaf: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a surplus of 16**i and a lack of 16**j, the difference of two keys is one
    run of set bits, and adding its lowest bit leaves a single one.  Few other
    pairs pass, and words are compared by letter afterwards."""
    gap = leaf - queries[:, None]
    carry = gap + (gap & -gap)
    return np.nonzero((gap >= 0) & (carry & (carry - 1) == 0))


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _ends(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The first letters of each word, and the last ones backwards."""
    def letters(parts: list[str]) -> np.ndarray:
        return np.array([p.encode("latin-1", "replace") for p in parts], f"S{ENDS}").view(np.uint8).reshape(-1, ENDS)

    return letters([w[:ENDS] for w in words]), letters([w[: -ENDS - 1 : -1] for w in words])


def _equal_letters(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of letters before the first different one; 1,000 if there is none."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), 1000)


def near_pairs(tree: list[str], tree_keys: np.ndarray, queries: list[str], query_keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Positions (query, tree word) of all words one edit apart; each pair comes
    once if the words of ``tree`` are among the queries.  ``tree_keys`` is sorted."""
    tree_heads, tree_tails = _ends(tree)
    heads, tails = _ends(queries)
    tree_sizes, sizes = np.array([len(w) for w in tree]), np.array([len(w) for w in queries])
    for query, word in candidates(tree_keys, query_keys):
        # cheapest first: an edit leaves the first or the last three letters as they are
        # (of words of six and more)
        likely = (heads[query, :3] == tree_heads[word, :3]).all(axis=1) | (tails[query, :3] == tree_tails[word, :3]).all(axis=1)
        likely |= sizes[query] < 7
        query, word = query[likely], word[likely]
        same = _equal_letters(heads[query], tree_heads[word]) + _equal_letters(tails[query], tree_tails[word])
        kept = same >= np.maximum(sizes[query], tree_sizes[word]) - 1
        for q, w in zip(query[kept].tolist(), word[kept].tolist()):
            a, b = queries[q], tree[w]
            if one_edit(a, b) and (query_keys[q] != tree_keys[w] or a < b):
                yield q, w


def crowded_nodes(keys: DataFrame, limit: int) -> dict[tuple[int, int], int]:
    """Nodes of the trie, as (level, key of their first leaf), that hold more than
    ``limit`` words, with that number."""
    level = sf.explode(sf.sequence(sf.lit(0), sf.lit(LEVELS)))
    nodes = keys.groupBy("key").agg(sf.count("*").alias("words")).select("key", "words", level.alias("level"))
    # all bits below the node's level are cleared
    below = sf.expr(f"shiftleft(1L, 4 * ({LEVELS} - level)) - 1")
    counted = nodes.groupBy("level", sf.col("key").bitwiseAND(sf.bitwise_not(below)).alias("first")).agg(sf.sum("words").alias("words"))
    return {(r.level, r.first): r.words for r in counted.where(sf.col("words") > limit).toLocalIterator()}


def cells_entered(keys: np.ndarray, crowded: dict[tuple[int, int], int]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The cells that the search for each key enters: (cell, its words if it is
    crowded, positions of the keys, whether it is their own cell)."""
    stack = [(0, 0, np.arange(len(keys)), np.zeros(len(keys), np.int8))]
    while stack:
        level, first, who, spent = stack.pop()
        if level == LEVELS or (level, first) not in crowded:
            yield first, crowded.get((level, first), 0), who, spent == 0
            continue
        wanted = _count_at(keys[who], level)
        for count in range(16):
            enter = _entering(count - wanted, spent)
            if enter.any():
                child = first + (count << 4 * (LEVELS - 1 - level))
                stack.append((level + 1, child, who[enter], (spent + (count != wanted))[enter]))


def near_words(words: DataFrame, cell_words: int = 20_000) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of ``words`` (word, n)
    that differ by one edit, both ways round.

    A cell holds at most ``cell_words`` words, or a 5,000th of all if that is
    more, so there are few nodes above the cells and every task can hold them.
    Words that have all letter counts in common cannot be parted by the trie; more
    of them than that are cut into tiles, each searched for all of them."""

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array(letter_counts(batch.column("word").to_pylist())))

    known = words.select("word", "n", sf.pmod(sf.xxhash64("word"), sf.lit(2**20)).alias("deal"))
    known = saved(known.mapInArrow(with_keys, "word string, n long, deal long, key long"))
    limit = max(cell_words, known.count() // 5_000)
    crowded = words.sparkSession.sparkContext.broadcast(crowded_nodes(known, limit))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deal = batch.column("deal").to_numpy()
            visits = [
                (np.full(len(who), cell), np.full(len(who), tile), who, own & (deal[who] % tiles == tile))
                for cell, size, who, own in cells_entered(batch.column("key").to_numpy(), crowded.value)
                for tiles in [max(1, -(-size // limit))]
                for tile in range(tiles)
            ]
            cell, tile, who, own = map(np.concatenate, zip(*visits))
            sent = batch.select(["word", "n", "key"]).take(pa.array(who))
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(tile), pa.array(own), *sent.columns], names=names)

    def search(cell: pa.Table) -> pa.Table:
        own = cell.filter(cell["own"]).sort_by("key")
        tree, queries = own["word"].to_pylist(), cell["word"].to_pylist()
        pairs = near_pairs(tree, own["key"].to_numpy(), queries, cell["key"].to_numpy())
        query, word = np.array(list(pairs), np.int64).reshape(-1, 2).T
        one, other = cell.take(pa.array(query)), own.take(pa.array(word))
        found = [(one["word"], other["word"], other["n"]), (other["word"], one["word"], one["n"])]
        return pa.concat_tables(pa.table(columns, names=["word", "near", "near_n"]) for columns in found)

    names = ["cell", "tile", "own", "word", "n", "key"]
    visits = known.mapInArrow(send, "cell long, tile long, own boolean, word string, n long, key long")
    return visits.groupBy("cell", "tile").applyInArrow(search, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for every row of
    ``forms`` (word, form).  Each pass doubles the steps taken; forms must not
    lead back to a word."""
    roots = saved(forms.select("word", sf.col("form").alias("root")))
    while True:
        onward = roots.select(sf.col("word").alias("root"), sf.col("root").alias("next"))
        further = saved(roots.join(onward, "root", "left").select("word", sf.coalesce("next", "root").alias("root"), "next"))
        if further.where("next is not null").isEmpty():
            return roots
        roots = further.drop("next")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """For every row of ``words`` (word, n): ``form``, the most frequent word one
    edit away (the smallest by code point if several are), if it is at least
    ``ratio`` times as frequent as the word, else null; ``root``, where following
    the forms ends; ``n``; ``n_near``, the number of words one edit away; and
    ``form_n``, the frequency of the form.

    Words must be distinct and hold letters of Latin-1 only, as those of
    :func:`vocabulary` do.  ``ratio`` must be above 1.  An empty table gives an
    empty result."""
    words = saved(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(sf.count("*").alias("n_near"), sf.min(sf.struct((-sf.col("near_n")).alias("less"), "near")).alias("best"))
    most = -sf.col("best.less")
    leads = most >= sf.col("n") * ratio
    found = saved(
        words.join(best, "word", "left").select(
            "word",
            sf.when(leads, sf.col("best.near")).alias("form"),
            "n",
            sf.coalesce("n_near", sf.lit(0)).cast("long").alias("n_near"),
            sf.when(leads, most).alias("form_n"),
        )
    )
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", sf.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
