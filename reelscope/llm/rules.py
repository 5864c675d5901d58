"""Quality rules: repetition and length, and how far a text is from its language.

Each language has two reference histograms, counted over all its documents: how
often characters of each class occur, and how often its common words do.  A text
passes if both of its own histograms are close to those of some language, by the
Jensen-Shannon distance.  Short texts stray by chance, so the distance allowed
grows as a text gets shorter, and very short ones are not measured.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as sf
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from reelscope.llm.tables import saved

#: Character classes by UTF-8 byte.  Bytes within a character count nothing.
CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\v\f\r",
    b".,;:'\"!?()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
)
_CLASS = np.full(256, len(CLASSES))
for _number, _members in enumerate(CLASSES):
    _CLASS[list(_members)] = _number

#: So many of a language's words make up its histogram; all others are one bin.
COMMON = 50
#: A language of fewer than one in so many words has no reference.
SMALLEST = 100
#: Texts below so many words or characters are not measured by them.
LEAST_WORDS, LEAST_CHARS = 50, 500
#: Distances that a long text may have from a language's words and characters.
WORD_MARGIN, CHAR_MARGIN = 0.25, 0.25

NUMBERS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Number of words within runs of ``window`` words, a power of two, that occur
    at least twice.  Runs are numbered by joining the numbers of their halves."""
    if len(words) <= window:
        return 0
    number = {word: k for k, word in enumerate(dict.fromkeys(words))}
    runs = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    half = 1
    while half < window:
        runs = np.unique(runs[:-half] * (runs.max() + 1) + runs[half:], return_inverse=True)[1]
        if runs.max() + 1 == len(runs):
            return 0
        half *= 2
    twice = np.bincount(runs)[runs] > 1
    within = np.zeros(len(words), bool)
    for k in range(window):
        within[k : k + len(twice)] |= twice
    return int(within.sum())


def text_numbers(text: str, words: list[bytes]) -> tuple[int, ...]:
    """The values of NUMBERS: words; characters in words; symbols of markup or
    code; lines equal to an earlier one; words in repeated runs of eight."""
    lines = [line for line in text.encode("utf-8", "surrogatepass").split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def class_counts(data: bytes) -> np.ndarray:
    return np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=len(CLASSES) + 1)[:-1]


def distances(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) between histograms, row by row."""
    own = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (own + shares) / 2

    def divergence(part: np.ndarray) -> np.ndarray:
        return (part * np.log2(np.divide(part, middle, out=np.ones_like(middle), where=part > 0))).sum(axis=1)

    return np.sqrt(np.maximum(divergence(own) + divergence(shares), 0) / 2)


def allowed(margin: float, bins: int, size: int) -> float:
    """The distance allowed for a text of ``size`` items: the margin and what
    sampling alone adds to the divergence, about (bins - 1) / (8 ln 2 size)."""
    return (margin**2 + 1.3 * (bins - 1) / (8 * np.log(2) * size)) ** 0.5


@dataclass(frozen=True)
class References:
    """Histograms of languages, one row for each."""

    languages: frozenset[str]
    columns: dict[bytes, int]
    common: np.ndarray
    word_shares: np.ndarray
    class_shares: np.ndarray

    def accepts(self, data: bytes, words: list[bytes]) -> bool:
        """Whether both histograms of a text are close to those of a language."""
        if len(words) >= LEAST_WORDS:
            columns = np.fromiter(map(self.columns.get, words, repeat(0)), np.int64, len(words))
            found = np.bincount(columns, minlength=len(self.columns) + 2)
            counts = found[self.common]
            counts = np.column_stack([counts, len(words) - counts.sum(axis=1)])
            if distances(counts, self.word_shares).min() > allowed(WORD_MARGIN, COMMON + 1, len(words)):
                return False
        if len(data) >= LEAST_CHARS:
            counts = class_counts(data)[None]
            return bool(distances(counts, self.class_shares).min() <= allowed(CHAR_MARGIN, len(CLASSES), len(data)))
        return True


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", held: int = 300_000) -> References | None:
    """The references of all languages named in ``lang_col`` that hold at least one
    in SMALLEST of all words, so at most that many; None if there are none.
    Every document with a language counts.  A task hands its word counts on
    whenever it holds ``held`` of them."""

    def batch_of(counts: dict[str, Counter]) -> pa.RecordBatch:
        rows = [(lang, item, n) for lang, found in counts.items() for item, n in found.items()]
        langs, items, numbers = zip(*rows) if rows else ((), (), ())
        arrays = [pa.array(langs, pa.string()), pa.array(items, pa.binary()), pa.array(numbers, pa.int64())]
        return pa.RecordBatch.from_arrays(arrays, names=["lang", "item", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(*batch.columns):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                found = counts.setdefault(lang.as_py(), Counter())
                found.update(data.lower().split())
                # a class is named by a space and its number, which no word is
                found.update({b" %d" % k: n for k, n in enumerate(class_counts(data).tolist())})
                if sum(map(len, counts.values())) >= held:
                    yield batch_of(counts)
                    counts = {}
        yield batch_of(counts)

    texts = docs.where(sf.col(lang_col).isNotNull()).select(sf.col(lang_col).alias("lang"), sf.col(text_col).alias("text"))
    counted = texts.mapInArrow(count, "lang string, item binary, n long").groupBy("lang", "item").agg(sf.sum("n").alias("n"))
    counted = saved(counted.withColumn("name", sf.col("item").cast("string")))
    words, classes = counted.where("name not like ' %'"), counted.where("name like ' %'")
    sizes = saved(words.groupBy("lang").agg(sf.sum("n").alias("words")))
    smallest = (sizes.agg(sf.sum("words")).first()[0] or 0) / SMALLEST
    large = sizes.where(sf.col("words") >= smallest)
    rank = sf.row_number().over(Window.partitionBy("lang").orderBy(sf.desc("n"), "item"))
    common = words.where(r"name rlike '\\p{L}'").withColumn("rank", rank).where(sf.col("rank") <= COMMON).drop("rank")
    rows = common.unionByName(classes).join(sf.broadcast(large), "lang").orderBy("lang", sf.desc("n"), "item").collect()
    return references_of([(r.lang, bytes(r.item), r.n, r.words) for r in rows]) if rows else None


def references_of(rows: list[tuple[str, bytes, int, int]]) -> References:
    """References from the counts (language, common word or class, n, all words)."""
    languages = sorted({lang for lang, *_ in rows})
    columns: dict[bytes, int] = {}
    # column 0 counts all other words; the last one none, for languages with few words
    common = np.full((len(languages), COMMON), -1)
    word_shares, class_shares = np.zeros((len(languages), COMMON + 1)), np.zeros((len(languages), len(CLASSES)))
    used = Counter()
    for lang, item, n, total in rows:
        row = languages.index(lang)
        if item.startswith(b" "):
            class_shares[row, int(item)] = n
        else:
            common[row, used[lang]] = columns.setdefault(item, len(columns) + 1)
            word_shares[row, used[lang]] = n / total
            used[lang] += 1
    word_shares[:, -1] = 1 - word_shares.sum(axis=1)
    class_shares /= np.maximum(class_shares.sum(axis=1, keepdims=True), 1)
    return References(frozenset(languages), columns, common, word_shares, class_shares)


def quality_rules(
    docs: DataFrame, references: References | None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``id_col``, the five values of NUMBERS, ``base_failed`` and ``kept`` for every
    document.

    A text fails the base rules with fewer than 20 words, or if over 30 % of them
    are in runs of eight words that occur again.  It is kept if it passes them and
    is close to some language.  A document whose language is named but too rare for
    a reference is not measured.  A null text counts as empty; repeated rows give
    equal results; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(references)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows = []
            for text, lang in zip(batch.column(1), batch.column(2)):
                text, lang = text.as_py() or "", lang.as_py()
                data = text.encode("utf-8", "surrogatepass")
                words = data.split()
                numbers = text_numbers(text, words)
                failed = len(words) < 20 or 100 * numbers[-1] > 30 * len(words)
                measured = not failed and known is not None and (lang is None or lang in known.languages)
                rows.append((*numbers, failed, not failed and (not measured or known.accepts(data, data.lower().split()))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=names)

    names = [id_col, *NUMBERS, "base_failed", "kept"]
    chosen = docs.select(sf.col(id_col), sf.col(text_col).alias("text to judge"), sf.col(lang_col).alias("its language"))
    numbers = [StructField(name, LongType()) for name in NUMBERS]
    verdict = [StructField(name, BooleanType()) for name in ("base_failed", "kept")]
    return chosen.mapInArrow(judge, StructType([chosen.schema[id_col], *numbers, *verdict]))
