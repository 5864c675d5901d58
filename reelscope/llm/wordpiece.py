"""Token counts by greedy longest match, in linear time and without pieces.

The vocabulary is a trie.  Where no longer match is possible, a failure link
leads to the node of what is left of the text after the pieces that a greedy
matcher would have cut off by then, and says how many those were.  So every byte
is read once, and counting tokens is adding up numbers.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as sf
from pyspark.sql.types import LongType, StructField, StructType


@dataclass(frozen=True)
class Matcher:
    """``step`` maps node * 256 + byte to the next node; node 0 is the root.
    ``fail`` and ``popped`` hold each node's failure link (-1: there is none) and
    the number of pieces that following it completes."""

    step: dict[int, int]
    fail: list[int]
    popped: list[int]

    def count(self, word: bytes) -> int | None:
        """Number of pieces of a word, None if the vocabulary cannot spell it."""
        step, fail, popped = self.step, self.fail, self.popped
        node = total = 0
        for byte in word:
            while (after := step.get(node << 8 | byte)) is None:
                if fail[node] < 0:
                    return None
                total += popped[node]
                node = fail[node]
            node = after
        while node:
            if fail[node] < 0:
                return None
            total += popped[node]
            node = fail[node]
        return total


def build(pieces: Iterable[bytes]) -> Matcher:
    """The matcher of a vocabulary.  Failure links are found breadth first, from
    those of the parents."""
    step: dict[int, int] = {}
    whole = {0: False}
    for piece in pieces:
        node = 0
        for byte in piece:
            node = step.setdefault(node << 8 | byte, len(whole))
            whole.setdefault(node, False)
        if node:
            whole[node] = True
    children: list[list[tuple[int, int]]] = [[] for _ in whole]
    for edge, node in step.items():
        children[edge >> 8].append((edge & 255, node))
    fail, popped = [-1] * len(whole), [0] * len(whole)
    level = [0]
    while level:
        after = []
        for parent in level:
            for byte, node in children[parent]:
                after.append(node)
                if whole[node]:
                    fail[node], popped[node] = 0, 1
                    continue
                back, pieces_cut = fail[parent], popped[parent]
                while back >= 0 and (to := step.get(back << 8 | byte)) is None:
                    pieces_cut += popped[back]
                    back = fail[back]
                if back >= 0:
                    fail[node], popped[node] = to, pieces_cut
        level = after
    return Matcher(step, fail, popped)


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """The pieces in a vocabulary file: lines of a base64 piece and its rank, or
    one plain piece per line, where '##' marks those inside a word.  Pieces that
    begin a word start with a space.  By default a public byte-level vocabulary
    in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        rows = [line.rstrip(b"\r\n") for line in lines]
    if path.endswith(".tiktoken"):
        return [b64decode(row.split()[0]) for row in rows if row]
    return [row[2:] if row.startswith(b"##") and len(row) > 2 else b" " + row for row in rows if row]


def token_counts(
    docs: DataFrame, pieces: Iterable[bytes] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For every document ``id_col``, ``n_words``, ``n_tokens`` and ``n_unknown``: its
    words, the pieces that greedy longest match cuts them into, and the words
    that ``pieces`` cannot spell, which count as one token each.

    Words are split at ASCII white space and matched with a space before them.
    Null and empty texts have no tokens.  The vocabulary is read here and sent
    to every task; its size does not depend on the documents.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(build(read_vocabulary() if pieces is None else pieces))
    chosen = docs.select(sf.col(id_col), sf.col(text_col).alias("text to count"))

    class Counts(dict):
        """Tokens of each word seen lately; 0 for words that cannot be spelt."""

        def __missing__(self, word: bytes) -> int:
            if len(self) > 1_000_000:
                self.clear()
            self[word] = number = matcher.value.count(b" " + word) or 0
            return number

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts()
        for batch in batches:
            found = np.zeros((3, batch.num_rows), np.int64)
            for row, text in enumerate(batch.column(1)):
                numbers = list(map(counts.__getitem__, (text.as_py() or "").encode("utf-8", "surrogatepass").split()))
                unknown = numbers.count(0)
                found[:, row] = len(numbers), sum(numbers) + unknown, unknown
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], names=schema.names)

    schema = StructType([chosen.schema[id_col], *(StructField(c, LongType()) for c in ("n_words", "n_tokens", "n_unknown"))])
    return chosen.mapInArrow(scan, schema)
