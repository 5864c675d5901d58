"""A byte-level language model by prediction by partial matching (PPM).

The model is a trie of byte contexts up to ``order`` bytes long, with counts of
what followed them.  A byte is predicted from the longest context that is known;
if it never followed there, the coder pays for an escape and tries the context
one byte shorter, from which everything the longer context had is excluded,
since it would not have escaped for those.  Escapes are estimated by method D:
each different byte seen after the context gives half a count to the escape.
As usual with exclusion, a context is only updated when all longer ones escaped,
so the shorter contexts count in how many longer ones a byte was new.

Contexts are nested (whatever followed a context also followed its suffixes), so
symbol exclusion needs one more number for each context, not a set, and whole
blocks of text are scored by a few table lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Line feed and carriage return never occur in words: they stand before and
#: after a text.
START, END = b"\n", b"\r"

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Lookup:
    """An open-addressing hash table from 64-bit keys to row numbers."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(2 * len(keys) + 1).bit_length()))
        size = 1 << int(64 - self.shift)
        self.row = np.full(size, -1, np.int32)
        self.key = np.zeros(size, "<u8")
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.row[slot] < 0
            self.row[slot[free]] = left[free]  # of several for a slot, one wins
            self.key[slot[free]] = keys[left[free]]
            lost = self.row[slot] != left
            left, slot = left[lost], (slot[lost] + 1) % size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _SPREAD >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 for unknown keys."""
        slot = self._slot(keys)
        found = self.row[slot]
        open_ = np.flatnonzero((self.key[slot] != keys) & (found >= 0))
        keys, slot = keys[open_], slot[open_]
        while len(open_):  # the slot holds another key: try the next one
            slot = (slot + 1) % len(self.row)
            row = self.row[slot]
            found[open_] = row
            on = (self.key[slot] != keys) & (row >= 0)
            open_, keys, slot = open_[on], keys[on], slot[on]
        return found


@dataclass(frozen=True)
class Level:
    """All contexts of one length.  ``entries`` finds a context with the byte that
    followed it, ``contexts`` the context alone."""

    entries: Lookup
    log_count: np.ndarray  # by entry
    contexts: Lookup
    log_total: np.ndarray  # by context: counts and escapes, nothing excluded
    log_escape: np.ndarray  # by context: cost of an escape, nothing excluded
    log_total_below: np.ndarray  # the same for its suffix, less what follows this one
    log_escape_below: np.ndarray


def grams(texts: list[bytes], order: int) -> np.ndarray:
    """For every byte of the texts and their ends, that byte and the ``order``
    before it (seven at most) as one number, the byte itself lowest."""
    data = np.frombuffer(b"".join(START * 7 + t + END for t in texts), np.uint8)
    if not len(data):
        return np.zeros(0, "<u8")
    # the eight bytes up to each byte, read as one number
    ending = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    return ending[data[7:] != START[0]].astype("<u8") & np.uint64((1 << 8 * (order + 1)) - 1)


def tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    total = np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts, first) if len(first) else counts
    return keys[first], total


class Model:
    """``costs`` gives -log10 of probabilities.  ``keys`` and ``counts`` are those of
    :func:`grams` over the training texts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        self.source = keys, counts
        self.levels: list[Level] = []
        entries = [tally(keys.astype("<u8"), counts)]
        for length in range(order - 1, -1, -1):
            entries.append(tally(entries[-1][0] & np.uint64((1 << 8 * (length + 1)) - 1)))
        below = None
        for length, (keys, counts) in enumerate(reversed(entries)):
            counts = counts - 0.5
            names = keys >> np.uint64(8)
            first = np.flatnonzero(np.append(True, names[1:] != names[:-1])) if len(keys) else np.zeros(0, np.int64)
            kinds = np.diff(np.append(first, len(keys))) / 2
            total = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
            contexts = names[first]
            if length == 0:
                # below order 0, all bytes not seen yet are equally likely
                rest = 256 - 2 * kinds
                total_below, new_below = rest, np.zeros(len(first))
            else:
                low_keys, low_counts, low_lookup, low_total, low_kinds = below
                mask = np.uint64((1 << 8 * length) - 1)
                shorter = low_counts[np.searchsorted(low_keys, keys & mask)]
                excluded = np.add.reduceat(shorter, first) if len(first) else np.zeros(0)
                suffix = low_lookup(contexts & (mask >> np.uint64(8)))
                new_below = low_kinds[suffix] - kinds
                total_below = low_total[suffix] - excluded + new_below
            lookup = Lookup(contexts)
            with np.errstate(divide="ignore", invalid="ignore"):
                self.levels.append(
                    Level(
                        Lookup(keys),
                        np.log10(counts),
                        lookup,
                        np.log10(total + kinds),
                        np.log10((total + kinds) / kinds),
                        np.log10(total_below),
                        # if the suffix has nothing new, it is passed over
                        np.where(new_below > 0, np.log10(total_below / new_below), 0.0),
                    )
                )
            below = keys, counts, lookup, total, kinds
        top = self.levels[-1]
        names = top.contexts(keys >> np.uint64(8))
        #: Cost of the entries of the longest contexts, which most bytes are.
        self.top_cost = top.log_total[names] - top.log_count

    def __reduce__(self):
        """Travels as its counts; each process builds the tables for itself."""
        return Model, (*self.source, self.order)

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """-log10 of the probability of each byte after its context."""
        entry = self.levels[-1].entries(keys)
        cost = np.where(entry >= 0, self.top_cost[entry] if len(self.top_cost) else 0.0, 0.0)
        open_ = np.flatnonzero(entry < 0)
        keys = keys[open_]
        # the context one longer than the present one, if that is known
        longer = np.full(len(open_), -1)
        for length in range(self.order, -1, -1):
            level = self.levels[length]
            part = keys & np.uint64((1 << 8 * (length + 1)) - 1)
            context = level.contexts(part >> np.uint64(8))
            entry = level.entries(part)
            seen, known, came = entry >= 0, context >= 0, longer >= 0
            above = self.levels[min(length + 1, self.order)]
            total = np.where(came, _at(above.log_total_below, longer), _at(level.log_total, context))
            escape = np.where(came, _at(above.log_escape_below, longer), _at(level.log_escape, context))
            cost[open_] += np.where(seen, total - _at(level.log_count, entry), np.where(known, escape, 0.0))
            rest = ~seen
            open_, keys, longer = open_[rest], keys[rest], context[rest]
        lowest = self.levels[0].log_total_below
        cost[open_] += lowest[0] if len(lowest) else np.log10(256)
        return cost


class Frequent:
    """The part of a model that is looked up most: ``costs`` gives the ``cost`` of
    ``keys`` (those of :func:`grams`) and NaN for all others."""

    def __init__(self, keys: np.ndarray, cost: np.ndarray):
        self.source = keys, cost
        self.entries = Lookup(keys)

    def __reduce__(self):
        return Frequent, self.source

    def costs(self, keys: np.ndarray) -> np.ndarray:
        entry = self.entries(keys)
        return np.where(entry >= 0, _at(self.source[1], entry), np.nan)


def _at(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return values[rows] if len(values) else np.zeros(len(rows))
