"""Near pairs among 64-bit fingerprints by bit-sliced comparison.

The fingerprints are stored by bit, not by value: plane ``b`` holds bit ``b`` of
every fingerprint, 64 fingerprints to a machine word.  One XOR then compares a
bit of a query with 64 fingerprints at once, and a few more operations add the
result to 64 distance counters, which are kept as bit planes too.
"""

from __future__ import annotations

import numpy as np

#: Query and candidate bits compared at once, which bounds the memory.
TILE_BITS = 1 << 22


def planes_of(prints: np.ndarray) -> np.ndarray:
    """Array [64, words]: bit j of row b is bit b of fingerprint j."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    wide = np.zeros((64, -(-len(prints) // 64) * 8), np.uint8)
    wide[:, : packed.shape[1]] = packed
    return wide.view("<u8")


def near(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix [queries, words] of the fingerprints within ``radius``.

    Three bits at a time go through a carry-save adder, whose two results are
    added to counters of 3 bits; a distance of 8 or more stays marked in
    ``over``.  The comparison ends early once every distance is above the
    radius.  ``radius`` is at most 7.
    """
    shape = (len(queries), planes.shape[1])
    ones, twos, fours, over = (np.zeros(shape, "<u8") for _ in range(4))

    def differs(b: int) -> np.ndarray:
        # 0 - bit is all zeros or all ones
        return planes[b] ^ (np.uint64(0) - (queries >> np.uint64(b) & np.uint64(1)))[:, None]

    def far() -> np.ndarray:
        """Counters above the radius, compared bit by bit from the top."""
        above, equal = over.copy(), ~over
        for counter, bit in ((fours, 4), (twos, 2), (ones, 1)):
            if radius & bit:
                equal &= counter
            else:
                above |= equal & counter
                equal &= ~counter
        return above

    for b in range(0, 63, 3):
        x, y, z = differs(b), differs(b + 1), differs(b + 2)
        both = x ^ y
        total, carry = both ^ z, (x & y) | (both & z)
        lost = ones & total
        ones ^= total
        # twos + carry + lost, again by a carry-save step
        both = twos ^ carry
        up = (twos & carry) | (both & lost)
        twos = both ^ lost
        over |= fours & up
        fours ^= up
        if b % 12 == 9 and not (~far()).any():
            return np.zeros(shape, "<u8")
    last = differs(63)
    lost = ones & last
    ones ^= last
    up = twos & lost
    twos ^= lost
    over |= fours & up
    fours ^= up
    return ~far()


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after the groups of a[i] and b[i] are joined, for every i."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while not np.array_equal(parent, shorter := parent[parent]):
            parent = shorter
        labels = parent[labels]


def groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct ``prints``, the index of the first one that it
    reaches over steps of at most ``radius`` differing bits."""
    labels, planes = np.arange(len(prints)), planes_of(prints)
    step = max(1, TILE_BITS // (planes.shape[1] * 64))
    for start in range(0, len(prints), step):
        first = start // 64  # earlier ones have met these as queries
        found = near(prints[start : start + step], planes[:, first:], radius)
        rows = np.unpackbits(found.view(np.uint8), axis=1, bitorder="little")[:, : len(prints) - first * 64]
        a, b = np.nonzero(rows)
        a, b = a + start, b + first * 64
        later = b > a
        if later.any():
            labels = _merge(labels, a[later], b[later])
    return labels
