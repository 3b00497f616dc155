"""Word shingles of documents as sets of 64-bit hashes."""

from __future__ import annotations

from functools import cache

import numpy as np

from ledgerfeed.llm.texts import Block

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _bytes(letters_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: a random value, that of its lower case for A to Z; whether it stands between words."""
    folded = np.arange(256)
    folded[65:91] += 32
    between = np.zeros(256, bool)
    between[[9, 10, 11, 12, 13, 32]] = True
    if letters_only:
        between = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
    return mix(folded.astype(np.uint64) + np.uint64(1)), between


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base to the power 0 .. n-1, modulo 2^64."""
    if len(_powers.get(base, ())) < n:
        factors = np.full(n, base & _MASK, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values in each span, wherever it lies."""
    # a polynomial in the values, summed once over all and shifted to each span's start
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _power(_BASE, len(values)))))
    hashes = (total[ends] - total[starts]) * _power(pow(_BASE, -1, 1 << 64), len(values))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def word_hashes(block: Block, letters_only: bool = False, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each word of the block, its first byte, and where each document's words begin (and the last one's end).

    Words are runs of bytes other than white space, A to Z in lower case; with
    ``letters_only``, of letters, digits and bytes beyond ASCII.  With ``prefix``,
    only so many of a word's first bytes make its hash.
    """
    values, space = _bytes(letters_only)
    data, offsets = block.data, block.offsets
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    return span_hashes(values[data], starts, ends), starts, np.searchsorted(starts, offsets)


def shingle_sets(block: Block, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each document's distinct shingles, sorted.

    A document with fewer words than a shingle has its whole sequence as its
    only one; one without words has none.
    """
    hashes, _, first = word_hashes(block)
    n = max(len(hashes) - words + 1, 0)
    joined = np.zeros(n, np.uint64)
    for i in range(words):
        joined = mix(joined * np.uint64(_BASE) + hashes[i : i + n])
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(joined[a : b - words + 1]))
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * np.uint64(_BASE) + h)
            sets.append(whole)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
