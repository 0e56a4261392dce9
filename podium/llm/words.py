"""Word, shingle and MinHash arithmetic on whole texts, vectorised with NumPy.

A word is a maximal run of characters other than ASCII white space. Words and
shingles (runs of consecutive words) are known by 64-bit hashes: equal texts
give equal hashes in every process, and two of a thousand million different
shingles share one with a chance of about 3 in 100.
"""

from __future__ import annotations

import numpy as np

_RNG = np.random.Generator(np.random.PCG64(20240131))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEPS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown_powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, byte after the last, hash) of each word of a UTF-8 text."""
    b = np.frombuffer(data, np.uint8)
    edge = np.diff(np.concatenate(([True], _SPACE[b], [True])).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    up, down = _grown_powers(len(b) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[b] * up[: len(b)], dtype=np.uint64)))
    return start, end, mix((sums[end] - sums[start]) * down[start])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, in order; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words[i : i + n] * _STEPS[i]
    return mix(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, sorted; none for a text without words."""
    return np.unique(shingle_hashes(word_hashes((text or "").encode("utf-8", "replace"))[2], size))


def min_hashes(shingles: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values; two sets agree in each with the chance of their Jaccard similarity."""
    factors = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, (2, n), dtype=np.uint64)
    low = np.full(n, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):  # in pieces that stay in the processor's cache
        part = shingles[at : at + 4096]
        mixed = (part[None, :] ^ factors[0][:, None]) * (factors[1][:, None] | np.uint64(1))
        low = np.minimum(low, (mixed ^ (mixed >> np.uint64(32))).min(axis=1))
    return low


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run of words from a start up to an end."""
    up, down = _grown_powers(len(words) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts])
