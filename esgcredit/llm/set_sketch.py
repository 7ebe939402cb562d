"""SetSketch registers: exponentially spaced, truncated minima of hashed sets.

Register ``i`` of a set is ``floor(1 - log_b(x))``, cut to one byte, where ``x``
is the smallest of the set's exponentially distributed hash values under hash
function ``i``.  Registers of a union are the larger ones of its parts, and two
sets agree in a register about as often as their Jaccard similarity says, so the
same bytes serve both for banding and for estimating the similarity of a pair.
"""

from __future__ import annotations

import numpy as np

BASE = 1.2
RATE = 20.0
TOP = 255
BLOCK = 512

_LN = np.log(BASE)


def hash_family(registers: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of as many hash functions."""
    rng = np.random.Generator(np.random.PCG64(registers))
    factors = rng.integers(0, 2**63, registers, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, rng.integers(0, 2**63, registers, dtype=np.uint64)


def sketch(elements: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> bytes:
    """Registers of a non-empty set of 64-bit element hashes."""
    factors, offsets = family
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(elements), BLOCK):
        values = elements[k:k + BLOCK, None] * factors
        values += offsets
        np.minimum(least, values.min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(float) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / _LN), 0, TOP).astype(np.uint8).tobytes()


def _larger(x: np.ndarray) -> np.ndarray:
    """Chance that a register is larger on the side that owns share ``x`` of the union alone."""
    return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / _LN


def least_agreement(similarity: float) -> float:
    """Chance that a register is equal in two sets of that Jaccard similarity, where one holds the other (the least for any sizes)."""
    return float(1 - _larger(np.array(1 - similarity)))


def log_likelihood(more: np.ndarray, less: np.ndarray, same: np.ndarray, share: np.ndarray,
                   similarity: np.ndarray) -> np.ndarray:
    """Log-likelihood of a Jaccard similarity, given how many registers are larger, smaller and equal.

    ``share`` is the first set's size over the sum of both sizes.
    """
    a = _larger(share - (1 - share) * similarity)
    b = _larger((1 - share) - share * similarity)
    tiny = 1e-12
    return more * np.log(a + tiny) + less * np.log(b + tiny) + same * np.log(np.maximum(1 - a - b, tiny))


def may_reach(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, threshold: float,
              margin: float, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Whether pairs may have Jaccard similarity ``threshold``, and their estimated similarity.

    ``left`` and ``right`` hold one row of registers per pair.  A pair is ruled
    out if its sizes exclude the threshold, or if the registers make the best
    similarity more than ``exp(margin)`` times as likely as the threshold.
    """
    more, less = (left > right).sum(1), (left < right).sum(1)
    same = left.shape[1] - more - less
    share = n_left / (n_left + n_right)
    most = np.minimum(n_left, n_right) / np.maximum(n_left, n_right)
    best, estimate = np.full(len(share), -np.inf), np.zeros(len(share))
    for k in range(steps + 1):
        at = most * k / steps
        value = log_likelihood(more, less, same, share, at)
        better = value > best
        best, estimate = np.where(better, value, best), np.where(better, at, estimate)
    at_threshold = log_likelihood(more, less, same, share, np.minimum(threshold, most))
    return (most >= threshold) & ((estimate >= threshold) | (best - at_threshold <= margin)), estimate
