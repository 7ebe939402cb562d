"""Words and word shingles of many texts at once, on Arrow's UTF-8 buffers.

A word is a run of bytes other than space and 0x09-0x0D.  Upper-case A-Z count
as lower case.  Everything here works on NumPy arrays that cover whole texts;
arrays of eight bytes per text byte are only made for about a megabyte at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.Generator(np.random.PCG64(7))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Texts(NamedTuple):
    """Some texts in one buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray
    first: int  # row of the batch that text 0 comes from


def text_slices(column: pa.Array, size: int = CHUNK) -> Iterator[Texts]:
    """Runs of whole texts of about ``size`` bytes (a longer text alone); null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield Texts(data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row], row)
        row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for these sizes sorting is several times faster than ``np.unique``."""
    x = np.sort(x)
    new = np.ones(len(x), bool)
    new[1:] = x[1:] != x[:-1]
    return x[new]


def word_spans(texts: Texts, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and text number of each word, in order."""
    gap = space[texts.data]
    edge = np.ones(len(gap) + 1, bool)
    edge[1:-1] = gap[1:] != gap[:-1]
    edge[texts.bounds] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    word = ~gap[starts]
    starts, ends = starts[word], ends[word]
    return starts, ends, np.searchsorted(texts.bounds, starts, "right") - 1


_powers: dict[int, np.ndarray] = {}


def _power(base: int, length: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < length:
        have = np.full(max(length, CHUNK + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if length <= 4 * CHUNK:
            _powers[base] = have
    return have


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word with A-Z lowered, from running sums of weighted bytes."""
    out = np.empty(len(starts), np.uint64)
    row = 0
    while row < len(starts):
        low = starts[row]
        stop = max(row + 1, int(np.searchsorted(ends, low + CHUNK, "right")))
        part = LOWER[data[low:ends[stop - 1]]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _power(_BACK, len(part))[:len(part)], out=sums[1:])
        a, b = starts[row:stop] - low, ends[row:stop] - low
        out[row:stop] = (sums[b] - sums[a]) * _power(_STEP, len(part))[a] + (b - a).astype(np.uint64)
        row = stop
    return mix(out)


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A shingle is ``width`` words in a row; a text of fewer words has its whole
    sequence as the only one, and a text without words has none.
    """
    starts, ends, owner = word_spans(texts)
    words = word_hashes(texts.data, starts, ends)
    first = np.searchsorted(owner, np.arange(len(texts.bounds)))
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    rows = np.zeros(len(words), np.uint64)
    for k in range(width):
        rows += padded[k:k + len(words)] * _PLACE[k]
    rows = mix(rows)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            out.append(distinct(rows[a:b - width + 1]))
        elif b > a:
            out.append(mix(np.sum(words[a:b] * _PLACE[:b - a], keepdims=True) + _PLACE[width + b - a]))
        else:
            out.append(rows[:0])
    return out
