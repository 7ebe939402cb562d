"""Small reference texts (benchmark items) that are compared with all documents.

Tasks hold them in memory, so they are taken in blocks of bounded size; a usual
benchmark is a single block.  Words are runs of digits, letters A-Z in either
case and all characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from esgcredit.llm.bytewords import text_slices, word_hashes, word_spans

#: Bytes of item texts in one block, on average.
BLOCK_BYTES = 8 << 20
GAP = np.ones(256, bool)
GAP[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class Words(NamedTuple):
    """Word hashes of some texts in a row, the number of each word's text, and the texts' first words."""

    hashes: np.ndarray
    owner: np.ndarray
    first: np.ndarray


def words_of(column: pa.Array) -> Iterator[tuple[int, Words]]:
    """Words of about a megabyte of texts at a time, with the row of the first text; null has none."""
    for texts in text_slices(column):
        starts, ends, owner = word_spans(texts, GAP)
        yield texts.first, Words(word_hashes(texts.data, starts, ends), owner, np.searchsorted(owner, np.arange(len(texts.bounds))))


def item_blocks(items: DataFrame, item_id: str, text: str, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Ids and word hashes of the items, block by block; repeated rows and items without words are left out."""
    items = items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text is not null").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()  # about block_bytes
        found = []
        for first, words in words_of(pa.array([r.text for r in rows], pa.string())):
            found += [(rows[first + k].id, words.hashes[a:b]) for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])) if b > a]
        if found:
            yield found
