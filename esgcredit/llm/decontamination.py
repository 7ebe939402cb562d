"""Finds passages of benchmark items in training documents.

Runs of ``width`` item words (a shorter item as a whole) form a hash set that every
task holds; documents are scanned for them, and each hit is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from esgcredit.llm.bytewords import mix, text_slices, word_spans
from esgcredit.llm.query_blocks import BLOCK_BYTES, GAP, item_blocks, words_of
from esgcredit.llm.store import stored, table

_PLACE = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words."""
    out = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        out += words[k:k + len(out)] * _PLACE[k % 64] * np.uint64(2 * (k // 64) + 1)
    return mix(out)


class _Windows:
    """The distinct windows of one length with the items that they occur in."""

    def __init__(self, width: int, items: list[tuple[int, np.ndarray]]):
        lines = np.concatenate([np.lib.stride_tricks.sliding_window_view(words, width) for _, words in items])
        keys = np.concatenate([_runs(words, width) for _, words in items])
        owner = np.repeat([k for k, _ in items], [len(words) - width + 1 for _, words in items])
        order = np.argsort(keys, kind="stable")
        self.width, self.owner = width, owner[order]
        self.keys, self.first = np.unique(keys[order], return_index=True)
        self.words, self.first = lines[order][self.first], np.append(self.first, len(order))

    def find(self, words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and window number of each occurrence inside one text."""
        runs = _runs(words, self.width)
        window = np.minimum(np.searchsorted(self.keys, runs), len(self.keys) - 1)
        at = np.flatnonzero((self.keys[window] == runs) & (owner[:len(runs)] == owner[len(words) - len(runs):]))
        window = window[at]
        same = np.ones(len(at), bool)
        for k in range(self.width):
            same &= words[at + k] == self.words[window, k]
        return at[same], window[same]


def find_benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text",
                            item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``spans`` and ``items``.

    ``spans`` lists the hit stretches as first word, end word, first word, ...;
    ``items`` the ids, as strings in order, of the items found.  Null texts have no
    words.  An item without an id counts under the empty string; items without
    words, and other columns, are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("array()").cast("array<int>").alias("spans"), F.expr("array()").cast("array<string>").alias("items"))
    blocks = 0
    for block in item_blocks(items, item_id, item_text, block_bytes):
        found = (stored(found, "passages") if blocks else found).mapInArrow(
            _scanner(block, width), f"id {kind}, text string, n_words long, spans array<int>, items array<string>")
        blocks += 1
    if not blocks:
        found = found.mapInArrow(_scanner([], width), f"id {kind}, text string, n_words long, spans array<int>, items array<string>")
    return found.select(F.col("id").alias(id_col), "n_words", "spans", F.array_sort(F.array_distinct("items")).alias("items"))


def _scanner(block: list[tuple[object, np.ndarray]], width: int):
    by_width: dict[int, list] = {}
    for k, (_, words) in enumerate(block):
        by_width.setdefault(min(width, len(words)), []).append((k, words))
    windows = [_Windows(w, found) for w, found in sorted(by_width.items())]
    names = ["" if name is None else str(name) for name, _ in block]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            earlier, known = batch["spans"].to_pylist(), batch["items"].to_pylist()
            for row, (words, owner, first) in words_of(batch["text"]):
                cover = np.zeros(len(words) + 1, np.int64)
                pairs = [np.empty(0, np.int64)]
                for w in windows:
                    at, window = w.find(words, owner)
                    np.add.at(cover, at, 1)
                    np.add.at(cover, at + w.width, -1)
                    # Each document and window once, then all items of the window.
                    text, window = np.divmod(np.unique(owner[at] * len(w.keys) + window), len(w.keys))
                    many = w.first[window + 1] - w.first[window]
                    place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(w.first[window], many)
                    pairs.append(np.repeat(text, many) * len(names) + w.owner[place])
                hit = np.cumsum(cover)[:-1] > 0
                texts = len(first) - 1
                for k in range(texts):
                    for a, b in zip(earlier[row + k][::2], earlier[row + k][1::2]):
                        hit[first[k] + a:first[k] + b] = True
                edge = hit.copy()
                edge[1:] &= ~hit[:-1] | (owner[1:] != owner[:-1])
                last = hit.copy()
                last[:-1] &= ~hit[1:] | (owner[1:] != owner[:-1])
                begin, end = np.flatnonzero(edge), np.flatnonzero(last) + 1
                bounds = np.stack([begin - first[owner[begin]], end - first[owner[begin]]], 1)
                cut = np.searchsorted(begin, first)
                pairs = np.unique(np.concatenate(pairs))
                mine = np.searchsorted(pairs, np.arange(texts + 1) * len(names))
                counts += np.diff(first).tolist()
                spans += [bounds[a:b].ravel().tolist() for a, b in zip(cut[:-1], cut[1:])]
                items += [known[row + k] + [names[i % len(names)] for i in pairs[a:b]] for k, (a, b) in enumerate(zip(mine[:-1], mine[1:]))]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text"], pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int32())),
                                              pa.array(items, pa.list_(pa.string()))], ["id", "text", "n_words", "spans", "items"])
    return run


def remove_passages(docs: DataFrame, items: DataFrame, width: int = 10, most_words: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: they are cut out of ``text``, and documents
    of which they make up more than ``most_words`` of the words are dropped.

    Rows are matched by ``doc_id`` and text; rows without an id are judged alike.
    """
    found = find_benchmark_passages(docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text"))), items, width, id_col="_row")
    hits = found.where(F.size("spans") > 0).dropDuplicates(["_row"]).withColumn("share", _hit_words() / F.col("n_words"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, cuts in zip(texts, spans):
            if cuts is not None and len(cuts):
                whole = next(text_slices(pa.array([text])))
                starts, ends, _ = word_spans(whole, GAP)
                edges = [0, *np.stack([starts[cuts[::2]], ends[np.array(cuts[1::2]) - 1]], 1).ravel(), len(whole.data)]
                text = b"".join(whole.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
            out.append(text)
        return pd.Series(out, dtype=object)

    joined = docs.withColumn("_key", F.xxhash64("text")).alias("d").join(
        hits.alias("h"), F.col("d.doc_id").eqNullSafe(F.col("h._row.doc_id")) & (F.col("d._key") == F.col("h._row.col2")), "left")
    kept = joined.where(F.coalesce(F.col("h.share"), F.lit(0.0)) <= most_words)
    return kept.select(*[(cut("d.text", "h.spans") if c == "text" else F.col(f"d.`{c}`")).alias(c) for c in docs.columns])


def _hit_words():
    ends = F.filter("spans", lambda _, k: k % 2 == 1)
    starts = F.filter("spans", lambda _, k: k % 2 == 0)
    return F.aggregate(F.zip_with(starts, ends, lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in ``documents`` by ten words in a row."""
    found = find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", _hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
