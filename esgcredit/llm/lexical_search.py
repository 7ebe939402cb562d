"""Best documents for each query text by term weights, with hashed max-sketches as upper bounds.

A document's sketch keeps, for each of ``COORDINATES`` hash values, the greatest
impact of its terms with that value.  Adding up a query's coordinates never gives
less than its score.  So the documents of a batch are bounded for all queries by one
matrix product, and exact scores are computed in descending order of the bounds until
none can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from esgcredit.llm.query_blocks import BLOCK_BYTES, item_blocks, words_of
from esgcredit.llm.store import stored, table

COORDINATES = 1024
#: Documents that are bounded together, and candidates of a query that are scored together.
ROWS, STEP = 1024, 32


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score`` of each item's ``k`` best documents with a score above 0.

    A term's share in a document grows with its occurrences and shrinks with the
    document's length relative to the average; rare terms weigh more.  Equal scores go
    to the smaller id.  Null texts have no terms.  Documents without an id count in the
    statistics but aren't returned; different texts with one id are ranked each.
    """
    kinds = items.schema[item_id].dataType, docs.schema[id_col].dataType
    best = None
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    for block in item_blocks(items, item_id, item_text, block_bytes):
        part = _search(texts, block, k)
        best = part if best is None else best.union(part)
    if best is None:
        best = docs.sparkSession.createDataFrame([], "item string, id string, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return best.select(F.col("item").cast(kinds[0]).alias("item"), F.col("id").cast(kinds[1]).alias("id"), "score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("item").alias(item_id), "rank", F.col("id").alias(id_col), "score")


def _search(texts: DataFrame, block: list[tuple[object, np.ndarray]], k: int) -> DataFrame:
    kind = texts.schema["id"].dataType.simpleString()
    terms = np.unique(np.concatenate([words for _, words in block]))
    index = stored(texts.mapInArrow(_postings(terms), f"id {kind}, n long, terms array<int>, counts array<int>"), "postings")
    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row per term of the block
    df = np.zeros(len(terms))
    for r in found:
        df[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df], np.int64)
    names = [None if name is None else str(name) for name, _ in block]
    wanted = [np.searchsorted(terms, words) for _, words in block]
    return index.where("n > 0 and size(terms) > 0 and id is not null").select("id", "n", "terms", "counts").mapInArrow(
        _ranker(names, wanted, weights, n_docs, n_terms, k), f"item string, id {kind}, score long")


def _postings(terms: np.ndarray):
    """Length of each text and its counts of the queries' terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, parts, sizes = [], [], []
            for _, (words, owner, first) in words_of(batch["text"]):
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                known = terms[at] == words
                pairs, counts = np.unique(owner[known] * len(terms) + at[known], return_counts=True)
                lengths.append(np.diff(first))
                sizes.append(np.bincount(pairs // len(terms), minlength=len(first) - 1))
                parts.append((pairs % len(terms), counts))
            ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes or [[]]))]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([p[k] for p in parts] or [[]]).astype(np.int32))) for k in range(2)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.concatenate(lengths or [[]]).astype(np.int64)), *lists], ["id", "n", "terms", "counts"])
    return run


def _ranker(names: list, wanted: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The ``k`` best documents of a partition for each query."""
    width = len(weights)
    coordinate = np.arange(width) % COORDINATES  # terms are numbered by their hashes
    asked = np.zeros((COORDINATES, len(wanted)))
    for i, terms in enumerate(wanted):
        np.add.at(asked[:, i], coordinate[terms], 1)
    distinct = [np.unique(terms, return_counts=True) for terms in wanted]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in wanted]
        id_type = None
        for whole in batches:
            id_type = whole.schema.field("id").type
            for batch in (whole.slice(a, ROWS) for a in range(0, whole.num_rows, ROWS)):
                ids, n = batch["id"].to_pylist(), batch["n"].to_numpy()
                term, tf = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                row = np.repeat(np.arange(len(ids)), np.diff(batch["terms"].offsets.to_numpy()))
                damping = 25 + 75 * n * n_docs // n_terms
                impact = weights[term] * (10**9 * tf // (1000 * tf + 8 * damping[row]))
                place = row * COORDINATES + coordinate[term]
                order = np.argsort(place, kind="stable")
                new = np.flatnonzero(np.diff(place[order], prepend=-1))
                sketch = np.zeros(len(ids) * COORDINATES)
                sketch[place[order][new]] = np.maximum.reduceat(impact[order], new)
                bounds = sketch.reshape(len(ids), -1) @ asked
                keys = row * width + term
                for i, (terms, times) in enumerate(distinct):
                    top = best[i]
                    rows = np.flatnonzero(bounds[:, i] >= max(-top[-1][0] if len(top) == k else 0, 1))
                    rows = rows[np.argsort(-bounds[rows, i], kind="stable")]
                    for a in range(0, len(rows), STEP):
                        if len(top) == k and bounds[rows[a], i] < -top[-1][0]:
                            break
                        some = rows[a:a + STEP]
                        ask = some[:, None] * width + terms
                        at = np.minimum(np.searchsorted(keys, ask), len(keys) - 1)
                        scores = (np.where(keys[at] == ask, impact[at], 0) * times).sum(1)
                        top = sorted([*top, *((-int(s), ids[r]) for s, r in zip(scores, some) if s > 0)])[:k]
                    best[i] = top
        rows = [(names[i], doc, -score) for i, top in enumerate(best) for score, doc in top]
        if rows:
            item, doc, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.string()), pa.array(doc, id_type), pa.array(score, pa.int64())], ["item", "id", "score"])
    return run


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best ``documents`` for each ``benchmark`` item."""
    return top_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
