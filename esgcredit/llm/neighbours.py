"""Approximate nearest neighbours from a forest of hash prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from esgcredit.llm.store import stored, table

#: Many trees with short strings: their union finds more neighbours than few trees
#: compared deeper.  A string tells as many vectors apart as a block has.
TREES = 200
BITS = 16
#: Vectors and queries that one block compares, on average at most.
BLOCK, QUERIES = 8192, 4096
#: Part of a block's vectors whose exact distance is computed for a query, and their number, at least.
SHARE, FEWEST = 0.35, 500
#: Queries that are looked up in all trees together.
LOOKUPS = 256


class PrefixForest:
    """Sorted arrays of hash strings, one for each tree.

    A hash string has one bit for each random hyperplane: the side a vector lies
    on.  Vectors that share a prefix of a string stand next to each other in its
    sorted array.
    """

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.vectors, self.bits = vectors, bits
        self.centre = vectors.mean(0)
        rng = np.random.Generator(np.random.PCG64(trees))
        self.planes = rng.standard_normal((trees, vectors.shape[1], bits))
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, 1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        places = np.uint64(1) << np.arange(self.bits - 1, -1, -1, dtype=np.uint64)
        return np.stack([((vectors - self.centre) @ planes > 0) @ places for planes in self.planes])

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query the vectors with the longest common prefixes, at least ``least`` of them if there are.

        Starts from the longest match in any tree and shortens the prefix in all
        trees together until enough vectors share it in some tree.
        """
        for start in range(0, len(queries), LOOKUPS):
            yield from self._lookup(queries[start:start + LOOKUPS], least)

    def _lookup(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        strings = self._strings(queries)
        # Range of each tree's array that shares a prefix of each length with each query.
        low, high = (np.empty((self.bits + 1, *strings.shape), np.int64) for _ in range(2))
        for length in range(self.bits + 1):
            rest = np.uint64(self.bits - length)
            first = (strings >> rest) << rest
            last = first | ((np.uint64(1) << rest) - np.uint64(1))
            for tree, keys in enumerate(self.sorted):
                low[length, tree] = np.searchsorted(keys, first[tree], "left")
                high[length, tree] = np.searchsorted(keys, last[tree], "right")
        widths = (high - low).sum(1)
        for query in range(len(queries)):
            # No shorter prefix can have fewer vectors than the widest range, so start where the ranges add up to enough.
            length = int(np.flatnonzero(widths[:, query] >= min(least, len(self.vectors)))[-1])
            while True:
                found = np.zeros(len(self.vectors), bool)
                for tree, order in enumerate(self.order):
                    found[order[low[length, tree, query]:high[length, tree, query]]] = True
                if length == 0 or found.sum() >= least:
                    break
                length -= 1
            yield np.flatnonzero(found)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = SHARE,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, <id>, score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller
    id, and a query's own id is no candidate.  ``queries`` has the columns of
    ``vectors``.  Vectors that are null, empty, zero or hold null or non-finite
    components take no part, nor do rows without an id; all others must have one
    length.  Repeated rows count once.

    Vectors and queries are dealt over blocks of bounded size.  Each block builds a
    forest over its vectors, and the blocks' best matches are merged.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    index, asked = (stored(_usable(rows, id_col, vector_col), name) for rows, name in ((vectors, "vectors"), (queries, "queries")))
    columns, rows = (max(1, -(-frame.count() // size)) for frame, size in ((index, BLOCK), (asked, QUERIES)))

    def deal(frame: DataFrame, asks: bool) -> DataFrame:
        mine, every = (rows, columns) if asks else (columns, rows)
        part = F.pmod(F.xxhash64("id"), F.lit(mine)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(every - 1)))
        i, j = (part, other) if asks else (other, part)
        return frame.select("id", "vector", F.lit(asks).alias("asks"), i.alias("i"), j.alias("j"))

    def search(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        ids = block["id"].to_numpy()
        matrix = np.array(block["vector"].combine_chunks().flatten(), float).reshape(len(block), -1)
        out = [[], [], []]
        if asks.any() and not asks.all():
            have, have_ids = matrix[~asks], ids[~asks]
            forest = PrefixForest(have)
            for query, own, near in zip(matrix[asks], ids[asks], forest.candidates(matrix[asks], max(k + 1, FEWEST, int(share * len(have))))):
                near = near[have_ids[near] != own]
                distance = np.sqrt(((have[near] - query) ** 2).sum(1))
                best = np.lexsort((have_ids[near], distance))[:k]
                for values, column in zip(([own] * len(best), have_ids[near][best], distance[best]), out):
                    column.extend(values)
        return pa.table({"query_id": pa.array(out[0], block["id"].type), "id": pa.array(out[1], block["id"].type),
                         "score": pa.array(out[2], pa.float64())})

    found = deal(index, False).union(deal(asked, True)).groupBy("i", "j").applyInArrow(search, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id"])


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    rows = table(spark, data_dir, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))
