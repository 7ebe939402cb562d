"""Near-duplicate documents: SetSketch bands propose, likelihood sifts, full sets decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from esgcredit.llm import set_sketch
from esgcredit.llm.bytewords import mix, shingle_sets, text_slices
from esgcredit.llm.components import connected_components
from esgcredit.llm.store import stored, table

REGISTERS = 256
#: Greatest chance that a pair exactly at the threshold shares no band.
MISSED = 1e-5
#: A pair goes on to the exact check unless its registers speak against the threshold by this log-likelihood.
MARGIN = 14.0
FILTER_BITS = 2**23
#: Most probes and other nodes of a bucket, on average, that one block compares, and the most shingles of either.
PROBES, TARGETS, SHINGLES = 256, 1024, 2**21
#: Rounds with hubs go on while one finds links for at least this share of the nodes that still wait.
WORTHWHILE = 0.1


def find_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id``
    (smallest id of the texts reachable through links, itself included) and
    ``kept`` (whether the row is the first of its component by id).

    Texts with equal sets are one node.  Nodes that share a band of registers
    meet in a bucket.  Its hub is the node that meets most others, such as the
    original of many copies.  Each node is compared with its most similar hub,
    which joins large groups in one step; this is repeated with other hubs while
    it links many.  In the few buckets that then still hold several components,
    nodes of different components are compared block by block, each pair once.
    So no candidate link is lost and no group is expanded into rows of pairs.

    Null and empty texts have no shingles and link with nothing.  Rows without
    an id are returned unlinked, with a null component, and are kept.  Different
    texts with one id are judged one by one.  Other columns are ignored.
    """
    return _judge(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), width, percent).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "kept")


def _judge(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``find_near_duplicates`` for ``id, text``, with ``text_key``, which tells texts with one id apart."""
    texts = texts.select("id", F.xxhash64("text").alias("text_key"), "text")
    rows = stored(texts.mapInArrow(_sketcher(width), _schema(texts, "text_key long, n_shingles long, set_key binary, registers binary")),
                  "sketches")
    nodes = stored(rows.where("id is not null and n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct("id", "text_key")).alias("first"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")
    ).withColumn("node", F.monotonically_increasing_id()), "nodes")
    buckets = _buckets(nodes, band_size(percent))
    wanted = stored(buckets.select("node").distinct().join(nodes.select("node", "first.*"), "node"), "wanted")
    texts = stored(_likely(texts, wanted).join(wanted, ["id", "text_key"]).select("node", "text"), "texts")

    links, found, waiting = None, nodes.select("node", F.col("node").alias("component")).limit(0), buckets.select("node").distinct().count()
    while True:
        members = _open_buckets(buckets, found)
        best = _sift(_hub_pairs(members), nodes, percent).groupBy("b").agg(F.max_by("a", "estimate").alias("a")).select("a", "b")
        new = stored(_confirm(best, texts, width, percent), "confirmed")
        links = new if links is None else links.union(new)
        linked = new.count()
        found = stored(connected_components(links), "components")
        if linked < max(1, WORTHWHILE * waiting):
            break
        waiting = linked
    links = links.union(_remaining_links(_open_buckets(buckets, found), nodes, texts, width, percent, band_size(percent)))
    found = stored(connected_components(links), "components")

    members = found.join(nodes.select("node", "first"), "node")
    firsts = members.groupBy("component").agg(F.min("first").alias("chosen"))
    groups = nodes.join(found.join(firsts, "component").select("node", "chosen"), "node", "left")
    groups = stored(groups.select("set_key", F.coalesce("chosen", "first").alias("chosen")), "groups")
    linked = rows.where("id is not null and n_shingles > 0").join(groups, "set_key").select(
        "id", "text_key", "n_shingles", F.col("chosen.id").alias("component_id"), (F.struct("id", "text_key") == F.col("chosen")).alias("kept"))
    alone = rows.where("id is null or n_shingles = 0").select("id", "text_key", "n_shingles", F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    return linked.union(alone)


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates.

    Repeated rows stay once; rows without an id stay.
    """
    kept = _judge(docs.select(F.col("doc_id").alias("id"), "text"), width, percent).where("id is not null and kept")
    kept = kept.select(F.col("id").alias("doc_id"), F.col("text_key").alias("__text_key"))
    known = docs.withColumn("__text_key", F.xxhash64("text")).join(kept, ["doc_id", "__text_key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return known.select(docs.columns).union(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of ``documents`` by three-word shingles at 85 %."""
    return find_near_duplicates(table(spark, data_dir, "documents"), width=3, percent=85)


def band_size(percent: int) -> int:
    """Most registers a band may have for so few pairs at the threshold to be missed."""
    same = set_sketch.least_agreement(percent / 100)
    return max((size for size in range(1, REGISTERS + 1) if (1 - same**size) ** (REGISTERS // size) <= MISSED), default=1)


def _likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Leave out most rows whose id isn't wanted, before they are shuffled.

    The wanted ids set bits of a map of ``FILTER_BITS`` bits, which is broadcast as
    one row for each 64 of them, so its size never exceeds 2**17 rows.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64).cast("int"), (place % 64).cast("int")
    bits = wanted.groupBy(word.alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {FILTER_BITS}) % 64 as int))")).alias("bits"))
    return rows.withColumn("word", word).join(F.broadcast(bits), "word").where(F.getbit("bits", bit) == 1).drop("word", "bits")


def _schema(texts: DataFrame, rest: str) -> str:
    return f"id {texts.schema['id'].dataType.simpleString()}, {rest}"


def _sketcher(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = set_sketch.hash_family(REGISTERS)
        for batch in batches:
            sizes, keys, registers = [], [], []
            for texts in text_slices(batch["text"]):
                for found in shingle_sets(texts, width):
                    sizes.append(len(found))
                    keys.append(_set_key(found))
                    registers.append(set_sketch.sketch(found, family) if len(found) else None)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(registers, pa.binary())], ["id", "text_key", "n_shingles", "set_key", "registers"])
    return run


def _set_key(found: np.ndarray) -> bytes:
    """128-bit hash of a sorted set."""
    return b"".join(np.sum(mix(found + np.uint64(k)), dtype=np.uint64).tobytes() for k in (1, 2))


def _buckets(nodes: DataFrame, size: int) -> DataFrame:
    """``bucket, band, node, n`` for the nodes that share a band of registers with another node."""
    bands = nodes.select("node", "n", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // size - 1)),
        lambda k: F.xxhash64(k, F.substring("registers", k * size + 1, F.lit(size))))).alias("band", "bucket"))
    shared = bands.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return stored(bands.join(shared.select("bucket"), "bucket"), "buckets")


def _open_buckets(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """Buckets with nodes of several components, with each node's component ``at`` and the number of nodes."""
    placed = buckets.join(found, "node", "left").withColumn("at", F.coalesce("component", "node")).drop("component")
    several = placed.groupBy("bucket").agg(F.min("at").alias("low"), F.max("at").alias("high"), F.count("*").alias("size")).where("low < high")
    return stored(placed.join(several.select("bucket", "size"), "bucket"), "open")


def _hub_pairs(members: DataFrame) -> DataFrame:
    """``a, b``: nodes with the hubs of other components that they met.

    Nodes without links come first as hubs, then those that meet most others.
    """
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = members.join(met, "node").groupBy("bucket").agg(F.max_by(F.struct("node", "at"), F.struct(F.col("at") == F.col("node"), "met", "node")).alias("hub"))
    pairs = members.join(hubs, "bucket").where("at <> hub.at")
    return pairs.select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct()


def _sift(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar enough by their registers, with the estimated similarity."""
    kind = pairs.schema["a"].dataType.simpleString()
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"),
                                        F.col("registers").alias(f"r_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("r_a", "r_b"))
            n_left, n_right = (batch[c].to_numpy(zero_copy_only=False).astype(float) for c in ("n_a", "n_b"))
            near, estimate = set_sketch.may_reach(left, right, n_left, n_right, percent / 100, MARGIN)
            out = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(estimate)], ["a", "b", "estimate"])
            yield out.filter(pa.array(near))

    return pairs.select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(run, f"a {kind}, b {kind}, estimate double")


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""
    kind = texts.schema["node"].dataType.simpleString()
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"t_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_sets(batch[c], width) for c in ("t_a", "t_b")]
            near = [bool(_near(left, [right], percent)[0]) for left, right in zip(*sets)]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.select("a", "b", "t_a", "t_b").mapInArrow(run, f"a {kind}, b {kind}")


def _remaining_links(members: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int, size: int) -> DataFrame:
    """Links between nodes that met in one bucket but are in different components so far.

    Nodes outside their bucket's largest component (probes) are compared with all
    nodes of the bucket.  Both are dealt over blocks of bounded size by a hash.
    """
    kind = texts.schema["node"].dataType.simpleString()
    largest = members.groupBy("bucket", "at").count().groupBy("bucket").agg(F.max_by("at", F.struct("count", "at")).alias("largest"))
    placed = members.join(largest, "bucket").select("bucket", "band", "node", "at", "n", (F.col("at") != F.col("largest")).alias("probe"))
    blocks = lambda rows, shingles, most: F.ceil(F.greatest(rows / most, shingles / SHINGLES)).cast("int")
    sizes = placed.groupBy("bucket").agg(blocks(F.count_if(F.col("probe")), F.sum(F.when(F.col("probe"), F.col("n")).otherwise(0)), PROBES).alias("rows"),
                                         blocks(F.count("*"), F.sum("n"), TARGETS).alias("columns"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    mine = lambda n, seed: F.array(F.pmod(F.xxhash64("node", F.lit(seed)), F.col(n)).cast("int"))
    dealt = stored(placed.join(sizes, "bucket"), "placed")
    dealt = dealt.where("probe").select("bucket", "band", "node", "at", "probe", mine("rows", 1).alias("i"), every("columns").alias("j")).union(
        dealt.select("bucket", "band", "node", "at", F.lit(False), every("rows"), mine("columns", 2)))
    dealt = dealt.withColumn("i", F.explode("i")).withColumn("j", F.explode("j"))
    dealt = dealt.join(nodes.select("node", "n", "registers"), "node").join(texts, "node")

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ask = np.flatnonzero(block["probe"].to_numpy())
        have = np.flatnonzero(~block["probe"].to_numpy())
        registers = np.frombuffer(b"".join(block["registers"].to_pylist()), np.uint8).reshape(len(block), -1)
        bands = registers[:, :registers.shape[1] // size * size].reshape(len(block), -1, size)
        n, at, band = block["n"].to_numpy().astype(float), block["at"].to_pylist(), block["band"][0].as_py()
        codes = np.unique(np.array(at), return_inverse=True)[1]
        sets, links = None, []
        for row in ask:
            others = have[codes[have] != codes[row]]
            # Pairs that share an earlier band are compared in that band's bucket.
            others = others[~(bands[others, :band] == bands[row, :band]).all(2).any(1)]
            if not len(others):
                continue
            near, _ = set_sketch.may_reach(np.broadcast_to(registers[row], (len(others), registers.shape[1])), registers[others],
                                           np.full(len(others), n[row]), n[others], percent / 100, MARGIN)
            others = others[near]
            if len(others):
                sets = sets or _sets(block["text"], width)
                others = others[_near(sets[row], [sets[k] for k in others], percent)]
                links += [(int(row), int(others[k])) for k in np.unique(codes[others], return_index=True)[1]]
        left, right = zip(*links) if links else ((), ())
        take = lambda rows: block["node"].take(pa.array(rows, pa.int64()))
        return pa.table({"a": take(left), "b": take(right)})

    return dealt.groupBy("bucket", "i", "j").applyInArrow(run, f"a {kind}, b {kind}")


def _sets(column: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return [found for part in parts for texts in text_slices(part) for found in shingle_sets(texts, width)]


def _near(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets have at least that Jaccard similarity with ``one``; empty sets have none."""
    sizes = np.array([len(x) for x in others])
    if not len(one) or not sizes.all():
        return np.array([len(one) > 0 and len(x) > 0 and bool(_near(one, [x], percent)[0]) for x in others])
    flat = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, flat), len(one) - 1)
    both = np.add.reduceat(one[at] == flat, np.concatenate([[0], np.cumsum(sizes)[:-1]]), dtype=np.int64)
    return 100 * both >= percent * (len(one) + sizes - both)
