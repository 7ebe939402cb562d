"""Stable assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from esgcredit.llm.secret_scan import _let as let
from esgcredit.llm.store import stored, table

#: Slots are numbered within this many parts of each shard, so that no task holds a whole shard.
PARTS = 1024


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of 0 to ``shards`` - 1 for a key of any type; null keys share one shard.

    From shard ``b`` a key jumps to ``floor((b + 1) / r)`` with ``r`` uniform in
    (0, 1] and drawn from the key and ``b``, for as long as that shard exists.
    Whether it jumps past shard ``n`` doesn't depend on the number of shards, so
    an added shard takes rows only into itself, and each shard gets an equal share.
    """
    def step(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + F.lit(1)) / F.lit(float(2**53))
        there = F.floor((at + 1) / draw)
        # A key that has ended is kept as a negative number and draws no more.
        return F.when(at < 0, at).when(there < shards, there.cast("int")).otherwise(-at - 1)

    # Keys jump about log(shards) times, so few need more than the first steps.  A jump goes up
    # by at least one, so as many steps as there are shards always reach the end.
    steps = min(shards, 4 + 3 * shards.bit_length())
    ended = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0), step)
    if steps < shards:
        ended = let(ended, lambda at: F.when(at < 0, at).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(shards)), at, step)))
    return -ended - 1


def assign_shards(rows: DataFrame, shards: int, key_col: str = "doc_id", parts: int = PARTS) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless number from 0 within the shard.

    Rows are numbered in order of a hash of all columns that is salted into
    ``parts`` windows per shard, and each window starts after the rows of those
    before it.  Equal rows take neighbouring slots in either order.  Rows with a
    null key share a shard.  An existing ``shard`` or ``slot`` column is replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    rows = rows.select(*kept, jump_hash(F.col(key_col), shards).alias("shard"))
    return number_rows(rows, "shard", "slot", parts)


def number_rows(rows: DataFrame, group: str, name: str, parts: int = PARTS) -> DataFrame:
    """Number the rows of each group from 0 in an order that hashes decide."""
    values = [F.xxhash64(*rows.columns).alias("__order")]
    # Repeated rows have one hash; a second one of the partition's position spreads them.
    placed = stored(rows.select("*", *values).withColumn("__part", F.pmod(
        F.xxhash64("__order", F.spark_partition_id(), F.monotonically_increasing_id()), F.lit(parts)).cast("int")), "placed")
    counts = placed.groupBy(group, "__part").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(group).alias("__group"), F.col("__part").alias("__in"),
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy(group, "__part").orderBy("__order")
    numbered = placed.withColumn("__row", F.row_number().over(within) - 1)
    joined = numbered.join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__in")))
    return joined.select(*rows.columns, (F.col("__start") + F.col("__row")).cast("long").alias(name))


def write_shards(rows: DataFrame, path: str, shards: int, key_col: str = "doc_id") -> None:
    """Write each shard's rows below ``path/shard=N``."""
    rows.withColumn("shard", jump_hash(F.col(key_col), shards)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards 0 to 23 of all documents by ``doc_id``, and the shard each would have among 25."""
    docs = table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(sizes, 24).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                                           jump_hash(F.col("doc_id"), 25).alias("grown_shard"))
