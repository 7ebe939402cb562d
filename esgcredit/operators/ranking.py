"""Distributed ordering primitives.

Spark has no arrival order and a window without a partition (or with a
partition that holds a whole class) runs in a single task.  The helpers here
give global positions, running sums and per-group "smallest k" selections
with work spread over many tasks:

* ``with_global_position``: sort once (range partitioned), number rows inside
  each partition and add per-partition offsets.  The sorted frame is
  checkpointed first so both passes see the same partitions.
* ``exclusive_prefix_sums``: two-level running sums.  Rows are put in ordered
  buckets, cut at quantiles of the values themselves so that each holds about as
  many rows; bucket totals (small) give offsets, and a window runs only inside one
  (key, bucket).
* ``mark_smallest``: per group, mark the ``quota`` rows with the smallest
  order value, using bucket counts to find the cut-off bucket and ranking
  only inside that bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from esgcredit.session import checkpoint_dir


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "ord") -> DataFrame:
    """Add a 0-based position of every row in ``order`` (ties in any order)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    sorted_df = (df.orderBy(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint(eager=True)
    # One row per partition: bounded by the partition count, not the data.
    per_part = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (sorted_df.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
            .drop("_pid", "_mid", "_first", "_offset"))


def exclusive_prefix_sums(df: DataFrame, keys: Sequence[str], order_col: str, values: Sequence[str],
                          suffix: str = "_before", buckets: int = 64) -> DataFrame:
    """For each row, the sums of ``values`` over rows of the same ``keys`` that come
    strictly earlier by ``order_col`` (a number, unique within ``keys``)."""
    keys = list(keys)
    shares = [k / buckets for k in range(1, buckets)]
    # Approximate quantiles only balance the buckets; the sums are exact for any cuts.
    cuts = df.groupBy(*keys).agg(F.percentile_approx(order_col, shares, 20 * buckets).alias("_cuts"))
    b = df.join(cuts, keys).withColumn("_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(order_col)))).drop("_cuts")
    totals = b.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket",
                            *[F.coalesce(F.sum(f"_bt_{v}").over(wb), F.lit(0)).alias(f"_bo_{v}") for v in values])
    wi = Window.partitionBy(*keys, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = b.join(offsets, [*keys, "_bucket"])
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_bo_{v}") + F.coalesce(F.sum(v).over(wi), F.lit(0)))
    return out.drop("_bucket", *[f"_bo_{v}" for v in values])


def hash_prefix_bucket(hash_hex: Column, digits: int = 3) -> Column:
    """Ordered bucket from the leading hex digits of a hash string."""
    return F.conv(F.substring(hash_hex, 1, digits), 16, 10).cast("int")


def mark_smallest(df: DataFrame, group_cols: Sequence[str], order_col: str, quota: DataFrame,
                  quota_col: str = "quota", flag: str = "selected", digits: int = 3) -> DataFrame:
    """Flag, per group, the ``quota`` rows with the smallest ``order_col``.

    ``order_col`` is a hex hash string, unique per row.  ``quota`` holds one
    row per group with its quota.  Exact: rows in buckets wholly below the
    cut-off are selected, and only the cut-off bucket is ranked.
    """
    group_cols = list(group_cols)
    b = df.withColumn("_bucket", hash_prefix_bucket(F.col(order_col), digits))
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts.withColumn("_before", F.coalesce(F.sum("_bn").over(w), F.lit(0)))
              .join(quota.select(*group_cols, F.col(quota_col).alias("_quota")), group_cols))
    wr = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
    ranked = (b.join(counts.select(*group_cols, "_bucket", "_before", "_quota"), [*group_cols, "_bucket"])
              .withColumn("_need", F.col("_quota") - F.col("_before")))
    # Only the cut-off bucket (0 < need < bucket size) needs a rank.
    inner = F.when(F.col("_need") > 0, F.row_number().over(wr))
    return (ranked.withColumn(flag, F.coalesce(inner <= F.col("_need"), F.lit(False)))
            .drop("_bucket", "_before", "_quota", "_need"))


def group_positions(df: DataFrame, group_cols: Sequence[str], order_col: str, name: str = "pos",
                    digits: int = 3) -> DataFrame:
    """0-based position of each row within its group by ``order_col`` (a hex
    hash string, unique per row), ranked two-level so that a large group is
    spread over many tasks."""
    group_cols = list(group_cols)
    b = df.withColumn("_bucket", hash_prefix_bucket(F.col(order_col), digits))
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_bn").over(w), F.lit(0)))
    wr = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
    return (b.join(counts.select(*group_cols, "_bucket", "_before"), [*group_cols, "_bucket"])
            .withColumn(name, (F.col("_before") + F.row_number().over(wr) - 1).cast("bigint"))
            .drop("_bucket", "_before"))
