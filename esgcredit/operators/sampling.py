"""Seeded splits, oversampling and class weights.

Row choice is by a seeded hash, ``md5('<seed>:<key>')``, so a split depends
only on the seed and the rows, never on partitioning, and can be reproduced
in SQL.  Exact per-class quotas are met with bucketed counting
(``ranking.mark_smallest``) rather than a window over a whole class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from esgcredit.operators.ranking import group_positions, mark_smallest

KEY = ("organization_number", "period_year")


def row_hash(seed: int, *cols: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def largest_remainder(counts: dict[str, int], total: int) -> dict[str, int]:
    """Share ``total`` draws among classes in proportion to their counts:
    floors first, then one more for the largest remainders (ties by name)."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    exact = {c: counts[c] * total / n for c in counts}
    quota = {c: int(math.floor(exact[c])) for c in counts}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def test_count(n: int, test_size: float) -> int:
    return int(math.ceil(test_size * n))


def stratified_split(table: DataFrame, seed: int = 42, test_size: float = 0.2,
                     label: str = "risk_class_3", key=KEY) -> DataFrame:
    """One row per table row: key, seed, is_test; class shares kept."""
    key = list(key)
    # Class counts: one row per class.
    counts = {r[label]: r["n"] for r in table.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    quotas = largest_remainder(counts, test_count(n, test_size))
    spark = table.sparkSession
    quota_df = spark.createDataFrame([(k, v) for k, v in quotas.items()], f"{label} string, quota long")
    hashed = table.select(*key, label).withColumn("_h", row_hash(seed, *key))
    marked = mark_smallest(hashed, [label], "_h", F.broadcast(quota_df), flag="is_test")
    return marked.select(*key, F.lit(seed).alias("seed"), "is_test")


def grouped_split(table: DataFrame, seed: int = 42, test_size: float = 0.2,
                  group: str = "organization_number", key=KEY) -> DataFrame:
    """One row per table row: key, seed, is_test; whole groups held out."""
    key = list(key)
    groups = table.select(group).distinct().withColumn("_h", row_hash(seed, group)).withColumn("_all", F.lit(1))
    n_groups = groups.count()
    quota_df = table.sparkSession.createDataFrame([(1, test_count(n_groups, test_size))], "_all int, quota long")
    marked = mark_smallest(groups, ["_all"], "_h", F.broadcast(quota_df), flag="is_test").select(group, "is_test")
    return table.select(*key).join(marked, group).select(*key, F.lit(seed).alias("seed"), "is_test")


def grouped_folds(table: DataFrame, seed: int = 42, folds: int = 5, test_size: float = 0.2,
                  group: str = "organization_number", key=KEY) -> DataFrame:
    """``grouped_split`` with the other groups dealt into folds: key, is_test and
    fold (from 0, null for test rows).  Folds differ by at most one group."""
    held_out = grouped_split(table, seed, test_size, group, key).select(*key, "is_test")
    groups = held_out.where("not is_test").select(group).distinct() \
        .withColumn("_h", row_hash(seed, group)).withColumn("_all", F.lit(1))
    dealt = group_positions(groups, ["_all"], "_h", "_pos").select(group, (F.col("_pos") % folds).cast("int").alias("fold"))
    return held_out.join(dealt, group, "left").select(*key, "is_test", "fold")


def split(table: DataFrame, split_type: str, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    if split_type == "stratified":
        return stratified_split(table, seed, test_size)
    if split_type == "grouped":
        return grouped_split(table, seed, test_size)
    raise ValueError(f"unknown split type: {split_type}")


def random_oversample(train: DataFrame, seed: int = 42, label: str = "risk_class_3", key=KEY) -> DataFrame:
    """Every training row once (synthetic false) plus, for each smaller
    class, draws with replacement up to the largest class (synthetic true)."""
    key = list(key)
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    base = train.select(*key, label, F.lit(False).alias("synthetic"))
    if not counts:
        return base
    m = max(counts.values())
    need = {c: m - n for c, n in sorted(counts.items()) if n < m}
    if not need:
        return base
    indexed = group_positions(train.select(*key, label).withColumn("_h", row_hash(seed, *key)), [label], "_h", "_pos")
    # Draw ids 0..total-1, assigned to classes by cumulative offsets.
    offsets, start = [], 0
    for c, k in need.items():
        offsets.append((c, start, k, counts[c]))
        start += k
    draws = indexed.sparkSession.range(start)
    cls = size = base_off = None
    for c, off, k, n_c in offsets:
        cond = (F.col("id") >= off) & (F.col("id") < off + k)
        cls = F.when(cond, F.lit(c)) if cls is None else cls.when(cond, F.lit(c))
        size = F.when(cond, F.lit(n_c)) if size is None else size.when(cond, F.lit(n_c))
        base_off = F.when(cond, F.lit(off)) if base_off is None else base_off.when(cond, F.lit(off))
    draws = draws.select(cls.alias(label), (F.col("id") - base_off).alias("_d"), size.alias("_n"))
    draws = draws.select(label, F.pmod(F.xxhash64(F.lit(seed), F.col(label), F.col("_d")), F.col("_n")).alias("_pos"))
    extra = draws.join(indexed, [label, "_pos"]).select(*key, label, F.lit(True).alias("synthetic"))
    return base.unionByName(extra)


def oversampled_rows(train: DataFrame, seed: int = 42, label: str = "risk_class_3", key=KEY) -> DataFrame:
    """The rows of ``random_oversample`` with all their columns; ``copy`` numbers a row's repeats from 1."""
    repeats = random_oversample(train, seed, label, key).groupBy(*key).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    return train.join(repeats, list(key)).withColumn("copy", F.explode(F.sequence(F.lit(1), "_n"))).drop("_n")


def balanced_weights(train: DataFrame, label: str = "risk_class_3", key=KEY) -> DataFrame:
    """Weight n / (k * n_c) for every training row (k observed classes)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    from pyspark.sql import Window
    w = Window.partitionBy()  # over the k class rows only
    weights = counts.select(label, (F.sum("_nc").over(w) / (F.count(F.lit(1)).over(w) * F.col("_nc"))).alias("weight"))
    return train.join(F.broadcast(weights), label).select(*list(key), label, "weight")
