"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from esgcredit.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node that has a link in ``a, b``.

    ``component`` is the smallest node reachable.  Each round links a node's
    neighbours to the smallest of them, first the larger neighbours, then the
    smaller ones, until every component is a star around its smallest node.
    Minima are combined before they are shuffled, so a node with very many
    links loads no single task.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m"))
                   .distinct(), "links")
    while not _stars(links):
        both = links.union(links.select("m", "v"))
        nearest = both.groupBy("v").agg(F.min("m").alias("low")).select(F.col("v").alias("u"),
                                                                        F.least("v", "low").alias("low"))
        larger = (both.toDF("u", "w").where("w > u").join(nearest, "u")
                  .select(F.col("w").alias("v"), F.col("low").alias("m")).distinct())
        larger = stored(larger, "links")
        nearest = larger.groupBy("v").agg(F.min("m").alias("low"))
        smaller = larger.join(nearest, "v").select(F.explode(F.array(
            F.struct(F.col("m").alias("v"), F.col("low").alias("m")),
            F.struct("v", F.col("low").alias("m")))).alias("link")).select("link.*")
        links = stored(smaller.where("v <> m").distinct(), "links")
    return links.select(F.col("v").alias("node"), F.col("m").alias("component")).union(
        links.select("m", "m").distinct())


def _stars(links: DataFrame) -> bool:
    """Whether no node has two smaller neighbours, or one of each kind."""
    ends = links.select(F.col("v").alias("node"), "m").union(links.select("m", F.lit(None).cast(links.schema["m"].dataType)))
    return ends.groupBy("node").agg(F.min("m").alias("low"), F.max("m").alias("high"),
                                    F.bool_or(F.col("m").isNull()).alias("is_low")).where(
        "low <> high or (low is not null and is_low)").isEmpty()
