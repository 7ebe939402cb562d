"""Mixing of sources to flatter token shares by repeating the smaller ones.

Everything runs as SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from esgcredit.llm.store import stored, table

#: Blocks that each source's documents are dealt over.
BLOCKS = 128
#: Exponents that one pass over the sources' sizes tries, and passes; they narrow the exponent to 2**-48.
TRIED, ROUNDS = 63, 8

#: For some exponents, the sums over all sources of ``share ** exponent`` and of that times ``log(share)``.
Sums = Callable[[list[float]], list[tuple[float, float]]]


def mixing_weights(tokens: dict[str, int], entropy: float, max_passes: float) -> dict[str, float]:
    """Share of the mixture for each source.

    Token shares are raised to the largest exponent of 0 to 1 that brings the
    weights' entropy to ``entropy`` times that of equal weights.  The exponent is
    then raised as far as needed for no source to be repeated more than
    ``max_passes`` times where every source is used at least once.
    """
    shares = {name: size / sum(tokens.values()) for name, size in tokens.items() if size > 0}
    if not shares:
        return {}

    def sums(exponents: list[float]) -> list[tuple[float, float]]:
        return [(sum(p**e for p in shares.values()), sum(p**e * math.log(p) for p in shares.values())) for e in exponents]

    exponent = _exponent(sums, len(shares), max(shares.values()) / min(shares.values()), entropy, max_passes)
    whole = sums([exponent])[0][0]
    return {name: share**exponent / whole for name, share in shares.items()}


def _exponent(sums: Sums, sources: int, spread: float, entropy: float, max_passes: float) -> float:
    """Exponent of ``mixing_weights``; ``spread`` is the largest source's size over the smallest one's."""
    def flat_enough(exponents: list[float]) -> list[bool]:
        return [math.log(whole) - e * logs / whole >= entropy * math.log(sources) - 1e-12 for e, (whole, logs) in zip(exponents, sums(exponents))]

    def too_often(exponents: list[float]) -> list[bool]:
        return [(1 - e) * math.log(spread) > math.log(max_passes) for e in exponents]

    return 1.0 if sources < 2 else max(_last(flat_enough), _last(too_often))


def _last(holds: Callable[[list[float]], list[bool]]) -> float:
    """Largest exponent of 0 to 1 at which a condition holds that fails from some point on; 0 if it never does."""
    if holds([1.0])[0]:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / (TRIED + 1) for k in range(1, TRIED + 1)]
        held = [*holds(tried), False].index(False)
        low, high = [low, *tried][held], [*tried, high][held]
    return high


def mix_sources(docs: DataFrame, entropy: float = 0.9, max_passes: float = 4.0, budget: int | None = None,
                source_col: str = "source", text_col: str = "text", tokens_col: str | None = None) -> DataFrame:
    """Repeat documents until the sources' shares of all tokens are flatter.

    Adds ``pass``, from 1, to the columns of ``docs``.  ``tokens_col`` names a column
    with token counts; without it, or where it is null, a text's tokens are estimated as
    a quarter of its bytes plus one.  ``budget`` is the number of tokens of the
    mixture; by default it is the least that holds every document at least once.
    With a smaller one, larger sources lose documents.

    Each source is taken whole as often as its budget allows.  For the rest, its
    blocks are put in a random order and taken until the budget is met, the last one
    in part.  Rows without a source are a source of their own.  Null texts count as
    empty, and repeated rows are taken alike.
    """
    counted = [F.greatest(F.col(tokens_col).cast("long"), F.lit(1))] if tokens_col else []
    rows = docs.select("*", F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("__source"),
                       F.coalesce(*counted, F.ceil(F.coalesce(F.octet_length(text_col), F.lit(0)) / 4 + 1)).alias("__tokens"),
                       F.xxhash64(*docs.columns).alias("__hash"))
    rows = rows.withColumn("__block", F.pmod("__hash", F.lit(BLOCKS)).cast("int"))
    blocks = stored(rows.groupBy("__source", "__block").agg(F.sum("__tokens").alias("size")), "blocks")
    sizes = stored(blocks.groupBy("__source").agg(F.sum("size").alias("size")), "sizes")
    sources, total, least, most = sizes.agg(F.count("*"), F.sum("size"), F.min("size"), F.max("size")).first()
    if not sources:
        return docs.select("*", F.lit(1).alias("pass"))

    def sums(exponents: list[float]) -> list[tuple[float, float]]:
        share = F.col("size") / total
        tried = sizes.select(share.alias("share"), F.posexplode(F.array(*map(F.lit, exponents))).alias("k", "exponent"))
        raised = F.pow("share", "exponent")
        found = tried.groupBy("k").agg(F.sum(raised), F.sum(raised * F.log("share"))).collect()  # one row for each exponent
        return [(whole, logs) for _, whole, logs in sorted(found)]

    exponent = _exponent(sums, sources, most / least, entropy, max_passes)
    whole = sums([exponent])[0][0]
    budget = budget or most / ((most / total) ** exponent / whole)

    order = Window.partitionBy("__source").orderBy(F.xxhash64("__source", "__block", F.lit("order"))).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("__source")
    size = F.sum("size").over(everything)
    wanted = F.round(F.pow(size / total, F.lit(exponent)) / whole * budget / size, 9)
    passes = F.floor("wanted")
    left = (F.col("wanted") - passes) * F.col("source_size") - F.coalesce(F.sum("size").over(order), F.lit(0))
    plan = blocks.select("*", size.alias("source_size"), wanted.alias("wanted")).select(
        "__source", "__block", passes.cast("int").alias("__whole"), (left / F.col("size")).alias("__part"))
    chance: Column = F.pmod(F.xxhash64("__hash", F.lit("part")), F.lit(1 << 30)) / float(1 << 30)
    taken = rows.join(plan, ["__source", "__block"]).withColumn(
        "__times", F.col("__whole") + (chance < F.col("__part")).cast("int")).where("__times > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("__times"))).alias("pass"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source, once for each pass of the mixture that takes it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"), "pass")
