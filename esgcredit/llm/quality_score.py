"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from esgcredit.llm.bytewords import Texts, mix, text_slices, word_hashes, word_spans
from esgcredit.llm.store import table

#: Labelled documents that a model learns from at most.
SAMPLE = 20_000
#: Part of the common covariance in each class covariance, and variance added to every statistic.
SHRINKAGE, NOISE = 0.3, 2e-3

_LINE = np.zeros(256, bool)
_LINE[10] = True
_CLASSES = {"symbols": b"#*$%&|<>", "shouts": b"!", "capitals": bytes(range(65, 91)), "digits": b"0123456789"}
STATISTICS = ["log_words", "word_length", *_CLASSES, "stutter", "repeated_pairs", "repeated_lines"]


class Classes(NamedTuple):
    """Means, inverse Cholesky factors and log densities' constants of classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray


def text_statistics(texts: Texts) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; shares are variance-stabilised by an arcsine."""
    count = len(texts.bounds) - 1
    size = np.maximum(np.diff(texts.bounds), 1)
    starts, ends, owner = word_spans(texts)
    words = np.bincount(owner, minlength=count)
    per_word = np.maximum(words, 1)
    hashes = word_hashes(texts.data, starts, ends)
    same_text = owner[1:] == owner[:-1]
    share = lambda part, whole: np.arcsin(np.sqrt(np.clip(part / whole, 0, 1)))
    columns = [np.log1p(words), np.log1p(np.bincount(owner, ends - starts, minlength=count) / per_word)]
    for members in _CLASSES.values():
        among = np.isin(texts.data, np.frombuffer(members, np.uint8))
        sums = np.concatenate([[0], np.cumsum(among)])[texts.bounds]
        columns.append(share(np.diff(sums), size))
    columns.append(share(np.bincount(owner[1:][same_text & (hashes[1:] == hashes[:-1])], minlength=count), per_word))
    pairs = mix(hashes[1:] * np.uint64(3) + hashes[:-1])[same_text]
    columns.append(share(_repeats(owner[1:][same_text], pairs, count), per_word))
    starts, ends, owner = word_spans(texts, _LINE)
    columns.append(share(_repeats(owner, word_hashes(texts.data, starts, ends), count), np.maximum(np.bincount(owner, minlength=count), 1)))
    return np.column_stack(columns)


def _repeats(owner: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
    """For each text, how many of its keys occur earlier in it."""
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    return np.bincount(owner[1:][(owner[1:] == owner[:-1]) & (keys[1:] == keys[:-1])], minlength=count)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classes:
    """Learn from the ``quality`` of 0 or 1 in ``labels``, over at most ``sample`` documents, first by a hash of their id."""
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("quality")).dropDuplicates(
        ["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text").mapInArrow(
        _mapper("quality", lambda x: x, STATISTICS), "quality double, " + ", ".join(f"{name} double" for name in STATISTICS)).toArrow()
    x, y = np.column_stack([rows[name].to_numpy() for name in STATISTICS]), rows["quality"].to_numpy()
    common = np.cov(x.T) if len(x) > 1 else np.eye(x.shape[1])
    means, factors, constants = [], [], []
    for kind in (0, 1):
        own = x[y == kind]
        spread = np.cov(own.T) if len(own) > 1 else common
        spread = (1 - SHRINKAGE) * spread + SHRINKAGE * common + NOISE * np.eye(len(spread))
        lower = np.linalg.cholesky(spread)
        means.append(own.mean(0) if len(own) else np.zeros(x.shape[1]))
        factors.append(np.linalg.inv(lower))
        constants.append(np.log((len(own) + 1) / (len(x) + 2)) - np.log(np.diag(lower)).sum())
    return Classes(np.array(means), np.array(factors), np.array(constants))


def quality_probability(statistics: np.ndarray, classes: Classes) -> np.ndarray:
    """Probability of class 1 from the difference of both classes' log densities."""
    density = [constant - 0.5 * (((statistics - mean) @ factor.T) ** 2).sum(1) for mean, factor, constant in zip(*classes)]
    return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def _mapper(keep: str, function, names: list[str]):
    """Batches of the column ``keep`` and of what ``function`` makes of each text's statistics."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [function(text_statistics(texts)).reshape(-1, len(names)) for texts in text_slices(batch["text"])]
            if parts:
                yield pa.RecordBatch.from_arrays([batch[keep], *map(pa.array, np.concatenate(parts).T.copy())], [keep, *names])
    return run


def score_quality(docs: DataFrame, classes: Classes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and a score of 0 to 1 for every row, higher for better text; null counts as empty text."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _mapper("id", lambda x: quality_probability(x, classes), ["score"]), f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of a quarter of the ids are held out from learning."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    classes = fit_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, classes).select("doc_id", held_out.alias("held_out"), "score",
                                               (F.col("score") >= 0.7).cast("int").alias("predicted"))
