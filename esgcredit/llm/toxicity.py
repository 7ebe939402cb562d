"""Toxicity by a classifier chain over hashed word stems."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from esgcredit.llm.bytewords import LOWER, Texts, distinct, mix, text_slices, word_hashes, word_spans
from esgcredit.llm.store import table

#: Labelled documents that a chain learns from at most.
SAMPLE = 8000
STEMS = (4, 5, 6)
BINS = 1 << 18
FEATURES = 512
FOLDS = 3
RIDGE = 1.0
#: Least probability of a toxic document.
THRESHOLD = 0.35

#: All ASCII but letters parts words here.
_GAP = np.arange(256) < 128
_GAP[65:91] = _GAP[97:123] = False


class Link(NamedTuple):
    """One category's linear model; ``weights`` are those of the words, then of the earlier categories, then the constant."""

    category: str
    slots: np.ndarray
    weights: np.ndarray


def word_bins(texts: Texts, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text number and hashed feature: whole words, and their first 4 to 6 bytes.

    ``used`` tells for each feature whether it matters; by default all do.
    """
    starts, ends, owner = word_spans(texts, _GAP)
    padded = np.concatenate([LOWER[texts.data], np.zeros(8, np.uint8)])
    front = np.zeros(len(starts), np.uint64)
    for k in range(max(STEMS)):
        front |= padded[starts + k].astype(np.uint64) << np.uint64(8 * k)
    parts = [(owner, word_hashes(texts.data, starts, ends))]
    for size in STEMS:
        long_enough = ends - starts >= size
        parts.append((owner[long_enough], mix((front[long_enough] & np.uint64(2**(8 * size) - 1)) + np.uint64(size << 56))))
    found = [(o, (keys % np.uint64(BINS)).astype(np.int64)) for o, keys in parts]
    if used is not None:
        found = [(o[used[bins]], bins[used[bins]]) for o, bins in found]
    pairs = distinct(np.concatenate([o * BINS + bins for o, bins in found]))
    return pairs // BINS, pairs % BINS


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> list[Link]:
    """Learn one linear model for each 0/1 column of ``labels``, in order.

    Each model also sees the probabilities of the earlier categories.  While it is
    fitted these come from models that haven't seen the row, as they will later.
    At most ``sample`` labelled documents, first by a hash of their id, are used and
    gathered; rows with a null label or text are left out.
    """
    chosen = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for texts in text_slices(batch["text"]):
                owner, found = word_bins(texts)
                cuts = np.searchsorted(owner, np.arange(len(texts.bounds)))
                out += [found[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.binary()), *[batch[c] for c in categories]],
                                             ["doc_id", "bins", *categories])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = rows.select("doc_id", "text", *[F.col(c).cast("int").alias(c) for c in categories]).mapInArrow(
        bins, f"doc_id {kind}, bins binary, " + ", ".join(f"{c} int" for c in categories)).toArrow().sort_by("doc_id")
    sets = [np.frombuffer(x, np.int32) for x in rows["bins"].to_pylist()]
    owner, found = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate([*sets, np.zeros(0, np.int32)])
    fold = np.arange(len(sets)) % FOLDS
    chain, earlier = [], np.zeros((len(sets), 0))
    for category in categories:
        label = rows[category].to_numpy().astype(float)
        held_out = np.zeros(len(sets))
        for k in range(FOLDS):
            link = _fit(category, owner, found, earlier, label, fold != k)
            held_out[fold == k] = _probability(link, owner, found, earlier)[fold == k]
        chain.append(_fit(category, owner, found, earlier, label, np.ones(len(sets), bool)))
        earlier = np.column_stack([earlier, held_out])
    return chain


def _fit(category: str, owner: np.ndarray, found: np.ndarray, earlier: np.ndarray, label: np.ndarray, use: np.ndarray) -> Link:
    """Ridge logistic regression by Newton steps over the words that tell most about the label."""
    positive, total = label[use].sum(), max(1, use.sum())
    seen = use[owner]
    with_word = np.bincount(found[seen], minlength=BINS).astype(float)
    with_both = np.bincount(found[seen], label[owner[seen]], minlength=BINS)
    share = (positive + 0.5) / (total + 1)
    rate = (with_both + share) / (with_word + 1)
    gain = with_word * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
    top = np.sort(np.argsort(-gain, kind="stable")[:FEATURES])
    slots = np.full(BINS, -1, np.int16)
    slots[top] = np.arange(len(top))
    x = np.zeros((len(label), len(top) + earlier.shape[1] + 1))
    at = slots[found]
    x[owner[at >= 0], at[at >= 0]] = 1
    x[:, len(top):-1], x[:, -1] = earlier, 1
    x, y = x[use], label[use]
    weights = np.zeros(x.shape[1])
    penalty = np.full(len(weights), RIDGE)
    penalty[-1] = 1e-3
    if not positive:  # a category without examples has no chance
        weights[-1] = -30
        return Link(category, slots, np.concatenate([np.zeros(FEATURES), weights[len(top):]]))
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return Link(category, slots, weights)


def _probability(link: Link, owner: np.ndarray, found: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    at = link.slots[found]
    held = at >= 0
    words = np.bincount(owner[held], link.weights[at[held]], minlength=len(earlier))
    score = words + earlier @ link.weights[FEATURES:-1] + link.weights[-1]
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def score_chain(docs: DataFrame, chain: list[Link], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the probability of each category for every row; null counts as empty text."""
    names = [link.category for link in chain]
    used = np.any([link.slots >= 0 for link in chain], axis=0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((0, len(chain)))]
            for texts in text_slices(batch["text"]):
                owner, found = word_bins(texts, used)
                earlier = np.zeros((len(texts.bounds) - 1, 0))
                for link in chain:
                    earlier = np.column_stack([earlier, _probability(link, owner, found, earlier)])
                parts.append(earlier)
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, np.concatenate(parts).T.copy())], ["id", *names])

    schema = StructType([StructField("id", docs.schema[id_col].dataType), *[StructField(name, DoubleType()) for name in names]])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, schema).withColumnRenamed("id", id_col)


def _label_chain(spark: SparkSession, data_dir: str, docs: DataFrame) -> list[Link]:
    labels = table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("unusable"), "toxic")
    return fit_chain(docs, labels, ["unusable", "toxic"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each label for every document, and whether it is toxic."""
    docs = table(spark, data_dir, "documents")
    return score_chain(docs, _label_chain(spark, data_dir, docs)).withColumn("is_toxic", F.col("toxic") >= THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a chain learned from the labels in ``data_dir``.

    Each row is judged by its own text, also where rows repeat an id or have none;
    null counts as empty text.  Documents pass through the scoring whole, so
    nothing is shuffled.
    """
    whole = docs.select(F.struct("*").alias("row"), "text")
    scored = score_chain(whole, _label_chain(spark, data_dir, docs), id_col="row")
    return scored.where(F.col("toxic") < THRESHOLD).select("row.*")
