"""Classifiers by held-out accuracy and neighbour search by recall, on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from esgcredit.llm import neighbours, quality_score, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented sentences; toxic ones hold words made from the stem "grumf", poor ones shout."""
    rng = random.Random(2)
    rows = []
    for key in range(900):
        words = ["".join(rng.choice(["la", "mi", "so", "re", "tu"]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(20, 90))]
        toxic, poor = key % 5 == 0, key % 3 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = "grumf" + rng.choice(["la", "mi", "so", "re"])
        text = " ".join(words)
        rows.append((key, text.upper().replace(" ", "!! ") if poor else text, int(not poor), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_toxicity_of_unseen_documents(labelled):
    seen, unseen = labelled.where("doc_id < 600"), labelled.where("doc_id >= 600")
    chain = toxicity.fit_chain(seen, seen.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic"), ["poor", "toxic"])
    scores = toxicity.score_chain(unseen, chain).withColumnRenamed("toxic", "p").join(unseen, "doc_id").collect()
    assert len(scores) == 300
    assert np.mean([(r.p >= toxicity.THRESHOLD) == r.toxic for r in scores]) > 0.98
    odd = unseen.sparkSession.createDataFrame([(1, None), (1, ""), (None, "la mi")], "doc_id long, text string")
    assert all(r.toxic < toxicity.THRESHOLD for r in toxicity.score_chain(odd, chain).collect())


def test_toxic_documents_are_dropped_whole(spark, labelled, tmp_path):
    """Rows keep all their columns, clashing names and nulls included, and each is judged by its own text."""
    labelled.select("doc_id", "quality", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    odd = spark.createDataFrame([(None, None, 0, 0), (5, "", 1, 1), (5, "", 1, 1)], labelled.schema)
    docs = labelled.union(odd).withColumnRenamed("quality", "row").withColumnRenamed("toxic", "id")
    kept = toxicity.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sum(not r.text for r in rows) == 3
    clean, toxic = (labelled.where(f"toxic = {k}").count() for k in (0, 1))
    assert sum(r.id == 0 for r in rows if r.text) > 0.98 * clean
    assert sum(r.id == 1 for r in rows if r.text) < 0.02 * toxic


def test_quality_of_unseen_documents(labelled):
    seen, unseen = labelled.where("doc_id < 600"), labelled.where("doc_id >= 600")
    classes = quality_score.fit_quality(seen, seen)
    scores = quality_score.score_quality(unseen, classes).join(unseen, "doc_id").collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in scores]) > 0.98
    odd = unseen.sparkSession.createDataFrame([(1, None), (1, ""), (None, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_score.score_quality(odd, classes).collect())


def test_models_without_labels(labelled):
    none = labelled.limit(0)
    chain = toxicity.fit_chain(none, none, ["toxic"])
    assert toxicity.score_chain(labelled, chain).where(F.col("toxic") >= toxicity.THRESHOLD).isEmpty()
    assert quality_score.score_quality(labelled, quality_score.fit_quality(none, none)).count() == 900


def test_neighbours_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 500)
    monkeypatch.setattr(neighbours, "QUERIES", 8)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 24))
    vectors[700:760] = vectors[3]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (None, rows[0][1]), rows[5]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0 or vec_id = 3")).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {3, *range(0, 1500, 100)}
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        order = [k for k in np.lexsort((np.arange(1500), distance)) if k != query][:10]
        assert len(near) == 10 and all(abs(distance[k] - score) < 1e-12 for k, score in near)
        hits += len({k for k, _ in near} & set(order))
    assert hits / (10 * len(found)) >= 0.9
    assert [k for k, _ in found[3]] == list(range(700, 710))
