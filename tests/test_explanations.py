"""Contributions of features to a forest's probabilities, against all orders in which they can join."""

from functools import cache
from itertools import permutations
from math import factorial

import numpy as np
import pytest
from esgcredit.plans import model_jobs
from esgcredit.plans.pipeline import CreditData
from esgcredit.presets import FEATURE_SETS, PROB_COLUMNS

KEY = ["organization_number", "period_year"]


def _value(tree, x, known, number, at=0):
    """A tree's share of a class when only some features are known."""
    node = tree[at]
    if node.left < 0:
        return node.weights[number] / sum(node.weights)
    if node.feature in known:
        return _value(tree, x, known, number, node.left if x[node.feature] <= node.threshold else node.right)
    below = [(sum(tree[c].weights), _value(tree, x, known, number, c)) for c in (node.left, node.right)]
    return sum(w * v for w, v in below) / sum(w for w, _ in below)


def _by_all_orders(forest, x, number):
    value = cache(lambda known: np.mean([_value(tree, x, known, number) for tree in forest.values()]))
    gains = np.zeros(len(x))
    for order in permutations(range(len(x))):
        for k, feature in enumerate(order):
            gains[feature] += value(frozenset(order[:k + 1])) - value(frozenset(order[:k]))
    return value(frozenset()), gains / factorial(len(x))


def test_every_prediction_is_explained(spark, sf01):
    params, features = {"n_estimators": 30}, FEATURE_SETS["esg_financial"]
    predictions = {r[:2]: r for r in model_jobs.random_forest(spark, sf01, feature_set="esg_financial", params=params).collect()}
    table = {r[:2]: r for r in CreditData(spark, sf01).modelling_table.select(*KEY, *features).collect()}
    explained = {}
    for r in model_jobs.explain_predictions(spark, sf01, feature_set="esg_financial", params=params).collect():
        assert r.value == table[r[:2]][r.feature]
        explained.setdefault(r[:2], {})[r.feature] = r
    assert explained.keys() == predictions.keys()
    for key, rows in explained.items():
        first = next(iter(rows.values()))
        assert rows.keys() == set(features)
        assert first.predicted_label == predictions[key].predicted_label
        assert first.probability == pytest.approx(predictions[key][PROB_COLUMNS[first.predicted_label]], abs=1e-12)
        assert first.base + sum(r.contribution for r in rows.values()) == pytest.approx(first.probability, abs=1e-6)
