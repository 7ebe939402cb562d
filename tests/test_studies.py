"""Year-end classes and studies against plain Python, on the tables and on small made-up ones."""

from collections import Counter, defaultdict

import pytest

import brute_force as B
from esgcredit.operators import sampling
from esgcredit.presets import RISK_CLASS_BY_STEP
from esgcredit.sources.tables import read_table

FAST = {"n_estimators": 10}


def _dated_ratings(spark, folder):
    rows = [tuple(r) for r in read_table(spark, folder, "rating_feed").select("file_name", "pos", "received_at", "body").collect()]
    found = defaultdict(list)
    for order, h in enumerate(B.harmonized(sorted(B.records(rows), key=B.arrival))):
        date = B.order_date(h["date_text"])
        if date is not None:
            found[h["organization_number"]].append((date, order, RISK_CLASS_BY_STEP.get(B.whole(h["rating_normalized"]))))
    return found


def _class_at(ratings, year):
    known = [r for r in ratings if r[0].year <= year]
    return max(known, key=lambda r: r[:2])[2] if known else None


def test_folds_keep_issuers_whole(spark):
    table = spark.createDataFrame([(f"issuer {i}", 2020 + y) for i in range(43) for y in range(1 + i % 3)], "organization_number string, period_year int")
    held_out = {r[:2] for r in sampling.grouped_split(table, 7).where("is_test").select("organization_number", "period_year").collect()}
    rows, fold_of = sampling.grouped_folds(table, 7, 5).collect(), defaultdict(set)
    assert len(rows) == table.count() and {r[:2] for r in rows if r.is_test} == held_out
    for r in rows:
        fold_of[r.organization_number].add(r.fold)
        assert (r.fold is None) == r.is_test
    assert all(len(folds) == 1 for folds in fold_of.values())
    sizes = Counter(f for folds in fold_of.values() for f in folds if f is not None)
    assert sorted(sizes) == [0, 1, 2, 3, 4] and max(sizes.values()) - min(sizes.values()) <= 1
