"""Comparisons between agencies, issuers and populations, against plain Python or worked examples."""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest

import brute_force as B
from esgcredit.operators import evaluation as E
from esgcredit.operators.ranking import exclusive_prefix_sums
from esgcredit.plans import data_jobs, model_jobs
from esgcredit.sources.feeds import feed_records
from esgcredit.sources.tables import FEED_SCHEMA, read_table


def _records(spark, bodies):
    """Made-up feed records, one document each."""
    at = dt.datetime(2025, 1, 1)
    return feed_records(spark.createDataFrame([("f", k, at, json.dumps(b)) for k, b in enumerate(bodies)], FEED_SCHEMA))


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_second_best_ratings(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in read_table(spark, path, "rating_feed").select("file_name", "pos", "received_at", "body").collect()]
    records, newest = B.records(rows), {}
    for h in harmonized_in_order(records):
        agency = (B.strip(h["rating_agency"]) or "").upper()
        if agency:
            date = B.order_date(h["date_text"])
            place = (date is not None, date or dt.datetime.min)
            key = h["organization_number"], agency
            if key not in newest or place >= newest[key][0]:
                newest[key] = place, B.whole(h["rating_normalized"])
    steps = defaultdict(list)
    for (org, _), (_, step) in newest.items():
        if step in B.CLASS:
            steps[org].append(step)
    current = {org: B.CLASS.get(B.whole(h["rating_normalized"])) for org, h in B.latest(records).items()}
    want = {}
    for org, found in steps.items():
        found.sort()
        second = found[min(1, len(found) - 1)]
        want[org] = (len(found), found[0], found[-1], second, B.CLASS[second], current[org], B.CLASS[second] != current[org])
    assert {r[0]: tuple(r)[1:] for r in data_jobs.second_best_ratings(spark, path).collect()} == want


def harmonized_in_order(records):
    return B.harmonized(sorted(records, key=B.arrival))


def test_esg_score_as_feature(spark, sf01):
    usual = {(r.organization_number, r.period_year): r for r in model_jobs.predict(spark, sf01, "naive_bayes").collect()}
    scored = {(r.organization_number, r.period_year): r for r in model_jobs.predict(spark, sf01, "naive_bayes", esg_score=True).collect()}
    assert scored.keys() == usual.keys()
    assert any(scored[k].prob_high_yield != usual[k].prob_high_yield for k in usual)


def test_running_sums_of_crowded_values(spark):
    values = [k / 1e7 for k in range(900)] + [k / 100 for k in range(1, 100)] + [math.nan]
    frame = spark.createDataFrame([("r", v, 1) for v in values] + [("s", 0.5, 2)], "run string, score double, n int")
    found = exclusive_prefix_sums(frame, ["run"], "score", ["n"]).collect()
    order = sorted(values[:-1]) + values[-1:]
    assert sorted(r.n_before for r in found if r.run == "r") == list(range(len(order)))
    assert all(order[r.n_before] == r.score or math.isnan(r.score) for r in found if r.run == "r")
    assert [r.n_before for r in found if r.run == "s"] == [0]


def test_calibration_example(spark):
    rows = [("r", 1, k, "High Yield" if k else "x", p, 0.5, math.nan) for k, p in enumerate([0.62, 0.68])]
    frame = spark.createDataFrame(rows + rows[:1], "run_file string, seed int, row_index long, true_label string, prob_high_yield double, "
                                  "prob_investment_grade_high_risk double, prob_investment_grade_low_risk double")
    found = {r.class_label: tuple(r)[2:] for r in E.probability_calibration(frame).collect()}
    assert found == {"High Yield": (6, 2, pytest.approx(0.65), 0.5, 0.15), "Investment Grade High Risk": (5, 2, 0.5, 0.0, 0.5)}
