"""Spark jobs against their reference SQL run in DuckDB over the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from esgcredit.oracles import oracle_queries
from esgcredit.plans import data_jobs, evaluation_jobs

JOBS = {
    "latest_statement": data_jobs.latest_statement,
    "statement_items": data_jobs.statement_items,
    "financial_ratios": data_jobs.financial_ratios,
    "link_scores": data_jobs.link_scores,
    "latest_run_scan": evaluation_jobs.latest_run_scan,
    "classification_metrics": evaluation_jobs.classification_metrics,
    "roc_auc_ovr": evaluation_jobs.roc_auc_ovr,
    "probability_calibration": evaluation_jobs.probability_calibration,
    "confusion_matrix": evaluation_jobs.confusion_matrix,
    "seed_summary": evaluation_jobs.seed_summary,
    "reclassification": evaluation_jobs.reclassification,
    "reclassification_summary": evaluation_jobs.reclassification_summary,
    "metric_matrix": evaluation_jobs.metric_matrix,
    "top_runs": evaluation_jobs.top_runs,
    "top_configurations": evaluation_jobs.top_configurations,
    "split_leaderboard": evaluation_jobs.split_leaderboard,
    "best_per_model": evaluation_jobs.best_per_model,
    "top_features": evaluation_jobs.top_features,
    "top_confusions": evaluation_jobs.top_confusions,
}
TABLES = ("statement_lines", "search_results", "run_predictions", "run_importances")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duck(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    assert set(JOBS) == set(oracle_queries())
    df = JOBS[name](spark, base)
    got_rows = df.collect()
    cols = df.columns
    con = _duck(base)
    rel = con.execute(oracle_queries()[name])
    want_cols = [d[0] for d in rel.description]
    want_rows = rel.fetchall()
    assert want_cols == cols
    got = Counter(tuple(_norm(v) for v in r) for r in got_rows)
    want = Counter(tuple(_norm(v) for v in r) for r in want_rows)
    assert got == want
