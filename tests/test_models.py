"""Model fits checked with NumPy on the modelling table built from the feeds."""

import numpy as np
import pytest

from esgcredit.operators import preprocess as Pre
from esgcredit.plans.pipeline import CreditData
from esgcredit.presets import FEATURE_SETS, PROB_COLUMNS, RISK_CLASSES
from esgcredit.session import shared_path

FEATURES = list(FEATURE_SETS["esg_financial_enriched"])
KEY = ["organization_number", "period_year"]


@pytest.fixture(scope="module")
def table(spark, sf01):
    return CreditData(spark, sf01).stored_modelling_table(shared_path(spark, "tests", "modelling_table"))


@pytest.fixture(scope="module")
def arrays(table):
    rows = table.select(*KEY, "risk_class_3", *FEATURES).orderBy(*KEY).collect()
    x = np.array([[np.nan if r[c] is None else float(r[c]) for c in FEATURES] for r in rows])
    y = np.array([RISK_CLASSES.index(r.risk_class_3) for r in rows])
    keys = [(r.organization_number, r.period_year) for r in rows]
    return keys, x, y


def _prepared(x):
    med = np.array([np.median(col[~np.isnan(col)]) if (~np.isnan(col)).any() else 0.0 for col in x.T])
    filled = np.where(np.isnan(x), med, x)
    mean, sd = filled.mean(axis=0), filled.std(axis=0)
    sd[sd == 0] = 1.0
    return med, (filled - mean) / sd


def test_exact_medians_match_numpy(spark, table, arrays):
    _, x, _ = arrays
    med, _ = _prepared(x)
    got = {r.feature: r.median for r in Pre.exact_medians(table, FEATURES).collect()}
    assert np.allclose([got[f] for f in FEATURES], med, rtol=1e-12, atol=0)


def _probs(df, keys):
    rows = {(r.organization_number, r.period_year): [r[PROB_COLUMNS[c]] for c in RISK_CLASSES] for r in df.collect()}
    return np.array([rows[k] for k in keys])
