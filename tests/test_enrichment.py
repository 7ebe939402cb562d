"""Modelling table and its profiles against the plain two-step join and
against counts taken in Python from the collected table."""

import math
from collections import Counter

import pytest

from esgcredit.operators import profile as Q
from esgcredit.operators import statements as S
from esgcredit.plans import data_jobs as D
from esgcredit.plans.pipeline import CreditData
from esgcredit.presets import RATIO_COLUMNS


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def built(request, spark):
    base = request.getfixturevalue(request.param)
    d = CreditData(spark, base)
    return base, d, d.modelling_table.collect()


def _key(row):
    return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_one_pass_table_equals_ratio_table_join(built):
    _, d, rows = built
    two_step = S.enrich_panel(d.panel, d.ratio_table)
    assert d.modelling_table.columns == two_step.columns
    assert Counter(map(_key, rows)) == Counter(map(_key, two_step.collect()))
    assert len(rows) == d.panel.count()


def test_dataset_profile(spark, built):
    base, d, rows = built
    got = D.dataset_profile(spark, base).collect()[0]
    keys = Counter((r.organization_number, r.period_year) for r in rows)
    years = sorted({r.period_year for r in rows if r.period_year is not None})
    assert got.n_rows == len(rows)
    assert got.n_columns == len(d.modelling_table.columns)
    assert got.duplicate_rows == sum(n - 1 for n in keys.values())
    assert got.duplicate_check_passed == (got.duplicate_rows == 0)
    assert list(got.years) == years
    assert (got.min_year, got.max_year) == ((years[0], years[-1]) if years else (None, None))


def test_enrichment_coverage(spark, built):
    base, _, rows = built
    got = {r.column_name: r for r in D.enrichment_coverage(spark, base).collect()}
    present = lambda v: v is not None and not (isinstance(v, float) and math.isnan(v))
    with_any = sum(any(present(r[c]) for c in RATIO_COLUMNS) for r in rows)
    assert set(got) == set(RATIO_COLUMNS)
    for c in RATIO_COLUMNS:
        assert got[c].non_null_rate == pytest.approx(sum(present(r[c]) for r in rows) / len(rows))
        assert (got[c].rows_with_any_yf, got[c].rows_without_yf) == (with_any, len(rows) - with_any)


def test_enrichment_coverage_without_ratio_columns(spark):
    table = spark.createDataFrame([("a", 2024)], "organization_number string, period_year int")
    assert Q.enrichment_coverage(table).count() == 0


def test_profile_without_key_columns(spark):
    profile = Q.dataset_profile(spark.createDataFrame([(2020, "x"), (2021, None)], "period_year int, risk_class_3 string")).first()
    assert (profile.n_rows, profile.missing_required, profile.years) == (2, ["organization_number"], [2020, 2021])


def test_feature_set_missingness(spark):
    table = spark.createDataFrame([(1.0, None, 1), (float("nan"), None, 1), (2.0, 5.0, None), (3.0, None, 0)], "a double, b double, c int")
    found = {r.feature_set: tuple(r)[1:] for r in Q.feature_set_missingness(table, {"x": ["a", "b", "gone"], "y": ["c"], "z": ["gone"]}).collect()}
    assert found == {"x": (0.5, 0.25, 0.75), "y": (0.75, 0.75, 0.75), "z": (0.0, 0.0, 0.0)}
