"""The file-based build gives the same table as the direct one, but for tickers that it fills in."""

import os

import pytest
from pyspark.sql import functions as F

from esgcredit.operators import linking
from esgcredit.plans.dataset_build import build_modelling_dataset
from esgcredit.plans.pipeline import CreditData
from esgcredit.operators.panel import PANEL_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_build_through_files(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    direct = CreditData(spark, path).modelling_table.cache()
    built = build_modelling_dataset(spark, path).cache()
    assert built.schema.simpleString() == direct.schema.simpleString()
    text = lambda df: sorted(map(repr, df.select(*PANEL_COLUMNS).collect()))
    assert text(built) == text(direct)
    key = ["organization_number", "period_year"]
    linked = lambda df: df.where(F.col("yahoo_ticker").isNotNull()).select(*key)
    assert linked(direct).exceptAll(linked(built)).isEmpty()
    t = CreditData(spark, path).tables
    filled = linking.apply_exchange_suggestions(t.ticker_map, t.search_results).drop("outcome")
    filled = linking.apply_ticker_shortlist(filled, t.search_results)
    want = {}
    for r in sorted(filled.collect(), key=lambda r: r.entry_no):
        if (r.yahoo_ticker or "").strip():
            want[r.organization_number.strip()] = r.yahoo_ticker.strip()
    assert all(r.yahoo_ticker == want.get(r.organization_number) for r in built.collect())
