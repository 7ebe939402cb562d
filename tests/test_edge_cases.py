"""Edge cases of the written rules, on small rows built here.

All identifiers, names and values below are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from esgcredit.operators import curation as C
from esgcredit.operators import evaluation as E
from esgcredit.operators import linking as L
from esgcredit.operators import panel as P
from esgcredit.operators import profile as Q
from esgcredit.operators import sampling as Smp
from esgcredit.operators import statements as S
from esgcredit.sources.feeds import feed_records
from esgcredit.sources.tables import FEED_SCHEMA, RUN_PREDICTIONS_SCHEMA, STATEMENT_LINES_SCHEMA

T0 = dt.datetime(2025, 1, 1)


def feed(spark, bodies):
    rows = [("f.json", i, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_envelopes_and_lists(spark):
    recs = feed_records(feed(spark, ['[{"a":1},7]', '{"Data":[],"items":[{"a":1}]}', '{"a":1}', '7', '{bad']))
    per_doc = {r.pos: r["count"] for r in recs.groupBy("pos").count().collect()}
    assert per_doc == {0: 1, 2: 1}


def test_issuer_key_falls_through_blank_spellings(spark):
    recs = feed_records(feed(spark, ['{"OrganizationNumber": " ", "issuerOrganizationNumber": " 007 ", "Name": "X"}']))
    assert [r.organization_number for r in C.resolve_aliases(recs).collect()] == ["007"]


def test_date_forms(spark):
    bodies = ['{"OrganizationNumber": "1", "RatingDate": "2024-03-01T10:00:00Z"}',
              '{"OrganizationNumber": "2", "RatingDate": "2024-03-01T10:00:00.5Z"}',
              '{"OrganizationNumber": "3", "RatingDate": "2024-02-30"}',
              '{"OrganizationNumber": "4", "RatingDate": "", "Date": "2024-03-01T10:00:00.123456"}',
              '{"OrganizationNumber": "5", "RatingDate": "n/a", "Date": "2024-03-01"}']
    got = {r.organization_number: r.order_date for r in C.normalize_dates(feed_records(feed(spark, bodies))).collect()}
    assert got == {"1": dt.datetime(2024, 3, 1, 10), "2": None, "3": None,
                   "4": dt.datetime(2024, 3, 1, 10, 0, 0, 123456), "5": None}


def test_step_zero_number_is_skipped_but_text_zero_kept(spark):
    bodies = ['{"OrganizationNumber": "1", "LongTerm_CQS_SII": 0, "ShortTerm_CQS_SII": 2}',
              '{"OrganizationNumber": "2", "LongTerm_CQS_SII": "0", "ShortTerm_CQS_SII": 2}',
              '{"OrganizationNumber": "3", "LongTerm_CQS_SII": 3.0}']
    got = {r.organization_number: r.rating_normalized for r in C.harmonize_ratings(feed_records(feed(spark, bodies))).collect()}
    assert got == {"1": "2", "2": "0", "3": "3.0"}


def test_numeric_coercion(spark):
    body = ('{"OrganizationNumber": "1", "Revenue": "1,5", "BookValue": "n/a", "Scope1": "NaN", "Scope2Location": " 12 ",'
            ' "EnterpriseValue": 1e6, "CarbonTarget": 2.9, "IsListed": -0.9, "FossilFuelSector": true,'
            ' "ReportBiodiversity": "1.0"}')
    r = C.coerce_numerics(feed_records(feed(spark, [body]))).first()
    assert (r.Revenue, r.BookValue, r.Scope1, r.Scope2Location, r.EnterpriseValue) == (None, None, None, 12.0, 1e6)
    assert (r.CarbonTarget, r.IsListed, r.FossilFuelSector, r.ReportBiodiversity) == (2, 0, None, 1)


def test_period_year(spark):
    bodies = ['{"To": "n/a", "From": "2023-01-01"}', '{"To": "FY2023"}', '{"to": " 2021-06-30 "}']
    got = sorted((r.pos, r.period_year) for r in C.derive_period_year(feed_records(feed(spark, bodies))).collect())
    assert got == [(0, 2023), (1, None), (2, 2021)]


def test_newer_rating_without_step_wins(spark):
    bodies = ['{"OrganizationNumber": "9", "RatingDate": "2023-05-01", "LongTerm_CQS_SII": 2, "Rating": "A"}',
              '{"OrganizationNumber": "9", "RatingDate": "2024-05-01", "Rating": "BBB"}']
    latest = C.latest_rating(feed_records(feed(spark, bodies))).first()
    assert (latest.rating_symbol, latest.rating_normalized) == ("BBB", None)
    esg = feed_records(feed(spark, ['{"OrganizationNumber": "9", "To": "2023-12-31", "Revenue": 1}']))
    rating = feed_records(feed(spark, bodies))
    assert C.curated_rows(esg, rating, strict=True).count() == 0
    assert C.curated_rows(esg, rating, strict=False).count() == 1


def _curated_row(spark, **kw):
    base = {c: None for c in C.CURATED_COLUMNS}
    base.update({"OrganizationNumber": "1", "siI_RatingNormalized": "2", "To": "2023-12-31", "From": "2023-01-01",
                 "BookValueDebt": "10", "BookValueEquity": "5", "TotalGHGEmission": "1", "Revenue": "4"})
    base.update(kw)
    schema = ", ".join(f"`{c}` string" for c in C.CURATED_COLUMNS)
    return spark.createDataFrame([tuple(base[c] for c in C.CURATED_COLUMNS)], schema)


def test_gate_reports_all_failures_in_order(spark):
    row = P.gated_rows(_curated_row(spark, BookValueEquity="0", Revenue="")).first()
    assert row.missing == ["BookValueEquity", "Revenue"] and row.passed is False
    row = P.gated_rows(_curated_row(spark, BookValueEquity="-3")).first()
    assert row.passed is True


def test_risk_classes(spark):
    df = spark.createDataFrame([("0",), ("2",), ("3",), ("6",), ("7",), ("3.0",), ("3.5",)], "rating_normalized string")
    got = {r.rating_normalized: r.risk_class_3 for r in P.map_risk_class(df).collect()}
    assert got == {"0": None, "2": "Investment Grade Low Risk", "3": "Investment Grade High Risk", "6": "High Yield",
                   "7": None, "3.0": "Investment Grade High Risk", "3.5": None}


def test_board_share(spark):
    rows = _curated_row(spark, FemaleBoard="0", MaleBoard="0").unionByName(
        _curated_row(spark, FemaleBoard="2", MaleBoard="6"))
    shares = sorted((r.female_board_share for r in rows.select(*P.typed_features()).collect()),
                    key=lambda v: (v is not None, v))
    assert shares == [None, 0.25]


def test_dedup_keeps_greatest_period_end(spark):
    cols = ["received_at", "file_name", "pos", "item", "organization_number", "period_year", "period_to", "tag"]
    rows = [(T0, "a", 0, 0, "1", 2023, "2023-06-30", "X"), (T0, "a", 1, 0, "1", 2023, "2023-12-31", "Y"),
            (T0, "a", 2, 0, "1", 2023, "2023-12-31", "Z")]
    df = spark.createDataFrame(rows, "received_at timestamp, file_name string, pos int, item int, "
                                     "organization_number string, period_year int, period_to string, tag string")
    out = P.dedup_issuer_year(df.select(*cols)).first()
    assert (out.tag, out.surplus) == ("Z", 2)


def test_statement_alias_blocking_and_ratios(spark):
    d = dt.date(2023, 12, 31)
    rows = [("T", "income_statement", d, "Operating Income", None), ("T", "income_statement", d, "EBIT", 10.0),
            ("T", "income_statement", d, "Interest Expense", -10.0),
            ("U", "balance_sheet", d, "Current Assets", 200.0), ("U", "balance_sheet", d, "Current Liabilities", 100.0),
            ("U", "income_statement", d, "Operating Income", 50.0), ("U", "income_statement", d, "Interest Expense", -10.0)]
    lines = spark.createDataFrame(rows, STATEMENT_LINES_SCHEMA)
    items = {(r.ticker, r.measure): r.value for r in S.statement_items(lines).collect()}
    assert items[("T", "operating_income")] is None
    ratios = {r.ticker: r for r in S.financial_ratios(lines).collect()}
    assert ratios["U"].yf_quick_ratio == 2.0 and ratios["U"].yf_interest_coverage == 5.0


def test_link_score_example(spark):
    rows = [(1, "9", "Nord Bank AB", T0, None, [("NB.OL", "NORD BANK", "OSL", "EQUITY"), ("NB.ST", "NORD BANK", "STO", "")])]
    sr = spark.createDataFrame(rows, "search_id long, organization_number string, issuer_name string, searched_at timestamp, "
                                     "error string, candidates array<struct<symbol:string, shortname:string, "
                                     "exchange:string, quote_type:string>>")
    got = [(r.position, r.score, r.eligible) for r in L.link_scores(sr).orderBy("position").collect()]
    assert got == [(0, 164, True), (1, 106, True)]


def test_class_balance_thresholds_are_strict(spark):
    labels = ["a"] * 60 + ["b"] * 25 + ["c"] * 15
    df = spark.createDataFrame([(x,) for x in labels], "risk_class_3 string")
    assert {r.imbalanced for r in Q.class_balance(df).collect()} == {False}
    labels = ["a"] * 188 + ["b"] * 157 + ["c"] * 37
    out = {r.risk_class_3: r for r in Q.class_balance(spark.createDataFrame([(x,) for x in labels], "risk_class_3 string")).collect()}
    assert [round(out[k].weight, 6) for k in "abc"] == [0.677305, 0.811040, 3.441441]
    assert out["a"].imbalanced is True


def _preds(spark, rows):
    return spark.createDataFrame(rows, RUN_PREDICTIONS_SCHEMA)


HY, HR, LR = "High Yield", "Investment Grade High Risk", "Investment Grade Low Risk"


def test_metrics_from_published_matrix(spark):
    matrix = {(HY, HY): 3, (HY, HR): 3, (HY, LR): 1, (HR, HR): 26, (HR, LR): 6, (LR, HR): 4, (LR, LR): 34}
    rows, i = [], 0
    for (t, p), n in matrix.items():
        for _ in range(n):
            rows.append(("run_2026-01-01_esg_only_naive_bayes_grouped", 42, i, t, p, 0.2, 0.3, 0.5))
            i += 1
    m = E.classification_metrics(_preds(spark, rows)).first()
    got = [round(x, 6) for x in (m.accuracy, m.precision_macro, m.recall_macro, m.f1_macro, m.f1_weighted)]
    assert got == [0.818182, 0.872382, 0.711936, 0.753586, 0.811803]


def test_reclassification_example(spark):
    a = "run_2026-01-01_financial_enriched_random_forest_grouped"
    b = "run_2026-01-01_esg_financial_enriched_random_forest_grouped"
    rows = []
    for seed in (0, 1):  # two seeds make these repeated-seed runs
        rows += [(a, seed, 1, HY, HY, 1.0, 0.0, 0.0), (a, seed, 2, LR, LR, 0.0, 0.0, 1.0), (a, seed, 3, LR, LR, 0.0, 0.0, 1.0),
                 (b, seed, 1, HY, LR, 0.0, 0.0, 1.0), (b, seed, 2, LR, HR, 0.0, 1.0, 0.0), (b, seed, 4, HY, HY, 1.0, 0.0, 0.0)]
    r = E.reclassification(_preds(spark, rows)).where("seed = 0").first()
    assert (r.n_compared, r.dropped_due_to_misalignment, r.total_reclassified, r.hy_to_ig, r.ig_to_hy) == (2, 2, 2, 1, 0)


def test_auc_and_roc_curve_agree(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        t = [HY, HR, LR][i % 3]
        s = [rnd.randint(0, 5) + (4 if t == c else 0) for c in (HY, HR, LR)]
        tot = sum(s)
        rows.append(("run_2026-01-01_esg_only_xgboost_grouped", 42, i, t, HY, s[0] / tot, s[1] / tot, s[2] / tot))
    preds = _preds(spark, rows)
    auc = E.roc_auc_ovr(preds).first()
    curve = E.roc_curve(preds).orderBy("class_label", "point_no").collect()
    for cls, col in ((HY, "auc_high_yield"), (HR, "auc_investment_grade_high_risk"), (LR, "auc_investment_grade_low_risk")):
        pts = [(r.fpr, r.tpr) for r in curve if r.class_label == cls]
        area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
        assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
        assert math.isclose(area, auc[col], rel_tol=1e-12)
        # Brute-force Mann-Whitney count.
        pos = [r[5 + (HY, HR, LR).index(cls)] for r in rows if r[3] == cls]
        neg = [r[5 + (HY, HR, LR).index(cls)] for r in rows if r[3] != cls]
        wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
        assert math.isclose(wins / (len(pos) * len(neg)), auc[col], rel_tol=1e-12)


def test_seed_summary_single_value_has_zero_std(spark):
    rows = [("run_2026-01-01_esg_only_naive_bayes_grouped", s, 1, HY, HY, 1.0, 0.0, 0.0) for s in (0, 1)]
    rows.append(("run_2026-01-01_esg_only_naive_bayes_grouped", 0, 2, LR, LR, 0.0, 0.0, 1.0))
    out = E.seed_summary(_preds(spark, rows)).first()
    assert out.n_seeds == 2 and out.accuracy_std == 0.0


def test_largest_remainder_quotas():
    assert Smp.largest_remainder({HY: 37, HR: 157, LR: 188}, Smp.test_count(382, 0.2)) == {HY: 7, HR: 32, LR: 38}


@pytest.mark.parametrize("seed", [0, 42])
def test_splits_are_exact_and_disjoint(spark, seed):
    rows = [(f"org{i % 97}", 2000 + i % 7, [HY, HR, LR][i % 5 % 3]) for i in range(679)]
    table = spark.createDataFrame(rows, "organization_number string, period_year int, risk_class_3 string") \
        .dropDuplicates(["organization_number", "period_year"])
    n = table.count()
    strat = Smp.stratified_split(table, seed).join(table, ["organization_number", "period_year"])
    assert strat.count() == n
    assert strat.where("is_test").count() == math.ceil(0.2 * n)
    grouped = Smp.grouped_split(table, seed)
    sides = grouped.groupBy("organization_number").agg(F.countDistinct("is_test").alias("k"))
    assert sides.where("k > 1").count() == 0
    groups = table.select("organization_number").distinct().count()
    assert grouped.where("is_test").select("organization_number").distinct().count() == math.ceil(0.2 * groups)
    again = Smp.stratified_split(table.repartition(3), seed)
    assert sorted(again.collect()) == sorted(Smp.stratified_split(table, seed).collect())


def test_oversample_balances_classes(spark):
    rows = [(f"o{i}", 2020, HY if i < 10 else LR) for i in range(50)]
    train = spark.createDataFrame(rows, "organization_number string, period_year int, risk_class_3 string")
    out = Smp.random_oversample(train, seed=3)
    counts = {r.risk_class_3: r["count"] for r in out.groupBy("risk_class_3").count().collect()}
    assert counts == {HY: 40, LR: 40}
    keys = {(r.organization_number, r.risk_class_3) for r in train.collect()}
    assert all((r.organization_number, r.risk_class_3) in keys for r in out.where("synthetic").collect())


def test_repeated_json_keys_and_long_numbers(spark):
    """Made-up document: one key occurs twice, one issuer number has twenty digits."""
    from esgcredit.functions.jsontext import text_col, with_fields
    from esgcredit.sources.feeds import feed_records
    body = '[{"Name": "a", "Name": "b", "OrganizationNumber": 12345678901234567890}, {"Name": "c", "OrganizationNumber": 3.0}]'
    feed = spark.createDataFrame([("f", 0, None, body)], "file_name string, pos int, received_at timestamp, body string")
    rows = with_fields(feed_records(feed), ["Name", "OrganizationNumber"]).select(text_col("Name"), text_col("OrganizationNumber")).collect()
    assert sorted(map(tuple, rows)) == [("b", "12345678901234567890"), ("c", "3.0")]


def test_calls_keep_their_own_results(spark, data_root):
    import os
    from esgcredit.plans import data_jobs
    first = data_jobs.quality_funnel(spark, os.path.join(data_root, "sf0.001"))
    before = first.collect()
    data_jobs.quality_funnel(spark, os.path.join(data_root, "sf0.01"))
    assert first.collect() == before


def test_lists_beyond_the_size_of_one_variant(spark):
    """Made-up deliveries of about 140 MB, bare and in an envelope, lose no record."""
    from esgcredit.sources.feeds import feed_scan_stats
    record = F.concat(F.lit('{"OrganizationNumber": "1", "Name": "'), F.repeat(F.lit("x"), (F.col("id") + 1_000_000).cast("int")), F.lit('"}'))
    listed = F.concat(F.lit("["), F.array_join(F.array_repeat(record, 140), ","), F.lit(", 7]"))
    for body in (listed, F.concat(F.lit('{"n": 1, "Items": '), listed, F.lit("}"))):
        docs = spark.range(1).select(F.lit("f").alias("file_name"), F.lit(0).alias("pos"), F.lit(T0).alias("received_at"), body.alias("body"))
        stats = feed_scan_stats(docs).first()
        assert (stats.records, stats.unparsable, stats.no_record) == (140, 0, 0)
    assert feed_records(docs).select("item", F.length("record").alias("n")).where("n > 1000000").count() == 140


def test_record_texts_keep_their_keys_and_strings_stay_strings(spark):
    """Made-up deliveries: a string that holds a list isn't an envelope, at any size."""
    from esgcredit.sources import feeds
    bodies = ['[{"b": 1, "OrganizationNumber": "x", "a": 2}, 3, "{}"]', '{"Data": "[{\\"a\\":1}]", "b": 2}',
              '{"z": 1, "Data": {"q": 1}, "items": [{"d": 1, "c": [2]}, "{\\"t\\":1}"]}']
    docs = feed(spark, bodies)
    rows = sorted((r.pos, r.item, r.record.replace(" ", "")) for r in feed_records(docs).collect())
    assert rows == [(0, 0, '{"b":1,"OrganizationNumber":"x","a":2}'), (1, 0, '{"Data":"[{\\"a\\":1}]","b":2}'), (2, 0, '{"d":1,"c":[2]}')]
    large = docs.select("pos", F.posexplode(feeds._elements_of_large(F.col("body"))).alias("item", "rec")).select("pos", "item", F.to_json("rec").alias("t"))
    usual = feed_records(docs, texts=False).select("pos", "item", F.to_json("rec").alias("t"))
    assert sorted(map(tuple, large.collect())) == sorted(map(tuple, usual.collect()))
