"""Feed curation jobs against a record-by-record Python version of the rules."""

import json
from collections import Counter

import pytest

import brute_force as B
from esgcredit.plans import data_jobs as D
from esgcredit.sources.tables import read_table


def _feed_rows(spark, base, name):
    df = read_table(spark, base, name).select("file_name", "pos", "received_at", "body")
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def data(request, spark):
    base = request.getfixturevalue(request.param)
    rating = B.records(_feed_rows(spark, base, "rating_feed"))
    esg = B.records(_feed_rows(spark, base, "esg_feed"))
    return base, rating, esg


def _as_value(v):
    """JSON value with every number as a float, for value comparison."""
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dict):
        return {k: _as_value(x) for k, x in v.items()}
    return [_as_value(x) for x in v]


def test_feed_scan_matches_record_unwrapping(spark, data):
    base, rating, _ = data
    got = Counter((r.file_name, r.pos, r.item, json.dumps(_as_value(json.loads(r.record)), sort_keys=True))
                  for r in D.feed_scan(spark, base).collect())
    want = Counter((f, p, i, json.dumps(_as_value(B.plain(rec)), sort_keys=True)) for f, p, i, _, rec in rating)
    assert got == want


def test_harmonize_ratings(spark, data):
    base, rating, _ = data
    cols = ["file_name", "pos", "item", "organization_number", "rating_symbol", "rating_normalized",
            "rating_agency", "rating_date"]
    got = Counter(tuple(r) for r in D.harmonize_ratings(spark, base).select(*cols).collect())
    want = Counter(tuple(h[c] for c in cols) for h in B.harmonized(rating))
    assert got == want


def test_latest_rating(spark, data):
    base, rating, _ = data
    got = {r.organization_number: (r.rating_symbol, r.rating_normalized, r.rating_agency, r.rating_date, r.order_date)
           for r in D.latest_rating(spark, base).collect()}
    want = {org: (h["rating_symbol"], h["rating_normalized"], h["rating_agency"], h["rating_date"], h["order_date"])
            for org, h in B.latest(rating).items()}
    assert got == want


def test_curate_rated_esg_lenient(spark, data):
    base, rating, esg = data
    got = Counter(tuple(r) for r in D.curate_rated_esg(spark, base).collect())
    want = Counter(tuple(row[c] for c in ["OrganizationNumber", "Name", "From", "To", "siI_Rating",
                                          "siI_RatingNormalized", "siI_RatingCompany", "ratingDate", *B.FEATURES])
                   for row in B.curated(esg, rating))
    assert got == want


def test_labelled_panel(spark, data):
    base, rating, esg = data
    got = {(r.organization_number, r.period_year): (r.risk_class_3, r.period_to)
           for r in D.build_labelled_panel(spark, base).collect()}
    want = {k: (cls, row["To"]) for k, (cls, row) in B.panel(esg, rating).items()}
    assert got == want


def test_panel_has_unique_keys(spark, sf01):
    panel = D.build_labelled_panel(spark, sf01)
    assert panel.count() == panel.select("organization_number", "period_year").distinct().count()


def test_curation_funnel(spark, data):
    base, rating, esg = data
    got = D.curation_funnel(spark, base).collect()[0].asDict()
    rated = {h["organization_number"] for h in B.harmonized(rating)}
    esg_orgs = [B.issuer(rec) for *_, rec in esg]
    want = {"ratings_rows_raw": len(rating), "esg_rows_raw": len(esg), "rated_orgs": len(rated),
            "rated_orgs_with_esg": len(rated & {o for o in esg_orgs if o is not None}),
            "matched_rows_before_target_filter": sum(o in rated for o in esg_orgs if o is not None),
            "final_rows": len(B.curated(esg, rating))}
    assert got == want


def test_quality_funnel(spark, data):
    base, rating, esg = data
    got = D.quality_funnel(spark, base).collect()[0].asDict()
    rows = B.curated(esg, rating)
    labelled = Counter()
    for row in rows:
        year = B.year_of([row["To"], row["From"]])
        if not B.gate(row) and B.CLASS.get(B.whole(row["siI_RatingNormalized"])) is not None:
            labelled[(row["OrganizationNumber"], year)] += 1
    with_target = sum(bool(B.strip(r["siI_RatingNormalized"])) for r in rows)
    want = {"rows_input": len(rows), "rows_with_non_null_target": with_target,
            "target_share": with_target / len(rows) if rows else 0.0,
            "rows_after_required_fields": sum(not B.gate(r) for r in rows),
            "duplicate_issuer_year_keys": sum(n - 1 for n in labelled.values()),
            "rows_after_dedup": len(B.panel(esg, rating))}
    assert got == pytest.approx(want)


def _nulls_first(v):
    return (v is not None, v or "")


def test_rating_history(spark, data):
    base, rating, _ = data
    per_time = {}
    for h in B.harmonized(rating):
        od = B.order_date(h["date_text"])
        if od is None:
            continue
        rank = (B.arrival((h["file_name"], h["pos"], h["item"], h["received_at"])),
                *[_nulls_first(h[c]) for c in ("rating_normalized", "rating_symbol", "rating_agency")])
        key = (h["organization_number"], od)
        if key not in per_time or rank > per_time[key][0]:
            per_time[key] = (rank, h)
    by_org = {}
    for (org, od), (_, h) in per_time.items():
        by_org.setdefault(org, []).append((od, h))
    want = Counter()
    for org, items in by_org.items():
        items.sort(key=lambda x: x[0])
        changes = []
        for i, (od, h) in enumerate(items):
            if i == 0 or B.strip(h["rating_normalized"]) != B.strip(items[i - 1][1]["rating_normalized"]):
                prev = items[i - 1][1]["rating_normalized"] if i else None
                changes.append([od, h["rating_normalized"], h["rating_symbol"], h["rating_agency"], prev])
        for n, (od, rn, rs, ra, prev) in enumerate(changes):
            until = changes[n + 1][0] if n + 1 < len(changes) else None
            want[(org, n + 1, od, until, rn, rs, ra, prev)] += 1
    got = Counter(tuple(r) for r in D.rating_history(spark, base).collect())
    assert got == want
    assert sum(want.values()) > 0


def _best_esg(esg, rating):
    rated, best = {h["organization_number"] for h in B.harmonized(rating)}, {}
    for f, p, i, ts, rec in esg:
        org = B.issuer(rec)
        if org in rated:
            date = B.order_date(B.first_truthy(rec, ("To", "to", "From", "from")))
            filled = sum(bool(B.strip(B.text(rec.get(k)))) for k in B.FEATURES)
            best[org] = max(best.get(org, ()), (filled, date is not None, str(date), B.arrival((f, p, i, ts)), date))
    return best


def test_best_esg_record(spark, data):
    base, rating, esg = data
    want = {org: (at[1], at[2], at[3], filled, date) for org, (filled, _, _, at, date) in _best_esg(esg, rating).items()}
    assert {r[0]: tuple(r)[1:] for r in D.best_esg_record(spark, base).collect()} == want


def test_curated_per_issuer(spark, data):
    base, rating, esg = data
    winners = {(org, at) for org, (_, _, _, at, _) in _best_esg(esg, rating).items()}
    want = {row["OrganizationNumber"]: (row["Name"], row["To"], row["siI_RatingNormalized"], row["Revenue"])
            for row in B.curated(esg, rating, keep_arrival=True) if (row["OrganizationNumber"], row["_arrival"]) in winners}
    rows = D.curate_rated_esg_per_issuer(spark, base).collect()
    assert len(rows) == len(want)
    assert {r.OrganizationNumber: (r.Name, r.To, r.siI_RatingNormalized, r.Revenue) for r in rows} == want


def test_gate_positions_and_examples(spark, data):
    base, rating, esg = data
    rows = sorted(B.curated(esg, rating, keep_arrival=True), key=lambda r: r["_arrival"])
    want = {k: (r["OrganizationNumber"], r["To"], B.gate(r)) for k, r in enumerate(rows) if B.strip(r["siI_RatingNormalized"])}
    got = {r.ord: r for r in D.required_field_gate(spark, base).collect()}
    assert {k: r.passed for k, r in got.items()} == {k: not missing for k, (_, _, missing) in want.items()}
    assert Counter((r.OrganizationNumber, r.To, *r.missing) for r in got.values()) == Counter((o, t, *m) for o, t, m in want.values())
    failing = sorted((o, t or "", k) for k, (o, t, m) in want.items() if m)[:20]
    assert [(r.rank, r.OrganizationNumber, r.To or "") for r in D.reject_examples(spark, base).orderBy("rank").collect()] == [
        (n, o, t) for n, (o, t, _) in enumerate(failing, start=1)]


def test_duplicate_keys(spark, data):
    base, rating, esg = data
    keys = Counter((r["OrganizationNumber"], B.year_of([r["To"], r["From"]])) for r in B.curated(esg, rating)
                   if not B.gate(r) and B.whole(r["siI_RatingNormalized"]) in B.CLASS)
    want = {(o, y, f"{o}-{y}", n - 1) for (o, y), n in keys.items() if n > 1}
    assert {tuple(r) for r in D.duplicate_keys(spark, base).collect()} == want
