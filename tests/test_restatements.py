"""Changed ESG figures against plain Python."""

import brute_force as B
import pytest

from esgcredit.operators.restatements import esg_restatements
from esgcredit.presets import ESG_FEATURES
from esgcredit.sources.tables import Tables

COLUMNS = ["file_name", "pos", "received_at", "body"]


def _expected(rows):
    versions = {}
    for file_name, pos, item, received_at, rec in B.records(set(rows)):
        issuer, year = B.issuer(rec), B.year_of([B.text(rec.get(k)) for k in ("To", "to", "From", "from")])
        if issuer is not None and year is not None:
            versions.setdefault((issuer, year), []).append(((received_at, file_name, pos, item), rec))
    out = {}
    for key, found in versions.items():
        found = [rec for _, rec in sorted(found, key=lambda pair: pair[0])]
        for name, _, kind in ESG_FEATURES:
            values = [(B.number if kind == "measure" else B.flag)(B.text(rec.get(name))) for rec in found]
            first = next((v for v in values if v is not None), None)
            last = values[-1]
            if first is not None and last != first:
                out[(*key, name)] = (len(found), first, last, (last - first) / abs(first) if last is not None and first else None)
    return out


def _found(rows):
    return {(r.organization_number, r.period_year, r.feature):
            (r.versions, r.first_value, r.last_value, r.relative_change) for r in rows}


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_restatements_match_python(spark, folder, request):
    feed = Tables(spark, request.getfixturevalue(folder)).esg_feed.select(COLUMNS)
    rows = esg_restatements(feed).collect()
    assert len(_found(rows)) == len(rows)
    assert _found(rows) == _expected([tuple(r) for r in feed.collect()])


def test_withdrawn_and_repeated_figures(spark):
    # Records made up for this test.
    body = '{{"OrganizationNumber": "1-2", "To": "2023-12-31", "Revenue": {}, "Scope1": {}}}'
    rows = [("a", 0, "2024-01-01", body.format(100, "null")), ("a", 0, "2024-01-01", body.format(100, "null")),
            ("b", 0, "2024-02-01", body.format(120, 5)), ("c", 0, "2024-03-01", body.format('"n/a"', 5))]
    feed = spark.createDataFrame(rows, COLUMNS).selectExpr("file_name", "pos", "cast(received_at as timestamp) received_at", "body")
    assert _found(esg_restatements(feed).collect()) == {("1-2", 2023, "Revenue"): (3, 100.0, None, None)}
    assert esg_restatements(feed.limit(0)).isEmpty()
