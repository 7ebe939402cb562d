"""Point-in-time labels against a plain-Python as-of lookup."""

import bisect
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

import brute_force as B
from esgcredit.operators.as_of import label_as_of_period
from esgcredit.plans import data_jobs as D

PANEL_SCHEMA = "organization_number string, period_year int, period_to string, rating_normalized int, risk_class_3 string"
HISTORY_SCHEMA = ("organization_number string, change_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                  "rating_normalized string, rating_symbol string, rating_agency string, previous_normalized string")


def _expected(panel_rows, history_rows, classes):
    by_org = {}
    for h in history_rows:
        by_org.setdefault(h["organization_number"], []).append(h)
    for items in by_org.values():
        items.sort(key=lambda h: h["valid_from"])
    want = Counter()
    for p in panel_rows:
        parsed = B.order_date(p["period_to"])
        end = parsed.date() if parsed else date(p["period_year"], 12, 31)
        cutoff = datetime.combine(end + timedelta(days=1), datetime.min.time())
        items = by_org.get(p["organization_number"], [])
        i = bisect.bisect_left([h["valid_from"] for h in items], cutoff)
        h = items[i - 1] if i else None
        step = B.whole(h["rating_normalized"]) if h else None
        cls = classes.get(step)
        want[(p["organization_number"], p["period_year"], p["period_to"], end, p["rating_normalized"],
              p["risk_class_3"], h and h["valid_from"], h and h["rating_normalized"], h and h["rating_symbol"],
              h and h["rating_agency"], cls, cls is not None and cls != p["risk_class_3"])] += 1
    return want


CLASSES = {1: "a", 2: "a", 3: "b", 4: "c"}


def test_as_of_edge_cases(spark):
    # Made-up issuers and ratings for the test.
    panel = spark.createDataFrame([
        ("A", 2019, "2019-12-31", 4, "c"),   # rating from the last day's afternoon applies
        ("A", 2020, "2020-06-30", 4, "c"),   # change at 2020-07-01 00:00 does not
        ("A", 2021, None, 4, "c"),           # no period end: 31 December
        ("A", 2022, "not a date", 4, "c"),   # unparsable end: 31 December
        ("B", 2018, "2018-12-31", 1, "a"),   # issuer rated only later
        ("C", 2020, "2020-12-31", 3, "b"),   # issuer never rated
    ], PANEL_SCHEMA)
    ts = datetime.fromisoformat
    history = spark.createDataFrame([
        ("A", 1, ts("2019-12-31T15:00:00"), ts("2020-07-01T00:00:00"), "1", "AA", "x", None),
        ("A", 2, ts("2020-07-01T00:00:00"), ts("2021-03-01T00:00:00"), "3", "BBB", "x", "1"),
        ("A", 3, ts("2021-03-01T00:00:00"), None, " 4 ", "B", "y", "3"),
        ("B", 1, ts("2019-01-01T00:00:00"), None, "1", "AA", "x", None),
    ], HISTORY_SCHEMA)
    rows = {(r.organization_number, r.period_year): r
            for r in label_as_of_period(panel, history, CLASSES).collect()}
    assert len(rows) == 6
    assert rows[("A", 2019)].as_of_rating_symbol == "AA"
    assert rows[("A", 2019)].label_differs is True
    assert rows[("A", 2020)].as_of_rating_symbol == "AA"
    assert rows[("A", 2021)].period_end == date(2021, 12, 31)
    assert rows[("A", 2021)].as_of_rating_symbol == "B"
    assert rows[("A", 2021)].as_of_risk_class_3 == "c"
    assert rows[("A", 2021)].label_differs is False
    assert rows[("A", 2022)].period_end == date(2022, 12, 31)
    assert rows[("B", 2018)].as_of_valid_from is None
    assert rows[("B", 2018)].label_differs is False
    assert rows[("C", 2020)].as_of_rating_symbol is None


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_label_as_of_period_matches_python(spark, base):
    from esgcredit.plans.pipeline import CreditData
    from esgcredit.operators.curation import rating_history
    from esgcredit.presets import RISK_CLASS_BY_STEP
    d = CreditData(spark, base)
    panel_rows = [r.asDict() for r in d.panel.collect()]
    history_rows = [r.asDict() for r in rating_history(d.rating_records).collect()]
    want = _expected(panel_rows, history_rows, RISK_CLASS_BY_STEP)
    got = Counter(tuple(r) for r in D.label_as_of_period(spark, base).collect())
    assert got == want
    assert sum(want.values()) == len(panel_rows) > 0
