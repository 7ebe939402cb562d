"""Plain-Python versions of the feed curation rules, used only by tests.

They follow the written rules one record at a time with ``json.loads`` and
serve as an independent check of the Spark jobs on small tables.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

ENVELOPE = ("Data", "data", "Items", "items", "Results", "results")
ISSUER = ("OrganizationNumber", "organizationNumber", "IssuerOrganizationNumber", "issuerOrganizationNumber")
FEATURES = ("EnterpriseValue", "Revenue", "BookValue", "BookValueEquity", "BookValueDebt", "TotalGHGEmission",
            "Scope1", "Scope2Location", "FemaleBoard", "MaleBoard", "CarbonTarget", "HighImpactClimateSector",
            "FossilFuelSector", "ReportBiodiversity", "NegativeAffectBiodiversity", "ExpControversialWeapons",
            "ExpControversialProducts", "ExpDebtCollectionOrLoans", "IsListed", "IsConsolidatedCorpAccount")
MEASURES = FEATURES[:10]


class Num(str):
    """A JSON number kept as its text."""


def loads(text):
    return json.loads(text, parse_float=Num, parse_int=Num)


def records(rows):
    """rows: iterable of (file_name, pos, received_at, body)."""
    out = []
    for file_name, pos, received_at, body in rows:
        try:
            doc = loads(body)
        except (ValueError, TypeError):
            continue
        if isinstance(doc, list):
            items = doc
        elif isinstance(doc, dict):
            items = None
            for k in ENVELOPE:
                if k in doc and isinstance(doc[k], list):
                    items = doc[k]
                    break
            if items is None:
                items = [doc]
        else:
            items = []
        objs = [x for x in items if isinstance(x, dict)]
        for i, rec in enumerate(objs):
            out.append((file_name, pos, i, received_at, rec))
    return out


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def truthy(v):
    if v is None or v is False:
        return False
    if isinstance(v, Num):
        return float(v) != 0.0
    if isinstance(v, (str, list, dict)):
        return len(v) > 0
    return True


def first_truthy(rec, keys):
    for k in keys:
        if k in rec and truthy(rec[k]):
            return text(rec[k])
    return None


_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def strip(s):
    return None if s is None else s.strip(_WS)


def issuer(rec):
    for k in ISSUER:
        t = strip(text(rec.get(k)))
        if t:
            return t
    return None


_FORMS = (r"\d{4}-\d{2}-\d{2}", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}",
          r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z")


def order_date(s):
    if s is None:
        return None
    t = strip(s)
    for form in _FORMS:
        if re.fullmatch(form, t, flags=re.ASCII):
            t2 = t.rstrip("Z").replace("T", " ")
            fmt = "%Y-%m-%d" if len(t2) == 10 else ("%Y-%m-%d %H:%M:%S.%f" if "." in t2 else "%Y-%m-%d %H:%M:%S")
            try:
                return datetime.strptime(t2, fmt)
            except ValueError:
                return None
    return None


def number(s):
    if s is None:
        return None
    t = strip(s)
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t, flags=re.ASCII):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def whole(s):
    v = number(s)
    if v is None or v != math.floor(v):
        return None
    return int(v)


def flag(s):
    v = number(s)
    return None if v is None else int(v)


def arrival(r):
    return (r[3], r[0], r[1], r[2])


def harmonized(rating_recs):
    out = []
    for f, p, i, ts, rec in rating_recs:
        org = issuer(rec)
        if org is None:
            continue
        out.append(dict(file_name=f, pos=p, item=i, received_at=ts, organization_number=org,
                        rating_symbol=first_truthy(rec, ("LongTermIDR", "ShortTermIDR", "Rating")),
                        rating_normalized=first_truthy(rec, ("LongTerm_CQS_SII", "ShortTerm_CQS_SII",
                                                             "LongTerm_CQS_CRDIV", "ShortTerm_CQS_CRDIV")),
                        rating_agency=first_truthy(rec, ("RatingCompany", "ratingCompany")),
                        rating_date=first_truthy(rec, ("RatingDate", "Date")),
                        date_text=first_truthy(rec, ("RatingDate", "Date", "To", "to"))))
    return out


def latest(rating_recs):
    best = {}
    for h in harmonized(rating_recs):
        od = order_date(h["date_text"])
        key = (od is not None, od or datetime.min, *arrival((h["file_name"], h["pos"], h["item"], h["received_at"])))
        cur = best.get(h["organization_number"])
        if cur is None or key >= cur[0]:
            best[h["organization_number"]] = (key, h, od)
    return {org: dict(h, order_date=od) for org, (_, h, od) in best.items()}


def curated(esg_recs, rating_recs, strict=False, keep_arrival=False):
    lat = latest(rating_recs)
    out = []
    for f, p, i, ts, rec in esg_recs:
        org = issuer(rec)
        if org is None or org not in lat:
            continue
        r = lat[org]
        row = {"OrganizationNumber": org, "Name": first_truthy(rec, ("Name", "name")),
               "From": first_truthy(rec, ("From", "from")), "To": first_truthy(rec, ("To", "to")),
               "siI_Rating": r["rating_symbol"], "siI_RatingNormalized": r["rating_normalized"],
               "siI_RatingCompany": r["rating_agency"], "ratingDate": r["rating_date"]}
        for k in FEATURES:
            row[k] = text(rec.get(k))
        blank = lambda c: not strip(row[c])
        keep = (not blank("siI_RatingNormalized")) if strict else not (
            blank("siI_Rating") and blank("siI_RatingNormalized") and blank("siI_RatingCompany"))
        if keep:
            if keep_arrival:
                row["_arrival"] = (ts, f, p, i)
            out.append(row)
    return out


def year_of(values):
    for v in values:
        t = strip(v)
        if t and re.match(r"\d{4}", t, flags=re.ASCII):
            return int(t[:4])
    return None


def gate(row):
    miss = []
    if not strip(row["OrganizationNumber"]):
        miss.append("OrganizationNumber")
    if not strip(row["siI_RatingNormalized"]):
        miss.append("siI_RatingNormalized")
    if year_of([row["To"], row["From"]]) is None:
        miss.append("period_year")
    if number(row["BookValueDebt"]) is None:
        miss.append("BookValueDebt")
    if number(row["BookValueEquity"]) in (None, 0.0):
        miss.append("BookValueEquity")
    if number(row["TotalGHGEmission"]) is None:
        miss.append("TotalGHGEmission")
    if number(row["Revenue"]) in (None, 0.0):
        miss.append("Revenue")
    return miss


CLASS = {1: "Investment Grade Low Risk", 2: "Investment Grade Low Risk", 3: "Investment Grade High Risk",
         4: "High Yield", 5: "High Yield", 6: "High Yield"}


def panel(esg_recs, rating_recs):
    """Issuer-year panel: dict key -> (risk_class_3, row)."""
    rows = curated(esg_recs, rating_recs, keep_arrival=True)
    best = {}
    for row in rows:
        if not strip(row["siI_RatingNormalized"]) or gate(row):
            continue
        step = whole(row["siI_RatingNormalized"])
        cls = CLASS.get(step)
        year = year_of([row["To"], row["From"]])
        if cls is None or year is None:
            continue
        key = (row["OrganizationNumber"], year)
        order = (row["To"] or "", row["_arrival"])
        if key not in best or order >= best[key][0]:
            best[key] = (order, cls, row)
    return {k: (cls, row) for k, (_, cls, row) in best.items()}


def plain(v):
    """Value with JSON numbers as Python numbers again."""
    if isinstance(v, Num):
        return float(v) if any(ch in v for ch in ".eE") else int(v)
    if isinstance(v, dict):
        return {k: plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v
