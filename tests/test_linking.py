"""Ticker linking jobs against plain-Python versions of the rules."""

import math
import re
from collections import Counter

import pytest

import brute_force as B
from esgcredit.operators import linking as L
from esgcredit.plans import data_jobs as D
from esgcredit.sources.tables import read_table

PRIORITY = dict(L.EXCHANGE_PRIORITY)


def tokens(s):
    return {t for t in re.findall(r"[a-z0-9]+", (s or "").lower()) if len(t) >= 2}


def overlap(a, b):
    ta, tb = tokens(a), tokens(b)
    if not ta or not tb:
        return 0
    return math.floor(100 * len(ta & tb) / len(ta))


def prio(ex):
    return PRIORITY.get((B.strip(ex) or "").upper(), 40)


def blank(s):
    return not B.strip(s)


def note(notes, phrase):
    return phrase if blank(notes) else f"{B.strip(notes)}; {phrase}"


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def tables(request, spark):
    base = request.getfixturevalue(request.param)
    tmap = [r.asDict() for r in read_table(spark, base, "ticker_map").collect()]
    searches = [r.asDict(recursive=True) for r in read_table(spark, base, "search_results").collect()]
    listings = [r.asDict() for r in read_table(spark, base, "listings").collect()]
    return base, tmap, searches, listings


def latest_search(searches):
    out = {}
    for s in sorted(searches, key=lambda s: s["search_id"]):
        out[B.strip(s["organization_number"])] = s
    return out


def exchange_pass(tmap, searches):
    latest = latest_search(searches)
    out = []
    for e in tmap:
        row = dict(e)
        if not blank(e["yahoo_ticker"]):
            row["outcome"] = "kept"
        else:
            s = latest.get(B.strip(e["organization_number"]))
            pick = None
            for c in (s or {}).get("candidates") or []:
                if (B.strip(c["exchange"]) or "").upper() == "STO":
                    pick = c
                    break
            if pick is None:
                row["outcome"] = "unmatched"
            else:
                row["yahoo_ticker"] = B.strip(pick["symbol"]) if pick["symbol"] is not None else None
                row["notes"] = note(e["notes"], "auto-selected from STO suggestion")
                row["outcome"] = "updated"
        out.append(row)
    return out


def shortlist(tmap, searches, top_k=3):
    latest = latest_search(searches)
    out = {}
    for e in tmap:
        if not blank(e["yahoo_ticker"]):
            continue
        s = latest.get(B.strip(e["organization_number"]))
        cands = []
        for pos, c in enumerate((s or {}).get("candidates") or []):
            if (B.strip(c["quote_type"]) or "").upper() not in ("", "EQUITY"):
                continue
            cands.append((-(prio(c["exchange"]) + overlap(B.strip(e["issuer_name"]), c["shortname"])), pos, c))
        cands.sort(key=lambda x: (x[0], x[1]))
        if not cands:
            out[e["entry_no"]] = (0, "", "", "", 0, "")
            continue
        score, _, best = cands[0]
        alts = " || ".join(f"{B.strip(c['symbol']) or ''} [{B.strip(c['exchange']) or ''}]" for _, _, c in cands[1:top_k])
        out[e["entry_no"]] = (1, B.strip(best["symbol"]) or "", (B.strip(best["exchange"]) or "").upper(),
                              B.strip(best["shortname"]) or "", -score, alts)
    return out


def shortlist_pass(tmap, searches):
    sl = shortlist(tmap, searches)
    out = []
    for e in tmap:
        row = dict(e)
        if not blank(e["yahoo_ticker"]):
            row["outcome"] = "kept"
        elif e["entry_no"] not in sl:
            row["outcome"] = "missing"
        else:
            has, sym, ex, _, score, _ = sl[e["entry_no"]]
            if has == 1 and not blank(sym) and ex in ("CPH", "OSL", "HEL", "ICE") and score >= 0:
                row["yahoo_ticker"] = sym
                row["notes"] = note(e["notes"], f"auto-selected from fallback shortlist ({ex}, score={score})")
                row["outcome"] = "updated"
            else:
                row["outcome"] = "refused"
        out.append(row)
    return out


COLS = ["entry_no", "organization_number", "issuer_name", "yahoo_ticker", "notes", "outcome"]


def test_apply_exchange_suggestions(spark, tables):
    base, tmap, searches, _ = tables
    got = {r.entry_no: tuple(r[c] for c in COLS) for r in D.apply_exchange_suggestions(spark, base).collect()}
    want = {r["entry_no"]: tuple(r[c] for c in COLS) for r in exchange_pass(tmap, searches)}
    assert got == want


def test_build_ticker_shortlist(spark, tables):
    base, tmap, searches, _ = tables
    got = {r.entry_no: (r.has_candidates, r.best_symbol, r.best_exchange, r.best_shortname, r.best_score, r.alternatives)
           for r in D.build_ticker_shortlist(spark, base).collect()}
    assert got == shortlist(tmap, searches)


def test_apply_ticker_shortlist_and_summary(spark, tables):
    base, tmap, searches, _ = tables
    got = {r.entry_no: tuple(r[c] for c in COLS) for r in D.apply_ticker_shortlist(spark, base).collect()}
    want = {r["entry_no"]: tuple(r[c] for c in COLS) for r in shortlist_pass(tmap, searches)}
    assert got == want
    pass1 = exchange_pass(tmap, searches)
    pass2 = shortlist_pass([{k: v for k, v in r.items() if k != "outcome"} for r in pass1], searches)
    want_counts = Counter((1, r["outcome"]) for r in pass1) + Counter((2, r["outcome"]) for r in pass2)
    got_counts = {(r["pass"], r.outcome): r.n for r in D.linking_outcome_summary(spark, base).collect()}
    assert got_counts == dict(want_counts)


def test_link_candidates(spark, tables):
    base, tmap, _, listings = tables
    issuers = {}
    for e in sorted(tmap, key=lambda e: e["entry_no"]):
        if blank(e["yahoo_ticker"]) and not blank(e["issuer_name"]):
            issuers[B.strip(e["organization_number"])] = e["issuer_name"]
    want = {}
    for org, name in issuers.items():
        cands = [(-overlap(name, l["shortname"]), l["symbol"]) for l in listings
                 if not blank(l["symbol"]) and tokens(name) & tokens(l["shortname"])]
        cands.sort(key=lambda c: (c[0], c[1].encode()))
        for rank, (ov, sym) in enumerate(cands[:5], start=1):
            want[(org, rank)] = (sym, -ov)
    got = {(r.organization_number, r.rank): (r.symbol, r.overlap) for r in D.link_candidates(spark, base).collect()}
    assert got == want


def test_link_candidates_frequent_token_split_is_exact(spark, tables):
    base, tmap, _, listings = tables
    t = D.Tables(spark, base)
    direct = L.link_candidates(t.ticker_map, t.listings, frequent_token_listings=10 ** 9)
    split = L.link_candidates(t.ticker_map, t.listings, frequent_token_listings=2)
    assert Counter(tuple(r) for r in direct.collect()) == Counter(tuple(r) for r in split.collect())


def test_frequent_tokens_stay_out_of_the_plan(spark):
    listings = spark.createDataFrame([(f"S{k}", f"common{k % 3} shared name{k}", "CPH", "EQUITY") for k in range(30)],
                                     "symbol string, shortname string, exchange string, quote_type string")
    issuers = spark.createDataFrame([(1, "7", "Common1 Shared", ""), (2, "8", "name4", "")],
                                    "entry_no long, organization_number string, issuer_name string, yahoo_ticker string")
    found = L.link_candidates(issuers, listings, frequent_token_listings=5)
    assert "shared" not in found._jdf.queryExecution().analyzed().toString()
    assert {(r.organization_number, r.rank, r.symbol, r.overlap) for r in found.collect()} == {
        ("7", 1, "S1", 100), ("7", 2, "S10", 100), ("7", 3, "S13", 100), ("7", 4, "S16", 100), ("7", 5, "S19", 100), ("8", 1, "S4", 100)}


def test_audit_ticker_links(spark, tables):
    base, tmap, searches, listings = tables
    lines = {(r.ticker, r.period_end.year) for r in read_table(spark, base, "statement_lines").select("ticker", "period_end").distinct().collect()}
    t = D.Tables(spark, base)
    first = L.apply_exchange_suggestions(t.ticker_map, t.search_results)
    second = {r.entry_no: r for r in L.apply_ticker_shortlist(first.drop("outcome"), t.search_results).collect()}
    by_exchange = {r.entry_no for r in first.where("outcome = 'updated'").collect()}
    links = {n: (B.strip(r.organization_number), B.strip(r.yahoo_ticker), r.issuer_name) for n, r in second.items()
             if not blank(r.organization_number) and not blank(r.yahoo_ticker)}
    want = {}
    for n, (org, ticker, name) in links.items():
        own = [x for x in listings if B.strip(x["symbol"]) == ticker]
        origin = "exchange" if n in by_exchange else "shortlist" if second[n].outcome == "updated" else "map"
        want[n] = (org, name, ticker, origin, n == max(k for k, x in links.items() if x[0] == org), bool(own),
                   any((B.strip(x["quote_type"]) or "").upper() in ("", "EQUITY") for x in own) if own else None,
                   max(overlap(name, x["shortname"]) for x in own) if own else None,
                   len({x[0] for x in links.values() if x[1] == ticker}) - 1, len({x[1] for x in links.values() if x[0] == org}) - 1,
                   sum(1 for key, _ in lines if key == ticker))
    assert {r[0]: tuple(r)[1:] for r in D.audit_ticker_links(spark, base).collect()} == want
