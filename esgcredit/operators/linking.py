"""Linking issuers to market listings and filling the ticker map.

Name matching works on tokens: lower-cased ``[a-z0-9]`` runs of two or more
characters.  ``overlap`` is ``floor(100 * shared / issuer tokens)`` and a
candidate's score adds an exchange priority.

Candidate generation (``link_candidates``) joins on tokens, never on all pairs.
Tokens that very many listings share (legal forms, common words) are combined
with further tokens until few listings are left; see ``_sharing_pairs``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from esgcredit.functions.text import is_blank, name_tokens, non_blank, strip
from esgcredit.session import checkpoint_dir

# Exchange priorities; any other exchange (including STO, blank or null)
# gets DEFAULT_PRIORITY.
EXCHANGE_PRIORITY = {
    "CPH": 100, "OSL": 98, "HEL": 96, "ICE": 94, "EBS": 90, "LSE": 86, "PAR": 84, "AMS": 84,
    "NMS": 82, "NYQ": 82, "FRA": 80, "MUN": 78, "DUS": 78, "HAM": 76, "BER": 76, "IOB": 60,
    "CXE": 58, "DXE": 58, "NEO": 55, "BUE": 52, "PNK": 35,
}
DEFAULT_PRIORITY = 40
DEFAULT_ALLOWED_EXCHANGES = ("CPH", "OSL", "HEL", "ICE")
STO_NOTE = "auto-selected from STO suggestion"


def exchange_priority(exchange: Column) -> Column:
    code = F.upper(strip(exchange))
    mapping = F.create_map(*[x for k, v in EXCHANGE_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(mapping, code), F.lit(DEFAULT_PRIORITY))


def overlap(issuer_tokens: Column, other_tokens: Column) -> Column:
    shared = F.size(F.array_intersect(issuer_tokens, other_tokens))
    n = F.size(issuer_tokens)
    return F.when((n > 0) & (F.size(other_tokens) > 0), F.floor(F.lit(100) * shared / n)).otherwise(0).cast("int")


def _append_note(notes: Column, phrase: Column) -> Column:
    trimmed = strip(notes)
    return F.when(is_blank(notes), phrase).otherwise(F.concat(trimmed, F.lit("; "), phrase))


# ---------------------------------------------------------------------------

def link_template(panel: DataFrame) -> DataFrame:
    """Distinct listed (issuer, name) pairs as a blank map."""
    return (panel.where(F.col("is_listed") == 1)
            .select("organization_number", "issuer_name").distinct()
            .select("organization_number", "issuer_name", F.lit("").alias("yahoo_ticker"),
                    F.lit("").alias("notes")))


def scored_candidates(search_results: DataFrame) -> DataFrame:
    """One row per stored candidate with position, overlap, priority, score
    and eligibility.  Keeps the search's issuer fields."""
    exploded = search_results.select(
        "search_id", "organization_number", "issuer_name",
        F.posexplode("candidates").alias("position", "c"))
    tokens = name_tokens(F.col("issuer_name"))
    ov = overlap(tokens, name_tokens(F.col("c.shortname")))
    prio = exchange_priority(F.col("c.exchange"))
    qt = F.upper(strip(F.col("c.quote_type")))
    return exploded.select(
        "search_id", "organization_number", "issuer_name", F.col("position").cast("int").alias("position"),
        F.col("c.symbol").alias("symbol"), F.col("c.shortname").alias("shortname"),
        F.col("c.exchange").alias("exchange"), F.col("c.quote_type").alias("quote_type"),
        ov.alias("overlap"), prio.cast("int").alias("priority"), (prio + ov).cast("int").alias("score"),
        (F.coalesce(qt, F.lit("")).isin("", "EQUITY")).alias("eligible"))


def link_scores(search_results: DataFrame) -> DataFrame:
    return scored_candidates(search_results).select(
        "search_id", "position", "symbol", "exchange", "overlap", "priority", "score", "eligible")


def unresolved_issuers(ticker_map: DataFrame) -> DataFrame:
    """Per stripped issuer key, the last unresolved entry with a name."""
    open_entries = ticker_map.where(is_blank("yahoo_ticker") & non_blank("issuer_name"))
    return (open_entries.groupBy(strip(F.col("organization_number")).alias("organization_number"))
            .agg(F.max_by("issuer_name", "entry_no").alias("issuer_name")))


def link_candidates(ticker_map: DataFrame, listings: DataFrame, top_n: int = 5,
                    frequent_token_listings: int = 200) -> DataFrame:
    """Up to ``top_n`` listings per unresolved issuer by shared name tokens.

    ``frequent_token_listings``: tokens that more listings share than this are looked
    up together with others.  It changes the work, never the result.
    """
    issuers = unresolved_issuers(ticker_map).withColumn("itok", name_tokens(F.col("issuer_name")))
    lst = listings.where(non_blank("symbol")).withColumn("ltok", name_tokens(F.col("shortname")))
    pairs = _sharing_pairs(issuers.select("organization_number", F.col("itok").alias("tokens")),
                           lst.select("symbol", F.col("ltok").alias("tokens")), top_n, max(top_n, frequent_token_listings))
    scored = (pairs.join(issuers, "organization_number").join(lst, "symbol")
              .withColumn("overlap", overlap(F.col("itok"), F.col("ltok"))))
    w = Window.partitionBy("organization_number").orderBy(F.desc("overlap"), F.col("symbol"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
            .select("organization_number", F.col("rank").cast("int").alias("rank"), "symbol", "shortname",
                    "exchange", "quote_type", "overlap"))


def _sharing_pairs(issuers: DataFrame, listings: DataFrame, top_n: int, most: int) -> DataFrame:
    """``organization_number, symbol`` pairs that hold every issuer's ``top_n`` listings by shared tokens.

    Starts from single tokens.  A token that at most ``most`` listings have gives all of
    them.  A crowded one gives only its ``top_n`` smallest symbols: any other listing that
    shares nothing more ranks behind those.  Listings that share more are found by the
    crowded token together with a later one of the issuer's tokens, and so on with longer
    combinations while any is crowded.  So an issuer gets at most ``most`` listings for
    each of its combinations, however many listings there are.
    """
    checkpoint_dir(issuers.sparkSession)

    def longer(rows: DataFrame) -> DataFrame:
        later = F.filter("tokens", lambda t: t > F.element_at("combination", -1))
        return rows.withColumn("_next", F.explode(later)).withColumn("combination", F.array_append("combination", F.col("_next"))).drop("_next")

    asked, offered = (side.withColumn("combination", F.explode(F.transform(F.array_distinct("tokens"), lambda t: F.array(t))))
                      for side in (issuers, listings))
    by_symbol = Window.partitionBy("combination").orderBy("symbol")
    pairs = None
    while True:
        offered = offered.join(asked.select("combination").distinct(), "combination", "left_semi")
        # Spark cuts each combination to this many rows before the shuffle, too.
        first = (offered.select("combination", "symbol").withColumn("place", F.row_number().over(by_symbol))
                 .where(F.col("place") <= most + 1).checkpoint())
        crowded = first.where(F.col("place") == most + 1).select("combination")
        given = first.join(crowded.withColumn("crowded", F.lit(True)), "combination", "left").where(
            F.col("place") <= F.when(F.col("crowded"), top_n).otherwise(most))
        found = asked.join(given, "combination").select("organization_number", "symbol")
        pairs = found if pairs is None else pairs.unionByName(found)
        if crowded.isEmpty():
            return pairs.distinct()
        asked, offered = (longer(side.join(crowded, "combination", "left_semi")) for side in (asked, offered))


def audit_ticker_links(ticker_map: DataFrame, search_results: DataFrame, listings: DataFrame,
                       statement_lines: DataFrame) -> DataFrame:
    """Where each linked entry's ticker comes from, and what speaks for and against it.

    Blank tickers are filled first, from the exchange suggestions and then from the
    shortlist.  Entries still without issuer or ticker are left out.  ``used`` marks the
    entry that counts for its issuer, the last one.
    """
    suggested = apply_exchange_suggestions(ticker_map, search_results)
    filled = apply_ticker_shortlist(suggested.drop("outcome"), search_results)
    by_exchange = suggested.where("outcome = 'updated'").select("entry_no", F.lit("exchange").alias("_by"))
    origin = F.when(F.col("outcome") == "updated", "shortlist").otherwise(F.coalesce("_by", F.lit("map")))
    links = (filled.join(by_exchange, "entry_no", "left").where(non_blank("organization_number") & non_blank("yahoo_ticker"))
             .select("entry_no", strip(F.col("organization_number")).alias("organization_number"), "issuer_name",
                     strip(F.col("yahoo_ticker")).alias("yahoo_ticker"), origin.alias("origin")))
    last = links.groupBy("organization_number").agg(F.max("entry_no").alias("_last"),
                                                    (F.count_distinct("yahoo_ticker") - 1).alias("other_tickers"))
    shared = links.groupBy("yahoo_ticker").agg((F.count_distinct("organization_number") - 1).alias("other_issuers"))
    kind = F.coalesce(F.upper(strip(F.col("quote_type"))), F.lit(""))
    named = listings.select(strip(F.col("symbol")).alias("yahoo_ticker"), kind.isin("", "EQUITY").alias("_equity"), "shortname")
    fit = (links.select("entry_no", "issuer_name", "yahoo_ticker").join(named, "yahoo_ticker").groupBy("entry_no").agg(
        F.max("_equity").alias("is_equity"),
        F.max(overlap(name_tokens(F.col("issuer_name")), name_tokens(F.col("shortname")))).alias("name_overlap")))
    years = statement_lines.groupBy(F.col("ticker").alias("yahoo_ticker")).agg(F.count_distinct(F.year("period_end")).alias("_years"))
    return (links.join(last, "organization_number").join(shared, "yahoo_ticker").join(fit, "entry_no", "left")
            .join(years, "yahoo_ticker", "left").select(
                "entry_no", "organization_number", "issuer_name", "yahoo_ticker", "origin", (F.col("entry_no") == F.col("_last")).alias("used"),
                F.col("is_equity").isNotNull().alias("listed"), "is_equity", "name_overlap", "other_issuers", "other_tickers",
                F.coalesce("_years", F.lit(0).cast("long")).alias("statement_years")))


def latest_search(search_results: DataFrame) -> DataFrame:
    """Per stripped issuer key, the search with the greatest search_id."""
    return (search_results.groupBy(strip(F.col("organization_number")).alias("org_key"))
            .agg(F.max_by(F.struct("search_id", "candidates"), "search_id").alias("s"))
            .select("org_key", F.col("s.search_id").alias("search_id"), F.col("s.candidates").alias("candidates")))


def apply_exchange_suggestions(ticker_map: DataFrame, search_results: DataFrame,
                               exchange: str = "STO") -> DataFrame:
    """Fill blank tickers from the first candidate on ``exchange`` of the
    issuer's latest search.  Outcome: kept, updated or unmatched."""
    m = ticker_map.withColumn("org_key", strip(F.col("organization_number")))
    s = latest_search(search_results)
    first = F.get(F.filter("candidates", lambda c: F.upper(strip(c["exchange"])) == exchange), 0)
    joined = m.join(s.select("org_key", first.alias("pick")), "org_key", "left")
    blank = is_blank("yahoo_ticker")
    updated = blank & F.col("pick").isNotNull()
    note = F.lit(STO_NOTE) if exchange == "STO" else F.lit(f"auto-selected from {exchange} suggestion")
    return joined.select(
        "entry_no", "organization_number", "issuer_name",
        F.when(updated, strip(F.col("pick.symbol"))).otherwise(F.col("yahoo_ticker")).alias("yahoo_ticker"),
        F.when(updated, _append_note(F.col("notes"), note)).otherwise(F.col("notes")).alias("notes"),
        F.when(~blank, "kept").when(updated, "updated").otherwise("unmatched").alias("outcome"))


def build_shortlist(ticker_map: DataFrame, search_results: DataFrame, top_k: int = 3) -> DataFrame:
    """Best eligible candidate and up to ``top_k - 1`` alternatives for each
    map entry with a blank ticker."""
    top_k = max(1, int(top_k))
    entries = (ticker_map.where(is_blank("yahoo_ticker"))
               .withColumn("org_key", strip(F.col("organization_number"))))
    s = latest_search(search_results)
    cands = (entries.select("entry_no", "org_key", "issuer_name").join(s, "org_key")
             .select("entry_no", "issuer_name", F.posexplode("candidates").alias("position", "c")))
    itok = name_tokens(strip(F.col("issuer_name")))
    ov = overlap(itok, name_tokens(F.col("c.shortname")))
    qt = F.coalesce(F.upper(strip(F.col("c.quote_type"))), F.lit(""))
    scored = (cands.where(qt.isin("", "EQUITY"))
              .withColumn("score", (exchange_priority(F.col("c.exchange")) + ov).cast("int")))
    w = Window.partitionBy("entry_no").orderBy(F.desc("score"), F.col("position"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_k)
    label = F.concat(F.coalesce(strip(F.col("c.symbol")), F.lit("")), F.lit(" ["),
                     F.coalesce(strip(F.col("c.exchange")), F.lit("")), F.lit("]"))
    per_entry = ranked.groupBy("entry_no").agg(
        F.max_by(F.struct(strip(F.col("c.symbol")).alias("symbol"),
                          F.upper(strip(F.col("c.exchange"))).alias("exchange"),
                          strip(F.col("c.shortname")).alias("shortname"), F.col("score")),
                 F.when(F.col("rank") == 1, 1).otherwise(0)).alias("best"),
        F.array_sort(F.collect_list(F.when(F.col("rank") > 1, F.struct("rank", label.alias("label"))))).alias("alts"))
    out = entries.join(per_entry, "entry_no", "left")
    has = F.col("best").isNotNull()
    alternatives = F.array_join(F.transform(F.col("alts"), lambda a: F.coalesce(a["label"], F.lit(""))), " || ")
    return out.select(
        "entry_no", "organization_number", "issuer_name",
        F.when(has, 1).otherwise(0).alias("has_candidates"),
        F.when(has, F.coalesce(F.col("best.symbol"), F.lit(""))).otherwise("").alias("best_symbol"),
        F.when(has, F.coalesce(F.col("best.exchange"), F.lit(""))).otherwise("").alias("best_exchange"),
        F.when(has, F.coalesce(F.col("best.shortname"), F.lit(""))).otherwise("").alias("best_shortname"),
        F.when(has, F.col("best.score")).otherwise(0).cast("int").alias("best_score"),
        F.when(has, alternatives).otherwise("").alias("alternatives"))


def apply_shortlist(ticker_map: DataFrame, shortlist: DataFrame,
                    allowed_exchanges: Sequence[str] | str = DEFAULT_ALLOWED_EXCHANGES,
                    min_score: int = 0) -> DataFrame:
    """Fill blank tickers from the shortlist winner when its exchange is
    allowed (or ``'ALL'``) and its score reaches ``min_score``."""
    if isinstance(allowed_exchanges, str):
        allowed_exchanges = [x.strip().upper() for x in allowed_exchanges.split(",") if x.strip()]
    allow_all = "ALL" in [x.upper() for x in allowed_exchanges]
    sl = shortlist.select("entry_no", "has_candidates", "best_symbol", "best_exchange", "best_score",
                          F.lit(True).alias("_has_row"))
    j = ticker_map.join(sl, "entry_no", "left")
    blank = is_blank("yahoo_ticker")
    exch_ok = F.lit(True) if allow_all else F.col("best_exchange").isin(list(allowed_exchanges))
    accept = ((F.col("has_candidates") == 1) & non_blank("best_symbol") & exch_ok
              & (F.col("best_score") >= min_score))
    phrase = F.format_string("auto-selected from fallback shortlist (%s, score=%d)",
                             F.col("best_exchange"), F.col("best_score"))
    upd = blank & F.coalesce(accept, F.lit(False))
    return j.select(
        "entry_no", "organization_number", "issuer_name",
        F.when(upd, F.col("best_symbol")).otherwise(F.col("yahoo_ticker")).alias("yahoo_ticker"),
        F.when(upd, _append_note(F.col("notes"), phrase)).otherwise(F.col("notes")).alias("notes"),
        F.when(~blank, "kept").when(F.col("_has_row").isNull(), "missing").when(upd, "updated")
        .otherwise("refused").alias("outcome"))


def apply_ticker_shortlist(ticker_map: DataFrame, search_results: DataFrame, top_k: int = 3,
                           allowed_exchanges: Sequence[str] | str = DEFAULT_ALLOWED_EXCHANGES,
                           min_score: int = 0) -> DataFrame:
    return apply_shortlist(ticker_map, build_shortlist(ticker_map, search_results, top_k),
                           allowed_exchanges, min_score)


def outcome_counts(updated_map: DataFrame) -> DataFrame:
    return updated_map.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def linking_outcome_summary(ticker_map: DataFrame, search_results: DataFrame) -> DataFrame:
    """Outcome counts of the exchange pass, then the shortlist pass on its output."""
    pass1 = apply_exchange_suggestions(ticker_map, search_results)
    map1 = pass1.drop("outcome")
    pass2 = apply_ticker_shortlist(map1, search_results)
    return (outcome_counts(pass1).select(F.lit(1).alias("pass"), "outcome", "n")
            .unionByName(outcome_counts(pass2).select(F.lit(2).alias("pass"), "outcome", "n")))
