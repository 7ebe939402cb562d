"""Curation of the two vendor feeds into rated ESG rows.

Rating records and ESG records come from ``sources.feeds.feed_records``.
Winners per issuer are picked with a ``max`` over an ordering struct, which
Spark aggregates partially on every map task before the shuffle; one issuer
holding a large share of the feed therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from esgcredit.functions import jsontext as J
from esgcredit.functions.dates import parse_order_date
from esgcredit.functions.numeric import parse_flag, parse_number
from esgcredit.functions.text import non_blank, strip
from esgcredit.presets import (
    ESG_FEATURE_KEYS, ESG_FEATURES, ESG_FROM_KEYS, ESG_NAME_KEYS, ESG_PERIOD_DATE_KEYS,
    ESG_TO_KEYS, ISSUER_KEYS, RATING_AGENCY_KEYS, RATING_DATE_KEYS, RATING_ORDER_DATE_KEYS,
    RATING_STEP_KEYS, RATING_SYMBOL_KEYS,
)
from esgcredit.sources.feeds import ARRIVAL_ORDER

RECORD_ID = ("file_name", "pos", "item")


RATING_KEYS = (*ISSUER_KEYS, *RATING_SYMBOL_KEYS, *RATING_STEP_KEYS, *RATING_AGENCY_KEYS,
               *RATING_ORDER_DATE_KEYS)
ESG_KEYS = (*ISSUER_KEYS, *ESG_NAME_KEYS, *ESG_PERIOD_DATE_KEYS, *ESG_FEATURE_KEYS)


def issuer_key() -> Column:
    """First issuer spelling whose text is non-empty once stripped; stripped."""
    return J.first_present_stripped(ISSUER_KEYS)


def _record_columns(records: DataFrame) -> list[str]:
    """Identity, arrival and parsed value, plus fields extracted earlier."""
    return [*RECORD_ID, "received_at", "rec", *[c for c in records.columns if c.startswith(("_t_", "_b_"))]]


def rating_fields(rating_records: DataFrame) -> DataFrame:
    """Rating records with every field the jobs read extracted once."""
    return J.with_fields(rating_records.select(*_record_columns(rating_records)), RATING_KEYS)


def esg_fields(esg_records: DataFrame) -> DataFrame:
    """ESG records with every field the jobs read extracted once."""
    return J.with_fields(esg_records.select(*_record_columns(esg_records)), ESG_KEYS)


def _arrival() -> list[Column]:
    return [F.col(c) for c in ARRIVAL_ORDER]


def harmonized_ratings(rating_records: DataFrame) -> DataFrame:
    """Rating records with one value per field; keyless records dropped.

    Keeps ``received_at`` for downstream ordering.
    """
    return (rating_fields(rating_records)
            .withColumn("organization_number", issuer_key())
            .where(F.col("organization_number").isNotNull())
            .select(*RECORD_ID, "received_at", "organization_number",
                    J.first_truthy(RATING_SYMBOL_KEYS).alias("rating_symbol"),
                    J.first_truthy(RATING_STEP_KEYS).alias("rating_normalized"),
                    J.first_truthy(RATING_AGENCY_KEYS).alias("rating_agency"),
                    J.first_truthy(RATING_DATE_KEYS).alias("rating_date"),
                    J.first_truthy(RATING_ORDER_DATE_KEYS).alias("date_text")))


def harmonize_ratings(rating_records: DataFrame) -> DataFrame:
    return harmonized_ratings(rating_records).select(
        *RECORD_ID, "organization_number", "rating_symbol", "rating_normalized", "rating_agency",
        "rating_date")


def normalize_dates(rating_records: DataFrame) -> DataFrame:
    """Ordering date of each rating record: chosen as text first, then parsed."""
    return harmonized_ratings(rating_records).select(
        *RECORD_ID, "organization_number", "date_text",
        parse_order_date(F.col("date_text")).alias("order_date"))


def latest_rating(rating_records: DataFrame) -> DataFrame:
    """Latest rating record per issuer across agencies.

    Greatest ``order_date`` wins (unparsable dates lowest); equal dates go to
    the last arrival.  A newer record without a step still wins.
    """
    h = harmonized_ratings(rating_records).withColumn(
        "order_date", parse_order_date(F.col("date_text")))
    best = F.max(F.struct(
        F.col("order_date").isNotNull().alias("k0"), F.col("order_date").alias("k1"),
        *[F.col(c).alias(f"a_{c}") for c in ARRIVAL_ORDER],
        "rating_symbol", "rating_normalized", "rating_agency", "rating_date", "order_date"))
    return (h.groupBy("organization_number").agg(best.alias("w"))
            .select("organization_number", "w.rating_symbol", "w.rating_normalized",
                    "w.rating_agency", "w.rating_date", "w.order_date"))


def rating_history(rating_records: DataFrame) -> DataFrame:
    """Per issuer, the rating steps in time order as validity ranges.

    Each row is one change: the step (with its symbol and agency) that holds
    from ``valid_from`` until the next change's ``valid_from``
    (``valid_to``, null for the current rating), and the step it replaced.
    Records at one rating time reduce to the last arrival, the tie rule of
    the latest rating; times whose stripped step equals the previous time's
    are folded into the earlier change.  Records without a parsable rating
    date cannot be placed in time and are left out.

    The reduction per (issuer, time) is a partial aggregate, so the window
    per issuer runs over distinct rating times only, never over all records
    of a frequently rated issuer.
    """
    h = (harmonized_ratings(rating_records)
         .withColumn("order_date", parse_order_date(F.col("date_text")))
         .where(F.col("order_date").isNotNull()))
    last = F.max(F.struct(*[F.col(c).alias(f"a_{c}") for c in ARRIVAL_ORDER],
                          "rating_normalized", "rating_symbol", "rating_agency"))
    per_time = (h.groupBy("organization_number", "order_date").agg(last.alias("w"))
                .select("organization_number", "order_date", "w.rating_normalized", "w.rating_symbol",
                        "w.rating_agency"))
    by_time = Window.partitionBy("organization_number").orderBy("order_date")
    step = strip(F.col("rating_normalized"))
    prev_step = F.lag(step).over(by_time)
    marked = per_time.select("*", prev_step.alias("_prev"), F.lag("rating_normalized").over(by_time).alias(
        "previous_normalized"), F.row_number().over(by_time).alias("_n"))
    changes = marked.where((F.col("_n") == 1) | ~strip(F.col("rating_normalized")).eqNullSafe(F.col("_prev")))
    return changes.select(
        "organization_number",
        F.row_number().over(by_time).cast("int").alias("change_no"),
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(by_time).alias("valid_to"),
        "rating_normalized", "rating_symbol", "rating_agency",
        F.when(F.col("_n") > 1, F.col("previous_normalized")).alias("previous_normalized"))


def rated_issuers(rating_records: DataFrame) -> DataFrame:
    """Distinct issuers with at least one rating record (any step or date)."""
    return harmonized_ratings(rating_records).select("organization_number").distinct()


def esg_with_issuer(esg_records: DataFrame) -> DataFrame:
    """ESG records with resolved issuer, name and period; keyless dropped."""
    return (esg_fields(esg_records)
            .withColumn("organization_number", issuer_key())
            .where(F.col("organization_number").isNotNull())
            .withColumn("name", J.first_truthy(ESG_NAME_KEYS))
            .withColumn("period_from", J.first_truthy(ESG_FROM_KEYS))
            .withColumn("period_to", J.first_truthy(ESG_TO_KEYS)))


def resolve_aliases(esg_records: DataFrame) -> DataFrame:
    return esg_with_issuer(esg_records).select(
        *RECORD_ID, "organization_number", "name", "period_from", "period_to")


def completeness() -> Column:
    """Number of the twenty ESG features present with non-blank text."""
    total = F.lit(0)
    for key in ESG_FEATURE_KEYS:
        total = total + J.has_text(key).cast("int")
    return total


def row_completeness(esg_records: DataFrame) -> DataFrame:
    return esg_fields(esg_records).select(*RECORD_ID, issuer_key().alias("organization_number"),
                                          completeness().alias("completeness"))


def coerce_numerics(esg_records: DataFrame) -> DataFrame:
    """Typed ESG features: measures as doubles, flags truncated to integers."""
    cols = []
    for key, _, kind in ESG_FEATURES:
        text = J.text_col(key)
        typed = parse_number(text) if kind == "measure" else parse_flag(text)
        cols.append(typed.alias(key))
    # Output keeps measures first, then flags, as the feature listing does.
    measures = [c for (k, _, kind), c in zip(ESG_FEATURES, cols) if kind == "measure"]
    flags = [c for (k, _, kind), c in zip(ESG_FEATURES, cols) if kind == "flag"]
    return esg_fields(esg_records).select(*RECORD_ID, *measures, *flags)


def period_year(values: list[Column]) -> Column:
    """Year from the first value (stripped) that starts with four digits."""
    years = [F.nullif(F.regexp_extract(strip(v), r"^([0-9]{4})", 1), F.lit("")).try_cast("int")
             for v in values]
    return F.coalesce(*years)


def derive_period_year(esg_records: DataFrame) -> DataFrame:
    values = [J.text_col(k) for k in ESG_PERIOD_DATE_KEYS]
    return esg_fields(esg_records).select(*RECORD_ID, period_year(values).alias("period_year"))


def rated_semi_join(esg_records: DataFrame, rating_records: DataFrame) -> DataFrame:
    """ESG records whose issuer has a rating record (never multiplied)."""
    return (esg_with_issuer(esg_records)
            .join(rated_issuers(rating_records), "organization_number", "left_semi")
            .select(*RECORD_ID, "organization_number", "name", "period_from", "period_to"))


def best_esg_record(esg_records: DataFrame, rating_records: DataFrame) -> DataFrame:
    """Most complete ESG record per rated issuer; later periods, then later
    arrivals, win ties."""
    esg = esg_with_issuer(esg_records).join(rated_issuers(rating_records), "organization_number",
                                            "left_semi")
    scored = (esg.withColumn("completeness", completeness())
              .withColumn("period_date", parse_order_date(J.first_truthy(ESG_PERIOD_DATE_KEYS))))
    best = F.max(F.struct(
        F.col("completeness").alias("k0"), F.col("period_date").isNotNull().alias("k1"),
        F.col("period_date").alias("k2"), *[F.col(c).alias(f"a_{c}") for c in ARRIVAL_ORDER],
        "completeness", "period_date"))
    return (scored.groupBy("organization_number").agg(best.alias("w"))
            .select("organization_number", F.col("w.a_file_name").alias("file_name"),
                    F.col("w.a_pos").alias("pos"), F.col("w.a_item").alias("item"),
                    "w.completeness", "w.period_date"))


CURATED_RATING_COLUMNS = ("siI_Rating", "siI_RatingNormalized", "siI_RatingCompany", "ratingDate")
CURATED_COLUMNS = ("OrganizationNumber", "Name", "From", "To", *CURATED_RATING_COLUMNS,
                   *ESG_FEATURE_KEYS)


def curated_layout(joined: DataFrame, keep_arrival: bool) -> DataFrame:
    extra = [F.col(c) for c in ARRIVAL_ORDER] if keep_arrival else []
    return joined.select(
        *extra,
        F.col("organization_number").alias("OrganizationNumber"),
        F.col("name").alias("Name"), F.col("period_from").alias("From"),
        F.col("period_to").alias("To"),
        F.col("rating_symbol").alias("siI_Rating"),
        F.col("rating_normalized").alias("siI_RatingNormalized"),
        F.col("rating_agency").alias("siI_RatingCompany"),
        F.col("rating_date").alias("ratingDate"),
        *[J.text_col(k).alias(k) for k in ESG_FEATURE_KEYS])


def target_filter(curated: DataFrame, strict: bool = False) -> DataFrame:
    """Strict: the step is non-blank.  Lenient: symbol, step or agency is."""
    if strict:
        return curated.where(non_blank("siI_RatingNormalized"))
    return curated.where(non_blank("siI_Rating") | non_blank("siI_RatingNormalized")
                         | non_blank("siI_RatingCompany"))


def curated_rows(esg_records: DataFrame, rating_records: DataFrame, strict: bool = False,
                 keep_arrival: bool = False, apply_filter: bool = True) -> DataFrame:
    """Every ESG record of a rated issuer with the issuer's latest rating.

    The rating is chosen first and the target filter runs after the join, so
    a newer record without a step still decides the issuer's rating.
    """
    joined = esg_with_issuer(esg_records).join(latest_rating(rating_records), "organization_number")
    out = curated_layout(joined, keep_arrival)
    return target_filter(out, strict) if apply_filter else out


def curated_per_issuer(esg_records: DataFrame, rating_records: DataFrame,
                       strict: bool = False) -> DataFrame:
    """One row per issuer with both feeds: best ESG record and latest rating."""
    winners = best_esg_record(esg_records, rating_records).select("organization_number", *RECORD_ID)
    esg = esg_with_issuer(esg_records).join(winners, ["organization_number", *RECORD_ID], "left_semi")
    # Exact repeats of the winning record collapse to one row.
    esg = esg.dropDuplicates(["organization_number", *RECORD_ID])
    joined = esg.join(latest_rating(rating_records), "organization_number")
    return target_filter(curated_layout(joined, False), strict)
