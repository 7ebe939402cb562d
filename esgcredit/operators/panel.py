"""From curated rows to the validated issuer-year panel.

Steps: target present -> required-field gate -> typed features and derived
ratios -> whole credit quality step -> three-class label -> reporting year
-> one row per (issuer, year).

Deduplication follows a fold in curated order (issuer, ``To`` text, arrival):
a newcomer replaces the holder when it is more complete *or* its period end
text is not smaller.  In that order every newcomer's period end is at least
the holder's, so the fold keeps the row with the greatest period end text
(null as empty), ties to the last arrival.  That is an associative maximum,
computed as a partially aggregated ``max`` over an ordering struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from esgcredit.functions.numeric import parse_flag, parse_number, parse_whole, safe_divide
from esgcredit.functions.text import is_blank, non_blank
from esgcredit.operators.curation import curated_rows, period_year
from esgcredit.operators.ranking import with_global_position
from esgcredit.presets import ESG_FEATURES, GATE_RULES, RISK_CLASS_BY_STEP
from esgcredit.sources.feeds import ARRIVAL_ORDER

PANEL_COLUMNS = (
    "organization_number", "issuer_name", "period_from", "period_to", "period_year",
    "rating_agency", "rating_symbol", "rating_normalized", "risk_class_3",
    "enterprise_value", "revenue", "book_value_equity", "book_value_debt", "debt_to_equity_ratio",
    "total_ghg_emission", "scope1", "scope2_location", "carbon_intensity",
    "carbon_target", "high_impact_climate_sector", "fossil_fuel_sector", "report_biodiversity",
    "negative_affect_biodiversity", "female_board", "male_board", "female_board_share",
    "exp_controversial_weapons", "exp_controversial_products", "exp_debt_collection_or_loans",
    "is_listed", "is_consolidated_corp_account",
)
FEATURE_COLUMNS = PANEL_COLUMNS[9:]


def risk_class(step: Column, buckets: dict[int, str] = RISK_CLASS_BY_STEP) -> Column:
    """Three-class label of a whole step; null (row dropped) otherwise."""
    expr = None
    for value, label in buckets.items():
        expr = F.when(step == value, label) if expr is None else expr.when(step == value, label)
    return expr


def gate_failures() -> Column:
    """Names of all failed required-field rules, in rule order."""
    debt = parse_number(F.col("BookValueDebt"))
    equity = parse_number(F.col("BookValueEquity"))
    ghg = parse_number(F.col("TotalGHGEmission"))
    revenue = parse_number(F.col("Revenue"))
    failed = {
        "OrganizationNumber": is_blank("OrganizationNumber"),
        "siI_RatingNormalized": is_blank("siI_RatingNormalized"),
        "period_year": period_year([F.col("To"), F.col("From")]).isNull(),
        "BookValueDebt": debt.isNull(),
        "BookValueEquity": equity.isNull() | (equity == 0),
        "TotalGHGEmission": ghg.isNull(),
        "Revenue": revenue.isNull() | (revenue == 0),
    }
    return F.filter(F.array(*[F.when(failed[name], F.lit(name)) for name in GATE_RULES]),
                    lambda x: x.isNotNull())


def typed_features() -> list[Column]:
    """The 22 panel features from a curated row's feature text."""
    typed = {}
    for key, column, kind in ESG_FEATURES:
        if column is None:
            continue
        text = F.col(key)
        typed[column] = parse_number(text) if kind == "measure" else parse_flag(text)
    female, male = typed["female_board"], typed["male_board"]
    board = female + male
    typed["debt_to_equity_ratio"] = safe_divide(typed["book_value_debt"], typed["book_value_equity"])
    typed["carbon_intensity"] = safe_divide(typed["total_ghg_emission"], typed["revenue"])
    typed["female_board_share"] = F.when(board > 0, female / board)
    return [typed[c].alias(c) for c in FEATURE_COLUMNS]


def gated_rows(curated: DataFrame) -> DataFrame:
    """Curated rows with a target, with their gate failures."""
    return (curated.where(non_blank("siI_RatingNormalized"))
            .withColumn("missing", gate_failures())
            .withColumn("passed", F.size("missing") == 0))


def labelled_rows(curated: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows that pass the gate and get a class and a year, before dedup.

    Keeps the arrival columns (and ``extra`` columns) for ordering.
    """
    step = parse_whole(F.col("siI_RatingNormalized"))
    rows = gated_rows(curated).where("passed").select(
        *ARRIVAL_ORDER, *extra,
        F.col("OrganizationNumber").alias("organization_number"),
        F.col("Name").alias("issuer_name"), F.col("From").alias("period_from"),
        F.col("To").alias("period_to"),
        period_year([F.col("To"), F.col("From")]).alias("period_year"),
        F.col("siI_RatingCompany").alias("rating_agency"), F.col("siI_Rating").alias("rating_symbol"),
        step.alias("rating_normalized"), risk_class(step).alias("risk_class_3"),
        *typed_features())
    return rows.where(F.col("risk_class_3").isNotNull() & F.col("period_year").isNotNull())


def dedup_issuer_year(rows: DataFrame) -> DataFrame:
    """One row per (issuer, year): greatest period end text, then arrival."""
    key = ["organization_number", "period_year"]
    order = F.struct(F.coalesce(F.col("period_to"), F.lit("")).alias("k0"),
                     *[F.col(c).alias(f"a_{c}") for c in ARRIVAL_ORDER])
    payload = [c for c in rows.columns if c not in key]
    best = F.max_by(F.struct(*payload), order)
    return (rows.groupBy(*key).agg(best.alias("w"), (F.count(F.lit(1)) - 1).alias("surplus"))
            .select(*key, "w.*", "surplus"))


def build_panel(curated: DataFrame) -> DataFrame:
    """The labelled issuer-year panel (31 columns), from lenient curated rows
    that keep their arrival columns."""
    return dedup_issuer_year(labelled_rows(curated)).select(*PANEL_COLUMNS)


def panel_from_records(esg_records: DataFrame, rating_records: DataFrame) -> DataFrame:
    return build_panel(curated_rows(esg_records, rating_records, keep_arrival=True))


# ---------------------------------------------------------------------------
# Jobs that expose positions in arrival or curated order.

def curated_with_arrival_position(curated: DataFrame) -> DataFrame:
    """Curated rows with ``ord``: 0-based position in ESG arrival order."""
    return with_global_position(curated, [F.col(c) for c in ARRIVAL_ORDER], "ord")


def required_field_gate(curated: DataFrame) -> DataFrame:
    """One row per curated row with a target: failures and pass flag."""
    positioned = curated_with_arrival_position(curated)
    return gated_rows(positioned).select("OrganizationNumber", "To", "ord", "missing", "passed")


def reject_examples(curated: DataFrame, limit: int = 20) -> DataFrame:
    """First ``limit`` failing rows in curated order (issuer, To, arrival)."""
    failing = gated_rows(curated).where(~F.col("passed"))
    order = [F.col("OrganizationNumber"), F.coalesce(F.col("To"), F.lit("")),
             *[F.col(c) for c in ARRIVAL_ORDER]]
    top = failing.orderBy(*order).limit(limit)
    w = Window.orderBy(*[F.col("OrganizationNumber"), F.coalesce(F.col("To"), F.lit("")),
                         *[F.col(c) for c in ARRIVAL_ORDER]])
    # The window runs over at most ``limit`` rows.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "OrganizationNumber", "To",
                      "missing")


def derive_features(curated: DataFrame) -> DataFrame:
    positioned = curated_with_arrival_position(curated)
    return positioned.select(F.col("ord"), *typed_features())


def dedup_fold(curated: DataFrame) -> DataFrame:
    """Winner of each issuer-year with its position in curated order and the
    number of surplus rows."""
    order = [F.col("OrganizationNumber"), F.coalesce(F.col("To"), F.lit("")),
             *[F.col(c) for c in ARRIVAL_ORDER]]
    positioned = with_global_position(curated, order, "ord")
    rows = labelled_rows(positioned, ("ord",))
    key = ["organization_number", "period_year"]
    return (rows.groupBy(*key).agg(F.max("ord").alias("ord"), (F.count(F.lit(1)) - 1).alias("surplus"))
            .select(*key, "ord", "surplus"))


def map_risk_class(harmonized: DataFrame) -> DataFrame:
    """Distinct step texts with their whole step and risk class."""
    steps = harmonized.select("rating_normalized").where(F.col("rating_normalized").isNotNull()).distinct()
    step = parse_whole(F.col("rating_normalized"))
    return steps.select("rating_normalized", step.alias("step"), risk_class(step).alias("risk_class_3"))


# Role, description and source of the documented panel columns.  The
# dictionary travels with the written table as column metadata.
FEATURE_DICTIONARY = (
    ("organization_number", "key", "Issuer organisation number, whitespace stripped", "ESG feed issuer key"),
    ("issuer_name", "descriptor", "Issuer name as delivered", "ESG feed Name"),
    ("period_from", "descriptor", "Start of the ESG reporting period", "ESG feed From"),
    ("period_to", "descriptor", "End of the ESG reporting period", "ESG feed To"),
    ("period_year", "key", "Reporting year from the period end, else its start", "Derived from To/From"),
    ("rating_agency", "descriptor", "Agency of the issuer's latest rating", "Rating feed agency"),
    ("rating_symbol", "descriptor", "Symbol of the issuer's latest rating", "Rating feed symbol"),
    ("rating_normalized", "label_source", "Whole credit quality step 1-6", "Rating feed CQS"),
    ("risk_class_3", "target", "Three-class risk label from the credit quality step", "Derived from rating_normalized"),
    ("enterprise_value", "feature", "Enterprise value", "ESG feed EnterpriseValue"),
    ("revenue", "feature", "Revenue", "ESG feed Revenue"),
    ("book_value_equity", "feature", "Book value of equity (may be negative)", "ESG feed BookValueEquity"),
    ("book_value_debt", "feature", "Book value of debt", "ESG feed BookValueDebt"),
    ("debt_to_equity_ratio", "feature", "Debt divided by equity", "Derived"),
    ("total_ghg_emission", "feature", "Total greenhouse-gas emission", "ESG feed TotalGHGEmission"),
    ("scope1", "feature", "Scope 1 emission", "ESG feed Scope1"),
    ("scope2_location", "feature", "Scope 2 location-based emission", "ESG feed Scope2Location"),
    ("carbon_intensity", "feature", "Emission divided by revenue", "Derived"),
    ("carbon_target", "feature", "Has a carbon target", "ESG feed CarbonTarget"),
    ("high_impact_climate_sector", "feature", "Operates in a high-impact climate sector", "ESG feed HighImpactClimateSector"),
    ("fossil_fuel_sector", "feature", "Operates in the fossil-fuel sector", "ESG feed FossilFuelSector"),
    ("report_biodiversity", "feature", "Reports on biodiversity", "ESG feed ReportBiodiversity"),
    ("negative_affect_biodiversity", "feature", "Affects biodiversity negatively", "ESG feed NegativeAffectBiodiversity"),
    ("female_board", "feature", "Female board members", "ESG feed FemaleBoard"),
    ("male_board", "feature", "Male board members", "ESG feed MaleBoard"),
    ("female_board_share", "feature", "Female share of the board", "Derived"),
)


def feature_dictionary(spark) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("column_name", "role", "description", "source")])
    return spark.createDataFrame(list(FEATURE_DICTIONARY), schema)


def annotate_panel(panel: DataFrame) -> DataFrame:
    """Attach role, description and source to the documented columns."""
    described = {name: {"role": role, "description": desc, "source": src}
                 for name, role, desc, src in FEATURE_DICTIONARY}
    return panel.select(*[F.col(c).alias(c, metadata=described[c]) if c in described else F.col(c)
                          for c in panel.columns])
