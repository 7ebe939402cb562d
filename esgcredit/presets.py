"""Field spellings, label rules and feature sets the jobs use by default."""

from __future__ import annotations

# Issuer key spellings, in priority order.
ISSUER_KEYS = ("OrganizationNumber", "organizationNumber", "IssuerOrganizationNumber",
               "issuerOrganizationNumber")

# Rating record fields, each a list of spellings in priority order.
RATING_SYMBOL_KEYS = ("LongTermIDR", "ShortTermIDR", "Rating")
RATING_STEP_KEYS = ("LongTerm_CQS_SII", "ShortTerm_CQS_SII", "LongTerm_CQS_CRDIV", "ShortTerm_CQS_CRDIV")
RATING_AGENCY_KEYS = ("RatingCompany", "ratingCompany")
RATING_DATE_KEYS = ("RatingDate", "Date")
RATING_ORDER_DATE_KEYS = ("RatingDate", "Date", "To", "to")

# ESG record fields.
ESG_NAME_KEYS = ("Name", "name")
ESG_FROM_KEYS = ("From", "from")
ESG_TO_KEYS = ("To", "to")
ESG_PERIOD_DATE_KEYS = ("To", "to", "From", "from")

# The twenty ESG features: feed key -> (panel column or None, kind).
ESG_FEATURES = (
    ("EnterpriseValue", "enterprise_value", "measure"),
    ("Revenue", "revenue", "measure"),
    ("BookValue", None, "measure"),
    ("BookValueEquity", "book_value_equity", "measure"),
    ("BookValueDebt", "book_value_debt", "measure"),
    ("TotalGHGEmission", "total_ghg_emission", "measure"),
    ("Scope1", "scope1", "measure"),
    ("Scope2Location", "scope2_location", "measure"),
    ("FemaleBoard", "female_board", "measure"),
    ("MaleBoard", "male_board", "measure"),
    ("CarbonTarget", "carbon_target", "flag"),
    ("HighImpactClimateSector", "high_impact_climate_sector", "flag"),
    ("FossilFuelSector", "fossil_fuel_sector", "flag"),
    ("ReportBiodiversity", "report_biodiversity", "flag"),
    ("NegativeAffectBiodiversity", "negative_affect_biodiversity", "flag"),
    ("ExpControversialWeapons", "exp_controversial_weapons", "flag"),
    ("ExpControversialProducts", "exp_controversial_products", "flag"),
    ("ExpDebtCollectionOrLoans", "exp_debt_collection_or_loans", "flag"),
    ("IsListed", "is_listed", "flag"),
    ("IsConsolidatedCorpAccount", "is_consolidated_corp_account", "flag"),
)
ESG_FEATURE_KEYS = tuple(k for k, _, _ in ESG_FEATURES)

# Credit quality step -> three-class label.
LOW_RISK = "Investment Grade Low Risk"
HIGH_RISK = "Investment Grade High Risk"
HIGH_YIELD = "High Yield"
RISK_CLASS_BY_STEP = {1: LOW_RISK, 2: LOW_RISK, 3: HIGH_RISK, 4: HIGH_YIELD, 5: HIGH_YIELD, 6: HIGH_YIELD}
RISK_CLASSES = (HIGH_YIELD, HIGH_RISK, LOW_RISK)  # sorted by code point

# Probability column of each class, as stored with predictions.
PROB_COLUMNS = {
    HIGH_YIELD: "prob_high_yield",
    HIGH_RISK: "prob_investment_grade_high_risk",
    LOW_RISK: "prob_investment_grade_low_risk",
}

# Required-field rules of the panel gate, in reporting order.
GATE_RULES = ("OrganizationNumber", "siI_RatingNormalized", "period_year", "BookValueDebt",
              "BookValueEquity", "TotalGHGEmission", "Revenue")

FINANCIAL_ONLY = ("enterprise_value", "revenue", "book_value_equity", "book_value_debt",
                  "debt_to_equity_ratio")
RATIO_COLUMNS = ("yf_current_ratio", "yf_quick_ratio", "yf_cash_ratio", "yf_debt_to_assets",
                 "yf_debt_to_equity", "yf_equity_ratio", "yf_interest_coverage", "yf_gross_margin",
                 "yf_operating_margin", "yf_net_margin", "yf_roa", "yf_roe", "yf_asset_turnover")
ESG_ONLY = ("total_ghg_emission", "scope1", "scope2_location", "carbon_intensity", "carbon_target",
            "high_impact_climate_sector", "fossil_fuel_sector", "report_biodiversity",
            "negative_affect_biodiversity", "exp_controversial_weapons", "exp_controversial_products",
            "exp_debt_collection_or_loans", "female_board", "male_board", "female_board_share")

FEATURE_SETS = {
    "financial_only": FINANCIAL_ONLY,
    "financial_enriched": FINANCIAL_ONLY + RATIO_COLUMNS,
    "esg_only": ESG_ONLY,
    "esg_financial": FINANCIAL_ONLY + ESG_ONLY,
    "esg_financial_enriched": FINANCIAL_ONLY + ESG_ONLY + RATIO_COLUMNS,
}

MODEL_NAMES = ("logistic_regression", "naive_bayes", "random_forest", "xgboost")
SPLIT_TYPES = ("stratified", "grouped")

REQUIRED_COLUMNS = ("organization_number", "period_year", "risk_class_3")
