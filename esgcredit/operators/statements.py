"""Financial statements in long form -> yearly ratio inputs -> 13 ratios,
and their attachment to the labelled panel through the ticker map.

Statements are ``(ticker, statement, period_end, line_item, value)``.  A
calendar year's period is the latest period end in that year, per ticker and
statement.  Each measure reads the first of its aliases that the statement
has at *any* period; a present alias with a null value blocks later aliases.
All shuffles are keyed by ticker; the alias table is a fixed literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from esgcredit.functions.numeric import nan_to_null, safe_divide
from esgcredit.functions.text import non_blank, strip
from esgcredit.presets import RATIO_COLUMNS

INCOME = "income_statement"
BALANCE = "balance_sheet"

# Measure -> (statement, aliases in priority order).
MEASURE_ALIASES = (
    ("revenue", INCOME, ("Total Revenue",)),
    ("gross_profit", INCOME, ("Gross Profit",)),
    ("operating_income", INCOME, ("Operating Income", "EBIT")),
    ("net_income", INCOME, ("Net Income",)),
    ("interest_expense", INCOME, ("Interest Expense",)),
    ("total_assets", BALANCE, ("Total Assets",)),
    ("total_liabilities", BALANCE, ("Total Liabilities Net Minority Interest", "Total Liabilities")),
    ("total_debt", BALANCE, ("Total Debt", "Net Debt")),
    ("stockholders_equity", BALANCE, ("Stockholders Equity", "Total Equity Gross Minority Interest")),
    ("current_assets", BALANCE, ("Current Assets", "Total Current Assets")),
    ("current_liabilities", BALANCE, ("Current Liabilities", "Total Current Liabilities")),
    ("cash", BALANCE, ("Cash And Cash Equivalents", "Cash Cash Equivalents And Short Term Investments")),
    ("inventory", BALANCE, ("Inventory",)),
)
MEASURES = tuple(m for m, _, _ in MEASURE_ALIASES)


def alias_table(spark: SparkSession) -> DataFrame:
    """Fixed (statement, measure, alias, priority) rows; 20 rows."""
    rows = [(st, m, a, i) for m, st, aliases in MEASURE_ALIASES for i, a in enumerate(aliases)]
    schema = T.StructType([T.StructField("statement", T.StringType()), T.StructField("measure", T.StringType()),
                           T.StructField("line_item", T.StringType()), T.StructField("priority", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def measure_table(spark: SparkSession) -> DataFrame:
    rows = [(st, m) for m, st, _ in MEASURE_ALIASES]
    return spark.createDataFrame(rows, "statement string, measure string")


def latest_statement(lines: DataFrame) -> DataFrame:
    """Latest period end per (ticker, statement, calendar year)."""
    return (lines.select("ticker", "statement", "period_end")
            .groupBy("ticker", "statement", F.year("period_end").alias("period_year"))
            .agg(F.max("period_end").alias("period_end")))


def statement_items(lines: DataFrame) -> DataFrame:
    """One value per (ticker, year, measure) for years with a period in the
    measure's statement."""
    spark = lines.sparkSession
    aliases = F.broadcast(alias_table(spark))
    # Alias present at any period -> the measure's chosen (lowest) priority.
    chosen = (lines.select("ticker", "statement", "line_item").join(aliases, ["statement", "line_item"])
              .groupBy("ticker", "statement", "measure").agg(F.min("priority").alias("priority"))
              .join(aliases, ["statement", "measure", "priority"])
              .select("ticker", "statement", "measure", F.col("line_item").alias("chosen_item")))
    periods = latest_statement(lines)
    grid = periods.join(F.broadcast(measure_table(spark)), "statement")
    values = (lines.join(aliases.select("statement", "line_item").distinct(), ["statement", "line_item"], "left_semi")
              .groupBy("ticker", "statement", "period_end", "line_item")
              .agg(F.max(nan_to_null(F.col("value"))).alias("value")))
    return (grid.join(chosen, ["ticker", "statement", "measure"], "left")
            .join(values.withColumnRenamed("line_item", "chosen_item"),
                  ["ticker", "statement", "period_end", "chosen_item"], "left")
            .select("ticker", "period_year", "measure", "value"))


def ratios_from_items(items: DataFrame) -> DataFrame:
    """Pivot the 13 measures per (ticker, year) and compute the ratios."""
    wide = items.groupBy("ticker", "period_year").pivot("measure", list(MEASURES)).agg(F.max("value"))
    c = {m: F.col(m) for m in MEASURES}
    debt = F.coalesce(c["total_debt"], c["total_liabilities"])
    ratios = {
        "yf_current_ratio": safe_divide(c["current_assets"], c["current_liabilities"]),
        "yf_quick_ratio": safe_divide(c["current_assets"] - F.coalesce(c["inventory"], F.lit(0.0)),
                                      c["current_liabilities"]),
        "yf_cash_ratio": safe_divide(c["cash"], c["current_liabilities"]),
        "yf_debt_to_assets": safe_divide(debt, c["total_assets"]),
        "yf_debt_to_equity": safe_divide(debt, c["stockholders_equity"]),
        "yf_equity_ratio": safe_divide(c["stockholders_equity"], c["total_assets"]),
        "yf_interest_coverage": safe_divide(c["operating_income"], F.abs(c["interest_expense"])),
        "yf_gross_margin": safe_divide(c["gross_profit"], c["revenue"]),
        "yf_operating_margin": safe_divide(c["operating_income"], c["revenue"]),
        "yf_net_margin": safe_divide(c["net_income"], c["revenue"]),
        "yf_roa": safe_divide(c["net_income"], c["total_assets"]),
        "yf_roe": safe_divide(c["net_income"], c["stockholders_equity"]),
        "yf_asset_turnover": safe_divide(c["revenue"], c["total_assets"]),
    }
    return wide.select("ticker", F.col("period_year").cast("int").alias("period_year"),
                       *[ratios[r].alias(r) for r in RATIO_COLUMNS])


def financial_ratios(lines: DataFrame) -> DataFrame:
    return ratios_from_items(statement_items(lines))


def map_winners(ticker_map: DataFrame) -> DataFrame:
    """Per stripped issuer key, the last (greatest entry_no) usable map entry."""
    usable = (ticker_map.where(non_blank("organization_number") & non_blank("yahoo_ticker"))
              .select(strip(F.col("organization_number")).alias("organization_number"),
                      F.struct("entry_no", "issuer_name", strip(F.col("yahoo_ticker")).alias("yahoo_ticker")).alias("e")))
    return (usable.groupBy("organization_number").agg(F.max_by("e", "e.entry_no").alias("e"))
            .select("organization_number", "e.issuer_name", "e.yahoo_ticker"))


def build_ratio_table(panel: DataFrame, ticker_map: DataFrame, lines: DataFrame) -> DataFrame:
    """Ratios for every linked issuer-year of the panel."""
    issuer_years = panel.select("organization_number", "period_year").distinct()
    ratios = financial_ratios(lines).withColumnRenamed("ticker", "yahoo_ticker")
    return (issuer_years.join(map_winners(ticker_map), "organization_number")
            .join(ratios, ["yahoo_ticker", "period_year"], "left")
            .select("organization_number", "period_year", "issuer_name", "yahoo_ticker", *RATIO_COLUMNS))


def enrich_with_ratios(panel: DataFrame, ticker_map: DataFrame, lines: DataFrame) -> DataFrame:
    """The panel with its issuer's ticker and that ticker's ratios for the
    row's year, in one pass over the panel.

    Equal to ``enrich_panel(panel, build_ratio_table(panel, ...))`` because
    the panel's issuer-year keys are unique and the map keeps one ticker per
    issuer; the panel plan is then evaluated once instead of twice.
    """
    ratios = financial_ratios(lines).withColumnRenamed("ticker", "yahoo_ticker")
    links = map_winners(ticker_map).drop("issuer_name")
    # Rows without a ticker get a key of their own, so that they don't all meet in one task.
    spread = F.coalesce(F.col("yahoo_ticker"), F.concat(F.lit("\u0000"), F.col("organization_number")))
    ratios = ratios.withColumnRenamed("yahoo_ticker", "_ticker")
    return (panel.join(links, "organization_number", "left").withColumn("_ticker", spread)
            .join(ratios, ["_ticker", "period_year"], "left")
            .select(*panel.columns, "yahoo_ticker", *RATIO_COLUMNS))


def enrich_panel(panel: DataFrame, ratio_table: DataFrame) -> DataFrame:
    """Left join of the ratio table onto the panel; the row count is unchanged."""
    return panel.join(ratio_table.drop("issuer_name"), ["organization_number", "period_year"], "left") \
        .select(*panel.columns, "yahoo_ticker", *RATIO_COLUMNS)
