"""Reference SQL (DuckDB dialect) for the statement jobs in ``statements.py``."""

_ALIASES = """
aliases(statement, measure, line_item, priority) AS (
  VALUES ('income_statement', 'revenue', 'Total Revenue', 0),
         ('income_statement', 'gross_profit', 'Gross Profit', 0),
         ('income_statement', 'operating_income', 'Operating Income', 0),
         ('income_statement', 'operating_income', 'EBIT', 1),
         ('income_statement', 'net_income', 'Net Income', 0),
         ('income_statement', 'interest_expense', 'Interest Expense', 0),
         ('balance_sheet', 'total_assets', 'Total Assets', 0),
         ('balance_sheet', 'total_liabilities', 'Total Liabilities Net Minority Interest', 0),
         ('balance_sheet', 'total_liabilities', 'Total Liabilities', 1),
         ('balance_sheet', 'total_debt', 'Total Debt', 0),
         ('balance_sheet', 'total_debt', 'Net Debt', 1),
         ('balance_sheet', 'stockholders_equity', 'Stockholders Equity', 0),
         ('balance_sheet', 'stockholders_equity', 'Total Equity Gross Minority Interest', 1),
         ('balance_sheet', 'current_assets', 'Current Assets', 0),
         ('balance_sheet', 'current_assets', 'Total Current Assets', 1),
         ('balance_sheet', 'current_liabilities', 'Current Liabilities', 0),
         ('balance_sheet', 'current_liabilities', 'Total Current Liabilities', 1),
         ('balance_sheet', 'cash', 'Cash And Cash Equivalents', 0),
         ('balance_sheet', 'cash', 'Cash Cash Equivalents And Short Term Investments', 1),
         ('balance_sheet', 'inventory', 'Inventory', 0)
),
periods AS (
  SELECT ticker, statement, CAST(year(period_end) AS INTEGER) AS period_year, max(period_end) AS period_end
  FROM statement_lines GROUP BY ALL
),
chosen AS (
  SELECT l.ticker, a.statement, a.measure, arg_min(a.line_item, a.priority) AS chosen_item
  FROM (SELECT DISTINCT ticker, statement, line_item FROM statement_lines) l
  JOIN aliases a USING (statement, line_item)
  GROUP BY ALL
),
vals AS (
  SELECT ticker, statement, period_end, line_item,
         max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS value
  FROM statement_lines GROUP BY ALL
),
items AS (
  SELECT p.ticker, p.period_year, m.measure, v.value
  FROM periods p
  JOIN (SELECT DISTINCT statement, measure FROM aliases) m USING (statement)
  LEFT JOIN chosen c ON c.ticker = p.ticker AND c.statement = p.statement AND c.measure = m.measure
  LEFT JOIN vals v ON v.ticker = p.ticker AND v.statement = p.statement AND v.period_end = p.period_end
                  AND v.line_item = c.chosen_item
)"""

LATEST_STATEMENT_SQL = """
SELECT ticker, statement, CAST(year(period_end) AS INTEGER) AS period_year, max(period_end) AS period_end
FROM statement_lines GROUP BY ALL"""

STATEMENT_ITEMS_SQL = "WITH" + _ALIASES + "\nSELECT * FROM items"

FINANCIAL_RATIOS_SQL = "WITH" + _ALIASES + """,
wide AS (
  SELECT ticker, period_year,
    max(value) FILTER (WHERE measure = 'revenue') AS revenue,
    max(value) FILTER (WHERE measure = 'gross_profit') AS gross_profit,
    max(value) FILTER (WHERE measure = 'operating_income') AS operating_income,
    max(value) FILTER (WHERE measure = 'net_income') AS net_income,
    max(value) FILTER (WHERE measure = 'interest_expense') AS interest_expense,
    max(value) FILTER (WHERE measure = 'total_assets') AS total_assets,
    max(value) FILTER (WHERE measure = 'total_liabilities') AS total_liabilities,
    max(value) FILTER (WHERE measure = 'total_debt') AS total_debt,
    max(value) FILTER (WHERE measure = 'stockholders_equity') AS stockholders_equity,
    max(value) FILTER (WHERE measure = 'current_assets') AS current_assets,
    max(value) FILTER (WHERE measure = 'current_liabilities') AS current_liabilities,
    max(value) FILTER (WHERE measure = 'cash') AS cash,
    max(value) FILTER (WHERE measure = 'inventory') AS inventory
  FROM items GROUP BY ALL
)
SELECT ticker, period_year,
  CASE WHEN current_liabilities <> 0 THEN current_assets / current_liabilities END AS yf_current_ratio,
  CASE WHEN current_liabilities <> 0 THEN (current_assets - coalesce(inventory, 0)) / current_liabilities END
    AS yf_quick_ratio,
  CASE WHEN current_liabilities <> 0 THEN cash / current_liabilities END AS yf_cash_ratio,
  CASE WHEN total_assets <> 0 THEN coalesce(total_debt, total_liabilities) / total_assets END AS yf_debt_to_assets,
  CASE WHEN stockholders_equity <> 0 THEN coalesce(total_debt, total_liabilities) / stockholders_equity END
    AS yf_debt_to_equity,
  CASE WHEN total_assets <> 0 THEN stockholders_equity / total_assets END AS yf_equity_ratio,
  CASE WHEN abs(interest_expense) <> 0 THEN operating_income / abs(interest_expense) END AS yf_interest_coverage,
  CASE WHEN revenue <> 0 THEN gross_profit / revenue END AS yf_gross_margin,
  CASE WHEN revenue <> 0 THEN operating_income / revenue END AS yf_operating_margin,
  CASE WHEN revenue <> 0 THEN net_income / revenue END AS yf_net_margin,
  CASE WHEN total_assets <> 0 THEN net_income / total_assets END AS yf_roa,
  CASE WHEN stockholders_equity <> 0 THEN net_income / stockholders_equity END AS yf_roe,
  CASE WHEN total_assets <> 0 THEN revenue / total_assets END AS yf_asset_turnover
FROM wide"""
