"""DuckDB SQL reference implementations of the filing queries."""

from starloom.domains.duckdb_dialect import (
    first_match,
    json_integer,
    json_items,
    json_list,
    json_number,
    json_text,
    latest,
    usable,
    parse_date,
)
from starloom.domains.markets.duckdb_sql import PRICE_SERIES_CTE

_FACTS = """
WITH metrics(metric, pattern) AS (VALUES
  ('revenue', 'Revenues|RevenueFromContractWithCustomerExcludingAssessedTax|SalesRevenueNet'
              || '|RevenuesNetOfInterestExpense'),
  ('cost_of_revenue', 'CostOfGoodsAndServicesSold|CostOfRevenue|CostOfGoodsSold'),
  ('gross_profit', 'GrossProfit'), ('operating_income', 'OperatingIncomeLoss|OperatingIncome'),
  ('net_income', 'NetIncomeLoss|NetIncome|ProfitLoss'),
  ('eps', 'EarningsPerShareDiluted|EarningsPerShareBasic'),
  ('assets', 'Assets'), ('liabilities', 'Liabilities'),
  ('equity',
   'StockholdersEquity|StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest'),
  ('cash', 'CashAndCashEquivalentsAtCarryingValue|Cash'),
  ('current_assets', 'AssetsCurrent'), ('current_liabilities', 'LiabilitiesCurrent'),
  ('operating_cash_flow', 'NetCashProvidedByUsedInOperatingActivities'),
  ('investing_cash_flow', 'NetCashProvidedByUsedInInvestingActivities'),
  ('financing_cash_flow', 'NetCashProvidedByUsedInFinancingActivities'),
  ('capex', 'PaymentsToAcquirePropertyPlantAndEquipment')
), facts AS (
  SELECT *, end_date - start_date BETWEEN 100 AND 399 AS annual
  FROM filing_facts
  LEFT JOIN (SELECT metric, unnest(string_split(pattern, '|')) AS concept FROM metrics)
    USING (concept)
  WHERE taxonomy = 'us-gaap' AND fact_value IS NOT NULL AND end_date IS NOT NULL
), scored AS (
  SELECT *, count(*) OVER peers AS group_size,
         if(group_size > 2 AND min(fact_value) OVER peers < max(fact_value) OVER peers,
            (fact_value - avg(fact_value) OVER peers) / stddev(fact_value) OVER peers, 0) AS z_score
  FROM facts WHERE metric IS NOT NULL WINDOW peers AS (PARTITION BY cik, metric)
), counting AS (
  SELECT false AS include_instant, * FROM facts WHERE annual
  UNION ALL SELECT true, * FROM facts WHERE annual OR start_date IS NULL
)"""

FILING_COHORT_RUN = f"""{_FACTS},
gates(gate, score, threshold, weight) AS (
  SELECT 'unit_consistency', avg((units = 1)::int), 0.9, 0.2
  FROM (SELECT count(DISTINCT unit) AS units FROM facts GROUP BY concept)
  UNION ALL SELECT 'period_logic', 1, 0.95, 0.2
  UNION ALL SELECT 'coverage', avg(found / 4), 0.8, 0.25
  FROM (SELECT count(DISTINCT metric)
                 FILTER (metric IN ('revenue', 'net_income', 'assets', 'equity')) AS found
        FROM facts GROUP BY cik)
  UNION ALL SELECT 'restatement', 1 - least(0.5, avg((found > 1)::int)), 0, 0.15
  FROM (SELECT count(DISTINCT fact_value) AS found FROM facts GROUP BY cik, concept, end_date)
  UNION ALL
  SELECT 'outliers', if(count(*) = 0, 0.8, 1 - least(0.3, 10 * avg((abs(z_score) > 5)::int))),
         0.85, 0.2
  FROM scored
)
SELECT gate, score, score >= threshold AS passed FROM gates
UNION ALL SELECT 'overall', sum(score * weight), NULL FROM gates
"""

RESTATED_FACTS = f"""{_FACTS}
SELECT cik, concept, end_date, count(*) AS fact_count, count(DISTINCT fact_value) AS value_count,
       min(fact_value) AS min_value, max(fact_value) AS max_value,
       first(fact_value ORDER BY filed NULLS FIRST, fact_seq) AS earliest_value,
       last(fact_value ORDER BY filed NULLS FIRST, fact_seq) AS latest_value,
       last(accession_number ORDER BY filed NULLS FIRST, fact_seq) AS latest_accession
FROM facts GROUP BY cik, concept, end_date HAVING value_count > 1
"""

FINANCIAL_OUTLIERS = f"""{_FACTS}
SELECT fact_seq, cik, metric, fact_value, z_score, group_size FROM scored WHERE abs(z_score) > 5
"""


def _first_values(column: str, patterns: dict[str, str]) -> str:
    return ", ".join(
        f"arg_min(fact_value, fact_seq) FILTER ({column} SIMILAR TO '{pattern}') AS {name}"
        for name, pattern in patterns.items()
    )


_HEADLINES = """
    revenue net_income gross_profit operating_income assets liabilities equity operating_cash_flow
""".split()
LATEST_COMPANY_METRICS = f"""{_FACTS},
years AS (SELECT cik, max(fiscal_year) AS fiscal_year FROM facts WHERE annual GROUP BY cik)
SELECT cik, include_instant, fiscal_year,
       {_first_values("metric", {name: name for name in _HEADLINES})},
       net_income / nullif(revenue, 0) AS net_margin,
       gross_profit / nullif(revenue, 0) AS gross_margin,
       net_income / nullif(assets, 0) AS roa, net_income / nullif(equity, 0) AS roe
FROM counting JOIN years USING (cik, fiscal_year) GROUP BY cik, include_instant, fiscal_year
"""

COHORT_BENCHMARKS = f"""{_FACTS},
firsts AS (
  SELECT metric, include_instant, fiscal_year, cik, arg_min(fact_value, fact_seq) AS x
  FROM counting
  WHERE fiscal_year = (SELECT max(fiscal_year) FROM facts WHERE annual)
    AND metric IN ('revenue', 'net_income', 'assets')
  GROUP BY ALL
)
SELECT metric, include_instant, fiscal_year, count(*) AS companies, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value, avg(x) AS mean_value, stddev(x) AS std_value
FROM firsts GROUP BY ALL
"""

CONCEPT_COVERAGE = f"""{_FACTS}
SELECT metric, count(DISTINCT cik) AS companies,
       companies / (SELECT greatest(1, count(DISTINCT cik)) FROM facts) AS coverage,
       (SELECT count(DISTINCT concept) FROM facts) AS total_concepts,
       (SELECT count(DISTINCT concept) FROM scored) AS mapped_concepts,
       (SELECT count(DISTINCT concept) FROM scored)
         / (SELECT greatest(1, count(DISTINCT concept)) FROM facts) AS mapping_rate
FROM metrics LEFT JOIN facts USING (metric) GROUP BY metric
"""

LATEST_ANNUAL_VALUES = """
WITH wanted(metric, concepts) AS (VALUES
  ('revenue', ['Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'SalesRevenueNet',
               'RevenueFromContractWithCustomerIncludingAssessedTax']),
  ('net_income',
   ['NetIncomeLoss', 'ProfitLoss', 'NetIncomeLossAvailableToCommonStockholdersBasic']),
  ('total_assets', ['Assets']),
  ('stockholders_equity',
   ['StockholdersEquity',
    'StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest']),
  ('eps_basic', ['EarningsPerShareBasic', 'EarningsPerShareDiluted'])
)
SELECT DISTINCT ON (cik, metric) cik, metric, concept, fact_value, end_date, accession_number
FROM filing_facts JOIN wanted ON list_contains(concepts, concept)
WHERE taxonomy = 'us-gaap' AND form = '10-K' AND unit IN ('USD', 'USD/shares')
ORDER BY list_position(concepts, concept), length(unit), end_date DESC NULLS LAST, fact_seq DESC
"""

COMPANY_RISK_PROFILE_RUN = f"""WITH {PRICE_SERIES_CTE},
figures AS (
  SELECT cik, max(fact_value) FILTER (metric = 'revenue') AS revenue,
         max(fact_value) FILTER (metric = 'net_income') AS net_income,
         max(fact_value) FILTER (metric = 'total_assets') AS total_assets
  FROM ({LATEST_ANNUAL_VALUES}) GROUP BY cik
)
SELECT cik, ticker, revenue, net_income, total_assets, first_date, last_date, latest_close,
       n AS trading_days, total_return, sqrt(252) * s AS volatility, max_drawdown
FROM (SELECT cik, arg_max(ticker, fact_seq) AS ticker FROM filing_facts GROUP BY cik)
JOIN moments USING (ticker) LEFT JOIN figures USING (cik)
"""

_PERIODIC = "filing_facts WHERE form IN ('10-K', '10-Q', '10-K/A', '10-Q/A')"
_QUANTITIES = {
    "revenue": "Revenues|RevenueFromContractWithCustomerExcludingAssessedTax|SalesRevenueNet"
    "|RevenueNet",
    "gross": "GrossProfit",
    "operating": "OperatingIncomeLoss|OperatingExpenses",
    "net": "NetIncomeLoss|ProfitLoss",
    "assets": "Assets",
    "liquid": "AssetsCurrent",
    "stock": "InventoryNet",
    "due": "LiabilitiesCurrent",
    "cash": "CashAndCashEquivalentsAtCarryingValue|Cash",
    "debt": "DebtLongtermAndShorttermCombinedAmount|LongTermDebt",
    "equity": "StockholdersEquity"
    "|StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest",
}
COMPANY_PERIOD_RATIOS = f"""
WITH quantities AS (
  SELECT cik, fiscal_year, fiscal_period, {_first_values("concept", _QUANTITIES)}
  FROM {_PERIODIC} AND fiscal_year IS NOT NULL GROUP BY ALL
), nonzero AS (
  SELECT cik, fiscal_year, fiscal_period,
         nullif(COLUMNS(* EXCLUDE (cik, fiscal_year, fiscal_period)), 0)
  FROM quantities
), ratios AS (
  SELECT cik, fiscal_year, fiscal_period, 100 * gross / revenue AS gross_margin,
         100 * operating / revenue AS operating_margin, 100 * net / revenue AS net_margin,
         100 * net / assets AS roa, 100 * net / equity AS roe,
         100 * debt / assets AS debt_to_assets, 100 * equity / assets AS equity_ratio,
         debt / equity AS debt_to_equity, liquid / due AS current_ratio,
         (liquid - stock) / due AS quick_ratio, cash / due AS cash_ratio
  FROM nonzero
)
SELECT * FROM ratios
WHERE list_count(list_value(*COLUMNS(* EXCLUDE (cik, fiscal_year, fiscal_period)))) > 0
"""

_CAPITAL = {
    name: _QUANTITIES[name] for name in ("assets", "liquid", "due", "debt", "equity")
} | {
    "operating": "OperatingIncomeLoss|OperatingIncome",
    "long_debt": "LongTermDebt|LongTermDebtNoncurrent",
    "inflow": "NetCashProvidedByUsedInOperatingActivities",
    "capex": "PaymentsToAcquirePropertyPlantAndEquipment",
}
COMPANY_CAPITAL_MEASURES = f"""
SELECT cik, fiscal_year, fiscal_period, liquid - due AS working_capital,
       debt + equity AS invested_capital, inflow - capex AS free_cash_flow,
       if(assets > 0, 100 * long_debt / assets, NULL) AS long_term_debt_ratio,
       if(invested_capital > 0, 100 * operating / invested_capital, NULL) AS roic
FROM (SELECT cik, fiscal_year, fiscal_period, {_first_values("concept", _CAPITAL)}
      FROM {_PERIODIC} AND fiscal_year IS NOT NULL GROUP BY ALL)
WHERE coalesce(working_capital, invested_capital, free_cash_flow, long_term_debt_ratio) IS NOT NULL
"""

FINANCIALS_RUN_SUMMARY = f"""
WITH ratios AS (SELECT * EXCLUDE (cik, fiscal_year, fiscal_period) FROM ({COMPANY_PERIOD_RATIOS})),
sizes AS (
  SELECT count(*) AS fact_financials, count(DISTINCT cik) AS dim_company,
         count(DISTINCT (concept, taxonomy)) AS dim_metric,
         count(DISTINCT (fiscal_year, fiscal_period)) FILTER (fiscal_year IS NOT NULL) AS dim_date
  FROM {_PERIODIC}
)
SELECT 'table' AS section, name AS item, value AS row_count, NULL::double AS coverage_pct
FROM (UNPIVOT sizes ON COLUMNS(*))
UNION ALL
SELECT 'kpi', name, value, 100 * value / greatest(1, (SELECT count(*) FROM ratios))
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ratios) ON COLUMNS(*))
"""

COMPANY_EFFICIENCY_RATIOS = """
WITH figures AS (
  SELECT *, upper(unit) AS currency, start_date IS NOT NULL AS annual,
         CASE WHEN concept SIMILAR TO 'Revenues|SalesRevenueNet|RevenuesNetOfInterestExpense'
                OR concept = 'RevenueFromContractWithCustomerExcludingAssessedTax' THEN 'sales'
              WHEN concept SIMILAR TO 'CostOf(GoodsAndServicesSold|Revenue|GoodsSold)' THEN 'cost'
              WHEN concept SIMILAR TO 'OperatingIncome(Loss)?' THEN 'operating'
              WHEN concept SIMILAR TO 'NetIncome(Loss)?|ProfitLoss' THEN 'net'
              WHEN concept = 'InventoryNet' THEN 'stock' END AS figure,
         (coalesce(filed, '0001-01-01'), fact_seq) AS recency
  FROM filing_facts
  WHERE taxonomy = 'us-gaap' AND unit SIMILAR TO '[A-Za-z]{3}' AND end_date IS NOT NULL
    AND coalesce(end_date - start_date BETWEEN 100 AND 399, true)
    AND figure IS NOT NULL AND fact_value IS NOT NULL
), years AS (
  SELECT cik, currency, end_date AS period_end, min(fiscal_year) FILTER (annual) AS fiscal_year,
         arg_max(fact_value, recency) FILTER (figure = 'sales') AS sales,
         arg_max(fact_value, recency) FILTER (figure = 'cost') AS cost,
         arg_max(fact_value, recency) FILTER (figure = 'operating') AS operating,
         arg_max(fact_value, recency) FILTER (figure = 'net') AS net,
         arg_max(fact_value, recency) FILTER (figure = 'stock') AS stock
  FROM figures GROUP BY ALL
), notes AS (
  PIVOT (SELECT *, upper(unit) AS currency FROM filing_notes WHERE amount IS NOT NULL)
  ON item IN ('receivables', 'payables', 'depreciation', 'dividends')
  USING arg_max(amount, note_seq) GROUP BY cik, fiscal_year, currency
)
SELECT cik, fiscal_year, currency, period_end,
       if(receivables > 0, sales / receivables, NULL) AS receivables_turnover,
       if(payables > 0, cost / payables, NULL) AS payables_turnover,
       if(sales > 0 AND cost > 0, 365 * (receivables / sales + (stock - payables) / cost), NULL)
         AS cash_conversion_days,
       operating + depreciation AS ebitda, if(net > 0, dividends / net, NULL) AS payout_ratio
FROM (SELECT DISTINCT ON (cik, fiscal_year, currency) * FROM years ORDER BY period_end DESC)
JOIN notes USING (cik, fiscal_year, currency)
WHERE coalesce(receivables_turnover, payables_turnover, cash_conversion_days, ebitda, payout_ratio)
  IS NOT NULL
"""

_CATEGORIES = {
    "Income Statement": "revenue|sales|income|expense|cost|profit|loss|earning",
    "Balance Sheet - Assets": "asset|cash|inventory|receivable|property|equipment",
    "Balance Sheet - Liabilities": "liabilit|payable|debt|obligation",
    "Balance Sheet - Equity": "equity|stock|retain|capital",
    "Cash Flow": "cashflow|operating|investing|financing",
    "Per Share Data": "share|eps|dilut",
}
FINANCIALS_WAREHOUSE_LOAD = f"""
WITH firsts AS (
  SELECT *, min(fact_seq) OVER (PARTITION BY cik) AS company_seq,
         min(fact_seq) OVER (PARTITION BY concept, taxonomy) AS metric_seq
  FROM {_PERIODIC}
)
SELECT row_number() OVER (ORDER BY fact_seq) AS fact_id,
       dense_rank() OVER (ORDER BY company_seq) AS company_id,
       dense_rank() OVER (ORDER BY metric_seq) AS metric_id, cik,
       first_value(entity_name) OVER (PARTITION BY cik ORDER BY fact_seq) AS entity_name, concept,
       {first_match("concept", _CATEGORIES, "Other")} AS category,
       fiscal_year || coalesce(fiscal_period, '') AS quarter_label, unit, fact_value
FROM firsts
"""

TICKER_DIRECTORY = f"""
SELECT DISTINCT printf('%010d', {json_integer("entry", ".cik_str")}) AS cik,
       {json_text("entry", ".ticker")} AS ticker, {json_text("entry", ".title")} AS title
FROM (SELECT unnest(json_extract(doc, '$.*')) AS entry FROM {usable("tickers")})
WHERE cik IS NOT NULL
"""

COMPANY_FACTS_FLATTEN = f"""
WITH taxonomies AS (
  SELECT request_key AS cik, coalesce({json_text("doc", ".entityName")}, 'Unknown') AS entity_name,
         unnest(json_keys(doc, '$.facts')) AS taxonomy,
         unnest(json_extract(doc, '$.facts.*')) AS node
  FROM {latest("company_facts")}
), concepts AS (
  SELECT * EXCLUDE (node), unnest(json_keys(node)) AS concept,
         unnest(json_extract(node, '$.*')) AS node
  FROM taxonomies WHERE taxonomy IN ('us-gaap', 'dei')
), units AS (
  SELECT * EXCLUDE (node), unnest(json_keys(node, '$.units')) AS unit,
         unnest(json_extract(node, '$.units.*')) AS node
  FROM concepts
), tickers AS (SELECT cik, min(ticker) AS ticker FROM ({TICKER_DIRECTORY}) GROUP BY cik)
SELECT cik, taxonomy, concept, unit, o_no::int AS obs_no, entity_name, ticker,
       {json_number("o", ".val")} AS fact_value, {json_integer("o", ".fy", "int")} AS fiscal_year,
       {json_text("o", ".fp")} AS fiscal_period, {json_text("o", ".form")} AS form,
       {parse_date(json_text("o", ".filed"))} AS filed,
       {parse_date(json_text("o", ".start"))} AS start_date,
       {parse_date(json_text("o", ".end"))} AS end_date,
       {json_text("o", ".accn")} AS accession_number
FROM units LEFT JOIN tickers USING (cik), {json_items("node", "", "o")}
"""

RECENT_FILINGS_FLATTEN = f"""
WITH companies AS (
  SELECT *, {json_list("doc", ".filings.recent.accessionNumber")} AS accessions,
         {json_list("doc", ".filings.recent.filingDate")} AS filed,
         {json_list("doc", ".filings.recent.reportDate")} AS reported,
         {json_list("doc", ".filings.recent.primaryDocument")} AS papers
  FROM {latest("submissions")}
)
SELECT request_key AS cik, f_no::int AS filing_no, {json_text("f")} AS form,
       {json_text("accessions[f_no]")} AS accession_number,
       {parse_date(json_text("filed[f_no]"))} AS filing_date,
       {parse_date(json_text("reported[f_no]"))} AS report_date,
       {json_text("papers[f_no]")} AS primary_document,
       {json_text("doc", ".name")} AS company_name, {json_text("doc", ".sic")} AS sic
FROM companies, {json_items("doc", ".filings.recent.form", "f")}
WHERE f_no <= 50 AND form IN ('10-K', '10-Q', '8-K')
"""

FILING_SUMMARY = f"""{_FACTS},
entries(breakdown, group_name) AS (
  SELECT 'facts', '' FROM facts
  UNION ALL SELECT 'facts_by_form', form FROM facts
  UNION ALL
  SELECT 'facts_by_period_type',
         CASE WHEN annual THEN 'annual' WHEN annual IS NULL THEN 'instant'
              WHEN end_date - start_date < 100 THEN 'quarterly' ELSE 'multi-year' END
  FROM facts
  UNION ALL SELECT 'companies', '' FROM {latest("submissions")}
  UNION ALL
  SELECT 'companies_by_sector', {json_text("doc", ".sicDescription")} FROM {latest("submissions")}
)
SELECT *, count(*) AS row_count FROM entries WHERE group_name IS NOT NULL GROUP BY ALL
"""

# Representative columns of each warehouse view, computed directly from the source extract.
VIEW_COLUMNS = {
    "v_financial_facts": f"""
        SELECT * EXCLUDE (fact_id, company_id, metric_id)
        FROM ({FINANCIALS_WAREHOUSE_LOAD}) WHERE quarter_label IS NOT NULL""",
    "v_company_kpis": f"""
        SELECT * EXCLUDE (debt_to_assets, equity_ratio, cash_ratio)
        FROM ({COMPANY_PERIOD_RATIOS})""",
}
