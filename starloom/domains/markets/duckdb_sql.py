"""DuckDB SQL reference implementations of the price and currency queries."""

from starloom.domains.duckdb_dialect import (
    json_integer,
    json_items,
    json_list,
    json_number,
    latest,
)

PRICE_SERIES_CTE = """
prices AS (
  SELECT ticker, trade_date, adj_close AS p
  FROM price_bars WHERE close_price IS NOT NULL AND adj_close > 0
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_seq DESC) = 1
), series AS (
  SELECT *, p / lag(p) OVER days - 1 AS r, first(p) OVER days AS p0, max(p) OVER days AS peak
  FROM prices WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)
), moments AS (
  SELECT ticker, count(r) AS n, avg(r) AS m, stddev(r) AS s, min(r) = max(r) AS flat,
         count(*) FILTER (r < 0) AS falls, stddev(r) FILTER (r < 0) AS fall_s,
         count(DISTINCT r) FILTER (r < 0) AS fall_values,
         quantile_cont(r, 0.05) AS q05, quantile_cont(r, 0.01) AS q01,
         arg_max(p / p0, trade_date) - 1 AS total_return, min(p / peak - 1) AS max_drawdown,
         avg((r > 0)::int) AS positive_share, max(r) AS best_day, min(r) AS worst_day,
         min(trade_date) AS first_date, max(trade_date) AS last_date,
         arg_max(p, trade_date) AS latest_close
  FROM series GROUP BY ticker
)"""

DAILY_RETURNS = f"""WITH {PRICE_SERIES_CTE}
SELECT ticker, trade_date, p AS adj_close, r AS simple_return, ln(1 + r) AS log_return,
       if(r IS NULL, NULL, p / p0 - 1) AS cumulative_return
FROM series
"""

RISK_REPORT_ARITHMETIC = f"""WITH {PRICE_SERIES_CTE}
SELECT ticker, total_return, 252 * m AS annualized_return, sqrt(252) * s AS annualized_volatility,
       1.6448536269514722 * s - m AS var_95_parametric,
       2.3263478740408408 * s - m AS var_99_parametric, -q05 AS var_95_historical,
       if(flat, 0, sqrt(252) * (m - 0.02 / 252) / s) AS sharpe_ratio,
       CASE WHEN falls = 1 THEN NULL
            WHEN fall_values < 2 THEN if(m > 0.02 / 252, 'inf'::double, 0)
            ELSE sqrt(252) * (m - 0.02 / 252) / fall_s END AS sortino_ratio
FROM moments WHERE n >= 2
"""

RISK_REPORT_GEOMETRIC = f"""WITH {PRICE_SERIES_CTE}
SELECT ticker, n AS trading_days, n / 252 AS years, total_return,
       pow(1 + total_return, 252 / n) - 1 AS annualized_return, sqrt(252) * s AS volatility,
       if(flat, 0, annualized_return / volatility) AS sharpe_ratio,
       CASE WHEN falls = 1 THEN NULL WHEN fall_values < 2 THEN 'inf'::double
            ELSE annualized_return / sqrt(252) / fall_s END AS sortino_ratio,
       max_drawdown, q05 AS var_95, q01 AS var_99, positive_share, best_day, worst_day
FROM moments WHERE n >= 2
"""

MAX_DRAWDOWN = f"""WITH {PRICE_SERIES_CTE},
troughs AS (
  FROM series
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY 1 - p / peak DESC, trade_date) = 1
)
SELECT ticker, 1 - p / peak AS max_drawdown,
       (SELECT min(trade_date) FROM prices WHERE ticker = t.ticker AND p = t.peak) AS peak_date,
       trade_date AS trough_date, peak AS peak_price, p AS trough_price
FROM troughs t
"""

BENCHMARK_BETA = f"""WITH {PRICE_SERIES_CTE}
SELECT a.ticker, count(b.r) AS shared_days,
       if(count(DISTINCT b.r) < 2, 1, covar_samp(a.r, b.r) / var_samp(b.r)) AS beta
FROM series a
LEFT JOIN series b ON b.ticker = '^MKT' AND a.trade_date = b.trade_date AND a.r IS NOT NULL
GROUP BY a.ticker
"""

TICKER_RISK_SHEET = f"""
SELECT * FROM ({RISK_REPORT_ARITHMETIC})
JOIN ({MAX_DRAWDOWN}) USING (ticker) JOIN ({BENCHMARK_BETA}) USING (ticker)
"""

PRICE_CHART_FLATTEN = f"""
WITH charts AS (
  SELECT request_key AS ticker, json_extract(doc, '$.chart.result[0]') AS chart,
         {json_list("chart", ".indicators.quote[0].open")} AS opens,
         {json_list("chart", ".indicators.quote[0].high")} AS highs,
         {json_list("chart", ".indicators.quote[0].low")} AS lows,
         {json_list("chart", ".indicators.quote[0].close")} AS closes,
         {json_list("chart", ".indicators.quote[0].volume")} AS volumes,
         {json_list("chart", ".indicators.adjclose[0].adjclose")} AS adjusted
  FROM {latest("price_chart")}
)
SELECT ticker, t_no::int AS bar_no,
       make_timestamp({json_integer("t")} * 1000000)::date AS trade_date,
       {json_number("opens[t_no]")} AS open_price, {json_number("highs[t_no]")} AS high_price,
       {json_number("lows[t_no]")} AS low_price, {json_number("closes[t_no]")} AS close_price,
       {json_number("adjusted[t_no]")} AS adj_close, {json_integer("volumes[t_no]")} AS volume
FROM charts, {json_items("chart", ".timestamp", "t")}
WHERE close_price IS NOT NULL AND adj_close IS NOT NULL
"""

FX_CROSS_RATES = """
WITH quotes AS (
  SELECT provider, upper(base_currency) AS base, upper(quote_currency) AS quoted,
         nullif(first(rate ORDER BY rate_date DESC, rate DESC NULLS LAST), 0) AS quote
  FROM fx_rates GROUP BY ALL
), euro AS (
  SELECT code, if(code = 'EUR', 1, quote) AS per_euro
  FROM (SELECT base AS code FROM quotes UNION SELECT quoted FROM quotes)
  LEFT JOIN quotes ON provider = 'primary' AND base = 'EUR' AND quoted = code
)
SELECT a.code AS from_currency, b.code AS to_currency,
       coalesce(b.per_euro / a.per_euro, quote) AS rate,
       if(b.per_euro / a.per_euro IS NULL, 'fallback', 'primary') AS rate_source
FROM euro a JOIN euro b ON a.code <> b.code
LEFT JOIN quotes ON provider = 'fallback' AND base = a.code AND quoted = b.code
WHERE rate IS NOT NULL
"""

FX_CONVERT_BATCH = f"""
WITH rates AS (
  FROM ({FX_CROSS_RATES}) WHERE to_currency IN ('USD', 'EUR')
  UNION ALL VALUES ('USD', 'USD', 1, 'identity'), ('EUR', 'EUR', 1, 'identity')
)
SELECT fact_seq, to_currency, from_currency, fact_value, rate, rate_source,
       round_even(fact_value * rate, 4) AS converted_amount
FROM filing_facts JOIN rates ON upper(unit) = from_currency
WHERE fact_value IS NOT NULL AND regexp_full_match(unit, '[A-Za-z][A-Za-z][A-Za-z]')
"""
