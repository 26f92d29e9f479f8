"""SQL views for the crypto warehouse. The ranking views cover only the latest quote date."""

LATEST_QUOTES = """
WITH latest AS (
  SELECT coin_id, quote_date, assets.symbol, coin_name, category, current_price, market_cap,
         total_volume, circulating_supply, price_change_pct_24h
  FROM {fact_prices}
  JOIN {dim_asset} AS assets USING (coin_id)
  WHERE quote_date = (SELECT max(quote_date) FROM {fact_prices})
)"""

TOP_BY_MARKET_CAP = """
SELECT rank() OVER (ORDER BY market_cap DESC) AS market_cap_rank, *
FROM (SELECT * FROM latest ORDER BY market_cap DESC, coin_id LIMIT 100)
"""

MOVERS = """
SELECT coin_id, symbol, coin_name, current_price, market_cap, total_volume, price_change_pct_24h
FROM latest
WHERE market_cap > 1e7
"""
GAINERS = MOVERS + "ORDER BY price_change_pct_24h DESC, coin_id LIMIT 50"
LOSERS = MOVERS + "ORDER BY price_change_pct_24h NULLS LAST, coin_id LIMIT 50"

HIGH_VOLATILITY = """
SELECT coin_id, symbol, coin_name, current_price, market_cap, total_volume,
       volatility_30d, volatility_90d
FROM latest
JOIN {agg_volatility} USING (coin_id, quote_date)
WHERE volatility_30d IS NOT NULL
ORDER BY volatility_30d DESC, coin_id
LIMIT 50
"""

DOMINANCE_TREND = """
SELECT quote_date, market.total_market_cap, btc_dominance, eth_dominance,
       100 * top_10_share AS top10_dominance, 100 * defi_share AS defi_dominance
FROM {fact_global} AS market
LEFT JOIN {agg_dominance} USING (quote_date)
ORDER BY quote_date DESC
LIMIT 365
"""

VIEWS = {
    "v_top_by_market_cap": LATEST_QUOTES + TOP_BY_MARKET_CAP,
    "v_top_gainers_24h": LATEST_QUOTES + GAINERS,
    "v_top_losers_24h": LATEST_QUOTES + LOSERS,
    "v_high_volatility": LATEST_QUOTES + HIGH_VOLATILITY,
    "v_dominance_trend": DOMINANCE_TREND,
}
