"""DuckDB reference SQL for the expected results of the coin and exchange queries."""

from starloom.domains.duckdb_dialect import (
    split_comma_list,
    date_key,
    normalized_hash_key,
    hash_key,
    json_integer,
    json_items,
    json_list,
    json_number,
    json_text,
    latest,
    usable,
)

QUOTES = """
coins AS (
  SELECT *, extracted_at::date AS quote_date, price_change_pct_24h AS change, lower(symbol) AS code,
         CASE WHEN code SIMILAR TO 'usdt|usdc|busd|dai|tusd|usdp|frax|lusd' THEN 'stablecoin'
              WHEN code SIMILAR TO 'uni|aave|mkr|comp|crv|snx|yfi|sushi|1inch' THEN 'defi'
              WHEN code IN ('btc', 'bitcoin') THEN 'cryptocurrency'
              WHEN code IN ('eth', 'ethereum') THEN 'smart_contract_platform'
              WHEN platform <> '' THEN 'token' ELSE 'cryptocurrency' END AS category
  FROM coin_markets WHERE coin_id <> ''
), quotes AS (
  SELECT DISTINCT ON (coin_id, quote_date) * FROM coins ORDER BY extracted_at DESC, quote_seq DESC
), assets AS (
  SELECT DISTINCT ON (coin_id) coin_id, upper(coalesce(symbol, '')) AS symbol, coin_name, category
  FROM coins ORDER BY quote_seq
)"""

CRYPTO_WAREHOUSE_LOAD = f"""WITH {QUOTES}
SELECT coin_id, quote_date, {hash_key("'asset'", "coin_id")} AS asset_key,
       {hash_key("'price'", "coin_id", "quote_date")} AS price_key, assets.* EXCLUDE (coin_id),
       current_price, market_cap, total_volume, price_change_pct_24h
FROM quotes JOIN assets USING (coin_id)
"""

COIN_METRICS_SNAPSHOT = f"""WITH {QUOTES},
details AS (
  SELECT request_key AS coin_id,
         {json_number("doc", ".sentiment_votes_up_percentage")} AS sentiment_up_pct,
         {json_integer("doc", ".community_data.followers")} AS followers,
         {json_integer("doc", ".developer_data.stars")} AS stars,
         coalesce(left({json_text("doc", ".description.en")}, 1000), '') AS description,
         coalesce({json_text("doc", ".links.homepage[0]")}, '') AS website,
         coalesce(array_to_string(list_sort(list_distinct(flatten(list_transform(
           {json_list("doc", ".categories")}, lambda c: {split_comma_list(json_text("c"))})))), ','), '')
           AS categories
  FROM {latest("coin_details")}
)
SELECT coin_id, {date_key("quote_date")} AS date_key, {normalized_hash_key("coin_id")} AS coin_key,
       current_price, market_cap, details.* EXCLUDE (coin_id)
FROM quotes LEFT JOIN details USING (coin_id)
"""

COIN_DAILY_LEADERS = f"""WITH {QUOTES},
candidates AS (
  FROM quotes
  QUALIFY market_cap > 1e6 OR count(*) FILTER (market_cap > 1e6) OVER (PARTITION BY quote_date) = 0
), boards AS (
  SELECT 'gainers' AS board, change AS measure, change AS merit, * FROM candidates
  UNION ALL SELECT 'losers', change, -change, * FROM candidates
  UNION ALL SELECT 'volume', total_volume, total_volume, * FROM candidates
)
SELECT quote_date, board,
       row_number() OVER (PARTITION BY quote_date, board ORDER BY merit DESC, coin_id)::int
         AS place,
       coin_id, measure, market_cap
FROM boards WHERE measure IS NOT NULL QUALIFY place <= 10
"""

COIN_MARKET_SEGMENTS = f"""WITH {QUOTES},
segments AS (
  SELECT 'category' AS breakdown, category AS segment, * FROM quotes
  UNION ALL
  SELECT 'tier', CASE WHEN market_cap IS NULL THEN 'unknown' WHEN market_cap < 1e8 THEN 'micro'
                      WHEN market_cap < 1e9 THEN 'small' WHEN market_cap < 1e10 THEN 'mid'
                      ELSE 'large' END, *
  FROM quotes
)
SELECT quote_date, breakdown, segment, count(*) AS coins, count(market_cap) AS coins_with_cap,
       coalesce(sum(market_cap), 0) AS total_market_cap,
       coalesce(sum(total_volume), 0) AS total_volume, avg(change) AS avg_change_24h
FROM segments GROUP BY ALL
"""

DOMINANCE_SHARES = f"""WITH {QUOTES},
parts AS (
  SELECT *, coalesce(market_cap, 0) / nullif(sum(market_cap) OVER (PARTITION BY quote_date), 0)
              AS part,
         row_number() OVER (PARTITION BY quote_date ORDER BY market_cap DESC) AS place
  FROM quotes
)
SELECT quote_date, count(*) AS active_assets, count(*) FILTER (change > 0) AS rising_assets,
       coalesce(sum(market_cap), 0) AS total_market_cap,
       sum(part * if(code = 'btc', 1, 0)) AS btc_share,
       sum(part * if(code = 'eth', 1, 0)) AS eth_share,
       sum(part * if(category = 'stablecoin', 1, 0)) AS stablecoin_share,
       sum(part * if(category = 'defi', 1, 0)) AS defi_share,
       sum(part * if(place <= 10, 1, 0)) AS top_10_share
FROM parts GROUP BY quote_date
"""

PRICE_CHANGE_DISTRIBUTION = f"""WITH {QUOTES}
SELECT lower_edge, upper_edge, count(coin_id) AS quotes
FROM (VALUES (NULL, -100), (-100, -10), (-10, -5), (-5, 0), (0, 5), (5, 10), (10, 100), (100, NULL),
             (NULL, NULL)) b(lower_edge, upper_edge)
LEFT JOIN quotes ON if(coalesce(lower_edge, upper_edge) IS NULL, change IS NULL,
  change > coalesce(lower_edge, '-inf'::double) AND change <= coalesce(upper_edge, 'inf'::double))
GROUP BY ALL
"""

CHAIN_MARKET_LOAD = f"""WITH {QUOTES},
hosted AS (
  SELECT *, count(*) OVER (PARTITION BY chain_id) AS hosted_coins
  FROM (SELECT DISTINCT ON (coin_id) coin_id, platform AS chain_id FROM coins ORDER BY quote_seq)
), days AS (SELECT quote_date, sum(market_cap) AS whole FROM quotes GROUP BY ALL)
SELECT chain_id, quote_date, {hash_key("'chain'", "chain_id")} AS chain_key, hosted_coins,
       count(*) AS quoted_coins, coalesce(sum(market_cap), 0) AS total_market_cap,
       coalesce(sum(total_volume), 0) AS total_volume,
       total_market_cap / nullif(whole, 0) AS cap_share
FROM quotes JOIN hosted USING (coin_id) JOIN days USING (quote_date)
WHERE chain_id <> '' GROUP BY chain_id, quote_date, hosted_coins, whole
"""

ROLLING_VOLATILITY = f"""WITH {QUOTES},
series AS (
  SELECT coin_id, quote_date,
         current_price / lag(current_price) OVER (PARTITION BY coin_id ORDER BY quote_date) - 1
           AS daily_return
  FROM quotes WHERE current_price > 0
)
SELECT a.*, stddev(b.daily_return) FILTER (a.quote_date - b.quote_date < 30) AS volatility_30d,
       stddev(b.daily_return) AS volatility_90d
FROM series a
JOIN series b ON a.coin_id = b.coin_id AND a.quote_date - b.quote_date BETWEEN 0 AND 89
GROUP BY ALL
"""

CANDLE_FACT_LOAD = f"""
SELECT request_key AS coin_id, {json_integer("c", "[0]")} AS epoch_ms,
       {hash_key("'ohlcv'", "coin_id", "epoch_ms")} AS ohlcv_key,
       make_timestamp(epoch_ms * 1000)::date AS candle_date,
       coalesce({json_number("c", "[1]")}, 0) AS open_price,
       coalesce({json_number("c", "[2]")}, 0) AS high_price,
       coalesce({json_number("c", "[3]")}, 0) AS low_price,
       coalesce({json_number("c", "[4]")}, 0) AS close_price,
       if(open_price > 0, (high_price - low_price) / open_price * 100, NULL) AS price_range_pct,
       if(open_price > 0, close_price / open_price - 1, NULL) AS candle_return,
       close_price > open_price AS is_positive_day
FROM {usable("candles")}, {json_items("doc", "", "c")} WHERE epoch_ms <> 0
QUALIFY row_number() OVER (PARTITION BY coin_id, epoch_ms ORDER BY response_seq DESC, c_no DESC) = 1
"""

_EXCHANGES = f"""
WITH venues AS (
  SELECT response_seq, r_no, day, {json_text("r", ".id")} AS exchange_id,
         {json_text("r", ".name")} AS exchange_name, {json_text("r", ".country")} AS country,
         {json_integer("r", ".year_established", "int")} AS year_established,
         {json_integer("r", ".trust_score", "int")} AS trust_score,
         {json_number("r", ".trade_volume_24h_btc")} AS volume_btc,
         coalesce(volume_btc, 0) AS traded
  FROM {usable("exchanges")}, {json_items("doc", "", "r")} WHERE exchange_id <> ''
), daily AS (SELECT DISTINCT ON (exchange_id, day) * FROM venues ORDER BY response_seq, r_no)"""

EXCHANGE_METRICS_SNAPSHOT = f"""{_EXCHANGES}
SELECT exchange_id, {date_key("daily.day")} AS date_key, {normalized_hash_key("exchange_id")} AS exchange_key,
       f.exchange_name, f.country, f.year_established, daily.trust_score, daily.volume_btc
FROM daily
JOIN (SELECT DISTINCT ON (exchange_id) * FROM venues ORDER BY response_seq, r_no) f
  USING (exchange_id)
"""

EXCHANGE_CONCENTRATION = f"""{_EXCHANGES}
SELECT day AS snapshot_date, count(*) AS exchanges, sum(traded) AS total_volume_btc,
       list_sum(max(traded, 10)) / nullif(sum(traded), 0) AS top_10_share,
       10000 * sum(traded * traded) / nullif(sum(traded), 0) ^ 2 AS hhi,
       first(exchange_id ORDER BY traded DESC, exchange_id) AS top_exchange,
       first(country ORDER BY compatriots DESC, country) AS top_country,
       avg(trust_score) AS avg_trust_score
FROM (SELECT *, count(country) OVER (PARTITION BY day, country) AS compatriots FROM daily)
GROUP BY day
"""

EXCHANGE_BREAKDOWN = f"""{_EXCHANGES}
SELECT day AS snapshot_date, breakdown, group_name, count(*) AS exchanges, sum(traded) AS volume_btc
FROM (SELECT day, traded, country, trust_score::varchar AS trust_score FROM daily)
UNPIVOT (group_name FOR breakdown IN (country, trust_score)) GROUP BY ALL
"""

COIN_PERFORMANCE_LOAD = f"""WITH {QUOTES},
leaders AS (
  SELECT DISTINCT ON (quote_date, code) quote_date AS day, code, current_price AS price
  FROM quotes WHERE current_price > 0 ORDER BY market_cap DESC NULLS LAST, coin_id
)
SELECT q.coin_id, q.quote_date, q.current_price,
       if(q.market_cap IS NULL, NULL,
          rank() OVER (PARTITION BY q.quote_date ORDER BY q.market_cap DESC)) AS market_cap_rank,
       100 * (q.current_price / w.current_price - 1) AS price_change_pct_7d,
       100 * (q.current_price / m.current_price - 1) AS price_change_pct_30d,
       100 * (q.total_volume / d.total_volume - 1) AS volume_change_24h,
       if(q.ath > 0, 100 * (q.current_price / q.ath - 1), NULL) AS ath_change_pct,
       if(q.atl > 0, 100 * (q.current_price / q.atl - 1), NULL) AS atl_change_pct,
       q.current_price / btc.price AS price_btc, q.current_price / eth.price AS price_eth
FROM quotes q
LEFT JOIN quotes d
  ON (d.coin_id, d.quote_date + 1) = (q.coin_id, q.quote_date) AND d.total_volume > 0
LEFT JOIN quotes w
  ON (w.coin_id, w.quote_date + 7) = (q.coin_id, q.quote_date) AND w.current_price > 0
LEFT JOIN quotes m
  ON (m.coin_id, m.quote_date + 30) = (q.coin_id, q.quote_date) AND m.current_price > 0
LEFT JOIN leaders btc ON btc.day = q.quote_date AND btc.code = 'btc'
LEFT JOIN leaders eth ON eth.day = q.quote_date AND eth.code = 'eth'
"""

EXCHANGE_LEADERS = f"""{_EXCHANGES}
SELECT day AS snapshot_date,
       row_number() OVER (PARTITION BY day ORDER BY volume_btc DESC, exchange_id)::int AS place,
       exchange_id, exchange_name, trust_score, volume_btc
FROM daily WHERE volume_btc IS NOT NULL QUALIFY place <= 10
"""

_LATEST_DAY_QUOTES = f"WITH {QUOTES}, today AS (FROM quotes QUALIFY quote_date = max(quote_date) OVER ())"
# Representative columns of each warehouse view, computed directly from the extracts.
VIEW_COLUMNS = {
    "v_top_by_market_cap": f"""{_LATEST_DAY_QUOTES}
        SELECT rank() OVER (ORDER BY market_cap DESC) AS market_cap_rank, assets.*, market_cap
        FROM today JOIN assets USING (coin_id) ORDER BY market_cap DESC, coin_id LIMIT 100""",
    "v_top_gainers_24h": f"""{_LATEST_DAY_QUOTES}
        SELECT coin_id, price_change_pct_24h
        FROM today WHERE market_cap > 1e7 ORDER BY change DESC, coin_id LIMIT 50""",
    "v_top_losers_24h": f"""{_LATEST_DAY_QUOTES}
        SELECT coin_id, price_change_pct_24h
        FROM today WHERE market_cap > 1e7 ORDER BY change, coin_id LIMIT 50""",
    "v_high_volatility": f"""{_LATEST_DAY_QUOTES}
        SELECT coin_id, volatility_30d, volatility_90d
        FROM today JOIN ({ROLLING_VOLATILITY}) USING (coin_id, quote_date)
        WHERE volatility_30d IS NOT NULL ORDER BY volatility_30d DESC, coin_id LIMIT 50""",
    "v_dominance_trend": f"""
        SELECT DISTINCT ON (day) day AS quote_date, 100 * top_10_share AS top10_dominance,
               {json_number("doc", ".data.market_cap_percentage.btc")} AS btc_dominance
        FROM {usable("global_market")} LEFT JOIN ({DOMINANCE_SHARES}) ON quote_date = day
        ORDER BY day DESC, response_seq DESC LIMIT 365""",
}
