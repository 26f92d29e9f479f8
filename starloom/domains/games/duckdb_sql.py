"""DuckDB reference SQL for the expected results of the game queries."""

from starloom.domains.duckdb_dialect import (
    split_comma_list,
    date_key,
    normalized_hash_key,
    hash_key,
    integer,
    json_integer,
    json_list,
    json_number,
    json_text,
    json_is_true,
    latest,
    rounded,
    trimmed,
    usable,
    parse_date,
)

_GAMES = f"""
WITH parsed AS (
  SELECT *, list_transform(string_split(replace(owners_text, ',', ''), '..'),
                           lambda bound: {integer("bound")}) AS bounds,
         {trimmed("release_date")} AS release_text
  FROM game_snapshots
), snapshots AS (
  SELECT *, len(bounds) <= 2 AND list_count(bounds) = len(bounds) AS readable,
         if(readable, bounds[1], 0) AS low, if(readable, bounds[-1], 0) AS high,
         floor((low + high) / 2)::bigint AS owners, coalesce(price_usd, 0) AS price,
         coalesce(positive_reviews, 0) AS liked, liked + coalesce(negative_reviews, 0) AS reviews,
         if(reviews > 0, 100 * liked / reviews, NULL) AS score,
         if(price > 0, owners * price * 0.7, 0) AS revenue,
         coalesce(average_forever, 0) AS played, coalesce(players_2weeks, 0) AS active,
         CASE WHEN release_text SIMILAR TO '[A-Z][a-z]+ [0-9][0-9]?, [0-9]{{4}}'
                OR release_text SIMILAR TO '[0-9][0-9]? [A-Z][a-z][a-z], [0-9]{{4}}'
              THEN try_strptime(release_text, ['%b %d, %Y', '%B %d, %Y', '%d %b, %Y'])::date
              ELSE {parse_date("release_text")} END AS released
  FROM parsed
), games AS (
  SELECT DISTINCT ON (appid) * FROM snapshots ORDER BY extracted_at DESC, snap_seq DESC
)"""

GAMES_WAREHOUSE_LOAD = f"""{_GAMES}
SELECT snap_seq, {hash_key("'game'", "appid")} AS game_key,
       first_value(game_name) OVER (PARTITION BY appid ORDER BY snap_seq) AS game_name,
       extracted_at::date AS snapshot_date, low AS owners_low, high AS owners_high,
       owners AS owners_estimate, reviews AS total_reviews, score AS review_score_pct,
       revenue AS revenue_estimate_usd, strftime(released, '%Y-%m') AS release_month
FROM snapshots
"""

GAME_STUDIO_LOAD = f"""{_GAMES},
credits AS (
  SELECT appid, 'developer' AS role, unnest({split_comma_list("developers")}) AS studio_name FROM games
  UNION SELECT appid, 'publisher', unnest({split_comma_list("publishers")}) FROM games
)
SELECT studio_name, role, {hash_key("'dev'", "studio_name")} AS developer_key, count(*) AS game_count,
       sum(owners)::bigint AS total_owners, sum(revenue) AS total_revenue,
       avg(score) AS avg_review_score
FROM credits JOIN games USING (appid) GROUP BY studio_name, role
"""

GAME_DIMENSION_HISTORY = """
WITH daily AS (
  SELECT DISTINCT ON (appid, extracted_at::date) *, extracted_at::date AS effective_date,
         (game_name, app_type, short_description, is_free, developers, publishers, release_date,
          coming_soon, critic_score, achievements_total) AS tracked
  FROM game_snapshots ORDER BY extracted_at DESC, snap_seq DESC
), versions AS (
  FROM daily
  QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY appid ORDER BY effective_date)
)
SELECT appid, (row_number() OVER game)::int AS version_no, effective_date,
       lead(effective_date) OVER game AS end_date, end_date IS NULL AS is_current,
       game_name, is_free, publishers, critic_score
FROM versions WINDOW game AS (PARTITION BY appid ORDER BY effective_date)
"""

DEVELOPER_DIMENSION_UPSERT = f"""{_GAMES}
SELECT {hash_key("lower(name)")} AS developer_key, min(name) AS developer_name,
       count(DISTINCT appid) AS game_count, min(released) AS first_game_date,
       max(released) AS latest_game_date
FROM (SELECT *, unnest({split_comma_list("developers")}) AS name FROM games) GROUP BY lower(name)
"""

GAME_MARKET_SCORECARD = f"""{_GAMES},
totals AS (
  SELECT count(*) AS games, sum(owners)::bigint AS total_owners, max(coalesce(ccu, 0)) AS max_ccu,
         sum(owners * played / 60) AS total_playtime_hours,
         avg(100 * active / owners) FILTER (owners > 0) AS avg_activity_pct,
         100 * sum(liked) / nullif(sum(reviews), 0) AS positive_review_pct,
         median(score) AS median_score, count(*) FILTER (score >= 95) AS scores_from_95,
         count(*) FILTER (score >= 80 AND score < 95) AS scores_from_80,
         count(*) FILTER (score >= 70 AND score < 80) AS scores_from_70,
         count(*) FILTER (score >= 40 AND score < 70) AS scores_from_40,
         count(*) FILTER (score < 40) AS scores_below_40, count(*) FILTER (price = 0) AS free_games,
         count(*) FILTER (price > 0) AS paid_games,
         median(price) FILTER (price > 0) AS median_price, sum(revenue) AS total_revenue,
         list_sum(max(revenue, 10)) AS top_10_revenue,
         sum(revenue) / nullif(sum(owners), 0) AS revenue_per_owner,
         avg(critic_score) AS avg_critic_score,
         count(*) FILTER (critic_score >= 90) AS critics_from_90
  FROM games
)
SELECT coalesce(COLUMNS(*), 0) FROM totals
"""

GAME_GENRE_PERFORMANCE = f"""{_GAMES}
SELECT genre, count(*) AS game_count, sum(owners)::bigint AS total_owners,
       sum(revenue) AS total_revenue, avg(score) AS avg_review_score,
       avg(played) AS avg_playtime_min,
       row_number() OVER (ORDER BY game_count DESC, genre)::int AS games_rank,
       row_number() OVER (ORDER BY total_owners DESC, genre)::int AS owners_rank,
       row_number() OVER (ORDER BY round(total_revenue, 3) DESC, genre)::int AS revenue_rank
FROM (SELECT *, unnest(list_distinct({split_comma_list("genres")})) AS genre FROM games) GROUP BY genre
"""

GAME_ENGAGEMENT_RATIOS = f"""{_GAMES}
SELECT appid, owners, 100 * active / owners AS activity_rate_pct,
       coalesce(ccu, 0) / owners AS ccu_ratio, trunc(played / 60)::bigint AS hours_played,
       coalesce(median_forever, 0) / nullif(played, 0) AS retention_proxy,
       2 * liked / nullif(reviews, 0) - 1 AS sentiment
FROM games WHERE owners > 0
"""

CRITIC_BANDS = f"""{_GAMES}
SELECT if(critic_score < 70, 'below 70', 'from ' || least(90, critic_score // 10 * 10)) AS band,
       count(*) AS games, avg(critic_score) AS avg_critic_score, avg(score) AS avg_review_score,
       sum(revenue) AS total_revenue
FROM games WHERE critic_score IS NOT NULL GROUP BY band
"""

TOP_GAMES = f"""{_GAMES}
SELECT row_number() OVER (ORDER BY revenue DESC, appid)::int AS place, appid, game_name,
       owners AS owners_estimate, price AS price_usd, revenue AS revenue_estimate_usd,
       score AS review_score_pct
FROM games QUALIFY place <= 20
"""

_OWNERSHIP = f"""
WITH apps AS (
  SELECT response_seq, request_key, day, unnest(json_keys(doc)) AS app_id,
         unnest(json_extract(doc, '$.*')) AS app
  FROM {usable("ownership")}
), records AS (
  SELECT *, coalesce({json_integer("app", ".ccu")}, 0) AS ccu,
         coalesce({json_integer("app", ".positive")}, 0) AS liked,
         liked + coalesce({json_integer("app", ".negative")}, 0) AS reviews,
         list_transform(string_split(replace({json_text("app", ".owners")}, ',', ''), '..'),
                        lambda bound: {integer("bound")}) AS bounds
  FROM apps
)"""

GAME_OWNERSHIP_SNAPSHOT = f"""{_OWNERSHIP}
SELECT app_id, {date_key("day")} AS date_key, {normalized_hash_key("app_id")} AS game_key,
       if(len(bounds) = 2 AND list_count(bounds) = 2, bounds[1], 0) AS owners_min,
       if(len(bounds) = 2 AND list_count(bounds) = 2, bounds[2], 0) AS owners_max,
       floor((owners_min + owners_max) / 2)::bigint AS owners_estimate, ccu,
       reviews AS total_reviews, if(reviews > 0, 100 * liked / reviews, NULL) AS review_score
FROM records
QUALIFY row_number() OVER (PARTITION BY app_id, day ORDER BY request_key <> 'all', response_seq) = 1
"""

GAME_TAG_BRIDGE = f"""{_OWNERSHIP},
names AS (SELECT app_id, unnest(json_keys(app, '$.tags')[:20]) AS name FROM apps),
tags AS (SELECT app_id, unnest({split_comma_list("name")}) AS tag FROM names)
SELECT DISTINCT {normalized_hash_key("app_id")} AS game_key, {normalized_hash_key("tag")} AS tag_key,
       min(tag) OVER (PARTITION BY lower(tag)) AS tag_name
FROM tags
"""

GAME_DETAILS_ENRICH = f"""{_OWNERSHIP},
entries AS (
  SELECT request_key, unnest(json_keys(doc)) AS app_id, unnest(json_extract(doc, '$.*')) AS entry
  FROM {latest("app_details")}
), audience AS (SELECT DISTINCT ON (app_id) * FROM records ORDER BY response_seq DESC)
SELECT app_id, coalesce({json_text("entry", ".data.name")}, '') AS game_name,
       coalesce({json_text("entry", ".data.developers[0]")}, '') AS developer,
       coalesce({json_text("entry", ".data.publishers[0]")}, '') AS publisher,
       coalesce(array_to_string(list_transform({json_list("entry", ".data.genres")},
                lambda g: {json_text("g", ".description")}), ','), '') AS genres,
       {json_is_true("entry", ".data.is_free")} AS is_free,
       {json_is_true("entry", ".data.platforms.mac")} AS on_mac,
       {json_is_true("entry", ".data.platforms.linux")} AS on_linux,
       if(is_free, 0, {json_number("entry", ".data.price_overview.final")} / 100) AS price_usd,
       {json_integer("entry", ".data.critic.score", "int")} AS critic_score,
       ccu, liked AS positive_reviews
FROM entries LEFT JOIN audience USING (app_id)
WHERE app_id = entries.request_key AND {json_is_true("entry", ".success")}
"""

GAME_PLATFORM_LOAD = f"""
WITH entries AS (
  SELECT request_key, unnest(json_keys(doc)) AS app_id, unnest(json_extract(doc, '$.*')) AS entry
  FROM {latest("app_details")}
), known AS (SELECT DISTINCT ON (appid) appid, game_name FROM game_snapshots ORDER BY snap_seq)
SELECT app_id, platform_code, {hash_key("'game'", "app_id")} AS game_key,
       {hash_key("'platform'", "platform_code")} AS platform_key,
       if(appid IS NULL, coalesce({json_text("entry", ".data.name")}, ''), game_name) AS game_name,
       platform_name, is_supported
FROM entries LEFT JOIN known ON app_id = appid::varchar, LATERAL (VALUES
  ('WIN', 'Windows', {json_is_true("entry", ".data.platforms.windows")}),
  ('MAC', 'macOS', {json_is_true("entry", ".data.platforms.mac")}),
  ('LNX', 'Linux', {json_is_true("entry", ".data.platforms.linux")})
) AS platforms(platform_code, platform_name, is_supported)
WHERE app_id = request_key AND {json_is_true("entry", ".success")}
"""

GAME_PRICE_MODELS = f"""{_GAMES}
SELECT price_model, count(*) AS games, sum(active)::bigint AS active_players,
       avg(coalesce(ccu, 0)) AS avg_ccu, sum(liked)::bigint AS positive_reviews,
       sum(reviews - liked)::bigint AS negative_reviews, avg(score) AS avg_review_score,
       avg(price) AS avg_price, max(price) AS max_price, avg(revenue) AS avg_revenue,
       avg(played / 60) AS avg_playtime_hours,
       median(coalesce(median_forever, 0)) / 60 AS median_playtime_hours
FROM (SELECT 'all' AS price_model, * FROM games
      UNION ALL SELECT if(price = 0, 'free', 'paid'), * FROM games WHERE price >= 0)
GROUP BY price_model
"""

# Representative columns of each warehouse view, computed directly from the extract.
VIEW_COLUMNS = {
    "v_top_games_revenue": f"""{_GAMES}
        SELECT owners AS owners_estimate, revenue AS revenue_estimate_usd, score AS review_score_pct
        FROM games ORDER BY revenue DESC, appid LIMIT 100""",
    "v_genre_performance": f"""
        SELECT genre, game_count, total_owners, total_revenue, avg_review_score
        FROM ({GAME_GENRE_PERFORMANCE})""",
    "v_player_engagement": f"""{_GAMES}
        SELECT owners AS owners_estimate, played // 60 AS avg_hours_played,
               {rounded("100 * active / owners", 2)} AS activity_rate_pct
        FROM games WHERE owners > 0""",
}
