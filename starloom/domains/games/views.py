"""SQL views over the games warehouse, based on each game's latest snapshot."""

TOP_GAMES_REVENUE = """
WITH leaders AS (
  SELECT * FROM {fact_game_current} ORDER BY revenue_estimate_usd DESC, appid LIMIT 100
)
SELECT game_name, owners_estimate, price_usd, revenue_estimate_usd, review_score_pct, ccu
FROM leaders
JOIN {dim_game} USING (game_key)
ORDER BY revenue_estimate_usd DESC
"""

GENRE_PERFORMANCE = """
SELECT genre,
       count(*) AS game_count,
       sum(owners_estimate) AS total_owners,
       sum(revenue_estimate_usd) AS total_revenue,
       avg(review_score_pct) AS avg_review_score
FROM {fact_game_current}
JOIN {bridge_game_genre} USING (game_key)
JOIN {dim_genre} USING (genre_key)
GROUP BY ALL
ORDER BY total_revenue DESC
"""

PLAYER_ENGAGEMENT = """
SELECT game_name, owners_estimate, players_2weeks, ccu,
       round(try_divide(100D * players_2weeks, owners_estimate), 2) AS activity_rate_pct,
       average_forever div 60 AS avg_hours_played
FROM {fact_game_current}
JOIN {dim_game} USING (game_key)
WHERE owners_estimate > 0
ORDER BY activity_rate_pct DESC
"""

VIEWS = {
    "v_top_games_revenue": TOP_GAMES_REVENUE,
    "v_genre_performance": GENRE_PERFORMANCE,
    "v_player_engagement": PLAYER_ENGAGEMENT,
}
