"""SQL view definitions for the sports warehouse."""

TEAM_PERFORMANCE = """
WITH sides AS (
  SELECT league, season,
         stack(2, home_team_key, home_score, away_score,
                  away_team_key, away_score, home_score) AS (team_key, scored, conceded)
  FROM {fact_games}
), seasons AS (
  SELECT team_key, league, season,
         count(*) AS games_played,
         count_if(scored > conceded) AS wins,
         count_if(scored < conceded) AS losses,
         round(avg(scored), 1) AS avg_points_for,
         round(avg(conceded), 1) AS avg_points_against
  FROM sides
  GROUP BY ALL
)
SELECT team_id, team_name, seasons.* EXCEPT (team_key)
FROM seasons
JOIN {dim_team} USING (team_key)
WHERE team_id IS NOT NULL
ORDER BY wins DESC
"""

BETTING_TRENDS = """
SELECT league, season,
       count(*) AS total_games,
       count_if(spread_winner = 'home') AS home_covers,
       count_if(total_result = 'over') AS overs_hit,
       count_if(total_result = 'under') AS unders_hit,
       round(avg(odds.over_under), 1) AS avg_total_line,
       round(avg(abs(odds.spread)), 1) AS avg_spread
FROM {fact_odds} AS odds
JOIN {fact_games} USING (game_key)
GROUP BY ALL
ORDER BY season DESC, league
"""

PLAYER_LEADERS = """
WITH regulars AS (
  SELECT team_key, league, player_id,
         min(player_name) AS player_name,
         count(*) AS games_played,
         sum(points) AS total_points,
         round(avg(points), 1) AS ppg,
         round(avg(rebounds), 1) AS rpg,
         round(avg(assists), 1) AS apg
  FROM {fact_player_stats}
  GROUP BY ALL
)
SELECT team_name, regulars.* EXCEPT (team_key)
FROM regulars
JOIN {dim_team} USING (team_key)
WHERE games_played >= 10
ORDER BY ppg DESC
"""

HOME_ADVANTAGE = """
SELECT league, season,
       count(*) AS total_games,
       count_if(margin > 0) AS home_wins,
       round(100 * count_if(margin > 0) / count(*), 1) AS home_win_pct,
       round(avg(margin), 2) AS avg_home_margin,
       round(avg(attendance)) AS avg_attendance
FROM {fact_games}
WHERE NOT is_neutral_site
GROUP BY ALL
ORDER BY season DESC, home_win_pct DESC
"""

VIEWS = {
    "v_team_performance": TEAM_PERFORMANCE,
    "v_betting_trends": BETTING_TRENDS,
    "v_player_leaders": PLAYER_LEADERS,
    "v_home_advantage": HOME_ADVANTAGE,
}
