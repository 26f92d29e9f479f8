"""DuckDB reference SQL for the sports queries."""

from starloom.domains.duckdb_dialect import (
    date_key,
    parse_timestamp_date,
    normalized_hash_key,
    hash_key,
    integer,
    json_integer,
    json_items,
    json_list,
    json_number,
    json_text,
    json_is_true,
    latest,
    number,
    rounded,
    usable,
)

FINAL_GAMES_CTE = f"""
games AS (
  SELECT DISTINCT ON (game_id) *, {parse_timestamp_date("played_at")} AS game_date,
         year(game_date)::int AS season, coalesce(home_score, 0) AS home,
         coalesce(away_score, 0) AS away, home - away + spread AS cover,
         home + away - over_under AS excess
  FROM match_results WHERE game_status = 'STATUS_FINAL' AND game_id <> '' AND game_date IS NOT NULL
  ORDER BY match_seq DESC
), sides AS (
  SELECT *, home_team_id AS team_id, home_team_name AS team_name, true AS at_home,
         home AS scored, away AS conceded
  FROM games
  UNION ALL SELECT *, away_team_id, away_team_name, false, away, home FROM games
)"""

SPORTS_WAREHOUSE_LOAD = f"""WITH {FINAL_GAMES_CTE}
SELECT game_id, {hash_key("'game'", "game_id")} AS game_key, game_date,
       {hash_key("'season'", "league", "season", "'regular'")} AS season_key,
       {hash_key("'team'", "league", "home_team_id")} AS home_team_key,
       {hash_key("'team'", "league", "away_team_id")} AS away_team_key,
       if(venue_id <> '', {hash_key("'venue'", "venue_id")}, NULL) AS venue_key,
       home AS home_score, away AS away_score,
       ['away', 'push', 'home'][sign(cover) + 2] AS spread_winner,
       ['under', 'push', 'over'][sign(excess) + 2] AS total_result,
       if(coalesce(spread, over_under) IS NULL, NULL, if(home > away, 'home', 'away'))
         AS moneyline_winner
FROM games
"""

TEAM_RECORDS = f"""WITH {FINAL_GAMES_CTE}
SELECT league, team_id, count(*) FILTER (scored > conceded) AS wins,
       count(*) FILTER (scored < conceded) AS losses, count(*) FILTER (scored = conceded) AS ties,
       100 * wins / (wins + losses) AS win_pct,
       count(*) FILTER (at_home AND home > away) || '-' || count(*) FILTER (at_home AND home < away)
         AS home_record,
       count(*) FILTER (NOT at_home AND home < away) || '-'
         || count(*) FILTER (NOT at_home AND home > away) AS away_record,
       sum(scored) / (wins + losses) AS avg_points_for,
       sum(conceded) / (wins + losses) AS avg_points_against,
       sum(scored - conceded) / (wins + losses) AS point_diff
FROM sides WHERE team_id IS NOT NULL GROUP BY league, team_id HAVING wins + losses > 0
"""

BETTING_TRENDS = f"""WITH {FINAL_GAMES_CTE}
SELECT league, season, count(*) FILTER (cover > 0) AS home_covers,
       count(*) FILTER (cover < 0) AS away_covers, count(*) FILTER (cover = 0) AS spread_pushes,
       100 * home_covers / greatest(1, home_covers + away_covers) AS home_cover_pct,
       avg(spread) AS avg_spread, avg(cover) AS avg_margin_vs_spread,
       100 * count(*) FILTER (spread > 0 AND home > away OR spread < 0 AND home < away)
         / nullif(count(spread), 0) AS upset_pct,
       count(*) FILTER (excess > 0) AS overs, count(*) FILTER (excess < 0) AS unders,
       count(*) FILTER (excess = 0) AS total_pushes,
       100 * overs / greatest(1, overs + unders) AS over_pct,
       avg(over_under) AS avg_total_line, avg(excess) AS avg_total_diff
FROM games GROUP BY league, season HAVING count(spread) + count(over_under) > 0
"""

HOME_ADVANTAGE = f"""WITH {FINAL_GAMES_CTE}
SELECT league, season, count(*) AS games, count(*) FILTER (home > away) AS home_wins,
       100 * home_wins / count(*) AS home_win_pct, avg(home - away) AS avg_home_margin,
       avg(attendance) AS avg_attendance
FROM games WHERE is_neutral_site = false GROUP BY ROLLUP (league, season) HAVING count(*) > 0
"""

SCORING_DISTRIBUTION = f"""WITH {FINAL_GAMES_CTE}
SELECT lower_edge, upper_edge, count(game_id) AS games,
       count(*) FILTER (abs(home - away) <= 3) AS close_games,
       avg(home + away) AS avg_total, avg(abs(home - away)) AS avg_margin
FROM (VALUES (0, 150), (150, 180), (180, 200), (200, 220), (220, 240), (240, 260), (260, 500))
  bins(lower_edge, upper_edge)
LEFT JOIN games ON home + away > lower_edge AND home + away <= upper_edge GROUP BY ALL
"""

_ATHLETES_CTE = f"""
teams AS (
  SELECT request_key AS game_id, unnest({json_list("doc", ".boxscore.players")}) AS team
  FROM {latest("boxscore")}
), sheets AS (SELECT *, unnest({json_list("team", ".statistics")}) AS sheet FROM teams),
athletes AS (SELECT *, unnest({json_list("sheet", ".athletes")}) AS athlete FROM sheets)"""

BOXSCORE_FLATTEN = f"""WITH {_ATHLETES_CTE},
cells AS (
  SELECT *, unnest(list_zip({json_list("sheet", ".names")}, {json_list("athlete", ".stats")}, true))
              AS cell
  FROM athletes
)
SELECT game_id, {json_text("team", ".team.id")} AS team_id,
       {json_text("athlete", ".athlete.id")} AS player_id,
       {json_text("athlete", ".athlete.displayName")} AS player_name,
       {json_is_true("athlete", ".starter")} AS is_starter,
       replace(lower({json_text("cell[1]")}), ' ', '_') AS stat_name,
       {json_text("cell[2]")} AS stat_text, {number("stat_text")} AS stat_value
FROM cells
"""

PLAYER_STATS_LOAD = f"""WITH {FINAL_GAMES_CTE}, {_ATHLETES_CTE},
cells AS (
  SELECT game_id, {json_text("team", ".team.id")} AS team_id, athlete,
         {json_text("athlete", ".athlete.id")} AS player_id,
         unnest(list_zip({json_list("sheet", ".names")}, {json_list("athlete", ".stats")})) AS cell
  FROM athletes WHERE len({json_list("athlete", ".stats")}) > 0
), stats AS (
  SELECT *, upper({json_text("cell[1]")}) AS stat, {json_text("cell[2]")} AS written,
         {integer("written", "int")} AS whole, try_cast(split_part(written, '-', 1) AS int) AS made,
         try_cast(split_part(written, '-', 2) AS int) AS tried,
         stat = 'FG' AND written SIMILAR TO '[0-9]+-[0-9]+' AND made - tried IS NOT NULL AS shot
  FROM cells WHERE team_id <> '' AND player_id <> ''
)
SELECT game_id, team_id, player_id, {hash_key("'game'", "game_id")} AS game_key,
       {hash_key("'team'", "league", "team_id")} AS team_key,
       {hash_key("'player'", "league", "player_id")} AS player_key,
       min(min({json_text("athlete", ".athlete.displayName")}))
         OVER (PARTITION BY league, player_id) AS player_name,
       bool_or({json_is_true("athlete", ".starter")}) AS is_starter,
       max({number("written")}) FILTER (stat = 'MIN') AS minutes_played,
       coalesce(max(whole) FILTER (stat = 'PTS'), 0) AS points,
       coalesce(max(whole) FILTER (stat = 'REB'), 0) AS rebounds,
       coalesce(max(whole) FILTER (stat = 'AST'), 0) AS assists,
       coalesce(max(made) FILTER (shot), 0) AS fg_made,
       coalesce(max(tried) FILTER (shot), 0) AS fg_attempted
FROM stats JOIN games USING (game_id) GROUP BY game_id, league, team_id, player_id
"""

_PLAYER_GAMES = f"""
SELECT game_id, team_id, player_id, min(player_name) AS name,
       max({integer("stat_text")}) FILTER (stat_name = 'pts') AS points,
       max({integer("stat_text")}) FILTER (stat_name = 'reb') AS rebounds,
       max({integer("stat_text")}) FILTER (stat_name = 'ast') AS assists
FROM ({BOXSCORE_FLATTEN}) WHERE team_id IS NOT NULL AND player_id IS NOT NULL
GROUP BY game_id, team_id, player_id HAVING points IS NOT NULL"""

PLAYER_LEADERS = f"""
WITH leagues AS (
  SELECT game_id, arg_max(league, match_seq) AS league
  FROM match_results WHERE game_status = 'STATUS_FINAL' GROUP BY game_id
)
SELECT league, team_id, player_id, min(name) AS player_name, count(*) AS games_played,
       sum(points)::bigint AS total_points, avg(points) AS ppg, avg(rebounds) AS rpg,
       avg(assists) AS apg
FROM ({_PLAYER_GAMES}) JOIN leagues USING (game_id)
GROUP BY league, team_id, player_id HAVING count(*) >= 10
"""


def _competitor_field(home_away: str, path: str) -> str:
    competitors = json_list("r", ".competitions[0].competitors")
    predicate = f"{json_text('side', '.homeAway')} = '{home_away}'"
    return json_text(f"list_filter({competitors}, lambda side: {predicate})[1]", path)


SCOREBOARD_BACKFILL_RESUME = f"""
SELECT request_key AS league, {json_text("r", ".id")} AS game_id,
       {parse_timestamp_date(json_text("r", ".date"))} AS game_date,
       {_competitor_field("home", ".team.id")} AS home_team_id, {_competitor_field("away", ".team.id")} AS away_team_id,
       coalesce({integer(_competitor_field("home", ".score"), "int")}, 0) AS home_score,
       coalesce({integer(_competitor_field("away", ".score"), "int")}, 0) AS away_score,
       {json_text("r", ".competitions[0].venue.id")} AS venue_id,
       {json_integer("r", ".competitions[0].attendance", "int")} AS attendance,
       {json_is_true("r", ".competitions[0].neutralSite")} AS is_neutral_site,
       {json_number("r", ".competitions[0].odds[0].spread")} AS spread,
       {json_number("r", ".competitions[0].odds[0].overUnder")} AS over_under
FROM {usable("scoreboard")}, {json_items("doc", ".events", "r")}
WHERE {json_text("r", ".status.type.name")} = 'STATUS_FINAL' AND game_id <> ''
  AND json_type(r, '$.competitions[0]') = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY league, game_id ORDER BY response_seq DESC, r_no DESC) = 1
"""


def _find_statistic(name_pattern: str) -> str:
    predicate = f"lower({json_text('s', '.name')}) SIMILAR TO '{name_pattern}'"
    return f"list_filter(stats, lambda s: {predicate})[-1]"


def _statistic_value(name_pattern: str) -> str:
    statistic = _find_statistic(name_pattern)
    return f"if({statistic} IS NULL, NULL, coalesce({json_number(statistic, '.value')}, 0))"


TEAM_STANDINGS_SNAPSHOT = f"""
WITH teams AS (
  SELECT DISTINCT request_key AS league, {json_text("t", ".team.id")} AS team_id, day
  FROM {usable("teams")}, {json_items("doc", ".sports[*].leagues[*].teams", "t")}
  WHERE team_id IS NOT NULL
), entries AS (
  SELECT request_key AS league, {json_text("e", ".team.id")} AS team_id, day,
         {json_text("g", ".name")} AS division, {json_list("e", ".stats")} AS stats
  FROM {usable("standings")}, {json_items("doc", ".children", "g")},
       {json_items("g", ".standings.entries", "e")}
  QUALIFY row_number()
    OVER (PARTITION BY league, team_id, day ORDER BY response_seq DESC, g_no DESC, e_no DESC) = 1
), joined AS (
  SELECT *, {json_text(_find_statistic("streak"), ".displayValue")} AS streak
  FROM teams LEFT JOIN entries USING (league, team_id, day)
)
SELECT league, team_id, {date_key("day")} AS date_key,
       {normalized_hash_key("team_id", "league")} AS team_key, division,
       trunc({_statistic_value("wins")})::bigint AS wins,
       trunc({_statistic_value("losses")})::bigint AS losses,
       {_statistic_value("winpercent|winningpercent")} AS win_pct,
       trunc({_statistic_value("pointsfor|runsfor")})::bigint AS points_for,
       trunc({_statistic_value("pointsagainst|runsagainst")})::bigint AS points_against,
       {json_integer(_find_statistic("playoffseed"), ".value")} AS playoff_seed,
       coalesce(points_for, 0) - coalesce(points_against, 0) AS point_differential,
       nullif(streak[1], '') AS streak_type,
       if(streak[2:] SIMILAR TO '[0-9]+', streak[2:], '0')::bigint AS streak_length
FROM joined
"""

SCORING_SUMMARY = f"""WITH {FINAL_GAMES_CTE}
SELECT league, count(*) AS games, avg(home) AS avg_home_score, avg(away) AS avg_away_score,
       avg(abs(home - away)) AS avg_margin, min(home + away)::bigint AS min_total,
       avg(home + away) AS avg_total, max(home + away)::bigint AS max_total,
       avg(if(abs(home - away) <= 3, 100, 0)) AS close_game_pct
FROM games GROUP BY ROLLUP (league) HAVING count(*) > 0
"""

HIGHEST_SCORING_GAMES = f"""WITH {FINAL_GAMES_CTE}
SELECT row_number() OVER (ORDER BY home + away DESC, game_id)::int AS place, game_id, league,
       game_date, home AS home_score, away AS away_score, (home + away)::bigint AS total_score
FROM games QUALIFY place <= 5
"""

TEAM_SUMMARY = f"""
SELECT league, count(*) AS teams, avg(win_pct) AS avg_win_pct, max(avg_points_for) AS best_attack,
       min(avg_points_against) AS best_defense
FROM ({TEAM_RECORDS}) GROUP BY ROLLUP (league) HAVING count(*) > 0
"""

# Representative columns of each warehouse view, computed directly from the extracts.
VIEW_COLUMNS = {
    "v_team_performance": f"""WITH {FINAL_GAMES_CTE}
        SELECT league, team_id, season, count(*) AS games_played,
               count(*) FILTER (scored > conceded) AS wins,
               {rounded("avg(conceded)", 1)} AS avg_points_against
        FROM sides WHERE team_id IS NOT NULL GROUP BY ALL""",
    "v_betting_trends": f"""WITH {FINAL_GAMES_CTE}
        SELECT league, season, count(*) AS total_games, count(*) FILTER (cover > 0) AS home_covers,
               count(*) FILTER (excess < 0) AS unders_hit,
               {rounded("avg(abs(spread))", 1)} AS avg_spread
        FROM games WHERE coalesce(spread, over_under) IS NOT NULL GROUP BY ALL""",
    "v_player_leaders": f"""WITH {FINAL_GAMES_CTE}
        SELECT league, player_id, count(*) AS games_played, {rounded("avg(points)", 1)} AS ppg
        FROM ({_PLAYER_GAMES}) JOIN games USING (game_id) SEMI JOIN sides USING (league, team_id)
        GROUP BY league, team_id, player_id HAVING count(*) >= 10""",
    "v_home_advantage": f"""
        SELECT league, season, games AS total_games, home_wins,
               {rounded("avg_home_margin", 2)} AS avg_home_margin
        FROM ({HOME_ADVANTAGE}) WHERE season IS NOT NULL""",
}
