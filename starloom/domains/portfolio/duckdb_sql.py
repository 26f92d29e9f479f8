"""DuckDB SQL reference implementations of the cross-domain queries."""

from starloom.domains.crypto.duckdb_sql import COIN_METRICS_SNAPSHOT, QUOTES
from starloom.domains.duckdb_dialect import json_items, json_text, trimmed, usable
from starloom.domains.games.duckdb_sql import GAME_OWNERSHIP_SNAPSHOT
from starloom.domains.media.duckdb_sql import (
    CATALOG_CTE,
    TITLE_POPULARITY_SNAPSHOT,
    DAILY_TITLES_CTE,
)
from starloom.domains.sports.duckdb_sql import FINAL_GAMES_CTE, TEAM_STANDINGS_SNAPSHOT

KPI_SCORECARD = f"""WITH {FINAL_GAMES_CTE}, {CATALOG_CTE}, {QUOTES},
today AS (FROM quotes QUALIFY quote_date = max(quote_date) OVER ())
SELECT 'sports' AS domain, 'avg_total_score' AS kpi, avg(home + away) AS kpi_value,
       'Mean combined score of a final game' AS description FROM games
UNION ALL SELECT 'sports', 'avg_margin', avg(abs(home - away)),
       'Mean number of points between the two teams' FROM games
UNION ALL SELECT 'sports', 'home_win_rate', avg(if(home > away, 100, 0)),
       'Percentage of games off neutral sites that the home team won'
FROM games WHERE NOT is_neutral_site
UNION ALL SELECT 'media', 'rated_titles', count(num_votes),
       'Titles that have a ratings line' FROM titles
UNION ALL SELECT 'media', 'avg_rating', avg(average_rating),
       'Unweighted mean rating of those titles' FROM titles
UNION ALL SELECT 'media', 'total_votes', coalesce(sum(num_votes), 0),
       'Votes cast for those titles' FROM titles
UNION ALL SELECT 'crypto', 'active_assets', count(*), 'Coins quoted on the latest day' FROM today
UNION ALL SELECT 'crypto', 'total_market_cap', coalesce(sum(market_cap), 0),
       'Their combined market cap in dollars' FROM today
UNION ALL SELECT 'crypto', 'positive_24h_pct', avg(if(change > 0, 100, 0)),
       'Percentage of them whose price rose over 24 hours' FROM today
"""

# Expected counts for a run of all verticals. Job IDs and durations are nondeterministic.
VERTICAL_COUNTS = f"""
SELECT 'gaming' AS vertical, count(DISTINCT app_id) AS entities, count(*) AS fact_rows
FROM ({GAME_OWNERSHIP_SNAPSHOT})
UNION ALL SELECT 'crypto', count(DISTINCT coin_id), count(*) FROM ({COIN_METRICS_SNAPSHOT})
UNION ALL
SELECT 'betting', count(DISTINCT (league, team_id)), count(*) FROM ({TEAM_STANDINGS_SNAPSHOT})
UNION ALL SELECT 'media', count(DISTINCT title_id), count(*) FROM ({TITLE_POPULARITY_SNAPSHOT})
"""

SNAPSHOT_HISTORY_LOAD = f"""{DAILY_TITLES_CTE}, {QUOTES},
teams AS (
  SELECT day, (response_seq, t_no) AS landed, t,
         {json_text("t", ".team.id")} || '|' || request_key AS team,
         {json_text("t", ".team.venue.id")} AS venue
  FROM {usable("teams")}, {json_items("doc", ".sports[*].leagues[*].teams", "t")}
  WHERE team IS NOT NULL
), listings(dimension, member_id, day, name, note, others) AS (
  SELECT 'coin', coin_id, quote_date, coin_name, upper(symbol), [] FROM quotes
  UNION ALL
  SELECT 'title', title_id::varchar, strptime(date_key::varchar, '%Y%m%d')::date, title, media_type,
         [coalesce({json_text("record", ".original_language")}, ''), coalesce(release_text, ''),
          left(coalesce({json_text("record", ".overview")}, ''), 1000)]
  FROM winners
  UNION ALL (
    SELECT DISTINCT ON (team, day) 'team', team, day, {json_text("t", ".team.displayName")},
           {json_text("t", ".team.abbreviation")}, []
    FROM teams ORDER BY landed)
  UNION ALL (
    SELECT DISTINCT ON (venue, day) 'venue', venue, day,
           {json_text("t", ".team.venue.fullName")}, '', []
    FROM teams WHERE {trimmed("venue")} <> '' ORDER BY landed)
), changes AS (
  SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY dimension, member_id ORDER BY day)
         AS opens
  FROM (SELECT *, [coalesce(name, 'Unknown'), coalesce(note, '')] || others AS state FROM listings)
), versions AS (
  SELECT dimension, member_id, version_no, state, min(day) AS effective_date, count(*) AS days
  FROM (SELECT *, sum(opens::int) OVER (PARTITION BY dimension, member_id ORDER BY day)::int
               AS version_no FROM changes)
  GROUP BY ALL
)
SELECT dimension, member_id, version_no, effective_date,
       lead(effective_date) OVER (PARTITION BY dimension, member_id ORDER BY version_no)
       AS end_date, end_date IS NULL AS is_current, state[1] AS member_name, state[2] AS detail,
       if(dimension = 'venue', 0, days) AS fact_rows
FROM versions
"""
