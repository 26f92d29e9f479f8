"""Sports warehouse: a star schema of completed games and their settled bets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.sports import analytics
from starloom.domains.sports.games import (
    get_final_games,
    settle_bets,
    unpivot_home_away,
)
from starloom.domains.sports.leagues import with_league_details
from starloom.domains.sports.players import aggregate_player_game_stats
from starloom.domains.sports.views import VIEWS
from starloom.functions.expressions import alias_columns
from starloom.functions.keys import namespaced_key
from starloom.operators.calendars import observed_days
from starloom.operators.dimensional import first_occurrence_per_key
from starloom.operators.selection import first_per_key
from starloom.plans.warehouse import Warehouse
from starloom.session import stage
from starloom.sources.store import TableStore

DIMENSION_ATTRIBUTES = ("home_team_name", "away_team_name", "venue_name", "venue_city")
ODDS_COLUMNS = (
    "game_key",
    "date_key",
    "spread",
    "over_under",
    "home_moneyline",
    "away_moneyline",
    "spread_winner",
    "total_result",
    "moneyline_winner",
    "is_tie",
)
ANALYTICS = {
    "analytics/team_records": analytics.team_records,
    "analytics/betting_trends": analytics.betting_trends,
    "analytics/home_advantage": analytics.home_advantage,
    "analytics/scoring_distribution": analytics.scoring_distribution,
    "analytics/highest_scoring_games": analytics.highest_scoring,
}


def with_surrogate_keys(games: DataFrame) -> DataFrame:
    """Add hashed surrogate keys. Team keys include the league, as IDs repeat across leagues."""
    return games.select(
        *alias_columns(
            game_key=namespaced_key("game", "game_id"),
            date_key=namespaced_key("date", "game_date"),
            league_key=namespaced_key("league", "league"),
            season_key=namespaced_key("season", "league", "season", "'regular'"),
            home_team_key=namespaced_key("team", "league", "home_team_id"),
            away_team_key=namespaced_key("team", "league", "away_team_id"),
            venue_key=F.when(
                F.expr("venue_id != ''"), namespaced_key("venue", "venue_id")
            ),
        ),
        "*",
    )


def build_star(keyed_games: DataFrame) -> dict[str, DataFrame]:
    """Build the dimension and fact tables. Teams and venues keep their earliest recorded name."""
    team_games = unpivot_home_away(keyed_games, "team_key", "team_id", "team_name")
    teams = first_per_key(team_games, ["team_key"], ["match_seq", F.desc("is_home")])
    venues = first_occurrence_per_key(
        keyed_games.where("venue_key IS NOT NULL"),
        ["venue_key", "venue_id"],
        "match_seq",
        attributes=["venue_name", "venue_city"],
    )
    seasons = keyed_games.selectExpr(
        "season_key", "league_key", "season", "'regular' AS season_type"
    )
    dates = observed_days(keyed_games, "game_date")
    return {
        "dim_team": teams.select("team_key", "league_key", "team_id", "team_name"),
        "dim_league": with_league_details(
            keyed_games.select("league_key", "league").distinct()
        ),
        "dim_venue": venues.drop("match_seq"),
        "dim_season": seasons.distinct(),
        "dim_date": dates.select(
            namespaced_key("date", "full_date").alias("date_key"), "*"
        ),
        "fact_games": keyed_games.drop(
            *DIMENSION_ATTRIBUTES, "home_moneyline", "away_moneyline"
        ),
        "fact_odds": settle_bets(keyed_games).select(*ODDS_COLUMNS),
    }


def write_star(
    store: TableStore, results: DataFrame, responses: DataFrame | None = None
) -> None:
    """Write the star schema, plus a player stats fact table if box score responses are given."""
    keyed_games = stage(with_surrogate_keys(get_final_games(results)))
    tables = build_star(keyed_games)
    if responses is not None:
        games = keyed_games.select("game_id", "game_key", "league")
        tables["fact_player_stats"] = (
            aggregate_player_game_stats(responses)
            .where("points IS NOT NULL")
            .join(games, "game_id")
            .withColumn("team_key", namespaced_key("team", "league", "team_id"))
        )
    store.write_all(tables, partition_by={"fact_games": ["season"]})


def write_reports(store: TableStore) -> None:
    """Write the analytics tables, using only the stored ``fact_games`` table."""
    store.write_derived(store["fact_games"], ANALYTICS)


WAREHOUSE = Warehouse(
    domain="sports",
    inputs=("match_results", "api_responses"),
    write_star=write_star,
    write_reports=write_reports,
    views=VIEWS,
)
