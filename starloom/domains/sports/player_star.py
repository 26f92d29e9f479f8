"""Player dimension and player-game fact table, using the sports star schema's surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.domains.sports.games import get_final_games
from starloom.domains.sports.players import COUNTING_STATS, aggregate_player_game_stats
from starloom.functions.expressions import alias_columns
from starloom.functions.keys import namespaced_key
from starloom.plans.runs import JobRun
from starloom.session import stage
from starloom.sources.store import TableStore

APPEARANCE_KEY = ("game_id", "team_id", "player_id")
SURROGATE_KEYS = ("game_key", "team_key", "player_key")
COUNT_COLUMNS = (*COUNTING_STATS, "fg_made", "fg_attempted")
MEASURES = ("is_starter", "minutes_played", *COUNT_COLUMNS)


def build_appearances(responses: DataFrame, results: DataFrame) -> DataFrame:
    """Build one row per final game, team and player, with surrogate keys.

    Counting stats with no parseable value default to 0.
    """
    return (
        aggregate_player_game_stats(responses, "int")
        .where("team_id != '' AND player_id != ''")
        .fillna(0, COUNT_COLUMNS)
        .join(get_final_games(results).select("game_id", "league"), "game_id")
        .select(
            *alias_columns(
                game_key=namespaced_key("game", "game_id"),
                team_key=namespaced_key("team", "league", "team_id"),
                player_key=namespaced_key("player", "league", "player_id"),
            ),
            "*",
        )
    )


def load_players(responses: DataFrame, results: DataFrame, output: str) -> TableStore:
    """Write the player dimension and player-game fact table for final games with a box score."""
    with JobRun(responses.sparkSession, "players", output) as run:
        appearances = stage(build_appearances(responses, results))
        attributes = {
            name: f"min({name})" for name in ("league", "player_id", "player_name")
        }
        run.store.write_all(
            {
                "dim_player": appearances.groupBy("player_key").agg(
                    *alias_columns(**attributes)
                ),
                "fact_player_games": appearances.select(
                    *APPEARANCE_KEY, *SURROGATE_KEYS, *MEASURES
                ),
            }
        )
    return run.store
