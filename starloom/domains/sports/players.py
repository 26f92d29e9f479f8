"""Player statistics from landed box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.sports.games import FINAL_STATUS
from starloom.functions.expressions import alias_columns
from starloom.functions.parsing import matches, to_integer, to_number
from starloom.operators.reshape import explode_zipped_arrays
from starloom.operators.selection import last_per_key
from starloom.sources.responses import Feed

BOX_SCORES = Feed(
    "boxscore",
    """boxscore struct<players array<struct<
        team struct<id string>,
        statistics array<struct<
            names array<string>,
            athletes array<struct<athlete struct<id string, displayName string>,
                                  starter boolean, stats array<string>>>>>>>>""",
)
# Maps each statistic used by the leaderboard to its box score abbreviation.
COUNTING_STATS = {"points": "pts", "rebounds": "reb", "assists": "ast"}
MIN_GAMES = 10


def parse_athlete_entries(responses: DataFrame) -> DataFrame:
    """Return the athletes in each game's latest box score, with their ``stats`` and ``names``."""
    return (
        BOX_SCORES.latest(responses)
        .selectExpr("request_key AS game_id", "inline(body.boxscore.players)")
        .selectExpr("game_id", "team.id AS team_id", "inline(statistics)")
        .selectExpr("game_id", "team_id", "names", "inline(athletes)")
    )


def flatten_box_scores(responses: DataFrame) -> DataFrame:
    """Return one row per player and statistic in each game's latest box score."""
    stat_arrays = {"name": "slice(names, 1, array_size(stats))", "stat_text": "stats"}
    return explode_zipped_arrays(
        parse_athlete_entries(responses), stat_arrays, "position"
    ).select(
        "game_id",
        "team_id",
        *alias_columns(
            player_id="athlete.id",
            player_name="athlete.displayName",
            is_starter="starter IS TRUE",
            stat_name="replace(lower(name), ' ', '_')",
            stat_text="stat_text",
            stat_value=to_number("stat_text"),
        ),
    )


def aggregate_player_game_stats(
    responses: DataFrame, count_type: str = "bigint"
) -> DataFrame:
    """Return the maximum parsed value of each statistic per game, team and player.

    Statistics with no parseable value are null. Field goals are parsed from made-attempted
    strings such as ``7-12``.
    """
    entries = parse_athlete_entries(responses).where(
        "team_id IS NOT NULL AND athlete.id IS NOT NULL"
    )
    stat_name = F.lower("name")
    stat_text = F.col("text")
    field_goals = F.when(
        matches(stat_text, "[0-9]+-[0-9]+"),
        F.split(stat_text, "-").try_cast("array<int>"),
    )
    field_goals = F.when(
        (stat_name == "fg") & (F.array_size(F.array_compact(field_goals)) == 2),
        field_goals,
    )
    count_exprs = {
        **{
            name: F.when(stat_name == code, F.col("count"))
            for name, code in COUNTING_STATS.items()
        },
        "fg_made": F.col("shots")[0],
        "fg_attempted": F.col("shots")[1],
    }
    return (
        explode_zipped_arrays(entries, {"text": "stats", "name": "names"}, "position")
        .withColumns({"shots": field_goals, "count": to_integer("text", count_type)})
        .groupBy("game_id", "team_id", *alias_columns(player_id="athlete.id"))
        .agg(
            *alias_columns(
                player_name="min(athlete.displayName)",
                is_starter="bool_or(starter IS TRUE)",
                minutes_played=F.max(F.when(stat_name == "min", to_number("text"))),
                **{name: F.max(expr) for name, expr in count_exprs.items()},
            )
        )
    )


def compute_player_leaders(
    responses: DataFrame, results: DataFrame, min_games: int = MIN_GAMES
) -> DataFrame:
    """Compute per-game averages for players with at least ``min_games`` final games for a team."""
    final_results = results.where(f"game_status = '{FINAL_STATUS}'")
    game_leagues = last_per_key(final_results, ["game_id"], ["match_seq"]).select(
        "game_id", "league"
    )
    return (
        aggregate_player_game_stats(responses)
        .where("points IS NOT NULL")
        .join(game_leagues, "game_id")
        .groupBy("league", "team_id", "player_id")
        .agg(
            *alias_columns(
                player_name="min(player_name)",
                games_played="count(*)",
                total_points="sum(points)",
                ppg="avg(points)",
                rpg="avg(rebounds)",
                apg="avg(assists)",
            )
        )
        .where(f"games_played >= {min_games}")
    )
