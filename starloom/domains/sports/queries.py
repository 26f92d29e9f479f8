"""Predefined queries over match results and landed sports feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.domains.sports import analytics, player_star, players, scoreboards
from starloom.domains.sports.games import get_final_games
from starloom.domains.sports.standings import BETTING_SNAPSHOT
from starloom.domains.sports.warehouse import WAREHOUSE
from starloom.session import scratch_path
from starloom.sources.extracts import read_extract


def _read_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "match_results")


def _read_final_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_final_games(_read_match_results(spark, data_dir))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "api_responses")


def sports_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sports warehouse and return its games with their betting outcomes."""
    output = scratch_path(spark, "sports")
    tables = WAREHOUSE.load(_read_match_results(spark, data_dir), output=output)
    games = tables["fact_games"].join(tables["fact_odds"], "game_key", "left")
    return games.select(
        "game_id",
        "game_key",
        "game_date",
        "season_key",
        "home_team_key",
        "away_team_key",
        "venue_key",
        "home_score",
        "away_score",
        "spread_winner",
        "total_result",
        "moneyline_winner",
    )


def team_standings_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily standings snapshot and return the main columns of its fact table."""
    tables = BETTING_SNAPSHOT.run(
        _read_responses(spark, data_dir), output=scratch_path(spark, "betting")
    )
    return tables[BETTING_SNAPSHOT.fact].select(
        "league",
        "team_id",
        "date_key",
        "team_key",
        "division",
        "wins",
        "losses",
        "win_pct",
        "points_for",
        "points_against",
        "playoff_seed",
        "point_differential",
        "streak_type",
        "streak_length",
    )


def scoreboard_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the landed scoreboards for all leagues and return the stored games."""
    output = scratch_path(spark, "scoreboards")
    return scoreboards.backfill(_read_responses(spark, data_dir), output).current()


def boxscore_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all player statistics from the landed box scores in long format."""
    return players.flatten_box_scores(_read_responses(spark, data_dir))


def player_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points, rebounds and assists per game for players with at least ten games."""
    return players.compute_player_leaders(
        _read_responses(spark, data_dir), _read_match_results(spark, data_dir)
    )


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins, losses and points per game for each team."""
    return analytics.team_records(_read_final_games(spark, data_dir))


def betting_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spread and over/under outcomes by league and season."""
    return analytics.betting_trends(_read_final_games(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home win rate, margin and attendance, rolled up by league and season."""
    return analytics.home_advantage(_read_final_games(spark, data_dir))


def scoring_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of total scores."""
    return analytics.scoring_distribution(_read_final_games(spark, data_dir))


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score statistics and the percentage of close games, per league and overall."""
    return analytics.scoring_summary(_read_final_games(spark, data_dir))


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average win rate and best offense and defense, per league and overall."""
    return analytics.summarize_teams(_read_final_games(spark, data_dir))


def player_stats_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the player tables and return the player-game fact table with player names."""
    tables = player_star.load_players(
        _read_responses(spark, data_dir),
        _read_match_results(spark, data_dir),
        scratch_path(spark, "players"),
    )
    player_names = tables["dim_player"].select("player_key", "player_name")
    columns = [
        *player_star.APPEARANCE_KEY,
        *player_star.SURROGATE_KEYS,
        "player_name",
        *player_star.MEASURES,
    ]
    return tables["fact_player_games"].join(player_names, "player_key").select(*columns)
