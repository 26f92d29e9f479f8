"""Resumable backfill of landed scoreboards into a games table, committed per league."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import files
from starloom.domains.sports.games import FINAL_STATUS
from starloom.functions.expressions import alias_columns, sql_in
from starloom.functions.parsing import to_integer, to_minute
from starloom.operators.selection import last_per_key
from starloom.plans.runs import JobRun
from starloom.sources.changelog import ChangeLogTable
from starloom.sources.responses import LANDING_ORDER, Feed, count_outcomes

SCOREBOARDS = Feed(
    "scoreboard",
    """events array<struct<
        id string, date string, status struct<type struct<name string>>,
        competitions array<struct<
            competitors array<struct<homeAway string, score string, team struct<id string>>>,
            venue struct<id string>, attendance int, neutralSite boolean,
            odds array<struct<spread double, overUnder double>>>>>>""",
)
GAME_KEY = ("league", "game_id")
GAMES_SCHEMA = """
    league string, game_id string, game_date date, home_team_id string, away_team_id string,
    home_score int, away_score int, venue_id string, attendance int, is_neutral_site boolean,
    spread double, over_under double"""


def flatten_scoreboards(responses: DataFrame) -> DataFrame:
    """Return the latest final result for each game, parsed from its first competition."""

    def find_competitor(home_away: str) -> str:
        return (
            f"get(filter(game.competitors, side -> side.homeAway = '{home_away}'), 0)"
        )

    events = (
        SCOREBOARDS.records(responses, "body.events")
        .withColumn("game", F.expr("get(record.competitions, 0)"))
        .where(
            f"record.status.type.name = '{FINAL_STATUS}' AND record.id != '' AND game IS NOT NULL"
        )
        .select(
            *LANDING_ORDER,
            *alias_columns(
                league="request_key",
                game_id="record.id",
                game_date=F.to_date(to_minute("record.date")),
                home_team_id=f"{find_competitor('home')}.team.id",
                away_team_id=f"{find_competitor('away')}.team.id",
                home_score=F.zeroifnull(
                    to_integer(f"{find_competitor('home')}.score", "int")
                ),
                away_score=F.zeroifnull(
                    to_integer(f"{find_competitor('away')}.score", "int")
                ),
                venue_id="game.venue.id",
                attendance="game.attendance",
                is_neutral_site="game.neutralSite IS TRUE",
                spread="get(game.odds, 0).spread",
                over_under="get(game.odds, 0).overUnder",
            ),
        )
    )
    return last_per_key(events, GAME_KEY, LANDING_ORDER).drop(*LANDING_ORDER)


def open_games_table(spark: SparkSession, output: str) -> ChangeLogTable:
    """Open the backfill's games table. Each league is a separately committed partition."""
    return ChangeLogTable(
        spark, files.join(output, "games"), GAME_KEY, GAMES_SCHEMA, "md5(league)"
    )


def backfill(
    responses: DataFrame, output: str, leagues: Sequence[str] = ()
) -> ChangeLogTable:
    """Backfill games for ``leagues`` (all by default), skipping leagues already committed.

    All pending leagues are flattened and written in one job. A league is complete only once
    committed, so a partially written league is reprocessed on the next run.
    """
    spark = responses.sparkSession
    games_table = open_games_table(spark, output)
    with JobRun(spark, "scoreboard_backfill", output) as run:
        committed_leagues = games_table.head.progress
        outcomes = count_outcomes(responses, [SCOREBOARDS.name])
        run.record(
            responses=outcomes, skipped=list(committed_leagues), games=committed_leagues
        )
        league_filter = sql_in("request_key", leagues) if leagues else "true"
        pending_responses = responses.where(
            f"{league_filter} AND NOT {sql_in('request_key', committed_leagues)}"
        )
        for commit in games_table.commit_each(
            flatten_scoreboards(pending_responses), "league"
        ):
            run.record(games=commit.progress)
    return games_table
