"""Team, betting and scoring KPIs over final games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.sports.games import settle_bets, unpivot_home_away
from starloom.functions.expressions import alias_columns
from starloom.functions.numbers import percent
from starloom.operators.reshape import histogram
from starloom.operators.selection import top_n_rows

SCORE_BIN_EDGES = (0, 150, 180, 200, 220, 240, 260, 500)
CLOSE_MARGIN = 3


def team_records(games: DataFrame) -> DataFrame:
    """Compute each team's win-loss record and average points per decided game.

    Tied games count toward point totals but are excluded from the denominator.
    """
    is_win = "points_for > points_against"
    is_loss = "points_for < points_against"
    decided_count = "count_if(points_for != points_against)"

    def format_record(condition: str) -> str:
        return f"concat(count_if({condition} AND {is_win}), '-', count_if({condition} AND {is_loss}))"

    return (
        unpivot_home_away(games, "team_id")
        .where("team_id IS NOT NULL")
        .groupBy("league", "team_id")
        .agg(
            *alias_columns(
                wins=f"count_if({is_win})",
                losses=f"count_if({is_loss})",
                ties=f"count(*) - {decided_count}",
                win_pct=percent(f"count_if({is_win})", decided_count),
                home_record=format_record("is_home"),
                away_record=format_record("NOT is_home"),
                avg_points_for=f"try_divide(sum(points_for), {decided_count})",
                avg_points_against=f"try_divide(sum(points_against), {decided_count})",
                point_diff=f"try_divide(sum(points_for) - sum(points_against), {decided_count})",
            )
        )
        .where("wins + losses > 0")
    )


def summarize_teams(games: DataFrame) -> DataFrame:
    """Compute the team count, average win rate, and best offense and defense per league.

    The rollup adds a grand total row with a null league.
    """
    return (
        team_records(games)
        .rollup("league")
        .agg(
            *alias_columns(
                teams="count(*)",
                avg_win_pct="avg(win_pct)",
                best_attack="max(avg_points_for)",
                best_defense="min(avg_points_against)",
            )
        )
    )


def betting_trends(games: DataFrame) -> DataFrame:
    """Aggregate spread outcomes, over/under outcomes and line accuracy by league and season."""

    def count_outcomes(column: str, *outcomes: str) -> str:
        return " + ".join(f"count_if({column} = '{outcome}')" for outcome in outcomes)

    def outcome_pct(column: str, outcome: str, opposite: str) -> str:
        return f"ifnull({percent(count_outcomes(column, outcome), count_outcomes(column, outcome, opposite))}, 0)"

    return (
        settle_bets(games)
        .groupBy("league", "season")
        .agg(
            *alias_columns(
                home_covers=count_outcomes("spread_winner", "home"),
                away_covers=count_outcomes("spread_winner", "away"),
                spread_pushes=count_outcomes("spread_winner", "push"),
                home_cover_pct=outcome_pct("spread_winner", "home", "away"),
                avg_spread="avg(spread)",
                avg_margin_vs_spread="avg(margin + spread)",
                # A positive spread makes home the underdog, so equal signs mean an upset.
                upset_pct=percent("count_if(margin * spread > 0)", "count(spread)"),
                overs=count_outcomes("total_result", "over"),
                unders=count_outcomes("total_result", "under"),
                total_pushes=count_outcomes("total_result", "push"),
                over_pct=outcome_pct("total_result", "over", "under"),
                avg_total_line="avg(over_under)",
                avg_total_diff="avg(total_score - over_under)",
            )
        )
    )


def home_advantage(games: DataFrame) -> DataFrame:
    """Roll up home wins, margin and attendance by league and season, excluding neutral sites."""
    return (
        games.where("NOT is_neutral_site")
        .rollup("league", "season")
        .agg(
            *alias_columns(
                games="count(*)",
                home_wins="count_if(margin > 0)",
                home_win_pct=percent("count_if(margin > 0)", "count(*)"),
                avg_home_margin="avg(margin)",
                avg_attendance="avg(attendance)",
            )
        )
    )


def scoring_distribution(games: DataFrame) -> DataFrame:
    """Build a histogram of total scores with the close-game count and average margin per bin."""
    return histogram(
        games,
        "total_score",
        SCORE_BIN_EDGES,
        counts={
            "games": "count(*)",
            "close_games": f"count_if(abs(margin) <= {CLOSE_MARGIN})",
        },
        measures={"avg_total": "avg(total_score)", "avg_margin": "avg(abs(margin))"},
    )


def scoring_summary(games: DataFrame) -> DataFrame:
    """Compute score statistics and the percentage of close games per league.

    The rollup adds a grand total row with a null league.
    """
    return games.rollup("league").agg(
        *alias_columns(
            games="count(*)",
            avg_home_score="avg(home_score)",
            avg_away_score="avg(away_score)",
            avg_margin="avg(abs(margin))",
            min_total="min(total_score)",
            avg_total="avg(total_score)",
            max_total="max(total_score)",
            close_game_pct=percent(
                f"count_if(abs(margin) <= {CLOSE_MARGIN})", "count(*)"
            ),
        )
    )


def highest_scoring(games: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` games by total score."""
    return top_n_rows(games, [F.desc("total_score"), "game_id"], limit).select(
        "place",
        "game_id",
        "league",
        "game_date",
        "home_score",
        "away_score",
        "total_score",
    )
