"""Select final games, settle bets and unpivot games into per-team rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.functions.parsing import to_minute
from starloom.operators.reshape import unpivot_records
from starloom.operators.selection import last_per_key

FINAL_STATUS = "STATUS_FINAL"
HAS_BETTING_LINE = "(spread IS NOT NULL OR over_under IS NOT NULL)"


def get_final_games(results: DataFrame) -> DataFrame:
    """Return the latest final result for each game with an ID and a valid timestamp.

    Missing scores default to 0.
    """
    final_results = (
        results.where(f"game_status = '{FINAL_STATUS}' AND game_id != ''")
        .withColumn("game_date", F.to_date(to_minute("played_at")))
        .where("game_date IS NOT NULL")
    )
    derived_columns = alias_columns(
        season="year(game_date)",
        total_score="bigint(home_score) + away_score",
        margin="bigint(home_score) - away_score",
    )
    latest_results = last_per_key(final_results, ["game_id"], ["match_seq"])
    return latest_results.fillna(0, ["home_score", "away_score"]).select(
        "*", *derived_columns
    )


def settle_bets(games: DataFrame) -> DataFrame:
    """Filter to games with a betting line and add spread, over/under and moneyline outcomes.

    In a tied game, the away team is recorded as the moneyline winner.
    """

    def classify_outcome(
        difference: str, positive_label: str, negative_label: str
    ) -> str:
        return f"decode(sign({difference}), 1, '{positive_label}', -1, '{negative_label}', 0, 'push')"

    return games.where(HAS_BETTING_LINE).select(
        "*",
        *alias_columns(
            spread_winner=classify_outcome("margin + spread", "home", "away"),
            total_result=classify_outcome("total_score - over_under", "over", "under"),
            moneyline_winner="if(margin > 0, 'home', 'away')",
            is_tie="margin = 0",
        ),
    )


def unpivot_home_away(games: DataFrame, *attributes: str) -> DataFrame:
    """Unpivot each game into a home row and an away row with points for and against.

    Each of ``attributes``, such as ``team_id``, is read from the matching ``home_`` or ``away_``
    prefixed column.
    """
    team_projections = (
        {
            "is_home": str(side == "home"),
            "points_for": f"{side}_score",
            "points_against": f"{opponent}_score",
            **{name: f"{side}_{name}" for name in attributes},
        }
        for side, opponent in (("home", "away"), ("away", "home"))
    )
    return games.select("*", unpivot_records(team_projections))
