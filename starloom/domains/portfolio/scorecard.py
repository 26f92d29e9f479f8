"""Long-format KPI scorecard for the sports, media and crypto domains."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.expressions import literal
from starloom.functions.numbers import percent, total
from starloom.operators.reshape import unpivot_records
from starloom.operators.selection import union_by_name

# Domain -> KPI name -> (SQL aggregate expression, description).
KPIS = {
    "sports": {
        "avg_total_score": ("avg(total_score)", "Mean combined score of a final game"),
        "avg_margin": (
            "avg(abs(margin))",
            "Mean number of points between the two teams",
        ),
        "home_win_rate": (
            "avg(if(margin > 0, 100, 0)) FILTER (WHERE NOT is_neutral_site)",
            "Percentage of games off neutral sites that the home team won",
        ),
    },
    "media": {
        "rated_titles": ("count(num_votes)", "Titles that have a ratings line"),
        "avg_rating": ("avg(average_rating)", "Unweighted mean rating of those titles"),
        "total_votes": (total("num_votes"), "Votes cast for those titles"),
    },
    "crypto": {
        "active_assets": ("count(*)", "Coins quoted on the latest day"),
        "total_market_cap": (
            total("market_cap"),
            "Their combined market cap in dollars",
        ),
        "positive_24h_pct": (
            percent("count_if(price_change_pct_24h > 0)", "count(*)"),
            "Percentage of them whose price rose over 24 hours",
        ),
    },
}


def build_scorecard(
    games: DataFrame, catalog: DataFrame, latest_quotes: DataFrame
) -> DataFrame:
    """Return one row per KPI from completed games, rated titles and the latest day's coin quotes."""
    inputs = {"sports": games, "media": catalog, "crypto": latest_quotes}
    return union_by_name(
        inputs[domain].select(
            unpivot_records(
                {
                    "domain": literal(domain),
                    "kpi": literal(kpi),
                    "kpi_value": f"double({agg_expr})",
                    "description": literal(description),
                }
                for kpi, (agg_expr, description) in kpis.items()
            )
        )
        for domain, kpis in KPIS.items()
    )
