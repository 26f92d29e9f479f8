"""The games warehouse: a star schema built from store snapshots, with market analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.domains.games import analytics
from starloom.domains.games.listings import (
    ZERO_IF_MISSING,
    get_latest_snapshots,
    with_game_estimates,
)
from starloom.domains.games.views import VIEWS
from starloom.functions.expressions import alias_columns
from starloom.functions.keys import namespaced_key
from starloom.functions.parsing import to_release_date
from starloom.operators.calendars import observed_months
from starloom.operators.dimensional import (
    explode_list,
    first_occurrence_per_key,
    with_attributes,
)
from starloom.operators.reshape import constant_table
from starloom.operators.selection import first_per_key
from starloom.plans.warehouse import Warehouse
from starloom.sources.store import TableStore

# Platforms supported by the store.
PLATFORMS = {"WIN": "Windows", "MAC": "macOS", "LNX": "Linux", "DECK": "Steam Deck"}

GAME_ATTRIBUTES = (
    "game_name",
    "app_type",
    "short_description",
    "is_free",
    "release_date",
    "coming_soon",
    "achievements_total",
)


def build_snapshot_fact(snapshots: DataFrame) -> DataFrame:
    """Build one fact row per snapshot, with estimates. Keys are hashed inline to avoid joins."""
    return with_game_estimates(snapshots).select(
        "snap_seq",
        *alias_columns(
            game_key=namespaced_key("game", "appid"),
            snapshot_date="date(extracted_at)",
            release_month=F.date_format(to_release_date("release_date"), "yyyy-MM"),
        ),
        "appid",
        "extracted_at",
        "genres",
        *ZERO_IF_MISSING,
        "critic_score",
        "owners_low",
        "owners_high",
        "owners_estimate",
        "total_reviews",
        "review_score_pct",
        "revenue_estimate_usd",
    )


def build_game_dimension(snapshots: DataFrame) -> DataFrame:
    """Build the game dimension from each game's first snapshot."""
    game_key = namespaced_key("game", "appid").alias("game_key")
    return first_per_key(snapshots, ["appid"], ["snap_seq"]).select(
        game_key, "appid", *GAME_ATTRIBUTES
    )


def build_platform_dimension(spark: SparkSession) -> DataFrame:
    """Build the static platform dimension with codes, names and surrogate keys."""
    return constant_table(
        spark,
        [
            {"platform_code": code, "platform_name": name}
            for code, name in PLATFORMS.items()
        ],
        "platform_code string, platform_name string",
    ).withColumn("platform_key", namespaced_key("platform", "platform_code"))


def build_company_dimension(snapshots: DataFrame) -> DataFrame:
    """Build the developer and publisher dimension, keeping each company's first-seen role."""
    credits = first_occurrence_per_key(
        snapshots, ["developers", "publishers"], "snap_seq"
    ).selectExpr(
        "snap_seq",
        "stack(2, false, developers, true, publishers) AS (is_publisher, names)",
    )
    companies = explode_list(credits, "names", "developer_name")
    return first_per_key(
        companies, ["developer_name"], ["snap_seq", "is_publisher"]
    ).select(
        namespaced_key("dev", "developer_name").alias("developer_key"),
        "developer_name",
        "is_publisher",
    )


def build_studio_bridge(games: DataFrame) -> DataFrame:
    """Build the bridge from games to their developers and publishers. Expects one row per game."""
    credits = games.select(
        namespaced_key("game", "appid").alias("game_key"),
        F.expr(
            "stack(2, 'developer', developers, 'publisher', publishers) AS (role, names)"
        ),
    )
    developer_key = namespaced_key("dev", "name").alias("developer_key")
    return explode_list(credits, "names", "name").select(
        "game_key", developer_key, "role"
    )


def write_star(store: TableStore, snapshots: DataFrame) -> None:
    """Write the dimensions, the snapshot and current fact tables, and the genre and studio bridges."""
    store.write_all(
        {
            "fact_game_metrics": build_snapshot_fact(snapshots),
            "dim_game": build_game_dimension(snapshots),
            "dim_developer": build_company_dimension(snapshots),
            "dim_platform": build_platform_dimension(store.spark),
            "bridge_game_studio": build_studio_bridge(get_latest_snapshots(snapshots)),
        },
        partition_by={"fact_game_metrics": ["snapshot_date"]},
    )

    fact = store["fact_game_metrics"]
    current_fact = get_latest_snapshots(fact)
    genre_key = namespaced_key("genre", "genre").alias("genre_key")
    genres = explode_list(fact.select("genres").distinct(), "genres", "genre")
    genre_bridge = explode_list(current_fact, "genres", "genre").select(
        "game_key", genre_key
    )
    dates = fact.selectExpr("explode(array(date(release_month), snapshot_date)) AS day")
    month_key = namespaced_key("date", "year", "month").alias("month_key")
    store.write_all(
        {
            "fact_game_current": current_fact,
            "bridge_game_genre": genre_bridge,
            "dim_genre": genres.select(genre_key, "genre").distinct(),
            "dim_month": observed_months(dates, "day").select(month_key, "*"),
        }
    )


def write_reports(store: TableStore) -> None:
    """Write the market analytics, reading only from the persisted star schema."""

    def build_top_games(games: DataFrame) -> DataFrame:
        game_names = store["dim_game"].select("game_key", "game_name")
        return analytics.top_games(with_attributes(games, game_key=game_names))

    store.write_derived(
        store["fact_game_current"],
        {
            "analytics/game_market_scorecard": analytics.market_scorecard,
            "analytics/game_genre_performance": analytics.genre_performance,
            "analytics/critic_bands": analytics.critic_bands,
            "analytics/top_games": build_top_games,
        },
    )


WAREHOUSE = Warehouse(
    domain="games",
    inputs=("game_snapshots",),
    write_star=write_star,
    write_reports=write_reports,
    views=VIEWS,
)
