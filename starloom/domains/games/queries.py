"""Predefined queries over game snapshots and raw store feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.domains.games import analytics, dimensions, feeds, platforms, studios
from starloom.domains.games.listings import get_latest_snapshots, with_game_estimates
from starloom.domains.games.snapshot import GAMING_SNAPSHOT, load_tags
from starloom.domains.games.warehouse import WAREHOUSE
from starloom.operators.dimensional import with_attributes
from starloom.plans.snapshot import AUDIT_COLUMNS
from starloom.session import scratch_path, stage
from starloom.sources.checksums import file_checksums
from starloom.sources.extracts import read_extract


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "game_snapshots")


def _read_latest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_game_estimates(get_latest_snapshots(_read_snapshots(spark, data_dir)))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "api_responses")


def games_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the games warehouse and return its snapshot fact table with each game's name."""
    output = scratch_path(spark, "games")
    store = WAREHOUSE.load(_read_snapshots(spark, data_dir), output=output)
    return with_attributes(
        store["fact_game_metrics"], game_key=store["dim_game"]
    ).select(
        "snap_seq",
        "game_key",
        "game_name",
        "snapshot_date",
        "owners_low",
        "owners_high",
        "owners_estimate",
        "total_reviews",
        "review_score_pct",
        "revenue_estimate_usd",
        "release_month",
    )


def output_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the games warehouse and return the size and SHA-256 of each Parquet file it wrote."""
    output = scratch_path(spark, "games")
    store = WAREHOUSE.load(_read_snapshots(spark, data_dir), output=output)
    return file_checksums(store)


def game_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots day by day and return each game's SCD Type 2 history."""
    output = scratch_path(spark, "game-history")
    versions = dimensions.load_game_history(
        _read_snapshots(spark, data_dir), output
    ).current()
    return versions.select(
        "appid",
        "version_no",
        "effective_date",
        "end_date",
        "is_current",
        "game_name",
        "is_free",
        "publishers",
        "critic_score",
    )


def developer_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the developer dimension, upsert the latest day's data and return the result."""
    output = scratch_path(spark, "developers")
    return dimensions.load_developers(
        _read_snapshots(spark, data_dir), output
    ).current()


def game_ownership_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily gaming snapshot job and return its fact table."""
    store = GAMING_SNAPSHOT.run(
        _read_responses(spark, data_dir), output=scratch_path(spark, "gaming")
    )
    return store[GAMING_SNAPSHOT.fact].drop(*AUDIT_COLUMNS)


def game_tag_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tag dimension and bridge table, and return each game's tags."""
    store = load_tags(
        _read_responses(spark, data_dir), scratch_path(spark, "game-tags")
    )
    return with_attributes(store["bridge_game_tag"], tag_key=store["dim_tag"])


def game_details_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's store details, enriched with metrics from the ownership feed."""
    return feeds.enrich_game_details(_read_responses(spark, data_dir)).select(
        "app_id",
        "game_name",
        "developer",
        "publisher",
        "genres",
        "is_free",
        "on_mac",
        "on_linux",
        "price_usd",
        "critic_score",
        "ccu",
        "positive_reviews",
    )


def game_market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market-wide audience, review, price and revenue KPIs."""
    games = stage(_read_latest_games(spark, data_dir).select(*analytics.MARKET_METRICS))
    return analytics.market_scorecard(games)


def game_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audience, playtime, review and price metrics for free, paid and all games."""
    games = stage(_read_latest_games(spark, data_dir).select(*analytics.MARKET_METRICS))
    return analytics.summarize_price_models(games)


def game_genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics per genre, with ranks by game count, owners and revenue."""
    return analytics.genre_performance(_read_latest_games(spark, data_dir))


def game_engagement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity, retention, concurrency and sentiment ratios for each game with owners."""
    return analytics.compute_engagement_ratios(_read_latest_games(spark, data_dir))


def critic_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game counts, review scores and revenue by critic score band."""
    return analytics.critic_bands(_read_latest_games(spark, data_dir))


def top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 games by estimated revenue."""
    return analytics.top_games(_read_latest_games(spark, data_dir))


def game_studio_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the studio job and return games, owners, revenue and reviews per studio and role."""
    store = studios.load_studios(
        _read_snapshots(spark, data_dir), scratch_path(spark, "studios")
    )
    return store[studios.REPORT_TABLE]


def game_platform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the game-to-platform bridge and return it with game and platform names."""
    responses = read_extract(spark, data_dir, "api_responses")
    output = scratch_path(spark, "games")
    store = platforms.load_platforms(
        responses, _read_snapshots(spark, data_dir), output
    )
    return with_attributes(
        store[platforms.BRIDGE_TABLE],
        game_key=store["dim_game"],
        platform_key=store["dim_platform"],
    ).select(
        "app_id",
        "platform_code",
        "game_key",
        "platform_key",
        "game_name",
        "platform_name",
        "is_supported",
    )
