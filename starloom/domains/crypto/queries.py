"""Predefined queries over coin quotes and ingested crypto feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.domains.crypto import chains, performance
from starloom.domains.crypto.quotes import get_daily_quotes
from starloom.domains.crypto.snapshots import COIN_SNAPSHOT, EXCHANGE_SNAPSHOT
from starloom.domains.crypto.warehouse import WAREHOUSE
from starloom.operators.dimensional import with_attributes
from starloom.session import scratch_path, stage
from starloom.sources.extracts import read_extract


def _read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "coin_markets")


def _read_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_quotes(_read_markets(spark, data_dir))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "api_responses")


def crypto_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crypto warehouse and return its price fact table joined with asset attributes."""
    output = scratch_path(spark, "crypto")
    tables = WAREHOUSE.load(
        _read_markets(spark, data_dir), _read_responses(spark, data_dir), output=output
    )
    prices = tables["fact_prices"].drop("coin_id", "symbol")
    return with_attributes(prices, asset_key=tables["dim_asset"]).select(
        "coin_id",
        "quote_date",
        "asset_key",
        "price_key",
        "symbol",
        "coin_name",
        "category",
        "current_price",
        "market_cap",
        "total_volume",
        "price_change_pct_24h",
    )


def coin_metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily coin snapshot and return its fact table joined with coin details."""
    tables = COIN_SNAPSHOT.run(
        _read_markets(spark, data_dir),
        _read_responses(spark, data_dir),
        output=scratch_path(spark, "coins"),
    )
    return with_attributes(
        tables[COIN_SNAPSHOT.fact], coin_id=tables["coin_listings"]
    ).select(
        "coin_id",
        "date_key",
        "coin_key",
        "current_price",
        "market_cap",
        "sentiment_up_pct",
        "followers",
        "stars",
        "description",
        "website",
        "categories",
    )


def exchange_metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily exchange snapshot and return its fact table joined with exchange attributes."""
    output = scratch_path(spark, "exchanges")
    tables = EXCHANGE_SNAPSHOT.run(_read_responses(spark, data_dir), output=output)
    fact = tables[EXCHANGE_SNAPSHOT.fact]
    return with_attributes(fact, exchange_id=tables["exchange_listings"]).select(
        "exchange_id",
        "date_key",
        "exchange_key",
        "exchange_name",
        "country",
        "year_established",
        "trust_score",
        "volume_btc",
    )


def chain_market_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chain job and return each chain's daily market cap, volume and market share."""
    store = chains.load_chains(
        _read_markets(spark, data_dir), scratch_path(spark, "chains")
    )
    return store[chains.MARKET_TABLE]


def coin_performance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each coin's daily rank, percentage changes and prices in BTC and ETH."""
    output = scratch_path(spark, "performance")
    store = performance.load_performance(_read_markets(spark, data_dir), output)
    return store[performance.FACT_TABLE].drop("asset_key", "date_key")
