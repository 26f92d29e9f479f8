"""Blockchain dimension, asset-to-chain bridge and daily market aggregates per chain."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.domains.crypto.quotes import get_daily_quotes
from starloom.domains.crypto.warehouse import build_asset_dimension
from starloom.functions.expressions import alias_columns
from starloom.functions.keys import namespaced_key
from starloom.functions.numbers import total
from starloom.plans.runs import JobRun
from starloom.session import stage
from starloom.sources.store import Tables, TableStore

MARKET_TABLE = "agg_chain_market"


def build_coin_chain_links(markets: DataFrame) -> DataFrame:
    """Map each coin to the platform in its first quote, skipping null or empty platforms."""
    platform_assets = build_asset_dimension(markets).where("platform != ''")
    chain_columns = alias_columns(
        chain_key=namespaced_key("chain", "platform"), chain_id="platform"
    )
    return platform_assets.select("asset_key", "coin_id", *chain_columns)


def aggregate_chain_markets(quotes: DataFrame, tables: Tables) -> DataFrame:
    """Aggregate quote count, market cap, volume and share of total market cap per chain and day."""
    measures = {
        "quoted_coins": "count(*)",
        "total_market_cap": total("market_cap"),
        "total_volume": total("total_volume"),
    }
    chain_quotes = quotes.join(tables["bridge_asset_chain"], "coin_id", "left")
    chain_totals = stage(
        chain_quotes.groupBy("chain_key", "quote_date").agg(*alias_columns(**measures))
    )
    market_totals = chain_totals.groupBy("quote_date").agg(
        *alias_columns(whole_market="sum(total_market_cap)")
    )
    return (
        chain_totals.join(market_totals, "quote_date")
        .join(tables["dim_chain"], "chain_key")
        .select(
            "chain_id",
            "quote_date",
            "chain_key",
            "hosted_coins",
            *measures,
            *alias_columns(cap_share="try_divide(total_market_cap, whole_market)"),
        )
    )


def load_chains(markets: DataFrame, output: str) -> TableStore:
    """Write the asset-to-chain bridge, the chain dimension and the daily market aggregates."""
    with JobRun(markets.sparkSession, "chains", output) as run:
        store = run.store
        store.write("bridge_asset_chain", build_coin_chain_links(markets))
        assets_by_chain = store["bridge_asset_chain"].groupBy("chain_key", "chain_id")
        store.write(
            "dim_chain", assets_by_chain.agg(*alias_columns(hosted_coins="count(*)"))
        )
        store.write(
            MARKET_TABLE, aggregate_chain_markets(get_daily_quotes(markets), store)
        )
    return store
