"""Daily coin and exchange snapshot jobs.

IDs that differ only in case or surrounding whitespace share a surrogate key. Each dimension is
deduplicated by key, keeping the smallest ID, while a separate listings table retains every ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from starloom.domains.crypto.feeds import (
    EXCHANGES,
    coin_details,
    daily_exchanges,
    exchange_directory,
)
from starloom.domains.crypto.quotes import HAS_ID, get_daily_quotes
from starloom.functions.expressions import alias_columns
from starloom.functions.keys import date_key, surrogate_key
from starloom.operators.dimensional import (
    build_bridge,
    explode_list,
    first_occurrence_per_key,
    build_hashed_dimension,
)
from starloom.operators.joins import enrich
from starloom.operators.selection import first_per_key
from starloom.plans.increments import DailyFeed
from starloom.plans.snapshot import SnapshotJob
from starloom.plans.versions import History
from starloom.session import stage

QUOTE_MEASURES = (
    "current_price",
    "market_cap",
    "total_volume",
    "circulating_supply",
    "price_change_pct_24h",
    "ath",
    "atl",
)


def coin_states(markets: DataFrame) -> DataFrame:
    """Return each coin's attributes per day, taken from that day's latest quote."""
    return get_daily_quotes(markets).select(
        *_coin_columns(), *alias_columns(effective_date="quote_date")
    )


def _coin_columns() -> list[Column]:
    return alias_columns(
        coin_key=surrogate_key("coin_id"),
        coin_id="coin_id",
        symbol="upper(ifnull(symbol, ''))",
        coin_name="ifnull(coin_name, 'Unknown')",
        platform="platform",
    )


def coin_star(markets: DataFrame, responses: DataFrame) -> dict[str, DataFrame]:
    """Build the coin and category dimensions, their bridge table and the daily fact table."""
    listings = first_occurrence_per_key(
        markets.where(HAS_ID),
        ["coin_id"],
        "quote_seq",
        ["symbol", "coin_name", "platform"],
    ).select(*_coin_columns())
    coins = stage(enrich(listings, [coin_details(responses)], ["coin_id"]))
    coin_categories = explode_list(coins, "categories", "category")
    fact = get_daily_quotes(markets).select(
        "coin_id",
        *alias_columns(
            date_key=date_key("quote_date"), coin_key=surrogate_key("coin_id")
        ),
        *QUOTE_MEASURES,
    )
    bridge_keys = {"coin_key": ["coin_id"], "category_key": ["category"]}
    return {
        "dim_coin": first_per_key(coins, ["coin_key"], ["coin_id"]),
        "coin_listings": coins,
        "dim_category": build_hashed_dimension(
            coin_categories, "category_key", ["category"]
        ),
        "bridge_coin_category": build_bridge(coin_categories, bridge_keys),
        "fact_coin_metrics": fact,
    }


def exchange_star(responses: DataFrame) -> dict[str, DataFrame]:
    """Build the exchange dimension and the daily fact table of trust scores and volume."""
    exchanges = stage(daily_exchanges(responses))
    exchange_key_col = surrogate_key("exchange_id").alias("exchange_key")
    date_key_col = date_key("snapshot_date").alias("date_key")
    measures = ["trust_score", "trust_score_rank", "volume_btc"]
    listings = exchange_directory(exchanges).select(exchange_key_col, "*")
    return {
        "dim_exchange": first_per_key(listings, ["exchange_key"], ["exchange_id"]),
        "exchange_listings": listings,
        "fact_exchange_metrics": exchanges.select(
            "exchange_id", date_key_col, exchange_key_col, *measures
        ),
    }


COIN_SNAPSHOT = SnapshotJob(
    name="crypto",
    source="coin_markets",
    inputs=("coin_markets", "api_responses"),
    build_star=coin_star,
    fact="fact_coin_metrics",
    entity=("coin_id",),
    landing=DailyFeed(key="coin_id", moment="extracted_at", position="quote_seq"),
    histories={"dim_coin": History(("coin_id",), ("coin_name", "symbol"), coin_states)},
)
EXCHANGE_SNAPSHOT = SnapshotJob(
    name="exchanges",
    source=EXCHANGES.name,
    inputs=("api_responses",),
    build_star=exchange_star,
    fact="fact_exchange_metrics",
    entity=("exchange_id",),
)
