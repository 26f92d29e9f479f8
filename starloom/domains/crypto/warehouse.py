"""The crypto warehouse: a star schema of quotes, candles, exchanges and global market metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from starloom.domains.crypto import analytics, feeds
from starloom.domains.crypto.quotes import HAS_ID, asset_category, get_daily_quotes
from starloom.domains.crypto.views import VIEWS
from starloom.functions.expressions import alias_columns
from starloom.functions.keys import namespaced_key
from starloom.operators.calendars import observed_days
from starloom.operators.dimensional import first_occurrence_per_key
from starloom.operators.selection import union_by_name
from starloom.plans.warehouse import Warehouse
from starloom.sources.store import TableStore

# The date column of each fact table.
FACT_DATE_COLUMNS = {
    "fact_prices": "quote_date",
    "fact_candles": "candle_date",
    "fact_exchanges": "snapshot_date",
    "fact_global": "quote_date",
}


def _key(namespace: str, column: str) -> Column:
    return namespaced_key(namespace, column).alias(f"{namespace}_key")


def build_asset_dimension(markets: DataFrame) -> DataFrame:
    """Build the asset dimension from each coin's first quote, adding its category."""
    attributes = ["symbol", "coin_name", "platform"]
    return first_occurrence_per_key(
        markets.where(HAS_ID), ["coin_id"], "quote_seq", attributes
    ).select(
        _key("asset", "coin_id"),
        "coin_id",
        "coin_name",
        "platform",
        *alias_columns(symbol="upper(ifnull(symbol, ''))", category=asset_category()),
    )


def write_star(store: TableStore, markets: DataFrame, responses: DataFrame) -> None:
    """Write the asset dimension and fact tables, then the dimensions derived from stored facts."""
    price_key = namespaced_key("price", "coin_id", "quote_date").alias("price_key")
    quotes = get_daily_quotes(markets).drop("coin_name", "quote_seq")
    daily_exchanges = feeds.daily_exchanges(responses)
    facts = {
        "fact_prices": quotes.select(price_key, _key("asset", "coin_id"), "*"),
        "fact_candles": feeds.candle_fact(responses).select(
            _key("asset", "coin_id"), "*"
        ),
        "fact_exchanges": daily_exchanges.select(_key("exchange", "exchange_id"), "*"),
        "fact_global": feeds.global_market(responses),
    }
    keyed_facts = {
        name: facts[name].select(_key("date", date_col), "*")
        for name, date_col in FACT_DATE_COLUMNS.items()
    }
    store.write_all({"dim_asset": build_asset_dimension(markets), **keyed_facts})

    dates = union_by_name(
        store[name].selectExpr(f"{date_col} AS day")
        for name, date_col in FACT_DATE_COLUMNS.items()
    )
    exchanges = feeds.exchange_directory(store["fact_exchanges"])
    store.write_all(
        {
            "dim_date": observed_days(dates, "day").select(
                _key("date", "full_date"), "*"
            ),
            "dim_exchange": exchanges.select(_key("exchange", "exchange_id"), "*"),
        }
    )


def write_reports(store: TableStore) -> None:
    """Write the analytics tables, reading only from the stored star schema."""
    quotes = store["fact_prices"]
    exchanges = store["fact_exchanges"]
    store.write_all(
        {
            "analytics/coin_daily_leaders": analytics.daily_leaders(quotes),
            "analytics/coin_market_segments": analytics.market_segments(quotes),
            "analytics/exchange_concentration": analytics.exchange_concentration(
                exchanges
            ),
        }
    )


WAREHOUSE = Warehouse(
    domain="crypto",
    inputs=("coin_markets", "api_responses"),
    write_star=write_star,
    write_reports=write_reports,
    views=VIEWS,
    aggregates={
        "agg_volatility": lambda tables: analytics.rolling_volatility(
            tables["fact_prices"]
        ),
        "agg_dominance": lambda tables: analytics.dominance(tables["fact_prices"]),
    },
)
