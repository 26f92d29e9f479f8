"""Daily coin performance: rank, period changes, change from ATH and ATL, and relative prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.crypto.quotes import get_daily_quotes
from starloom.functions.expressions import alias_columns, sql_in
from starloom.functions.keys import namespaced_key
from starloom.functions.numbers import divide_if_positive
from starloom.operators.ordering import with_rank
from starloom.operators.selection import first_per_key
from starloom.plans.runs import JobRun
from starloom.session import stage
from starloom.sources.store import TableStore

FACT_TABLE = "fact_coin_performance"
# Prices are also denominated in these symbols, using each symbol's largest coin by market cap.
REFERENCE_SYMBOLS = ("btc", "eth")
QUOTE_COLUMNS = ("symbol", "current_price", "market_cap", "total_volume", "ath", "atl")


def get_reference_prices(quotes: DataFrame) -> DataFrame:
    """Pivot positive reference coin prices to one row per day and one column per symbol."""
    reference_quotes = quotes.withColumn("symbol", F.lower("symbol")).where(
        f"current_price > 0 AND {sql_in('symbol', REFERENCE_SYMBOLS)}"
    )
    largest_coins = first_per_key(
        reference_quotes, ["quote_date", "symbol"], [F.desc("market_cap"), "coin_id"]
    )
    price_exprs = {
        s: f"max(if(symbol = '{s}', current_price, NULL))" for s in REFERENCE_SYMBOLS
    }
    return largest_coins.groupBy("quote_date").agg(*alias_columns(**price_exprs))


def build_performance_fact(quotes: DataFrame) -> DataFrame:
    """Build the performance fact table, with one row per daily quote.

    A percentage change is null unless a positive baseline exists on the exact comparison date.
    """

    def pct_change(value: str, baseline: str) -> str:
        return f"100 * ({divide_if_positive(value, baseline)} - 1)"

    def pct_change_over_days(value: str, days: int) -> str:
        lag_window = (
            f"unix_date(quote_date) RANGE BETWEEN {days} PRECEDING AND {days} PRECEDING"
        )
        return pct_change(
            value, f"max({value}) OVER (PARTITION BY coin_id ORDER BY {lag_window})"
        )

    ranked = with_rank(quotes, "market_cap_rank", "market_cap", ["quote_date"])
    # The reference prices have at most one row per day, so they are small enough to broadcast.
    return ranked.join(
        F.broadcast(get_reference_prices(quotes)), "quote_date", "left"
    ).select(
        "coin_id",
        "quote_date",
        "current_price",
        "market_cap_rank",
        *alias_columns(
            price_change_pct_7d=pct_change_over_days("current_price", 7),
            price_change_pct_30d=pct_change_over_days("current_price", 30),
            volume_change_24h=pct_change_over_days("total_volume", 1),
            ath_change_pct=pct_change("current_price", "ath"),
            atl_change_pct=pct_change("current_price", "atl"),
            **{
                f"price_{symbol}": f"current_price / {symbol}"
                for symbol in REFERENCE_SYMBOLS
            },
            asset_key=namespaced_key("asset", "coin_id"),
            date_key=namespaced_key("date", "quote_date"),
        ),
    )


def load_performance(markets: DataFrame, output: str) -> TableStore:
    """Write the daily coin performance fact table, using the keys of the crypto star schema."""
    with JobRun(markets.sparkSession, "coin_performance", output) as run:
        quotes = stage(
            get_daily_quotes(markets).select("coin_id", "quote_date", *QUOTE_COLUMNS)
        )
        run.store.write(FACT_TABLE, build_performance_fact(quotes))
    return run.store
