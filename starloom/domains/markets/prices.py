"""Build daily price series from raw bars and landed price chart responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.dates import utc_day
from starloom.functions.expressions import alias_columns
from starloom.operators.reshape import explode_zipped_arrays
from starloom.sources.responses import Feed

PRICE_CHARTS = Feed(
    "price_chart",
    """chart struct<result array<struct<
        timestamp array<bigint>,
        indicators struct<
            quote array<struct<open array<double>, high array<double>, low array<double>,
                               close array<double>, volume array<bigint>>>,
            adjclose array<struct<adjclose array<double>>>>>>>""",
)


def get_daily_prices(bars: DataFrame) -> DataFrame:
    """Return one ``price`` per ticker and day: the adjusted close of the day's last valid bar.

    Deduplicating bounds each series by its number of days, however often its bars were ingested.
    """
    return (
        bars.where("close_price IS NOT NULL AND adj_close > 0")
        .groupBy("ticker", "trade_date")
        .agg(*alias_columns(price="max_by(adj_close, bar_seq)"))
    )


def flatten_price_charts(responses: DataFrame) -> DataFrame:
    """Flatten each ticker's latest chart into bars, dropping any with a null close or adjusted close."""
    charts = PRICE_CHARTS.latest(responses).selectExpr(
        "request_key AS ticker",
        "get(body.chart.result, 0).timestamp AS timestamps",
        "get(get(body.chart.result, 0).indicators.quote, 0) AS quote",
        "get(get(body.chart.result, 0).indicators.adjclose, 0).adjclose AS adjusted",
    )
    value_arrays = {
        "open_price": "quote.open",
        "high_price": "quote.high",
        "low_price": "quote.low",
        "close_price": "quote.close",
        "adj_close": "adjusted",
        "volume": "quote.volume",
    }
    return (
        explode_zipped_arrays(charts, {"epoch": "timestamps", **value_arrays}, "bar_no")
        .where("close_price IS NOT NULL AND adj_close IS NOT NULL")
        .select("ticker", "bar_no", utc_day("epoch").alias("trade_date"), *value_arrays)
    )
