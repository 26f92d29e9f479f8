"""Predefined queries over stock prices and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.domains.markets import fx, risk
from starloom.domains.markets.prices import get_daily_prices, flatten_price_charts
from starloom.session import scratch_path, stage
from starloom.sources.extracts import read_extract


def _read_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_prices(read_extract(spark, data_dir, "price_bars"))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple, log and cumulative daily returns for each ticker."""
    return risk.with_returns(_read_daily_prices(spark, data_dir)).withColumnRenamed(
        "price", "adj_close"
    )


def risk_report_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arithmetic risk metrics per ticker, with a 2% risk-free rate."""
    return risk.build_arithmetic_report(_read_daily_prices(spark, data_dir))


def risk_report_geometric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute geometric (compounded) risk metrics per ticker, with a 0% risk-free rate."""
    return risk.build_geometric_report(_read_daily_prices(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown."""
    return risk.compute_max_drawdowns(_read_daily_prices(spark, data_dir))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta against the market index."""
    return risk.compute_betas(_read_daily_prices(spark, data_dir))


def ticker_risk_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's arithmetic risk report with its maximum drawdown and beta."""
    return risk.build_risk_sheet(stage(_read_daily_prices(spark, data_dir)))


def price_chart_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed price chart responses into daily bars."""
    return flatten_price_charts(read_extract(spark, data_dir, "api_responses"))


def fx_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest exchange rate and its provider for each currency pair."""
    return fx.compute_cross_rates(read_extract(spark, data_dir, "fx_rates"))


def fx_convert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all reported amounts to USD and EUR and return the written rows."""
    facts = read_extract(spark, data_dir, "filing_facts")
    rates = read_extract(spark, data_dir, "fx_rates")
    return fx.run_conversion(facts, rates, scratch_path(spark, "fx"))[
        "converted_amounts"
    ]
