"""Per-ticker returns and risk metrics over a ``(ticker, trade_date, price)`` table.

Two conventions are in use and are not comparable: the arithmetic one scales the mean daily return
and reports losses as positive numbers; the geometric one compounds and reports losses as negative.
Each series has one row per day, which bounds the size of window partitions and exact percentiles.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns

PERIODS_PER_YEAR = 252
MARKET_INDEX = "^MKT"

TICKER_WINDOW = "PARTITION BY ticker ORDER BY trade_date"
CUMULATIVE_WINDOW = f"{TICKER_WINDOW} ROWS UNBOUNDED PRECEDING"
TOTAL_RETURN = "max_by(price, trade_date) / min_by(price, trade_date) - 1"
INFINITY = "double('inf')"


def with_returns(prices: DataFrame) -> DataFrame:
    """Add simple, log and cumulative returns, which are null on a ticker's first day."""
    previous_price = f"lag(price) OVER ({TICKER_WINDOW})"
    cumulative_return = f"price / first_value(price) OVER ({CUMULATIVE_WINDOW}) - 1"
    return prices.select(
        "*",
        *alias_columns(
            simple_return=f"price / {previous_price} - 1",
            log_return=f"ln(price / {previous_price})",
            cumulative_return=f"if({previous_price} IS NULL, NULL, {cumulative_return})",
        ),
    )


def _sample_stddev(returns: str) -> str:
    """Return SQL for the sample stddev, forced to 0 for constant values to avoid rounding error."""
    return f"if(count({returns}) > 1 AND min({returns}) = max({returns}), 0, stddev({returns}))"


def _downside_returns(target_return: float) -> str:
    return f"if(simple_return < {literal(target_return)}, simple_return, NULL)"


def parametric_var(confidence: float, horizon_days: int = 1) -> str:
    """Return a SQL aggregate for value at risk (VaR), assuming normally distributed returns."""
    z_score = NormalDist().inv_cdf(1 - confidence)
    volatility_term = (
        f"{literal(z_score)} * {_sample_stddev('simple_return')} * sqrt({horizon_days})"
    )
    return f"-(avg(simple_return) * {horizon_days} + {volatility_term})"


def return_quantile(quantile: float) -> str:
    """Return a SQL aggregate for an exact quantile of the returns (signed historical VaR)."""
    return f"percentile(simple_return, {literal(quantile)})"


def build_arithmetic_report(
    prices: DataFrame,
    risk_free_rate: float = 0.02,
    target_return: float = 0.0,
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Compute return, volatility, VaR, Sharpe and Sortino for tickers with at least two returns.

    With no downside deviation, Sortino is infinite for a positive excess return and 0 otherwise.
    """
    sqrt_periods = f"sqrt({periods_per_year})"
    excess_return = (
        f"(avg(simple_return) - {literal(risk_free_rate / periods_per_year)})"
    )
    stddev = _sample_stddev("simple_return")
    downside = _downside_returns(target_return / periods_per_year)
    sortino = f"""
        if(count({downside}) = 0 OR {_sample_stddev(downside)} = 0,
           if({excess_return} > 0, {INFINITY}, 0),
           {sqrt_periods} * {excess_return} / {_sample_stddev(downside)})"""
    return (
        with_returns(prices)
        .groupBy("ticker")
        .agg(
            *alias_columns(
                returns="count(simple_return)",
                total_return=TOTAL_RETURN,
                annualized_return=f"{periods_per_year} * avg(simple_return)",
                annualized_volatility=f"{sqrt_periods} * {stddev}",
                var_95_parametric=parametric_var(0.95),
                var_99_parametric=parametric_var(0.99),
                var_95_historical=f"-{return_quantile(0.05)}",
                sharpe_ratio=f"ifnull(try_divide({sqrt_periods} * {excess_return}, {stddev}), 0)",
                sortino_ratio=sortino,
            )
        )
        .where("returns >= 2")
        .drop("returns")
    )


def build_geometric_profile(
    prices: DataFrame,
    risk_free_rate: float = 0.0,
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Compute each ticker's date range, latest price and geometric metrics, with no minimum history."""
    sqrt_periods = f"sqrt({periods_per_year})"
    years = f"count(simple_return) / {periods_per_year}"
    annualized_return = f"(pow(1 + ({TOTAL_RETURN}), try_divide(1, {years})) - 1)"
    excess_return = f"({annualized_return} - {literal(risk_free_rate)})"
    volatility = f"({sqrt_periods} * {_sample_stddev('simple_return')})"
    downside = _downside_returns(0.0)
    sortino = f"""
        if(count({downside}) = 0 OR {_sample_stddev(downside)} = 0,
           {INFINITY},
           {excess_return} / ({sqrt_periods} * {_sample_stddev(downside)}))"""
    return (
        with_returns(prices)
        .withColumn(
            "drawdown", F.expr(f"price / max(price) OVER ({CUMULATIVE_WINDOW}) - 1")
        )
        .groupBy("ticker")
        .agg(
            *alias_columns(
                first_date="min(trade_date)",
                last_date="max(trade_date)",
                latest_close="max_by(price, trade_date)",
                trading_days="count(simple_return)",
                years=years,
                total_return=TOTAL_RETURN,
                annualized_return=annualized_return,
                volatility=volatility,
                sharpe_ratio=f"if({volatility} = 0, 0, {excess_return} / {volatility})",
                sortino_ratio=f"if(count(simple_return) < 2, NULL, {sortino})",
                max_drawdown="min(drawdown)",
                var_95=return_quantile(0.05),
                var_99=return_quantile(0.01),
                positive_share="try_divide(count_if(simple_return > 0), count(simple_return))",
                best_day="max(simple_return)",
                worst_day="min(simple_return)",
            )
        )
    )


def build_geometric_report(prices: DataFrame, risk_free_rate: float = 0.0) -> DataFrame:
    """Return the thirteen geometric metrics for tickers with at least two returns."""
    profile = build_geometric_profile(prices, risk_free_rate)
    return profile.where("trading_days >= 2").drop(
        "first_date", "last_date", "latest_close"
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, breaking ties by the earliest peak and trough."""
    return (
        prices.withColumn(
            "peak_price", F.expr(f"max(price) OVER ({CUMULATIVE_WINDOW})")
        )
        .groupBy("ticker", "peak_price")
        .agg(
            *alias_columns(
                peak_date="min(trade_date)",
                trough="min(struct(price / peak_price - 1 AS change, trade_date, price))",
            )
        )
        .groupBy("ticker")
        .agg(*alias_columns(worst="min(struct(trough, peak_date, peak_price))"))
        .selectExpr(
            "ticker",
            "abs(worst.trough.change) AS max_drawdown",
            "worst.peak_date",
            "worst.trough.trade_date AS trough_date",
            "worst.peak_price",
            "worst.trough.price AS trough_price",
        )
    )


def compute_betas(prices: DataFrame, benchmark: str = MARKET_INDEX) -> DataFrame:
    """Compute each ticker's beta over the days it shares with the benchmark, or 1 if undefined."""
    # The benchmark has only one row per day, so it is small enough to broadcast.
    market_returns = with_returns(
        prices.where(F.col("ticker") == benchmark)
    ).selectExpr("trade_date", "simple_return AS market_return")
    aligned_market_return = "if(simple_return IS NULL, NULL, market_return)"
    beta = f"""
        if(min({aligned_market_return}) < max({aligned_market_return}) AND ticker != {literal(benchmark)},
           try_divide(covar_samp(simple_return, market_return), var_samp({aligned_market_return})),
           1)"""
    return (
        with_returns(prices)
        .join(F.broadcast(market_returns), "trade_date", "left")
        .groupBy("ticker")
        .agg(*alias_columns(shared_days=f"count({aligned_market_return})", beta=beta))
    )


def build_risk_sheet(prices: DataFrame, benchmark: str = MARKET_INDEX) -> DataFrame:
    """Join the arithmetic report, maximum drawdown and beta into one row per ticker."""
    report = build_arithmetic_report(prices).join(
        compute_max_drawdowns(prices), "ticker"
    )
    return report.join(compute_betas(prices, benchmark), "ticker")
