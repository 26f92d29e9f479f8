"""Day-ahead demand forecasting: evaluate published forecasts and fit a model on historical data."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.energy.readings import (
    IS_DEMAND,
    get_latest_values,
    parse_readings,
)
from starloom.functions.expressions import literal, alias_columns
from starloom.operators.calendars import is_weekend
from starloom.plans.runs import JobRun
from starloom.sources.store import TableStore

HOUR_KEY = ("ba_code", "period_start")
MIN_TRAINING_HOURS = 12
RECENT_HOURS = 7 * 24


def compute_published_accuracy(parsed_readings: DataFrame) -> DataFrame:
    """Compute daily error metrics for each authority's published forecast against actual demand."""

    def latest_value_expr(data_type: str) -> str:
        return f"(max(struct(fetched_at, value)) FILTER (WHERE data_type = '{data_type}')).value"

    return (
        parsed_readings.where("data_type IN ('demand', 'forecast')")
        .where("period_start IS NOT NULL AND value IS NOT NULL")
        .groupBy(*HOUR_KEY)
        .agg(
            *alias_columns(
                actual=latest_value_expr("demand"),
                forecast=latest_value_expr("forecast"),
            )
        )
        .where("actual > 0 AND forecast IS NOT NULL")
        .withColumn("error", F.expr("abs(forecast - actual) / actual"))
        .groupBy("ba_code", *alias_columns(reading_date="date(period_start)"))
        .agg(
            *alias_columns(
                paired_hours="count(*)",
                mape_pct="100 * avg(error)",
                accuracy="1 - avg(error)",
                worst_error_pct="100 * max(error)",
            )
        )
    )


def get_actual_demand(parsed_readings: DataFrame) -> DataFrame:
    """Return the latest reported demand per authority and hour, if that value is positive."""
    latest_demand = get_latest_values(parsed_readings.where(IS_DEMAND), HOUR_KEY)
    return latest_demand.where("value > 0").selectExpr(*HOUR_KEY, "value AS actual_mw")


def fit(history: DataFrame) -> DataFrame:
    """Fit demand = hour-of-day profile x weekday or weekend factor x recent level, per authority.

    Each component is the median of the residuals from the preceding components. Medians are robust
    to outliers and, unlike floating-point sums, do not depend on row order.
    """
    hour_expr = "hour(period_start)"
    weekend_expr = is_weekend("period_start")
    profile_exprs = (
        f"ifnull(max(usual) FILTER (WHERE {hour_expr} = {h}), median(usual))"
        for h in range(24)
    )
    return (
        history.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY ba_code ORDER BY period_start DESC) AS age",
        )
        .selectExpr(
            "*", f"median(actual_mw) OVER (PARTITION BY ba_code, {hour_expr}) AS usual"
        )
        .selectExpr(
            "*",
            f"median(actual_mw / usual) OVER (PARTITION BY ba_code, {weekend_expr}) AS factor",
        )
        .groupBy("ba_code")
        .agg(
            *alias_columns(
                training_hours="count(*)",
                baseline_mw="avg(actual_mw)",
                profile=f"array({', '.join(profile_exprs)})",
                weekend_factor=f"ifnull(max(factor) FILTER (WHERE {weekend_expr}), 1)",
                weekday_factor=f"ifnull(max(factor) FILTER (WHERE NOT {weekend_expr}), 1)",
                level=f"median(actual_mw / usual / factor) FILTER (WHERE age <= {RECENT_HOURS})",
            )
        )
        .where(f"training_hours >= {MIN_TRAINING_HOURS}")
    )


def predict(models: DataFrame, day: date) -> DataFrame:
    """Forecast the 24 hours of ``day`` per fitted authority, with its mean demand as a baseline."""
    midnight = literal(datetime.combine(day, time()))
    factor_expr = f"if({is_weekend(midnight)}, weekend_factor, weekday_factor)"
    return models.selectExpr("*", "posexplode(profile) AS (hour, usual)").selectExpr(
        "ba_code",
        f"{midnight} + INTERVAL 1 HOUR * hour AS period_start",
        "baseline_mw",
        f"usual * {factor_expr} * level AS predicted_mw",
    )


def forecast_day(parsed_readings: DataFrame, day: date) -> DataFrame:
    """Forecast ``day`` from earlier readings and join its actual demand where available."""
    history = get_actual_demand(
        parsed_readings.where(f"date(period_start) < {literal(day)}")
    )
    holdout = get_actual_demand(
        parsed_readings.where(f"date(period_start) = {literal(day)}")
    )
    return (
        predict(fit(history), day)
        .join(holdout, list(HOUR_KEY), "left")
        .select(*HOUR_KEY, "actual_mw", "baseline_mw", "predicted_mw")
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute percentage error (MAPE) of the model and baseline per authority."""
    return forecast.groupBy("ba_code").agg(
        *alias_columns(
            scored_hours="count(actual_mw)",
            model_mape_pct="100 * avg(abs(predicted_mw - actual_mw) / actual_mw)",
            baseline_mape_pct="100 * avg(abs(baseline_mw - actual_mw) / actual_mw)",
        )
    )


def run_demand_forecast(readings: DataFrame, output: str, day: date) -> TableStore:
    """Write the hourly forecast for ``day`` and its error metrics per authority."""
    with JobRun(readings.sparkSession, "demand_forecast", output) as run:
        run.record(forecast_day=day)
        run.store.write("forecast", forecast_day(parse_readings(readings), day))
        run.store.write(
            "forecast_errors", forecast_errors(run.store["forecast"]), "json"
        )
    return run.store
