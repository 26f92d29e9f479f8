"""Predefined queries over grid readings, capacities and metered flows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starloom.domains.energy import (
    analytics,
    capacity,
    forecast,
    interchange,
    renewables,
    series,
)
from starloom.domains.energy.readings import parse_readings
from starloom.domains.energy.warehouse import (
    HOURLY_PROFILE,
    WAREHOUSE,
    denormalize_readings,
    load_hourly_demand,
)
from starloom.session import scratch_path
from starloom.sources.extracts import EXTRACTS_AS_OF, read_extract


def _read_grid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "grid_readings")


def _read_parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_readings(_read_grid_readings(spark, data_dir))


def renewable_penetration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the renewables job and return one row per authority and day."""
    output = scratch_path(spark, "renewables")
    store = renewables.run_renewable_penetration(
        _read_grid_readings(spark, data_dir), output
    )
    return store[renewables.DAILY_TABLE]


def penetration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum daily renewable share, per authority and overall."""
    generation = renewables.get_generation_readings(
        _read_grid_readings(spark, data_dir)
    )
    return renewables.penetration_summary(
        renewables.compute_daily_penetration(generation)
    )


def generation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading counts, day counts and generation output, per authority and overall."""
    generation = renewables.get_generation_readings(
        _read_grid_readings(spark, data_dir)
    )
    return renewables.generation_summary(generation)


def grid_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the grid warehouse and return the fact table joined to its dimensions."""
    output = scratch_path(spark, "grid")
    tables = WAREHOUSE.load(_read_grid_readings(spark, data_dir), output=output)
    return denormalize_readings(tables).select(
        "ba_code",
        "ba_region",
        "timezone",
        "period_start",
        "is_peak_hour",
        "is_weekend",
        "data_type",
        "fueltype",
        "fuel_category",
        "is_clean",
        "demand_mw",
        "generation_mw",
    )


def grid_timeseries_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four data quality scores for each authority's hourly time series."""
    return series.evaluate_series_gates(_read_parsed_readings(spark, data_dir))


def grid_missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each authority's hourly demand."""
    return series.find_missing_intervals(_read_parsed_readings(spark, data_dir))


def grid_stability_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stability, peak shaving, interchange and capacity utilization per authority."""
    return series.compute_stability_indicators(_read_parsed_readings(spark, data_dir))


def authority_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, peak and variability of demand per authority."""
    return analytics.demand_profile(_read_parsed_readings(spark, data_dir))


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's output and share of total generation."""
    return analytics.generation_mix(_read_parsed_readings(spark, data_dir))


def daily_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation per authority, day and fuel category."""
    return analytics.daily_generation(_read_parsed_readings(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly load profile and write its per-authority rows as an aggregate table."""
    output = scratch_path(spark, "hourly-demand")
    return load_hourly_demand(_read_grid_readings(spark, data_dir), output)[
        HOURLY_PROFILE
    ]


def weekday_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-of-week load profile for each authority and for the whole grid."""
    return analytics.compute_weekday_profile(_read_parsed_readings(spark, data_dir))


def grid_interchange_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the interchange job and return the daily exports and imports between regions."""
    reports = read_extract(spark, data_dir, "grid_interchange")
    output = scratch_path(spark, "interchange")
    store = interchange.load_interchange(
        reports, _read_grid_readings(spark, data_dir), output
    )
    return store[interchange.BALANCE_TABLE]


def grid_capacity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity factors per authority and fuel, using point-in-time nameplate capacity."""
    nameplate_capacity = read_extract(spark, data_dir, "grid_capacity")
    return capacity.compute_capacity_factors(
        _read_parsed_readings(spark, data_dir), nameplate_capacity
    )


def regional_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, generation and renewable share per authority and region."""
    return analytics.energy_balance(_read_parsed_readings(spark, data_dir))


def demand_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of each authority's published day-ahead demand forecast."""
    return forecast.compute_published_accuracy(_read_parsed_readings(spark, data_dir))


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the extract's last day and return its hourly forecast, fitted on earlier days."""
    last_day = EXTRACTS_AS_OF.date() - timedelta(days=1)
    output = scratch_path(spark, "demand-forecast")
    return forecast.run_demand_forecast(
        _read_grid_readings(spark, data_dir), output, last_day
    )["forecast"]
