"""Demand and generation KPIs over typed readings. Duplicates and revisions are all included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.energy.fuels import IS_RENEWABLE, add_fuel_attributes
from starloom.domains.energy.readings import IS_DEMAND, IS_GENERATION, IS_MEASURED
from starloom.functions.expressions import alias_columns
from starloom.functions.numbers import percent, total
from starloom.operators.reshape import with_breakdowns
from starloom.session import stage


def demand_profile(typed: DataFrame) -> DataFrame:
    """Compute demand summary statistics and the load factor per balancing authority."""
    return (
        typed.where(IS_DEMAND)
        .groupBy("ba_code")
        .agg(
            *alias_columns(
                reading_count="count(value)",
                total_demand=total("value"),
                avg_demand="avg(value)",
                peak_demand="max(value)",
                min_demand="min(value)",
                demand_std="stddev(value)",
                load_factor="ifnull(try_divide(avg(value), max(value)), 0)",
                peak_ratio="try_divide(max(value), avg(value))",
            )
        )
    )


def generation_mix(typed: DataFrame) -> DataFrame:
    """Compute each fuel type's output and its percentage of total generation."""
    measures = {
        "reading_count": "count(value)",
        "total_gen": total("value"),
        "avg_gen": "avg(value)",
        "max_gen": "max(value)",
    }
    fuel_stats = stage(
        typed.where(f"{IS_GENERATION} AND fueltype IS NOT NULL")
        .groupBy("fueltype")
        .agg(*alias_columns(**measures))
    )
    pct_of_total = F.try_divide(
        100 * F.col("total_gen"), fuel_stats.agg(F.sum("total_gen")).scalar()
    )
    return add_fuel_attributes(fuel_stats).select(
        "fueltype",
        "fuel_category",
        *measures,
        *alias_columns(pct_of_total=pct_of_total),
    )


def daily_generation(typed: DataFrame) -> DataFrame:
    """Aggregate generation by balancing authority, date and fuel category."""
    return (
        add_fuel_attributes(
            typed.where(f"{IS_GENERATION} AND period_start IS NOT NULL")
        )
        .groupBy(
            "ba_code",
            *alias_columns(reading_date="date(period_start)"),
            "fuel_category",
        )
        .agg(
            *alias_columns(
                reading_count="count(value)",
                total_gen=total("value"),
                max_gen="max(value)",
            )
        )
    )


def hourly_profile(typed: DataFrame) -> DataFrame:
    """Aggregate demand by authority and hour of day. Grid-wide rows have a null ``ba_code``."""
    return _compute_load_profile(
        typed, "hour_of_day", "hour(period_start)", factor="peak_factor"
    )


def compute_weekday_profile(typed: DataFrame) -> DataFrame:
    """Aggregate demand like ``hourly_profile``, but by day of week (Monday is 0)."""
    profile = _compute_load_profile(
        typed, "day_of_week", "weekday(period_start)", factor="day_factor"
    )
    keys = ["ba_code", "day_of_week"]
    return profile.select(
        *keys,
        *alias_columns(is_weekend="day_of_week >= 5"),
        *profile.drop(*keys).columns,
    )


def _compute_load_profile(
    typed: DataFrame, bucket_col: str, bucket_expr: str, factor: str
) -> DataFrame:
    """Aggregate demand by recurring time bucket.

    The ``factor`` column is the bucket's average demand divided by the mean of all bucket averages.
    """
    mean_bucket_demand = "avg(avg_demand) OVER (PARTITION BY ba_code)"
    return (
        typed.where(IS_DEMAND)
        .groupBy("ba_code", F.expr(bucket_expr).alias(bucket_col))
        .agg(
            *alias_columns(
                count="count(value)",
                sum="sum(value)",
                min="min(value)",
                max="max(value)",
            )
        )
        .groupingSets([["ba_code", bucket_col], [bucket_col]], "ba_code", bucket_col)
        .agg(
            *alias_columns(
                reading_count="sum(count)",
                total_demand="sum(sum)",
                avg_demand="try_divide(sum(sum), sum(count))",
                min_demand="min(min)",
                max_demand="max(max)",
            )
        )
        .where(f"{bucket_col} IS NOT NULL AND reading_count > 0")
        .withColumn(factor, F.expr(f"try_divide(avg_demand, {mean_bucket_demand})"))
    )


def energy_balance(typed: DataFrame) -> DataFrame:
    """Compute demand, generation, net position and renewable share per authority and per region.

    An authority's region is the minimum ``ba_region`` across all its rows, including forecasts.
    """
    totals = {
        "total_demand": total(f"if({IS_DEMAND}, value, NULL)"),
        "total_generation": total(f"if({IS_GENERATION}, value, NULL)"),
        "renewable_generation": total(
            f"if({IS_GENERATION} AND {IS_RENEWABLE}, value, NULL)"
        ),
    }
    rollup_sums = {name: f"sum({name})" for name in totals}
    per_authority = (
        typed.groupBy("ba_code", "ba_region")
        .agg(
            *alias_columns(
                **totals,
                peak=f"max(if({IS_DEMAND}, value, NULL))",
                measured=f"any({IS_MEASURED})",
            )
        )
        .groupBy("ba_code")
        .agg(
            *alias_columns(
                **rollup_sums,
                peak="max(peak)",
                measured="any(measured)",
                region="min(ba_region)",
            )
        )
        .where("measured")
    )
    renewable_pct = percent("sum(renewable_generation)", "sum(total_generation)")
    return (
        with_breakdowns(
            per_authority, {"authority": "ba_code", "region": "region"}, "area"
        )
        .groupBy(*alias_columns(grain="breakdown"), "area")
        .agg(
            *alias_columns(
                authorities="count(*)",
                **rollup_sums,
                net_generation="sum(total_generation) - sum(total_demand)",
                peak_demand="max(peak)",
                renewable_pct=f"ifnull({renewable_pct}, 0)",
            )
        )
    )
