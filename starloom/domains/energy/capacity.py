"""Capacity factors: generation relative to the nameplate capacity in effect on each date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.energy.readings import IS_GENERATION, get_latest_values
from starloom.functions.expressions import alias_columns
from starloom.operators.selection import union_by_name

FLEET_KEY = ("ba_code", "fueltype")


def get_capacity_changes(capacity: DataFrame) -> DataFrame:
    """Return the latest positive ``nameplate_mw`` per authority, fuel type and effective ``day``."""
    return (
        capacity.where(
            "fueltype IS NOT NULL AND effective_date IS NOT NULL AND nameplate_mw > 0"
        )
        .groupBy(*FLEET_KEY, *alias_columns(day="effective_date"))
        .agg(*alias_columns(nameplate_mw="max_by(nameplate_mw, capacity_seq)"))
    )


def compute_capacity_factors(readings: DataFrame, capacity: DataFrame) -> DataFrame:
    """Compute the capacity factor (actual / potential output) per authority and fuel type.

    Only the latest revision of each reading is used. Hours before any capacity took effect are
    included in ``hours`` and ``generation_mwh`` but excluded from the ratios. Output above
    capacity is not capped.
    """
    daily_generation = (
        get_latest_values(readings.where(f"{IS_GENERATION} AND fueltype IS NOT NULL"))
        .groupBy(*FLEET_KEY, *alias_columns(day="date(period_start)"))
        .agg(*alias_columns(hours="count(*)", output="sum(value)", peak="max(value)"))
    )
    # Forward-fill capacity per fleet. Changes sort before generation rows, so they apply the same day.
    window_spec = f"PARTITION BY {', '.join(FLEET_KEY)} ORDER BY day, hours NULLS FIRST"
    return (
        union_by_name([daily_generation, get_capacity_changes(capacity)])
        .withColumn(
            "in_force", F.expr(f"last(nameplate_mw, true) OVER ({window_spec})")
        )
        .where("hours IS NOT NULL")
        .groupBy(*FLEET_KEY)
        .agg(
            *alias_columns(
                hours="sum(hours)",
                generation_mwh="sum(output)",
                rated_hours="sum(nvl2(in_force, hours, 0))",
                nameplate_mw="max_by(in_force, day)",
                capacity_factor="sum(nvl2(in_force, output, 0)) / sum(in_force * hours)",
                peak_use="max(peak / in_force)",
            )
        )
    )
