"""Renewable penetration job: daily generation by fuel group and its renewable share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.energy.analytics import generation_mix
from starloom.domains.energy.readings import IS_GENERATION, parse_readings
from starloom.functions.expressions import alias_columns
from starloom.functions.numbers import percent, total
from starloom.functions.text import decode, invert_mapping
from starloom.operators.selection import top_n_rows
from starloom.plans.runs import JobRun
from starloom.quality.gates import QualityGate, evaluate_gates, row_ratio_gate
from starloom.session import run_concurrently
from starloom.sources.store import TableStore

# Fuel groups for this job. Unlike the warehouse, it treats OTH as renewable and uses PET for oil.
FUEL_KINDS = {
    "renewable": ("SUN", "WND", "WAT", "OTH"),
    "fossil": ("NG", "COL", "PET"),
    "nuclear": ("NUC",),
}
EXPECTED_AUTHORITIES = 7
DAILY_TABLE = "renewable_penetration"


def get_generation_readings(readings: DataFrame) -> DataFrame:
    """Return generation readings with a valid hour, adding their date and fuel group."""
    fuel_group = decode("fueltype", invert_mapping(FUEL_KINDS), "other")
    return (
        parse_readings(readings)
        .where(f"{IS_GENERATION} AND period_start IS NOT NULL")
        .select("*", *alias_columns(reading_date="date(period_start)", kind=fuel_group))
    )


def compute_daily_penetration(generation: DataFrame) -> DataFrame:
    """Sum generation by fuel group per authority and day, with renewable and fossil percentages."""
    fuel_groups = (*FUEL_KINDS, "other")
    sum_exprs = {
        f"{group}_mwh": total(f"if(kind = '{group}', value, 0)")
        for group in fuel_groups
    }
    return (
        generation.groupBy("ba_code", "reading_date")
        .agg(*alias_columns(**sum_exprs))
        .withColumn("total_mwh", F.expr(" + ".join(sum_exprs)))
        .withColumn("renewable_pct", F.expr(percent("renewable_mwh", "total_mwh")))
        .withColumn("fossil_pct", F.expr(percent("fossil_mwh", "total_mwh")))
    )


def generation_summary(generation: DataFrame) -> DataFrame:
    """Return reading counts, day counts and generation output per authority.

    The rollup row across all authorities has a null ``ba_code``.
    """
    return generation.rollup("ba_code").agg(
        *alias_columns(
            readings="count(*)",
            days="count(DISTINCT reading_date)",
            total_mwh=total("value"),
            avg_mwh="avg(value)",
        )
    )


def penetration_summary(daily_penetration: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum daily renewable share per authority.

    The rollup row across all authorities has a null ``ba_code``.
    """
    return daily_penetration.rollup("ba_code").agg(
        *alias_columns(
            days="count(*)",
            avg_renewable_pct="avg(renewable_pct)",
            min_renewable_pct="min(renewable_pct)",
            max_renewable_pct="max(renewable_pct)",
            total_mwh="sum(total_mwh)",
        )
    )


def best_days(daily_penetration: DataFrame, limit: int = 10) -> DataFrame:
    """Return the authority-days with the highest renewable share."""
    order_by = [F.desc("renewable_pct"), "ba_code", "reading_date"]
    return top_n_rows(
        daily_penetration.where("renewable_pct IS NOT NULL"), order_by, limit
    )


def run_renewable_penetration(
    readings: DataFrame, output: str, expected_authorities: int = EXPECTED_AUTHORITIES
) -> TableStore:
    """Write the daily penetration table, a CSV copy, and KPIs and quality gate results as JSON."""
    spark = readings.sparkSession
    coverage_expr = f"least(1, count(DISTINCT ba_code) / {expected_authorities})"
    gates = [
        QualityGate("authority_coverage", coverage_expr, 0.5),
        row_ratio_gate("value_validity", "value >= 0", 0.9),
    ]
    with JobRun(spark, "renewable_penetration", output) as run:
        generation = get_generation_readings(readings)
        run.store.write(DAILY_TABLE, compute_daily_penetration(generation))
        daily_penetration = run.store[DAILY_TABLE]
        kpis = {
            "kpis/generation_summary": generation_summary(generation),
            "kpis/fuel_mix": generation_mix(generation).drop("fuel_category"),
            "kpis/penetration_summary": penetration_summary(daily_penetration),
            "kpis/best_days": best_days(daily_penetration),
        }
        run_concurrently(
            spark,
            [
                lambda: run.store.write(
                    f"reports/{DAILY_TABLE}", daily_penetration, "csv"
                ),
                lambda: run.store.write_all(kpis, "json"),
                lambda: run.record_gates(
                    evaluate_gates(generation, gates), with_penalty_score=True
                ),
            ],
        )
    return run.store
