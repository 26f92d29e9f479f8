"""Data quality, gap detection and stability metrics for each authority's hourly time series.

Readings are reduced to one row per authority and hour before any window function, so window
partition size is bounded by the time range regardless of duplicates and revisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.energy.fuels import IS_CLEAN_SOURCE, IS_STORAGE
from starloom.domains.energy.readings import (
    IS_DEMAND,
    IS_GENERATION,
    IS_MEASURED,
    READING_KEY,
    get_latest_values,
)
from starloom.functions.dates import epoch_hours
from starloom.functions.expressions import literal, alias_columns
from starloom.functions.numbers import percent, share, total
from starloom.operators.calendars import is_peak_hour

MAX_STEP_HOURS = 4
THRESHOLDS = {"consistency": 0.95, "in_range": 0.98, "coverage": 0.9, "continuity": 0.9}
SERIES_WINDOW = "OVER (PARTITION BY ba_code ORDER BY hour_no)"


def _with_step_hours(hourly_series: DataFrame) -> DataFrame:
    """Add ``step``, the number of hours since the authority's previous row."""
    indexed_series = hourly_series.withColumn("hour_no", epoch_hours("period_start"))
    return indexed_series.withColumn(
        "step", F.expr(f"hour_no - lag(hour_no) {SERIES_WINDOW}")
    )


def evaluate_series_gates(parsed_readings: DataFrame) -> DataFrame:
    """Score each authority on uniqueness, range validity, coverage and continuity."""
    measurements = parsed_readings.where(f"{IS_MEASURED} AND period_start IS NOT NULL")
    in_range_expr = f"value > 0 OR (value = 0 AND {IS_GENERATION})"
    hourly_counts = (
        measurements.groupBy(*READING_KEY)
        .agg(
            *alias_columns(readings="count(*)", plausible=f"count_if({in_range_expr})")
        )
        .groupBy("ba_code", "period_start")
        .agg(
            *alias_columns(
                series="count(*)", readings="sum(readings)", plausible="sum(plausible)"
            )
        )
    )
    expected_hours = measurements.select(
        epoch_hours("max(period_start)") - epoch_hours("min(period_start)") + 1
    )
    continuity_expr = f"try_divide(count_if(step <= {MAX_STEP_HOURS}), count(step))"
    passed_expr = " AND ".join(
        f"{metric} >= {literal(threshold)}" for metric, threshold in THRESHOLDS.items()
    )
    return (
        _with_step_hours(hourly_counts)
        .groupBy("ba_code")
        .agg(
            *alias_columns(
                consistency="sum(series) / sum(readings)",
                in_range="sum(plausible) / sum(readings)",
                coverage="count(*)",
                continuity=f"ifnull({continuity_expr}, 1)",
            )
        )
        .withColumn("coverage", F.col("coverage") / expected_hours.scalar())
        .select(
            "*",
            *alias_columns(
                overall=f"({' + '.join(THRESHOLDS)}) / 4", passed=passed_expr
            ),
        )
    )


def find_missing_intervals(parsed_readings: DataFrame) -> DataFrame:
    """Return intervals with no parseable demand value, excluding leading and trailing gaps."""
    reported_hours = (
        parsed_readings.where(
            f"{IS_DEMAND} AND period_start IS NOT NULL AND value IS NOT NULL"
        )
        .select("ba_code", "period_start")
        .distinct()
    )
    return (
        _with_step_hours(reported_hours)
        .where("step > 1")
        .selectExpr(
            "ba_code",
            "period_start - INTERVAL 1 HOUR * (step - 1) AS gap_start",
            "period_start - INTERVAL 1 HOUR AS gap_end",
            "step - 1 AS missing_hours",
            f"step > {MAX_STEP_HOURS} AS is_breach",
        )
    )


def compute_stability_indicators(parsed_readings: DataFrame) -> DataFrame:
    """Compute operating metrics per authority from the latest revision of each reading.

    Stability covers demand variability and ramps between consecutive hours. Implied interchange is
    generation minus demand in the hours that have both, so exports are positive. Peak shaving
    compares afternoon peak demand with off-peak demand and reports the share met by storage.
    Capacity utilization is mean output divided by maximum hourly output. The clean share counts
    renewable and nuclear generation. See ``capacity`` and ``interchange`` for measured equivalents.
    """
    hourly_totals = (
        get_latest_values(parsed_readings.where(IS_MEASURED))
        .groupBy("ba_code", "period_start")
        .agg(
            *alias_columns(
                demand=f"max(value) FILTER (WHERE {IS_DEMAND} AND value > 0)",
                generation=f"sum(value) FILTER (WHERE {IS_GENERATION})",
                clean=total(f"if({IS_GENERATION} AND {IS_CLEAN_SOURCE}, value, 0)"),
                storage=total(f"if({IS_GENERATION} AND {IS_STORAGE}, value, 0)"),
            )
        )
    )
    peak_filter = (
        f"FILTER (WHERE {is_peak_hour('period_start')} AND demand IS NOT NULL)"
    )
    off_peak_filter = f"FILTER (WHERE NOT {is_peak_hour('period_start')})"
    paired_filter = "FILTER (WHERE surplus IS NOT NULL)"
    return (
        _with_step_hours(hourly_totals)
        .selectExpr(
            "*",
            f"if(step = 1, abs(demand / lag(demand) {SERIES_WINDOW} - 1), NULL) AS ramp",
            "generation - demand AS surplus",
        )
        .groupBy("ba_code")
        .agg(
            *alias_columns(
                hours="count(*)",
                demand_reported_share=share("demand IS NOT NULL"),
                demand_variation="try_divide(stddev(demand), avg(demand))",
                avg_ramp_pct="100 * avg(ramp)",
                max_ramp_pct="100 * max(ramp)",
                peak_to_off_peak=f"try_divide(avg(demand) {peak_filter}, avg(demand) {off_peak_filter})",
                peak_storage_pct=percent(
                    f"sum(storage) {peak_filter}", f"sum(demand) {peak_filter}"
                ),
                implied_interchange_mwh="sum(surplus)",
                self_sufficiency=f"try_divide(sum(generation) {paired_filter}, sum(demand) {paired_filter})",
                deficit_hours="count_if(surplus < 0)",
                mean_to_peak_output="try_divide(avg(generation), max(generation))",
                clean_pct=percent("sum(clean)", "sum(generation)"),
            )
        )
    )
