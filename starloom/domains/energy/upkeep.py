"""Incremental maintenance of grid aggregate tables as readings arrive and are revised.

Readings are deduplicated to the latest parseable revision, with ties on fetch time broken by the
highest value. Values are stored as decimals with watt precision, so a superseded value can be
retracted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom import files
from starloom.domains.energy.fuels import add_fuel_attributes
from starloom.domains.energy.readings import (
    IS_DEMAND,
    IS_GENERATION,
    READING_KEY,
    parse_readings,
)
from starloom.functions.expressions import alias_columns
from starloom.plans.aggregates import Aggregate, MaintainedAggregate
from starloom.session import run_concurrently

MEGAWATT_TYPE = "decimal(24,6)"
SCHEMA = f"""
    reading struct<ba_code:string,data_type:string,fueltype:string,period_start:timestamp_ntz>,
    fetched_at timestamp_ntz, mw {MEGAWATT_TYPE}, ba_code string, reading_date date, hour_of_day int,
    fuel_category string"""

_COMMON_AGGREGATE_OPTIONS = {
    "schema": SCHEMA,
    "key": "reading",
    "order": ("fetched_at", "mw"),
    "sums": ("mw",),
    "extremes": ("mw",),
}
_MEAN = "double(sum_mw) / count_mw"
_DAY_TOTAL = "double(sum(sum_mw) OVER (PARTITION BY ba_code, reading_date))"

DAILY_GENERATION = Aggregate(
    **_COMMON_AGGREGATE_OPTIONS,
    groups=("ba_code", "reading_date", "fuel_category"),
    derived={
        "reading_count": "count_mw",
        "total_gen": "double(sum_mw)",
        "min_gen": "double(min_mw)",
        "max_gen": "double(max_mw)",
        "pct_of_day": f"try_divide(100 * double(sum_mw), {_DAY_TOTAL})",
    },
    series=("ba_code", "reading_date"),
)
HOURLY_DEMAND = Aggregate(
    **_COMMON_AGGREGATE_OPTIONS,
    groups=("ba_code", "hour_of_day"),
    derived={
        "reading_count": "count_mw",
        "avg_demand": _MEAN,
        "min_demand": "double(min_mw)",
        "max_demand": "double(max_mw)",
        "peak_factor": f"try_divide({_MEAN}, avg({_MEAN}) OVER (PARTITION BY ba_code))",
    },
    series=("ba_code",),
)


class GridAggregates:
    """Per-authority aggregates of generation by day and fuel category and demand by hour of day."""

    def __init__(self, spark: SparkSession, folder: str):
        def open_aggregate(name: str, aggregate: Aggregate) -> MaintainedAggregate:
            return MaintainedAggregate(spark, files.join(folder, name), aggregate)

        self.spark = spark
        self.daily_generation = open_aggregate("agg_daily_generation", DAILY_GENERATION)
        self.hourly_demand = open_aggregate("agg_hourly_demand", HOURLY_DEMAND)

    def merge(self, batch_id: str, readings: DataFrame) -> None:
        """Merge a batch into both tables concurrently. Each skips an already applied ``batch_id``.

        Forecasts and readings without a valid hour or a parseable value are excluded.
        """
        revisions = _prepare_revisions(readings)
        merge_tasks = [
            lambda: self.daily_generation.merge(
                batch_id, revisions.where(f"reading.{IS_GENERATION}")
            ),
            lambda: self.hourly_demand.merge(
                batch_id, revisions.where(f"reading.{IS_DEMAND}")
            ),
        ]
        run_concurrently(self.spark, merge_tasks)


def _prepare_revisions(readings: DataFrame) -> DataFrame:
    """Conform valid readings to ``SCHEMA``. Values of 10^18 MW or more overflow and are dropped."""
    enriched_readings = add_fuel_attributes(parse_readings(readings)).select(
        "*",
        *alias_columns(
            reading=f"struct({', '.join(READING_KEY)})",
            mw=f"try_cast(value AS {MEGAWATT_TYPE})",
            reading_date="date(period_start)",
            hour_of_day="hour(period_start)",
        ),
    )
    valid_readings = enriched_readings.where(
        "period_start IS NOT NULL AND mw IS NOT NULL"
    )
    return valid_readings.select(StructType.fromDDL(SCHEMA).names)
