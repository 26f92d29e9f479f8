"""Grid warehouse: a star schema of demand and generation readings, with analytics and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.energy import analytics
from starloom.domains.energy.fuels import FUEL_NAMES, add_fuel_attributes
from starloom.domains.energy.readings import (
    IS_DEMAND,
    IS_GENERATION,
    IS_MEASURED,
    summarize_authorities,
    parse_readings,
)
from starloom.domains.energy.views import VIEWS
from starloom.functions.expressions import alias_columns
from starloom.functions.text import decode
from starloom.operators.calendars import observed_hours, with_period_id
from starloom.operators.dimensional import ForeignKey, build_fact, with_attributes
from starloom.operators.ordering import with_row_id
from starloom.operators.reshape import constant_table
from starloom.operators.selection import top_n_rows
from starloom.plans.runs import JobRun
from starloom.plans.warehouse import FactChecks, Warehouse
from starloom.sources.store import Tables, TableStore

# Time zones for regions that do not use the default, America/New_York.
REGION_TIME_ZONES = {
    "Western": "America/Los_Angeles",
    "Central": "America/Chicago",
    "Texas": "America/Chicago",
}
MAX_NULL_RATES = {"authority_id": 0.1, "hour_id": 0.1, "value": 0.05}
ANALYTICS = {
    "analytics/authority_demand_profile": analytics.demand_profile,
    "analytics/generation_mix": analytics.generation_mix,
    "analytics/daily_generation": analytics.daily_generation,
    "analytics/hourly_load_profile": analytics.hourly_profile,
    "analytics/regional_energy_balance": analytics.energy_balance,
}
TOP_N = 20
HOURLY_PROFILE = "analytics/hourly_load_profile"


def authority_dimension(typed: DataFrame) -> DataFrame:
    """Build the authority dimension with time zones and surrogate keys in ``ba_code`` order."""
    timezone = decode("ba_region", REGION_TIME_ZONES, "America/New_York")
    authorities = summarize_authorities(typed).withColumn("timezone", timezone)
    return with_row_id(authorities.orderBy("ba_code"), "authority_id")


def fuel_dimension(typed: DataFrame) -> DataFrame:
    """Build the fuel dimension from the known fuel codes and any others found in the data."""
    known_codes = [{"fueltype": code} for code in FUEL_NAMES]
    observed_codes = typed.where(f"{IS_MEASURED} AND fueltype IS NOT NULL").select(
        "fueltype"
    )
    all_codes = constant_table(
        typed.sparkSession, known_codes, "fueltype string"
    ).union(observed_codes)
    return with_row_id(
        add_fuel_attributes(all_codes.distinct()).orderBy("fueltype"), "fuel_id"
    )


def hour_dimension(typed: DataFrame) -> DataFrame:
    """Build the hour dimension from the hours that have demand or generation readings."""
    hours = observed_hours(typed.where(IS_MEASURED), "period_start")
    return with_period_id(hours, "hour_id", ["period_start"])


def write_star(store: TableStore, readings: DataFrame) -> None:
    """Write the dimensions, then a fact table with one row per demand or generation reading."""
    parsed_readings = parse_readings(readings)
    dimension_builders = {
        "dim_authority": authority_dimension,
        "dim_fuel": fuel_dimension,
        "dim_hour": hour_dimension,
    }
    store.write_derived(parsed_readings, dimension_builders)
    foreign_keys = [
        ForeignKey(store["dim_authority"], "authority_id", ["ba_code"]),
        ForeignKey(store["dim_fuel"], "fuel_id", ["fueltype"]),
        ForeignKey(store["dim_hour"], "hour_id", ["period_start"]),
    ]
    fact = build_fact(
        parsed_readings.where(IS_MEASURED),
        foreign_keys,
        ["data_type", "value", "fetched_at"],
    )
    measure_cols = alias_columns(
        demand_mw=f"if({IS_DEMAND}, value, NULL)",
        generation_mw=f"if({IS_GENERATION}, value, NULL)",
    )
    fact_readings = with_row_id(fact, "fact_id").select("*", *measure_cols)
    store.write("fact_readings", fact_readings, partition_by=["data_type"])


def denormalize_readings(tables: Tables) -> DataFrame:
    """Return the fact table joined to all its dimensions."""
    return with_attributes(
        tables["fact_readings"],
        authority_id=tables["dim_authority"],
        fuel_id=tables["dim_fuel"],
        hour_id=tables["dim_hour"],
    )


def write_reports(store: TableStore) -> None:
    """Write the analytics tables and top-N authority reports using only the stored star schema."""
    readings = denormalize_readings(store).select(
        "ba_code", "ba_region", "data_type", "fueltype", "period_start", "value"
    )
    store.write_derived(readings, ANALYTICS)
    demand = store["analytics/authority_demand_profile"]
    balance = store["analytics/regional_energy_balance"].where("grain = 'authority'")
    top_n_reports = {
        "reports/top_by_peak_demand": top_n_rows(
            demand, [F.desc("peak_demand"), "ba_code"], TOP_N
        ),
        "reports/top_by_renewables": top_n_rows(
            balance, [F.desc("renewable_pct"), "area"], TOP_N
        ),
    }
    store.write_all(top_n_reports, "csv")


def load_hourly_demand(readings: DataFrame, output: str) -> TableStore:
    """Write the hourly load profile and an aggregate table of its per-authority rows."""
    with JobRun(readings.sparkSession, "hourly_demand", output) as run:
        run.store.write(
            HOURLY_PROFILE, analytics.hourly_profile(parse_readings(readings))
        )
        run.store.write(
            "agg_hourly_demand", run.store[HOURLY_PROFILE].where("ba_code IS NOT NULL")
        )
    return run.store


WAREHOUSE = Warehouse(
    domain="energy",
    inputs=("grid_readings",),
    write_star=write_star,
    write_reports=write_reports,
    views=VIEWS,
    checks=[
        FactChecks("fact_readings", MAX_NULL_RATES, ["demand_mw", "generation_mw"])
    ],
)
