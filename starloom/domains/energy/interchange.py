"""Metered flows between neighbouring authorities. Exports are positive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.energy.readings import (
    summarize_authorities,
    get_latest_values,
    parse_readings,
)
from starloom.functions.expressions import alias_columns
from starloom.operators.joins import lookup
from starloom.plans.runs import JobRun
from starloom.sources.store import Tables, TableStore

INTERCHANGE_KEY = ("ba_code", "neighbor_code")
BALANCE_TABLE = "agg_regional_interchange"


def get_hourly_flows(reports: DataFrame) -> DataFrame:
    """Return the latest parseable flow per authority, neighbour and hour.

    Reports from the two sides of a tie are kept as separate records.
    """
    parsed_reports = parse_readings(reports.where("neighbor_code IS NOT NULL"))
    return get_latest_values(parsed_reports, (*INTERCHANGE_KEY, "period_start")).select(
        *INTERCHANGE_KEY,
        "period_start",
        "fetched_at",
        *alias_columns(flow_mw="value", flow_date="date(period_start)"),
    )


def compute_regional_balance(tables: Tables) -> DataFrame:
    """Compute daily exports and imports between regions, pre-aggregating before the region join."""
    daily_aggs = {
        "flow_count": "count(*)",
        "export_mwh": "sum(greatest(flow_mw, 0))",
        "import_mwh": "sum(abs(least(flow_mw, 0)))",
    }
    daily_flows = (
        tables["fact_interchange"]
        .groupBy(*INTERCHANGE_KEY, "flow_date")
        .agg(*alias_columns(**daily_aggs))
    )
    region_cols = dict(zip(INTERCHANGE_KEY, ("region", "neighbor_region"), strict=True))
    for code_col, region_col in region_cols.items():
        region_lookup = (
            tables["dim_authority"]
            .select("ba_code", "ba_region")
            .toDF(code_col, region_col)
        )
        daily_flows = lookup(daily_flows, region_lookup, [code_col]).fillna(
            "Unknown", region_col
        )
    return (
        daily_flows.groupBy(*region_cols.values(), "flow_date")
        .agg(
            *alias_columns(
                flow_count="sum(flow_count)",
                tie_count="count(*)",
                export_mwh="sum(export_mwh)",
                import_mwh="sum(import_mwh)",
            )
        )
        .withColumn("net_export_mwh", F.expr("export_mwh - import_mwh"))
    )


def load_interchange(
    reports: DataFrame, readings: DataFrame, output: str
) -> TableStore:
    """Write the hourly flow fact table, the authority dimension and the daily regional balance."""
    with JobRun(reports.sparkSession, "grid_interchange", output) as run:
        store = run.store
        tables = {
            "fact_interchange": get_hourly_flows(reports),
            "dim_authority": summarize_authorities(readings),
        }
        store.write_all(tables)
        store.write(BALANCE_TABLE, compute_regional_balance(store))
    return store
