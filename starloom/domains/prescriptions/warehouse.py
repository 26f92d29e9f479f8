"""Prescribing warehouse: a star schema with drug class flags, plus analytics and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.geography import STATE_NAMES
from starloom.domains.prescriptions import analytics
from starloom.domains.prescriptions.drugs import with_drug_classes, with_drug_name
from starloom.domains.prescriptions.views import VIEWS
from starloom.functions.expressions import alias_columns
from starloom.functions.text import classify_by_keywords, decode, strip
from starloom.operators.calendars import observed_years, with_period_id
from starloom.operators.dimensional import (
    ForeignKey,
    build_fact,
    build_serial_dimension,
    with_attributes,
)
from starloom.operators.ordering import with_serial_id
from starloom.operators.selection import top_n_rows
from starloom.plans.warehouse import FactChecks, Warehouse
from starloom.sources.store import Tables, TableStore

# Keywords in a provider name that classify the provider as an organization.
ORGANIZATION_KEYWORDS = ("clinic", "center", "hospital", "health", "medical")

LOCATION_KEY = ("city", "state_code")
MEASURES = (
    "total_claims",
    "total_30day_fills",
    "total_day_supply",
    "total_drug_cost",
    "total_beneficiaries",
)
MAX_NULL_RATES = {
    "prescriber_id": 0.1,
    "drug_id": 0.1,
    "location_id": 0.1,
    "year_id": 0.1,
    "total_claims": 0.05,
}
# Analytics table name -> (transform function, required dimensions).
ANALYTICS = {
    "prescriber_summary": (analytics.prescriber_summary, ["prescriber", "drug"]),
    "drug_utilization": (analytics.drug_utilization, ["prescriber", "drug", "year"]),
    "opioid_prescribing_rates": (analytics.opioid_rates, ["prescriber", "drug"]),
    "prescribing_by_specialty_and_state": (
        analytics.by_specialty_and_state,
        ["prescriber", "drug", "location"],
    ),
}
DIMENSIONS = ("prescriber", "drug", "location", "year")
TOP_N = 100


def prescriber_dimension(lines: DataFrame) -> DataFrame:
    """Build the prescriber dimension with surrogate keys in first-seen order.

    Attributes come from each prescriber's first record.
    """
    name_columns = ["provider_first_name", "provider_last_name"]
    valid_df = lines.where("npi IS NOT NULL")
    entity_type = classify_by_keywords(
        "provider_name", {"Organization": ORGANIZATION_KEYWORDS}, "Individual"
    )
    return (
        build_serial_dimension(
            valid_df, "prescriber_id", ["npi"], "line_seq", [*name_columns, "specialty"]
        )
        .withColumn("provider_name", strip(F.concat_ws(" ", *name_columns)))
        .withColumn("entity_type", entity_type)
    )


def drug_dimension(lines: DataFrame) -> DataFrame:
    """Build the drug dimension with surrogate keys in first-seen order.

    Class flags are based on the generic name in each drug's first record.
    """
    valid_df = lines.where("drug_name IS NOT NULL")
    name_columns = ["brand_name", "generic_name"]
    drugs = build_serial_dimension(
        valid_df, "drug_id", ["drug_name"], "line_seq", name_columns
    )
    return with_drug_classes(drugs)


def location_dimension(lines: DataFrame) -> DataFrame:
    """Build the location dimension with surrogate keys in first-seen order.

    Locations with a null city or state are included.
    """
    return build_serial_dimension(
        lines, "location_id", LOCATION_KEY, "line_seq"
    ).select(
        "*",
        *alias_columns(
            state_name=decode("state_code", STATE_NAMES),
            urban_rural=analytics.URBAN_RURAL,
        ),
    )


def year_dimension(lines: DataFrame) -> DataFrame:
    """Build the year dimension with a surrogate key for each year present in the data."""
    years = observed_years(lines, "data_year").withColumnRenamed("year", "data_year")
    return with_period_id(years, "year_id", ["data_year"])


def write_star(store: TableStore, prescriptions: DataFrame) -> None:
    """Write the dimensions, then a fact table with one row per source record, partitioned by year."""
    source_df = with_drug_name(prescriptions)
    dimension_builders = {
        "dim_prescriber": prescriber_dimension,
        "dim_drug": drug_dimension,
        "dim_location": location_dimension,
        "dim_year": year_dimension,
    }
    store.write_derived(source_df, dimension_builders)
    foreign_keys = [
        ForeignKey(store["dim_prescriber"], "prescriber_id", ["npi"]),
        ForeignKey(store["dim_drug"], "drug_id", ["drug_name"]),
        ForeignKey(store["dim_location"], "location_id", LOCATION_KEY),
        ForeignKey(store["dim_year"], "year_id", ["data_year"]),
    ]
    fact_df = build_fact(
        with_serial_id(source_df, "fact_id", "line_seq"),
        foreign_keys,
        ["fact_id", *MEASURES],
    )
    cost_per_claim = F.expr("try_divide(double(total_drug_cost), total_claims)")
    fact_df = fact_df.withColumn("avg_cost_per_claim", cost_per_claim)
    store.write("fact_prescriptions", fact_df, partition_by=["year_id"])


def denormalize_fact(
    tables: Tables, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Join the fact table to the given dimensions.

    ``fact_id`` preserves the source record order, so it is also exposed as ``line_seq``.
    """
    fact_df = tables["fact_prescriptions"].withColumn("line_seq", F.col("fact_id"))
    return with_attributes(
        fact_df, **{f"{name}_id": tables[f"dim_{name}"] for name in dimensions}
    )


def write_reports(store: TableStore) -> None:
    """Write the analytics tables and top-N reports by claims, using only the stored star schema."""
    store.write_all(
        {
            f"analytics/{name}": transform(denormalize_fact(store, dimensions))
            for name, (transform, dimensions) in ANALYTICS.items()
        }
    )
    prescribers = store["analytics/prescriber_summary"]
    drugs = store["analytics/drug_utilization"].where("scope = 'all'")
    opioid_prescribers = store["analytics/opioid_prescribing_rates"]
    top_n_reports = {
        "top_prescribers": top_n_rows(
            prescribers, [F.desc("total_claims"), "npi"], TOP_N
        ),
        "top_drugs": top_n_rows(drugs, [F.desc("total_claims"), "drug_name"], TOP_N),
        "top_opioid_prescribers": top_n_rows(
            opioid_prescribers, [F.desc("opioid_claims"), "npi"], TOP_N
        ),
    }
    store.write_all(
        {f"reports/{name}": df for name, df in top_n_reports.items()}, "csv"
    )


WAREHOUSE = Warehouse(
    domain="prescriptions",
    inputs=("prescriptions",),
    write_star=write_star,
    write_reports=write_reports,
    views=VIEWS,
    checks=[FactChecks("fact_prescriptions", MAX_NULL_RATES, MEASURES)],
)
