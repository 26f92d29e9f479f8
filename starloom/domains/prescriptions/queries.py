"""Predefined queries over the ``prescriptions`` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.domains.prescriptions import aggregates, analytics, upkeep
from starloom.domains.prescriptions.drugs import with_drug_name
from starloom.domains.prescriptions.warehouse import WAREHOUSE, denormalize_fact
from starloom.operators.profile import profile_columns
from starloom.session import scratch_path
from starloom.sources.extracts import read_extract


def _read_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_drug_name(read_extract(spark, data_dir, "prescriptions"))


def prescriptions_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prescribing warehouse and return the fact table joined to its dimensions."""
    prescriptions = read_extract(spark, data_dir, "prescriptions")
    output = scratch_path(spark, "prescriptions")
    tables = WAREHOUSE.load(prescriptions, output=output)
    return denormalize_fact(tables).select(
        "fact_id",
        "npi",
        "provider_name",
        "entity_type",
        "drug_name",
        "is_opioid",
        "is_antibiotic",
        "urban_rural",
        "data_year",
        "total_claims",
        "avg_cost_per_claim",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the extract: null counts, numeric ranges and distinct string counts."""
    return profile_columns(read_extract(spark, data_dir, "prescriptions"))


def prescriber_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims, cost, beneficiaries and distinct drug count per prescriber."""
    return analytics.prescriber_summary(_read_prescriptions(spark, data_dir))


def opioid_prescribing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opioid volume and its share of all claims for each opioid prescriber."""
    return analytics.opioid_rates(
        analytics.with_drug_class(_read_prescriptions(spark, data_dir))
    )


def drug_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly and overall drug utilization, writing the yearly rows to an aggregate table."""
    prescriptions = read_extract(spark, data_dir, "prescriptions")
    store = aggregates.load_drug_utilization(
        prescriptions, scratch_path(spark, "drug-utilization")
    )
    return store[aggregates.DRUG_REPORT_TABLE]


def prescriber_yearly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yearly aggregate job and return one row per prescriber and year."""
    prescriptions = read_extract(spark, data_dir, "prescriptions")
    store = aggregates.load_prescriber_years(
        prescriptions, scratch_path(spark, "prescriber-years")
    )
    return store[aggregates.PRESCRIBER_YEARLY_TABLE]


def drug_years_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load each year's file into the yearly drug aggregate and return the result."""
    prescriptions = read_extract(spark, data_dir, "prescriptions")
    return upkeep.update_drug_years(
        prescriptions, scratch_path(spark, "drug-years")
    ).report()


def prescriber_years_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load each year's file into the yearly prescriber aggregate and return the result."""
    prescriptions = read_extract(spark, data_dir, "prescriptions")
    output = scratch_path(spark, "prescriber-years")
    return upkeep.update_prescriber_years(prescriptions, output).report()


def drug_class_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly utilization, cost growth and generic share for opioids, antibiotics and others."""
    return analytics.compute_drug_class_trends(
        analytics.with_drug_class(_read_prescriptions(spark, data_dir))
    )


def prescribing_by_specialty_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, cost and distinct counts by the prescriber's first specialty and by state."""
    return analytics.by_specialty_and_state(
        analytics.with_first_specialty(_read_prescriptions(spark, data_dir))
    )


def approx_prescriber_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct prescriber and drug counts per state and year, with rollups."""
    return analytics.estimate_distinct_counts(_read_prescriptions(spark, data_dir))
