"""Prescribing KPIs over records with a ``drug_name`` column. Records are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.geography import STATE_NAMES
from starloom.domains.prescriptions.drugs import with_drug_classes
from starloom.functions.expressions import alias_columns, sql_in
from starloom.functions.numbers import percent, total
from starloom.operators.dimensional import first_occurrence_per_key
from starloom.operators.joins import lookup
from starloom.operators.reshape import with_breakdowns
from starloom.session import stage

VOLUME_AGGREGATES = {
    "total_claims": "coalesce(sum(total_claims), 0)",
    "total_cost": total("total_drug_cost"),
    "total_beneficiaries": "coalesce(sum(total_beneficiaries), 0)",
}
DAY_SUPPLY = "coalesce(sum(total_day_supply), 0)"
COST_PER_CLAIM = "try_divide(total_cost, total_claims)"
PER_BENEFICIARY_METRICS = {
    "cost_per_beneficiary": "try_divide(total_cost, total_beneficiaries)",
    "claims_per_beneficiary": "try_divide(total_claims, total_beneficiaries)",
}
# States classified as urban.
URBAN_STATES = ("CA", "NY", "TX", "FL", "IL", "PA", "OH", "GA", "NC", "MI")
URBAN_RURAL = f"if({sql_in('state_code', URBAN_STATES)}, 'Urban', 'Suburban/Rural')"
# A HyperLogLog (HLL) sketch with 2^14 registers has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def with_first_specialty(lines: DataFrame) -> DataFrame:
    """Replace ``specialty`` with the value from each prescriber's first record."""
    first_records = first_occurrence_per_key(
        lines.where("npi IS NOT NULL"), ["npi"], "line_seq", ["specialty"]
    )
    return lookup(
        lines.drop("specialty"), stage(first_records.drop("line_seq")), ["npi"]
    )


def with_drug_class(lines: DataFrame) -> DataFrame:
    """Add ``drug_class`` and ``is_opioid`` from the generic name in each drug's first record."""
    drugs = with_drug_classes(
        first_occurrence_per_key(lines, ["drug_name"], "line_seq", ["generic_name"])
    )
    drug_classes = drugs.where("is_opioid OR is_antibiotic").select(
        "drug_name",
        "is_opioid",
        *alias_columns(drug_class="if(is_opioid, 'opioid', 'antibiotic')"),
    )
    defaults = {"is_opioid": False, "drug_class": "other"}
    return lookup(lines, stage(drug_classes), ["drug_name"]).fillna(defaults)


def prescriber_summary(lines: DataFrame) -> DataFrame:
    """Compute claims, cost, beneficiaries, distinct drug count and cost ratios per prescriber."""
    return (
        lines.where("npi IS NOT NULL")
        .groupBy("npi")
        .agg(
            *alias_columns(
                specialty="min_by(specialty, line_seq)",
                **VOLUME_AGGREGATES,
                total_day_supply=DAY_SUPPLY,
                unique_drugs="count(DISTINCT drug_name)",
            )
        )
        .select(
            "*",
            *alias_columns(**PER_BENEFICIARY_METRICS, cost_per_claim=COST_PER_CLAIM),
        )
    )


def opioid_rates(flagged: DataFrame) -> DataFrame:
    """Compute opioid volume and percentage of all claims per prescriber with an opioid record."""

    def build_opioid_sum(column: str) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE is_opioid), 0)"

    return (
        flagged.where("npi IS NOT NULL")
        .groupBy("npi")
        .agg(
            *alias_columns(
                opioid_claims=build_opioid_sum("total_claims"),
                opioid_cost=f"double({build_opioid_sum('total_drug_cost')})",
                opioid_beneficiaries=build_opioid_sum("total_beneficiaries"),
                opioid_day_supply=build_opioid_sum("total_day_supply"),
                all_claims=VOLUME_AGGREGATES["total_claims"],
                prescribes_opioids="bool_or(is_opioid)",
            )
        )
        .where("prescribes_opioids")
        .drop("prescribes_opioids")
        .withColumn("opioid_rate", F.expr(percent("opioid_claims", "all_claims")))
    )


def prescriber_years(flagged: DataFrame) -> DataFrame:
    """Compute volume, distinct drug count, opioid rate and rate change per prescriber and year."""
    # The window runs after aggregation, so each partition has one row per year.
    rate_change_expr = (
        "opioid_rate - lag(opioid_rate) OVER (PARTITION BY npi ORDER BY data_year)"
    )
    return (
        flagged.where("npi IS NOT NULL")
        .groupBy("npi", "data_year")
        .agg(
            *alias_columns(
                **VOLUME_AGGREGATES,
                unique_drugs="count(DISTINCT drug_name)",
                opioid_claims="coalesce(sum(if(is_opioid, total_claims, 0)), 0)",
            )
        )
        .withColumn("opioid_rate", F.expr(percent("opioid_claims", "total_claims")))
        .withColumn("opioid_rate_change", F.expr(rate_change_expr))
    )


def compute_drug_class_trends(classified_df: DataFrame) -> DataFrame:
    """Compute yearly utilization, cost growth and generic share by drug class and urban/rural group."""
    is_generic = "brand_name IS NULL OR lower(brand_name) = lower(generic_name)"
    previous_cost = (
        "lag(total_cost) OVER (PARTITION BY drug_class, urban_rural ORDER BY data_year)"
    )
    return (
        classified_df.where("drug_name IS NOT NULL")
        .groupBy("drug_class", *alias_columns(urban_rural=URBAN_RURAL), "data_year")
        .agg(
            *alias_columns(
                total_claims=VOLUME_AGGREGATES["total_claims"],
                total_cost=VOLUME_AGGREGATES["total_cost"],
                prescriber_count="count(DISTINCT npi)",
                generic_pct=percent(
                    f"sum(if({is_generic}, total_claims, 0))", "sum(total_claims)"
                ),
            )
        )
        .withColumn(
            "cost_growth_pct",
            F.expr(f"100 * (try_divide(total_cost, {previous_cost}) - 1)"),
        )
    )


def drug_utilization(lines: DataFrame) -> DataFrame:
    """Compute each drug's utilization, cost and prescriber count, by year and overall.

    The overall rows have ``scope = 'all'``.
    """
    scopes = {"all": "'all'", "year": "data_year"}
    days_per_claim = "try_divide(total_day_supply, total_claims)"
    return (
        with_breakdowns(lines.where("drug_name IS NOT NULL"), scopes, "scope")
        .groupBy("drug_name", "scope")
        .agg(
            *alias_columns(
                **VOLUME_AGGREGATES,
                total_day_supply=DAY_SUPPLY,
                prescriber_count="count(DISTINCT npi)",
            )
        )
        .select(
            "*",
            *alias_columns(
                cost_per_claim=COST_PER_CLAIM, days_per_claim=days_per_claim
            ),
        )
    )


def by_specialty_and_state(lines: DataFrame) -> DataFrame:
    """Compute volume, cost and distinct prescriber and drug counts per specialty and per state."""
    valid_state_code = f"if({sql_in('state_code', STATE_NAMES)}, state_code, NULL)"
    distinct_counts = {
        "prescriber_count": "count(DISTINCT npi)",
        "unique_drugs": "count(DISTINCT drug_name)",
    }
    return (
        with_breakdowns(lines, {"specialty": "specialty", "state": valid_state_code})
        .groupBy("breakdown", "group_name")
        .agg(*alias_columns(**VOLUME_AGGREGATES, **distinct_counts))
        .select(
            "*",
            *alias_columns(
                claims_per_prescriber="try_divide(total_claims, prescriber_count)",
                cost_per_claim=COST_PER_CLAIM,
                **PER_BENEFICIARY_METRICS,
            ),
        )
    )


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Estimate distinct prescribers and drugs per state and year. Null keys mark rollup rows.

    HLL sketches are built once at the finest grain, then merged to compute the rollups.
    """
    distinct_columns = {"prescribers": "npi", "drugs": "drug_name"}
    # Hash the values first because hll_sketch_agg ignores empty strings.
    sketches = {
        name: f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {HLL_LG_CONFIG_K})"
        for name, column in distinct_columns.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in distinct_columns
    }
    return (
        lines.where("state_code IS NOT NULL")
        .groupBy("state_code", "data_year")
        .agg(*alias_columns(row_count="count(*)", **sketches))
        .cube("state_code", "data_year")
        .agg(*alias_columns(row_count="sum(row_count)", **estimates))
    )
