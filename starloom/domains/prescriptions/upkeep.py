"""Incrementally update the yearly prescribing aggregates as yearly and supplemental files arrive.

The results match the full recompute in ``aggregates``, but only new records are processed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom import files
from starloom.domains.prescriptions.drugs import with_drug_classes, with_drug_name
from starloom.functions.expressions import alias_columns
from starloom.functions.numbers import percent
from starloom.operators.dimensional import first_occurrence_per_key
from starloom.operators.joins import lookup
from starloom.plans.aggregates import Aggregate, MaintainedAggregate
from starloom.plans.increments import DailyFeed
from starloom.session import scratch_scope, stage
from starloom.sources.changelog import ChangeLogTable

# Duplicate records must be counted, so each record has its own key. Each yearly file is one batch.
FEED = DailyFeed(key="line_seq", moment="year_start", position="line_seq")

_KEY_AND_ORDER = {"key": FEED.key, "order": (FEED.position,)}
_SCHEMA = """line_seq bigint, year_start date, data_year int, npi string, drug_name string,
    total_claims bigint, total_drug_cost decimal(18,2), total_beneficiaries bigint"""
_SUM_COLUMNS = ("total_claims", "total_drug_cost", "total_beneficiaries")
_VOLUME_METRICS = {
    "total_claims": "bigint(sum_total_claims)",
    "total_cost": "double(sum_total_drug_cost)",
    "total_beneficiaries": "bigint(sum_total_beneficiaries)",
}
_CLAIMS = "double(sum_total_claims)"
_OPIOID_RATE = percent("sum_opioid_claims", _CLAIMS)
_PREVIOUS_OPIOID_RATE = (
    f"lag({_OPIOID_RATE}) OVER (PARTITION BY npi ORDER BY data_year)"
)

DRUG_YEARLY_AGGREGATE = Aggregate(
    **_KEY_AND_ORDER,
    schema=f"{_SCHEMA}, total_day_supply bigint",
    groups=("drug_name", "data_year"),
    sums=(*_SUM_COLUMNS, "total_day_supply"),
    distinct=("npi",),
    derived={
        **_VOLUME_METRICS,
        "total_day_supply": "bigint(sum_total_day_supply)",
        "prescriber_count": "distinct_npi",
        "cost_per_claim": f"try_divide(double(sum_total_drug_cost), {_CLAIMS})",
        "days_per_claim": f"try_divide(double(sum_total_day_supply), {_CLAIMS})",
    },
)
PRESCRIBER_YEARLY_AGGREGATE = Aggregate(
    **_KEY_AND_ORDER,
    schema=f"{_SCHEMA}, opioid_claims bigint",
    groups=("npi", "data_year"),
    sums=(*_SUM_COLUMNS, "opioid_claims"),
    distinct=("drug_name",),
    derived={
        **_VOLUME_METRICS,
        "unique_drugs": "distinct_drug_name",
        "opioid_claims": "bigint(sum_opioid_claims)",
        "opioid_rate": _OPIOID_RATE,
        "opioid_rate_change": f"{_OPIOID_RATE} - {_PREVIOUS_OPIOID_RATE}",
    },
    series=("npi",),
)


def update_drug_years(prescriptions: DataFrame, output: str) -> MaintainedAggregate:
    """Merge unprocessed records into the yearly drug utilization aggregate."""
    target = MaintainedAggregate(
        prescriptions.sparkSession, output, DRUG_YEARLY_AGGREGATE
    )
    _apply_batch(
        target,
        _with_drug_name_and_year_start(prescriptions).where("drug_name IS NOT NULL"),
    )
    return target


def update_prescriber_years(
    prescriptions: DataFrame, output: str
) -> MaintainedAggregate:
    """Merge unprocessed records into the yearly prescriber aggregate.

    Late-arriving records for a year also update the following year's ``opioid_rate_change``.
    """
    spark = prescriptions.sparkSession
    source_df = _with_drug_name_and_year_start(prescriptions)
    target = MaintainedAggregate(spark, output, PRESCRIBER_YEARLY_AGGREGATE)
    with scratch_scope(spark):
        pending_df = FEED.due(source_df, target.sources.head.progress)
        classified_df = lookup(
            source_df,
            _find_opioids(pending_df, files.join(output, "drugs")),
            ["drug_name"],
        )
        opioid_claims = alias_columns(opioid_claims="if(is_opioid, total_claims, 0)")
        _apply_batch(
            target, classified_df.where("npi IS NOT NULL").select("*", *opioid_claims)
        )
    return target


def _with_drug_name_and_year_start(prescriptions: DataFrame) -> DataFrame:
    # data_year can be any integer, so clamp it. Out-of-range years fall into the two boundary batches.
    year_start = "make_date(least(greatest(data_year, 1900), 9999), 1, 1)"
    return with_drug_name(prescriptions).select(
        "*", *alias_columns(year_start=year_start)
    )


def _apply_batch(target: MaintainedAggregate, source_df: DataFrame) -> None:
    target.apply(
        FEED, source_df.select(StructType.fromDDL(target.aggregate.schema).names)
    )


def _find_opioids(prescriptions: DataFrame, table_dir: str) -> DataFrame:
    """Store the classification of new drugs and return the opioids in ``prescriptions``.

    A drug is classified from its first record and is never reclassified by later batches.
    """
    key = ["drug_name"]
    schema = "drug_name string, is_opioid boolean"
    drug_table = ChangeLogTable(
        prescriptions.sparkSession, table_dir, key, schema, index=key
    )
    batch = drug_table.meet(
        with_drug_classes(
            first_occurrence_per_key(prescriptions, key, "line_seq", ["generic_name"])
        )
    )
    new_drugs = stage(lookup(batch.rows, batch.stored.select(key), key, "left_anti"))
    if not new_drugs.isEmpty():
        drug_table.commit(uuid.uuid4().hex, new_drugs, expected_rows=batch.size)
    return stage(drug_table.current(matching=batch.rows.select(key)).where("is_opioid"))
