"""Hospital quality job: builds a small star schema, four quality gates and rating KPIs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom.domains.hospitals.analytics import rating_comparison, rating_extremes
from starloom.domains.hospitals.feeds import (
    HOSPITALS,
    MEASURES,
    parse_hospital_records,
    parse_measure_records,
)
from starloom.functions.expressions import literal, alias_columns, sql_in
from starloom.functions.keys import record_hash
from starloom.operators.joins import restrict_to_parents
from starloom.operators.ordering import with_record_id
from starloom.operators.selection import union_by_name
from starloom.plans.runs import JobRun
from starloom.quality import gates
from starloom.session import run_concurrently, stage_all
from starloom.sources.responses import LANDING_ORDER, count_outcomes
from starloom.sources.store import TableStore

GATE_WEIGHTS = {"completeness": 0.25, "uniqueness": 0.25, "suppression": 0.2}
KPIS = {
    "kpis/rating_comparison": rating_comparison,
    "kpis/rating_extremes": rating_extremes,
}


def build_hospital_dimension(hospitals: DataFrame) -> DataFrame:
    """Assign sequential surrogate keys in landing order. Duplicates are left for the gates to flag."""
    keyed = with_record_id(hospitals, "hospital_key", *LANDING_ORDER)
    return keyed.drop(*LANDING_ORDER)


def build_measure_fact(
    measures: DataFrame, snapshot_date: date, measure_type: str = "quality"
) -> DataFrame:
    """Add a hashed fact ID, the measure type and the snapshot date to each measure."""
    type_literal = literal(measure_type)
    fact_id = record_hash(
        "facility_id", "measure_id", type_literal, separator="_", length=12
    )
    return measures.select(
        fact_id.alias("fact_id"),
        "*",
        *alias_columns(measure_type=type_literal, snapshot_date=literal(snapshot_date)),
    )


def evaluate_hospital_gates(hospitals: DataFrame, measures: DataFrame) -> DataFrame:
    """Evaluate the four quality gates and add their weighted mean as the overall score."""
    hospital_gates = [
        gates.completeness(["facility_id", "facility_name", "state", "hospital_type"]),
        gates.uniqueness(["facility_id"]),
        gates.in_range("range_rating", "rating", 1, 5),
    ]
    results = [
        gates.evaluate_gates(hospitals, hospital_gates),
        gates.evaluate_gates(measures, [gates.suppression("score", 0.6)]),
    ]
    return gates.with_overall_score(union_by_name(results), GATE_WEIGHTS, 0.15)


def run_hospital_quality(
    responses: DataFrame, output: str, as_of: date, states: Sequence[str] = ()
) -> TableStore:
    """Write the star schema as CSV and the KPIs and gate results as JSON.

    ``as_of`` is the snapshot date of the measures. ``states`` optionally filters the hospitals.
    """
    spark = responses.sparkSession
    with JobRun(spark, "hospital_quality", output) as run:
        run.record(as_of=as_of, states=list(states))
        hospitals, measures = stage_all(
            parse_hospital_records(responses), parse_measure_records(responses)
        )
        if states:
            hospitals = hospitals.where(sql_in("state", states))
            measures = restrict_to_parents(measures, hospitals, ["facility_id"])
        star_tables = {
            "dim_hospital": build_hospital_dimension(hospitals),
            "fact_quality": build_measure_fact(measures, as_of),
        }
        feed_names = [HOSPITALS.name, MEASURES.name]
        run_concurrently(
            spark,
            [
                lambda: run.record(responses=count_outcomes(responses, feed_names)),
                lambda: run.store.write_all(star_tables, "csv"),
                lambda: run.store.write_derived(hospitals, KPIS, "json"),
                lambda: run.record_gates(evaluate_hospital_gates(hospitals, measures)),
            ],
        )
    return run.store
