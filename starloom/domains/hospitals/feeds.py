"""Parsing and cleaning of hospital, quality measure and patient survey records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.parsing import to_number
from starloom.functions.text import strip
from starloom.operators.cleaning import (
    enforce_types,
    normalize_columns,
    null_placeholders,
)
from starloom.sources.responses import LANDING_ORDER, Feed

HOSPITALS = Feed(
    "hospitals",
    """results array<struct<
        facility_id string, facility_name string, citytown string, state string,
        hospital_type string, hospital_ownership string, hospital_overall_rating string>>""",
)
MEASURES = Feed(
    "hospital_measures",
    "results array<struct<facility_id string, measure_id string, score string>>",
)


def parse_hospital_records(responses: DataFrame) -> DataFrame:
    """Return all hospital records, including duplicates, with a trimmed ID and numeric ``rating``."""
    return (
        HOSPITALS.records(responses, "body.results")
        .select(*LANDING_ORDER, "record.*")
        .withColumnRenamed("hospital_overall_rating", "rating")
        .withColumns(
            {"facility_id": strip("facility_id"), "rating": to_number("rating")}
        )
    )


def parse_measure_records(responses: DataFrame) -> DataFrame:
    """Return all measure records with a trimmed ID and numeric score. Placeholders become null."""
    records = MEASURES.records(responses, "body.results").select("record.*")
    trimmed = records.withColumn("facility_id", strip("facility_id"))
    return null_placeholders(trimmed, trimmed.columns).withColumn(
        "score", to_number("score")
    )


def clean_patient_survey(survey: DataFrame) -> DataFrame:
    """Normalize survey columns, trim facility IDs and cast percentages and rates to double."""
    survey = normalize_columns(survey)
    numeric_types = {
        name: "double" for name in survey.columns if "percent" in name or "rate" in name
    }
    return enforce_types(survey, numeric_types).withColumn(
        "facility_id", strip("facility_id")
    )
