"""Predefined queries over landed hospital API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.domains.hospitals import analytics
from starloom.domains.hospitals.feeds import parse_hospital_records
from starloom.domains.hospitals.job import run_hospital_quality
from starloom.plans.runs import GATES_TABLE
from starloom.session import scratch_path, stage
from starloom.sources.extracts import EXTRACTS_AS_OF, read_extract


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "api_responses")


def hospital_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hospital job and return its quality gate results."""
    output_path = scratch_path(spark, "hospitals")
    store = run_hospital_quality(
        _responses(spark, data_dir), output_path, EXTRACTS_AS_OF.date()
    )
    return store[GATES_TABLE].drop("details")


def hospital_rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize star ratings overall, by state and by ownership."""
    hospitals = parse_hospital_records(_responses(spark, data_dir))
    ratings = stage(hospitals.select("state", "hospital_ownership", "rating"))
    return analytics.rating_comparison(ratings)


def hospital_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated and ten lowest-rated hospitals."""
    return analytics.rating_extremes(
        parse_hospital_records(_responses(spark, data_dir))
    )
