"""Predefined queries over the raw vulnerability feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.domains.vulnerabilities import analytics, feeds
from starloom.domains.vulnerabilities.job import run_vulnerability_priority
from starloom.session import scratch_path
from starloom.sources.extracts import EXTRACTS_AS_OF, read_extract


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "api_responses")


def _read_scored_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = _read_responses(spark, data_dir)
    return analytics.score_advisories(
        feeds.parse_advisories(responses),
        feeds.exploited_catalog(responses),
        feeds.parse_exploit_probabilities(responses),
    )


def vulnerability_priority_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vulnerability job and return every vulnerability with its priority."""
    output = scratch_path(spark, "vulnerabilities")
    store = run_vulnerability_priority(
        _read_responses(spark, data_dir), output, EXTRACTS_AS_OF.date()
    )
    return store["vulnerabilities"].drop("published")


def weakness_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently mentioned CWEs."""
    return analytics.weakness_frequency(
        feeds.parse_advisories(_read_responses(spark, data_dir))
    )


def severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and exploited vulnerability counts and mean scores per severity."""
    return analytics.severity_summary(_read_scored_advisories(spark, data_dir))


def top_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vulnerabilities with the highest patch priority."""
    return analytics.top_priority(_read_scored_advisories(spark, data_dir))


def exploited_catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the known-exploited catalog and the number of recent additions."""
    catalog = feeds.exploited_catalog(_read_responses(spark, data_dir))
    return analytics.compute_catalog_stats(catalog, EXTRACTS_AS_OF.date())
