"""Predefined queries over the ``service_log`` extract."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.domains.operations import jobs, objectives, spikes
from starloom.domains.operations.audit import search_audit_trail
from starloom.operators.selection import union_by_name
from starloom.sources.extracts import EXTRACTS_AS_OF, read_extract

SAVED_SEARCHES = {
    "recent": {},
    "auth_since_noon": {
        "audit_type": "auth",
        "since": EXTRACTS_AS_OF - timedelta(hours=12),
    },
    "system_etl": {"audit_type": "etl", "actor": "system"},
}


def _read_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "service_log")


def sli_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability, error rate and latency percentiles of each service's latest requests."""
    return objectives.compute_slis(_read_service_log(spark, data_dir))


def slo_error_budget_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's SLIs with its SLOs and report error budget consumption."""
    return objectives.compute_error_budgets(sli_metrics(spark, data_dir))


def job_queue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queue depth, running job count and last-hour throughput per service."""
    return jobs.queue_metrics(_read_service_log(spark, data_dir), EXTRACTS_AS_OF)


def stuck_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running jobs with no update for more than 30 minutes."""
    return jobs.stuck_jobs(_read_service_log(spark, data_dir), EXTRACTS_AS_OF)


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error timestamps at which a service had ten or more errors in the trailing minute."""
    return spikes.detect_error_spikes(_read_service_log(spark, data_dir))


def audit_trail_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest matching audit events for each search in ``SAVED_SEARCHES``."""
    log = _read_service_log(spark, data_dir)
    return union_by_name(
        search_audit_trail(log, **filters).select(F.lit(name).alias("search_name"), "*")
        for name, filters in SAVED_SEARCHES.items()
    )
