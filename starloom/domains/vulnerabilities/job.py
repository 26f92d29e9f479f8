"""Batch job that scores vulnerabilities by patch priority."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from starloom.domains.vulnerabilities import analytics, feeds
from starloom.functions.expressions import sql_in
from starloom.plans.runs import JobRun
from starloom.quality.gates import evaluate_gates, row_ratio_gate
from starloom.session import run_concurrently, stage
from starloom.sources.responses import count_outcomes
from starloom.sources.store import TableStore

SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "UNKNOWN")
QUALITY_GATES = (
    row_ratio_gate("cvss_coverage", "cvss_v3 IS NOT NULL", 0.5),
    row_ratio_gate("severity_validity", sql_in("severity", SEVERITIES), 1.0),
)
FEEDS = (feeds.ADVISORIES.name, feeds.EXPLOITED.name, feeds.EXPLOIT_SCORES.name)


def run_vulnerability_priority(
    responses: DataFrame, output: str, as_of: date
) -> TableStore:
    """Write scored vulnerabilities as Parquet and CSV, and KPIs and gate results as JSON."""
    spark = responses.sparkSession
    with JobRun(spark, "vulnerability_priority", output) as run:
        catalog = stage(feeds.exploited_catalog(responses))
        run.store.write(
            "vulnerabilities",
            analytics.score_advisories(
                feeds.parse_advisories(responses),
                catalog,
                feeds.parse_exploit_probabilities(responses),
            ),
        )
        scored_advisories = run.store["vulnerabilities"]
        kpis = {
            "kpis/severity_summary": analytics.severity_summary(scored_advisories),
            "kpis/exploited_catalog": analytics.compute_catalog_stats(catalog, as_of),
            "kpis/top_priority": analytics.top_priority(scored_advisories),
        }
        run_concurrently(
            spark,
            [
                lambda: run.record(
                    as_of=as_of, responses=count_outcomes(responses, FEEDS)
                ),
                lambda: run.store.write(
                    "reports/vulnerabilities", scored_advisories, "csv"
                ),
                lambda: run.store.write_all(kpis, "json"),
                lambda: run.record_gates(
                    evaluate_gates(scored_advisories, QUALITY_GATES),
                    with_penalty_score=True,
                ),
            ],
        )
    return run.store
