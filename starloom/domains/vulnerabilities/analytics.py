"""Patch priority scoring and vulnerability summaries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns
from starloom.operators.joins import enrich
from starloom.operators.selection import top_n_rows

RECENT_DAYS = 30

# Use decimal arithmetic so that floating-point error does not affect half-even rounding.
PRIORITY_SCORE = """double(bround(
    0.5 * try_cast(coalesce(cvss_v3, cvss_v2, 5) AS decimal(30,20))
    + 3 * try_cast(coalesce(epss, 0.01) AS decimal(30,20))
    + if(is_exploited, 3, 0), 2))"""


def score_advisories(
    advisories: DataFrame, catalog: DataFrame, epss_scores: DataFrame
) -> DataFrame:
    """Score each advisory by CVSS score, exploit probability and known exploitation."""
    exploited = catalog.select("cve_id", F.lit(True).alias("is_exploited"))
    return (
        enrich(advisories, [exploited, epss_scores], ["cve_id"])
        .fillna(False, "is_exploited")
        .withColumn("weaknesses", F.expr("nullif(array_join(weaknesses, ','), '')"))
        .withColumnRenamed("weaknesses", "cwe_ids")
        .withColumn("priority", F.expr(PRIORITY_SCORE))
    )


def severity_summary(scored_advisories: DataFrame) -> DataFrame:
    """Return counts and mean scores per severity, plus a grand total row with null severity."""
    return scored_advisories.rollup("severity").agg(
        *alias_columns(
            vulnerabilities="count(*)",
            exploited="count_if(is_exploited)",
            avg_cvss_v3="avg(cvss_v3)",
            avg_epss="avg(epss)",
            avg_priority="avg(priority)",
        )
    )


def top_priority(scored_advisories: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-priority vulnerabilities with their scoring inputs."""
    scores = scored_advisories.select(
        "cve_id", "priority", "severity", "cvss_v3", "epss", "is_exploited"
    )
    return top_n_rows(scores, [F.desc("priority"), "cve_id"], limit)


def compute_catalog_stats(catalog: DataFrame, as_of: date) -> DataFrame:
    """Count all known-exploited catalog entries and those added in the 30 days up to ``as_of``."""
    start_date = literal(as_of - timedelta(days=RECENT_DAYS))
    recent_count = f"count_if(date_added BETWEEN {start_date} AND {literal(as_of)})"
    return catalog.select(
        *alias_columns(catalog_size="count(*)", recent_additions=recent_count)
    )


def weakness_frequency(advisories: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequently mentioned CWEs, with a distinct vulnerability count for each."""
    counts = (
        advisories.selectExpr(
            "weaknesses", "posexplode(weaknesses) AS (position, cwe_id)"
        )
        .groupBy("cwe_id")
        .agg(
            *alias_columns(
                mentions="count(*)",
                vulnerabilities="count_if(array_position(weaknesses, cwe_id) = position + 1)",
            )
        )
    )
    return top_n_rows(counts, [F.desc("mentions"), "cwe_id"], limit)
