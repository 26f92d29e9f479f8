"""Restatement detection, outlier detection and data quality gates for cleaned facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.financials.facts import PERIOD_TYPES
from starloom.functions.expressions import alias_columns, sql_in
from starloom.functions.numbers import share
from starloom.operators.joins import lookup
from starloom.operators.selection import union_by_name
from starloom.quality.gates import (
    OUTLIER_DEVIATIONS,
    QualityGate,
    evaluate_gates,
    row_ratio_gate,
    with_overall_score,
)
from starloom.session import stage

FACT_KEY = ("cik", "concept", "end_date")
CORE_METRICS = ("revenue", "net_income", "assets", "equity")


def find_restatements(cleaned: DataFrame) -> DataFrame:
    """Return each company, concept and period end reported with more than one distinct value."""
    filing_order = "struct(filed, fact_seq)"
    return (
        cleaned.groupBy(*FACT_KEY)
        .agg(
            *alias_columns(
                fact_count="count(*)",
                value_count="count(DISTINCT fact_value)",
                min_value="min(fact_value)",
                max_value="max(fact_value)",
                earliest_value=f"min_by(fact_value, {filing_order})",
                latest_value=f"max_by(fact_value, {filing_order})",
                latest_accession=f"max_by(accession_number, {filing_order})",
            )
        )
        .where("value_count > 1")
    )


def outliers(cleaned: DataFrame, z_threshold: float = OUTLIER_DEVIATIONS) -> DataFrame:
    """Return facts whose absolute z-score within their company and metric exceeds ``z_threshold``.

    A group's min and max show whether it has an outlier, so only those few groups are joined back.
    """
    mapped_df = cleaned.where("metric IS NOT NULL")
    outlier_groups_df = stage(
        mapped_df.groupBy("cik", "metric")
        .agg(
            *alias_columns(
                group_size="count(*)",
                mean="avg(fact_value)",
                deviation="stddev(fact_value)",
                least="min(fact_value)",
                most="max(fact_value)",
            )
        )
        .where("group_size >= 3 AND least < most")
        .where(
            f"try_divide(greatest(most - mean, mean - least), deviation) > {z_threshold}"
        )
    )
    return (
        lookup(mapped_df, outlier_groups_df, ["cik", "metric"], "inner")
        .withColumn("z_score", F.expr("try_divide(fact_value - mean, deviation)"))
        .where(f"abs(z_score) > {z_threshold}")
        .select("fact_seq", "cik", "metric", "fact_value", "z_score", "group_size")
    )


def evaluate_filing_gates(cleaned: DataFrame) -> DataFrame:
    """Evaluate the five quality gates on a cohort's facts and add their weighted mean score."""
    gate_results = [
        _check_unit_consistency(cleaned),
        evaluate_gates(
            cleaned,
            [row_ratio_gate("period_logic", sql_in("period_type", PERIOD_TYPES), 0.95)],
        ),
        _check_coverage(cleaned),
        _check_restatements(cleaned),
        _check_outlier_rate(cleaned),
    ]
    return with_overall_score(
        union_by_name(gate_results), {"coverage": 0.25, "restatement": 0.15}, 0.2
    )


def _check_unit_consistency(cleaned: DataFrame) -> DataFrame:
    unit_counts_df = cleaned.groupBy("concept").agg(
        *alias_columns(units="count(DISTINCT unit)")
    )
    return evaluate_gates(
        unit_counts_df, [row_ratio_gate("unit_consistency", "units = 1", 0.9)]
    )


def _check_coverage(cleaned: DataFrame) -> DataFrame:
    metric_count_expr = " + ".join(
        f"max(int(metric <=> '{metric}'))" for metric in CORE_METRICS
    )
    metric_counts_df = cleaned.groupBy("cik").agg(
        *alias_columns(reported=metric_count_expr)
    )
    score_expr = f"ifnull(avg(reported) / {len(CORE_METRICS)}, 0)"
    return evaluate_gates(metric_counts_df, [QualityGate("coverage", score_expr, 0.8)])


def _check_restatements(cleaned: DataFrame) -> DataFrame:
    """Score the restatement rate.

    Restatements are legitimate, so they lower the overall score but never fail the gate.
    """
    restatement_flags_df = cleaned.groupBy(*FACT_KEY).agg(
        *alias_columns(restated="min(fact_value) < max(fact_value)")
    )
    score_expr = f"1 - least(0.5, ifnull({share('restated')}, 0))"
    return evaluate_gates(
        restatement_flags_df, [QualityGate("restatement", score_expr, 0.0)]
    )


def _check_outlier_rate(cleaned: DataFrame) -> DataFrame:
    outlier_count = outliers(cleaned).selectExpr("count(*)").scalar()
    mapped_df = cleaned.where("metric IS NOT NULL").withColumn(
        "outliers", outlier_count
    )
    score_expr = "if(count(*) = 0, 0.8, 1 - least(0.3, 10 * max(outliers) / count(*)))"
    return evaluate_gates(mapped_df, [QualityGate("outliers", score_expr, 0.85)])
