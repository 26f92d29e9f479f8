"""Quality gates: checks that score from 0 to 1 and pass at or above a threshold.

A gate is an aggregate expression, so any number of gates share one scan of their table. Results
are tables of ``(gate, score, threshold, passed, checked, details)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns, quoted, struct_of
from starloom.functions.numbers import share
from starloom.functions.text import decode
from starloom.operators.reshape import unpivot_records

STALE_AFTER_DAYS = 730
OUTLIER_DEVIATIONS = 5
PENALTY_PER_FAILURE = 25


@dataclass(frozen=True)
class QualityGate:
    """A named SQL aggregate and its minimum passing score.

    ``checked`` counts the rows or values evaluated. ``details`` are additional aggregates that help
    diagnose a failure; they are reported as one JSON object.
    """

    name: str
    score: str
    threshold: float
    checked: str = "count(*)"
    details: Mapping[str, str] = field(default_factory=dict)


def evaluate_gates(df: DataFrame, gates: Sequence[QualityGate]) -> DataFrame:
    """Evaluate the gates in a single pass and return one row per gate."""
    return df.select(
        unpivot_records(
            {
                "gate": literal(gate.name),
                "score": f"double({gate.score})",
                "threshold": literal(float(gate.threshold)),
                "passed": f"double({gate.score}) >= {literal(gate.threshold)}",
                "checked": gate.checked,
                "details": f"to_json({struct_of(gate.details)})",
            }
            for gate in gates
        )
    )


def row_ratio_gate(name: str, condition: str, threshold: float) -> QualityGate:
    """Build a gate on the fraction of rows that match a SQL condition. Empty input scores 0."""
    return QualityGate(name, f"ifnull({share(condition)}, 0)", threshold)


def completeness(columns: Sequence[str], threshold: float = 0.9) -> QualityGate:
    """Build a gate on the mean non-null rate of the columns. Empty input scores 0."""
    non_null_count = " + ".join(f"count({quoted(name)})" for name in columns)
    score = f"ifnull(try_divide({non_null_count}, count(*) * {len(columns)}), 0)"
    null_counts = {
        f"null_{name}": f"count_if({quoted(name)} IS NULL)" for name in columns
    }
    return QualityGate("completeness", score, threshold, details=null_counts)


def distinct_key_count_sql(keys: Sequence[str]) -> str:
    """Return SQL that counts distinct keys, including keys that contain nulls."""
    return f"count(DISTINCT struct({', '.join(map(quoted, keys))}))"


def uniqueness(
    keys: Sequence[str], threshold: float = 0.99, name: str = "uniqueness"
) -> QualityGate:
    """Build a gate on the ratio of distinct keys to rows. Empty input scores 0."""
    score = f"ifnull(try_divide({distinct_key_count_sql(keys)}, count(*)), 0)"
    duplicate_count = f"count(*) - {distinct_key_count_sql(keys)}"
    return QualityGate(
        name, score, threshold, details={"surplus_rows": duplicate_count}
    )


def in_range(
    name: str, column: str, low: float, high: float, threshold: float = 0.95
) -> QualityGate:
    """Build a gate on the fraction of non-null values in ``[low, high]``. Scores 0 with no values."""
    value_count = f"count({quoted(column)})"
    in_range_count = (
        f"count_if({quoted(column)} BETWEEN {literal(low)} AND {literal(high)})"
    )
    min_max = {agg: f"{agg}({quoted(column)})" for agg in ("min", "max")}
    return QualityGate(
        name,
        f"ifnull(try_divide({in_range_count}, {value_count}), 0)",
        threshold,
        value_count,
        min_max,
    )


def suppression(column: str, threshold: float = 0.7) -> QualityGate:
    """Build a gate on the fraction of unsuppressed (non-null) values. Empty input scores 1."""
    return QualityGate(
        "suppression", f"ifnull({share(f'{quoted(column)} IS NOT NULL')}, 1)", threshold
    )


def freshness(date_column: str, as_of: date, threshold: float = 0.8) -> QualityGate:
    """Build a gate on the age of the latest date.

    The score decays linearly from 1 to 0 over two years, and is 0.5 if there are no dates.
    """
    age = f"datediff({literal(as_of)}, max({quoted(date_column)}))"
    score = f"if({age} IS NULL, 0.5, greatest(0, 1 - {age} / {STALE_AFTER_DAYS}))"
    return QualityGate(
        "freshness",
        score,
        threshold,
        f"count({quoted(date_column)})",
        {"age_days": age},
    )


def schema_drift(
    actual_columns: Sequence[str], expected_columns: Sequence[str], keys: Sequence[str]
) -> QualityGate:
    """Build a gate that fails on any missing column or key with over 1% nulls, deducting 0.1 each."""
    missing_columns = [name for name in expected_columns if name not in actual_columns]
    null_key_flags = (
        f"int(count_if({quoted(key)} IS NULL) * 100 > count(*))"
        for key in keys
        if key in actual_columns
    )
    issue_count = " + ".join([str(len(missing_columns)), *null_key_flags])
    details = {
        "issues": issue_count,
        "missing_columns": literal(",".join(missing_columns)),
    }
    return QualityGate(
        "schema_drift", f"greatest(0, 1 - 0.1 * ({issue_count}))", 1.0, details=details
    )


def check_value_sanity(
    df: DataFrame, column: str, threshold: float = 0.85
) -> DataFrame:
    """Check a measure for negative values and outliers.

    Deducts 0.15 if over 5% of the values are negative, and 0.15 if there are more than 100 values
    and over 1% are outliers. Computing the mean and standard deviation requires an extra pass.
    """
    values_df = df.selectExpr(f"double({quoted(column)}) AS value").where(
        "value IS NOT NULL"
    )
    moments_df = values_df.selectExpr(
        "struct(avg(value) AS mean, nullif(stddev(value), 0) AS deviation)"
    )
    negative_count = "count_if(value < 0)"
    outlier_count = f"count_if(abs(value - moments.mean) > {OUTLIER_DEVIATIONS} * moments.deviation)"
    issue_count = f"int({negative_count} * 20 > count(*)) + int(count(*) > 100 AND {outlier_count} * 100 > count(*))"
    details = {"negatives": negative_count, "outliers": outlier_count}
    gate = QualityGate(
        "value_sanity", f"1 - 0.15 * ({issue_count})", threshold, details=details
    )
    return evaluate_gates(values_df.withColumn("moments", moments_df.scalar()), [gate])


def with_overall_score(
    results_df: DataFrame, weights: Mapping[str, float], default_weight: float
) -> DataFrame:
    """Add a row ``overall`` with the weighted mean score; its other columns are null."""
    weighted_df = results_df.withColumn(
        "weight", decode("gate", weights, F.lit(default_weight))
    )

    def build_rollup_sql(column: str, overall: str = "NULL") -> str:
        return f"if(grouping(gate) = 0, max({column}), {overall})"

    return (
        weighted_df.rollup("gate")
        .agg(
            *alias_columns(
                score=build_rollup_sql(
                    "score", overall="sum(score * weight) / sum(weight)"
                ),
                threshold=build_rollup_sql("threshold"),
                passed=build_rollup_sql("passed"),
                checked=build_rollup_sql("checked"),
                details=build_rollup_sql("details"),
            )
        )
        .fillna("overall", "gate")
    )


def penalty_score(failure_count: int) -> int:
    """Return the unweighted quality score: 100 minus 25 per failed gate, with a minimum of 0."""
    return max(0, 100 - PENALTY_PER_FAILURE * failure_count)


def check_key_quality(
    df: DataFrame,
    keys: Sequence[str],
    min_completeness: float = 0.95,
    min_uniqueness: float = 0.99,
) -> DataFrame:
    """Return a one-row key completeness and uniqueness report. Valid rows have no null key column."""
    gates = [completeness(keys, min_completeness), uniqueness(keys, min_uniqueness)]
    issue_exprs = (
        f"if({gate.name} < {literal(gate.threshold)}, '{gate.name} below threshold', NULL)"
        for gate in gates
    )
    return (
        df.select(
            *alias_columns(
                total_rows="count(*)",
                valid_rows=f"count({', '.join(map(quoted, keys))})",
                **{gate.name: gate.score for gate in gates},
            )
        )
        .withColumn("issues", F.expr(f"array_compact(array({', '.join(issue_exprs)}))"))
        .withColumn("passed", F.expr("size(issues) = 0"))
    )
