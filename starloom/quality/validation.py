"""Validate a DataFrame against a declared schema, key columns and value rules.

All counts are computed in one aggregation. A second pass collects samples from invalid rows only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starloom.functions.expressions import (
    literal,
    alias_columns,
    sql_in,
    quoted,
    struct_of,
)
from starloom.operators.reshape import unpivot_records
from starloom.operators.selection import union_by_name, top_n_per_group
from starloom.quality.gates import distinct_key_count_sql

ERROR = "ERROR"
WARNING = "WARNING"

TYPE_FAMILIES = {
    "int": IntegralType,
    "float": FractionalType,
    "str": StringType,
    "bool": BooleanType,
    "datetime": (DateType, TimestampType, TimestampNTZType),
}


@dataclass(frozen=True)
class ColumnSpec:
    """Schema constraints for a column. ``family`` is a key of ``TYPE_FAMILIES``."""

    family: str | None = None
    nullable: bool = True
    required: bool = True


@dataclass(frozen=True)
class Rule:
    """A value rule. ``violations`` maps each issue name to a SQL predicate matching invalid rows.

    Instantiate directly to define a custom rule. Rules on missing columns are skipped.
    """

    column: str
    violations: Mapping[str, str]
    severity: str = WARNING
    samples: int = 3
    distinct_samples: bool = False


@dataclass(frozen=True)
class TableSpec:
    """The schema, key columns, rules and thresholds used to validate a table."""

    columns: Mapping[str, ColumnSpec] = field(default_factory=dict)
    key_columns: Sequence[str] = ()
    rules: Sequence[Rule] = ()
    min_completeness: float = 0.95
    min_uniqueness: float = 0.99

    @property
    def rules_checked(self) -> int:
        """The number of rules, counting schema, completeness and uniqueness as one each."""
        return 3 + len(self.rules)


@dataclass(frozen=True)
class ValidationReport:
    """``summary`` has one row. ``issues`` has one row per issue, each with the overall result."""

    summary: DataFrame
    issues: DataFrame


@dataclass(frozen=True)
class _Check:
    """A single check, with SQL aggregates for its affected row count and failure condition."""

    name: str
    column: str
    severity: str
    affected: str
    failed: str
    rule: Rule | None = None

    def outcome(self, check_no: int) -> str:
        """Return the SQL expression for this check's result struct."""
        return struct_of(
            {
                "check_no": literal(check_no),
                "rule_name": literal(self.name),
                "column_name": literal(self.column),
                "severity": literal(self.severity),
                "affected_rows": f"bigint({self.affected})",
                "failed": self.failed,
            }
        )


def within_range(column: str, minimum: object = None, maximum: object = None) -> Rule:
    """Require non-null values to lie within the given inclusive bounds."""
    bounds = {"range_min": ("<", minimum), "range_max": (">", maximum)}
    violations = {
        name: f"{quoted(column)} {operator} {literal(bound)}"
        for name, (operator, bound) in bounds.items()
        if bound is not None
    }
    return Rule(column, violations)


def starts_with_pattern(column: str, pattern: str) -> Rule:
    """Require values to start with a match of a regular expression. Nulls are violations."""
    match_expr = f"rlike(string({quoted(column)}), {literal(f'^(?:{pattern})')})"
    return Rule(column, {"pattern_match": f"{match_expr} IS NOT TRUE"})


def allowed_values(column: str, values: Iterable[object]) -> Rule:
    """Require non-null values to be in ``values``."""
    violation = f"{quoted(column)} IS NOT NULL AND NOT {sql_in(quoted(column), values)}"
    return Rule(column, {"allowed_values": violation}, samples=5, distinct_samples=True)


def validate(df: DataFrame, spec: TableSpec) -> ValidationReport:
    """Validate a DataFrame against ``spec``.

    Validation passes if there are no errors. In the quality score, an error counts as two warnings.
    """
    checks = [*_schema_checks(df, spec), *_content_checks(df, spec)]
    outcomes_sql = ", ".join(
        check.outcome(check_no) for check_no, check in enumerate(checks)
    )
    results_df = (
        df.select(
            *alias_columns(total_rows="count(*)", outcomes=f"array({outcomes_sql})")
        )
        .withColumn("issues", F.expr("filter(outcomes, outcome -> outcome.failed)"))
        .withColumn(
            "errors",
            F.expr(f"size(filter(issues, issue -> issue.severity = '{ERROR}'))"),
        )
    )
    penalty = f"(size(issues) + errors) / {10 * spec.rules_checked}"
    summary_df = results_df.select(
        "issues",
        "total_rows",
        *alias_columns(
            total_columns=literal(len(df.columns)),
            rules_checked=literal(spec.rules_checked),
            rules_passed=f"greatest(0, {spec.rules_checked} - size(issues))",
            errors="errors",
            warnings="size(issues) - errors",
            passed="errors = 0",
            quality_score=f"bround(greatest(0, 1 - {penalty}), 3)",
        ),
    )
    issues_df = _with_samples(
        summary_df.selectExpr("inline(issues)", "*"), df, checks
    ).select(
        "rule_name",
        "column_name",
        "severity",
        "affected_rows",
        *alias_columns(samples="ifnull(samples, array())"),
        "passed",
        "quality_score",
    )
    return ValidationReport(summary_df.drop("issues"), issues_df)


def _schema_checks(df: DataFrame, spec: TableSpec) -> Iterator[_Check]:
    missing = [
        n
        for n, column in spec.columns.items()
        if column.required and n not in df.columns
    ]
    yield _Check(
        "required_columns", ",".join(missing), ERROR, "count(*)", literal(bool(missing))
    )
    for actual in df.schema:
        expected = spec.columns.get(actual.name, ColumnSpec())
        if expected.family and not isinstance(
            actual.dataType, TYPE_FAMILIES[expected.family]
        ):
            yield _Check("column_type", actual.name, WARNING, "0", "true")
        if not expected.nullable:
            null_count = f"count_if({quoted(actual.name)} IS NULL)"
            yield _Check(
                "not_nullable", actual.name, ERROR, null_count, f"{null_count} > 0"
            )


def _content_checks(df: DataFrame, spec: TableSpec) -> Iterator[_Check]:
    def threshold_sql(count: str, threshold: float) -> tuple[str, str]:
        return (
            f"count(*) - {count}",
            f"try_divide({count}, count(*)) < {literal(threshold)}",
        )

    for name in df.columns:
        non_nulls = f"count({quoted(name)})"
        yield _Check(
            "completeness",
            name,
            WARNING,
            *threshold_sql(non_nulls, spec.min_completeness),
        )
    if keys := [name for name in spec.key_columns if name in df.columns]:
        uniqueness_exprs = threshold_sql(
            distinct_key_count_sql(keys), spec.min_uniqueness
        )
        yield _Check("uniqueness", ",".join(keys), ERROR, *uniqueness_exprs)
    for rule in spec.rules:
        if rule.column in df.columns:
            for name, violation in rule.violations.items():
                count_sql = f"count_if({violation})"
                yield _Check(
                    name,
                    rule.column,
                    rule.severity,
                    count_sql,
                    f"{count_sql} > 0",
                    rule,
                )


def _with_samples(
    issues_df: DataFrame, df: DataFrame, checks: Sequence[_Check]
) -> DataFrame:
    """Add sample invalid values for each value rule, taking the first few in string sort order."""
    sample_dfs = []
    for distinct in (False, True):
        rule_checks = {
            check_no: check
            for check_no, check in enumerate(checks)
            if check.rule and check.rule.distinct_samples == distinct
        }
        if rule_checks:
            sample_dfs.append(_pick_samples(df, rule_checks, distinct))
    if not sample_dfs:
        return issues_df.withColumn("samples", F.lit(None).cast("array<string>"))
    samples_df = (
        union_by_name(sample_dfs)
        .groupBy("check_no")
        .agg(*alias_columns(samples="sort_array(array_agg(sample))"))
    )
    return issues_df.join(samples_df, "check_no", "left")


def _pick_samples(
    df: DataFrame, checks: Mapping[int, _Check], distinct: bool
) -> DataFrame:
    sample_exprs = (
        {
            "check_no": literal(check_no),
            "wanted": literal(check.rule.samples),
            "sample": f"if({check.rule.violations[check.name]},"
            f" string({quoted(check.column)}), NULL)",
        }
        for check_no, check in checks.items()
    )
    invalid_df = df.select(unpivot_records(sample_exprs)).where("sample IS NOT NULL")
    limit = max(check.rule.samples for check in checks.values())
    candidates_df = invalid_df.distinct() if distinct else invalid_df
    return top_n_per_group(candidates_df, ["check_no"], ["sample"], limit).where(
        "place <= wanted"
    )
