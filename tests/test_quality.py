"""Tests for quality gates, validation, integrity and conformance on data with known issues."""

import json
from datetime import date

import pytest

from starloom.domains.awards.queries import table_validation_run
from starloom.quality import conformance, gates, integrity, validation
from tests.compare import collect_by_key, connect, collect_sorted_rows


@pytest.fixture
def messy(table):
    # The email addresses are synthetic test data.
    return table(
        "id bigint, name string, email string, age bigint, status string",
        [
            (1, "Ana", "ana@example.com", 25, "active"),
            (2, "Bo", "not an address", 30, "active"),
            (3, None, "cy@example.com", -5, "inactive"),
            (4, "Di", "di@example.com", 45, "pending"),
            (5, "Ed", "ed@example.com", 150, "unknown"),
            (5, "Flo", "flo@example.com", 35, "active"),
        ],
    )


SPEC = validation.TableSpec(
    columns={
        "id": validation.ColumnSpec("int", nullable=False),
        "name": validation.ColumnSpec("str"),
    },
    key_columns=["id"],
    rules=[
        validation.within_range("age", 0, 120),
        validation.starts_with_pattern("email", r"\w+@\w+\.\w+"),
        validation.allowed_values("status", ["active", "inactive", "pending"]),
    ],
)
SUITE = [
    gates.completeness(["id", "name"]),
    gates.uniqueness(["id"]),
    gates.in_range("age", "age", 0, 120),
    gates.suppression("name"),
]


def test_gates_score_known_quality_issues(messy):
    results = collect_by_key(
        gates.with_overall_score(gates.evaluate_gates(messy, SUITE), {"age": 0.7}, 0.1),
        "gate",
    )
    scores = {
        "completeness": 11 / 12,
        "uniqueness": 5 / 6,
        "age": 4 / 6,
        "suppression": 5 / 6,
    }
    assert {name: results[name].score for name in scores} == pytest.approx(scores)
    assert [name for name in scores if not results[name].passed] == [
        "uniqueness",
        "age",
    ]
    assert results["overall"][1:] == (pytest.approx(0.725), None, None, None, None)
    assert json.loads(results["completeness"].details) == {"null_id": 0, "null_name": 1}
    assert json.loads(results["age"].details) == {"min": -5, "max": 150}


def test_gates_handle_empty_input(messy):
    scores = collect_by_key(
        gates.evaluate_gates(messy.limit(0), SUITE), "gate", "score"
    )
    assert scores == {"completeness": 0, "uniqueness": 0, "age": 0, "suppression": 1}


@pytest.mark.parametrize(
    ("newest", "score", "passed"),
    [(date(2025, 2, 5), 0.8, True), (date(2020, 1, 1), 0, False), (None, 0.5, False)],
)
def test_freshness(table, newest, score, passed):
    gate = gates.freshness("day", as_of=date(2025, 7, 1))
    result_df = gates.evaluate_gates(table("day date", [(newest,)]), [gate])
    assert collect_sorted_rows(result_df, "score", "passed") == [(score, passed)]


def test_schema_drift_counts_missing_columns_and_sparse_keys(messy):
    gate = gates.schema_drift(
        messy.columns, ["id", "gone"], keys=["id", "name", "gone"]
    )
    assert collect_sorted_rows(
        gates.evaluate_gates(messy, [gate]), "score", "passed"
    ) == [(0.8, False)]


@pytest.mark.parametrize(
    ("values", "score"),
    [
        ([0.1] * 200, 1),
        ([-1] * 5 + [1] * 95, 1),
        ([-1] * 6 + [1] * 94 + [None] * 50, 0.85),
        ([-1] * 20 + [1] * 177 + [1e6] * 3, 0.7),
    ],
)
def test_value_sanity(table, values, score):
    result_df = gates.check_value_sanity(
        table("x double", [(value,) for value in values]), "x"
    )
    assert collect_sorted_rows(result_df, "score", "passed") == [(score, score >= 0.85)]


def test_key_quality_and_penalty(messy):
    report = gates.check_key_quality(messy, ["id", "name"]).first()
    assert (report.total_rows, report.valid_rows, report.uniqueness) == (6, 5, 1)
    assert (report.issues, report.passed) == (["completeness below threshold"], False)
    assert [gates.penalty_score(failures) for failures in (0, 2, 5)] == [100, 50, 0]


def test_validation_reports_each_issue_with_samples(messy):
    report = validation.validate(messy, SPEC)
    assert collect_sorted_rows(report.issues.drop("passed", "quality_score")) == [
        ("allowed_values", "status", "WARNING", 1, ["unknown"]),
        ("completeness", "name", "WARNING", 1, []),
        ("pattern_match", "email", "WARNING", 1, ["not an address"]),
        ("range_max", "age", "WARNING", 1, ["150"]),
        ("range_min", "age", "WARNING", 1, ["-5"]),
        ("uniqueness", "id", "ERROR", 1, []),
    ]
    assert collect_sorted_rows(report.summary) == [(6, 5, 6, 0, 1, 5, False, 0.883)]


def test_schema_issues_and_custom_rules(messy):
    spec = validation.TableSpec(
        columns={
            "gone": validation.ColumnSpec(),
            "optional": validation.ColumnSpec(required=False),
            "name": validation.ColumnSpec("int", nullable=False),
        },
        rules=[
            validation.Rule("id", {"too_high": "id > 1"}, validation.ERROR),
            validation.within_range("gone", 0),
        ],
        min_completeness=0.5,
    )
    assert collect_sorted_rows(
        validation.validate(messy, spec).issues.drop("passed", "quality_score")
    ) == [
        ("column_type", "name", "WARNING", 0, []),
        ("not_nullable", "name", "ERROR", 1, []),
        ("required_columns", "gone", "ERROR", 6, []),
        ("too_high", "id", "ERROR", 5, ["2", "3", "4"]),
    ]


def test_empty_table_passes_validation(messy):
    report = validation.validate(messy.limit(0), SPEC)
    assert report.issues.isEmpty()
    assert collect_sorted_rows(report.summary, "passed", "quality_score") == [
        (True, 1.0)
    ]


def test_award_validation_counts_match_duckdb(spark, data_dir):
    issues = table_validation_run(spark, data_dir).collect()
    conditions = {
        "not_nullable": "{0} IS NULL",
        "completeness": "{0} IS NULL",
        "column_type": "false",
        "uniqueness": "row_seq NOT IN (SELECT min(row_seq) FROM awards GROUP BY {0})",
        "range_min": "{0} < 0",
        "range_max": "{0} > 1e8",
        "pattern_match": "NOT regexp_matches(coalesce({0}, ''), '^[0-9]{{5}}')",
        "allowed_values": "{0} NOT SIMILAR TO '[A-D]|0[2-9]|1[01]'",
    }
    total_weight = sum(2 if issue.severity == "ERROR" else 1 for issue in issues)
    assert {"column_type", "uniqueness", "range_min"} <= {
        issue.rule_name for issue in issues
    }
    with connect(data_dir) as conn:
        for issue in issues:
            condition = conditions[issue.rule_name].format(issue.column_name)
            query = f"SELECT {issue.column_name}::varchar FROM awards WHERE {condition}"
            invalid_values = [value for (value,) in conn.sql(query).fetchall()]
            assert issue.affected_rows == len(invalid_values)
            assert set(issue.samples) <= set(invalid_values)
            assert issue.quality_score == round(1 - total_weight / 60, 3)


def test_orphans_are_counted_by_key_and_by_row(table):
    parent_df = table("key string", [("k1",), ("k2",), ("k2",), (None,)])
    child_df = table("key string", [("k1",), ("k3",), ("k3",), ("k4",), (None,)])
    relationships = [
        integrity.Relationship("broken", child_df, parent_df, "key"),
        integrity.Relationship("empty", child_df.limit(0), parent_df.limit(0), "key"),
    ]
    assert collect_sorted_rows(integrity.audit_relationships(relationships)) == [
        ("broken", 5, 3, 2, 2, 4, pytest.approx(0.2), False, ["k3", "k4"]),
        ("empty", 0, 0, 0, 0, 0, None, None, []),
    ]
    gate_result = integrity.check_referential_integrity(relationships).first()
    assert (gate_result.score, gate_result.passed) == (pytest.approx(0.2), False)


def test_star_schema_conventions(table):
    keys_df = table("game_key string, game_id int", [(None, 1), (None, 2)])
    audits = {
        conformance.audit_dimension("dim_game", keys_df.limit(1)): ("", "", True),
        conformance.audit_dimension("games", keys_df): (
            "duplicate_key",
            "bad_name",
            False,
        ),
        conformance.audit_dimension("dim_game", keys_df.drop("game_key")): (
            "no_key",
            "",
            False,
        ),
        conformance.audit_fact("fct_x", keys_df, ["game_key"]): (
            "",
            "no_measures",
            True,
        ),
        conformance.audit_fact("fact_x", keys_df.toDF("a", "b"), ["game_key"]): (
            "missing_key",
            "",
            False,
        ),
    }
    for audit_df, expected in audits.items():
        assert audit_df.first()[2:] == expected


def test_null_limits_are_exclusive(table):
    df = table("a int, b int, c int", [(1, None, None)] + [(1, 1, 1)] * 9)
    checks_df = conformance.check_null_limits(df, {"a": 0, "b": 0.1, "c": 0.11})
    assert collect_by_key(checks_df, "column_name", "passed") == {
        "a": True,
        "b": False,
        "c": True,
    }
