"""Helpers for collecting results and comparing them with DuckDB SQL over the same extracts."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starloom.sources.extracts import SCHEMAS

SPARK_TYPE_NAMES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_by_key(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Return a dict mapping each unique key to ``value_col``, or to the whole row by default."""
    rows = df.collect()
    by_key = {row[key_col]: row[value_col] if value_col else row for row in rows}
    assert len(by_key) == len(rows), f"{key_col} is not unique"
    return by_key


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each extract in ``data_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(pattern)).create_view(name)
    return conn


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal column names, types and rows, ignoring row order and within float tolerance."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        duckdb_types = [str(sql_type).lower() for sql_type in expected.types]
        spark_types = [SPARK_TYPE_NAMES.get(name, name) for name in duckdb_types]
        assert actual.dtypes == list(zip(expected.columns, spark_types, strict=True))
        assert_same_rows(actual.collect(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert equal rows, ignoring row order and within float tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(_sort_rows(actual), _sort_rows(expected), strict=True):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"found {tuple(row)}\nwanted {expected_row}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot misalign the rows."""

    def sort_key(row: tuple) -> tuple[str, list[float]]:
        exact_values = ["float" if isinstance(value, float) else value for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)
