"""Checks that star schema tables follow the conventions for names, keys and measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from starloom.functions.expressions import literal, alias_columns, quoted
from starloom.functions.numbers import share
from starloom.operators.reshape import unpivot_records
from starloom.quality.gates import distinct_key_count_sql

DIMENSION_PREFIXES = ("dim_", "dimension_")
FACT_PREFIXES = ("fact_", "fct_")
KEY_SUFFIXES = ("_key", "_sk")
IDENTIFIER_SUFFIXES = (*KEY_SUFFIXES, "_id")


def audit_dimension(name: str, dimension_df: DataFrame) -> DataFrame:
    """Return a one-row audit of a dimension's naming, key presence and key uniqueness."""
    keys = [column for column in dimension_df.columns if column.endswith(KEY_SUFFIXES)]
    has_duplicates = " OR ".join(
        f"{distinct_key_count_sql([key])} < count(*)" for key in keys
    )
    errors = {"no_key": literal(not keys), "duplicate_key": has_duplicates or "false"}
    warnings = {"bad_name": literal(not name.startswith(DIMENSION_PREFIXES))}
    return _build_audit_result(name, dimension_df, errors, warnings)


def audit_fact(
    name: str, fact_df: DataFrame, dimension_keys: Sequence[str]
) -> DataFrame:
    """Return a one-row audit of a fact table's naming and presence of keys and a numeric measure."""
    has_measure = any(
        isinstance(field.dataType, NumericType)
        and not field.name.endswith(IDENTIFIER_SUFFIXES)
        for field in fact_df.schema
    )
    errors = {"missing_key": literal(not set(dimension_keys) <= set(fact_df.columns))}
    warnings = {
        "bad_name": literal(not name.startswith(FACT_PREFIXES)),
        "no_measures": literal(not has_measure),
    }
    return _build_audit_result(name, fact_df, errors, warnings)


def check_null_limits(fact_df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Return one result per column. A column passes with no nulls or a null rate below its limit."""

    def build_check(column: str, limit: float) -> dict[str, str]:
        is_null = f"{quoted(column)} IS NULL"
        return {
            "column_name": literal(column),
            "null_rows": f"count_if({is_null})",
            "null_share": share(is_null),
            "null_limit": literal(float(limit)),
            "passed": f"count_if({is_null}) = 0 OR {share(is_null)} < {literal(limit)}",
        }

    return fact_df.select(
        unpivot_records(build_check(column, limit) for column, limit in limits.items())
    )


def _build_audit_result(
    name: str, df: DataFrame, errors: Mapping[str, str], warnings: Mapping[str, str]
) -> DataFrame:
    def build_codes_sql(conditions: Mapping[str, str]) -> str:
        code_exprs = (
            f"if({conditions[code]}, {literal(code)}, NULL)"
            for code in sorted(conditions)
        )
        return f"concat_ws(',', {', '.join(code_exprs)})"

    return df.select(
        *alias_columns(
            table_name=literal(name),
            row_count="count(*)",
            errors=build_codes_sql(errors),
            warnings=build_codes_sql(warnings),
            is_valid=f"{build_codes_sql(errors)} = ''",
        )
    )
