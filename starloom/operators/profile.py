"""Column statistics and a content checksum for any table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starloom.functions.expressions import literal, alias_columns, quoted
from starloom.operators.reshape import unpivot_records

NESTED_TYPES = ArrayType | MapType | StructType | VariantType


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: null count, numeric min/max/mean and string distinct count."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]

    def build_stat_exprs(field: StructField) -> dict[str, str]:
        column = quoted(field.name)
        numeric_sql = (
            f"double({column if isinstance(field.dataType, NumericType) else 'NULL'})"
        )
        return {
            "column_name": literal(field.name),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "min_value": f"min({numeric_sql})",
            "max_value": f"max({numeric_sql})",
            "mean_value": f"avg({numeric_sql})",
            "distinct_count": "0L" if field.name in string_cols else "bigint(NULL)",
        }

    profile_df = df.select(unpivot_records(map(build_stat_exprs, df.schema)))
    if not string_cols:
        return profile_df
    # Narrow (column, value) pairs shuffle far less than one distinct count per column would.
    unpivot_expr = unpivot_records(
        {"column_name": literal(name), "value": quoted(name)} for name in string_cols
    )
    distinct_counts_df = (
        df.select(unpivot_expr)
        .groupBy("column_name")
        .agg(*alias_columns(found="count(DISTINCT value)"))
    )
    return (
        profile_df.join(distinct_counts_df, "column_name", "left")
        .withColumn("distinct_count", F.coalesce("found", "distinct_count"))
        .drop("found")
    )


def content_checksum(schema: StructType) -> Column:
    """Return an aggregate checksum that is independent of row order, column order and file layout.

    The checksum sums 64-bit row hashes. It detects accidental changes, not deliberate tampering.
    """
    hash_inputs = []
    for field in sorted(schema, key=lambda field: field.name):
        column = quoted(field.name)
        value_sql = (
            f"to_json({column})" if isinstance(field.dataType, NESTED_TYPES) else column
        )
        # xxhash64 skips nulls, so without the null flag (x, NULL) and (NULL, x) would collide.
        hash_inputs += [value_sql, f"{column} IS NULL"]
    row_hash_sql = f"CAST(xxhash64({', '.join(hash_inputs)}) AS decimal(28,0))"
    checksum_sql = f"pmod(coalesce(sum({row_hash_sql}), 0), {2**64})"
    return F.expr(f"lpad(lower(conv(string({checksum_sql}), 10, 16)), 16, '0')")
