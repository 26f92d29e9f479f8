"""Parse JSON strings against a schema using Spark's variant type.

``from_json`` coerces any value in a string field, drops a whole array for one bad element and
ignores trailing content. Here a field of the wrong type becomes null without affecting the others.

Spark's parser also rejects valid JSON that is deeply nested or has a very long string, key or
number. Rejected input falls back to a strict scanner, which validates and parses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from starloom.functions.expressions import literal, struct_of
from starloom.functions.json_scanner import scan_json

# Type names that ``schema_of_variant`` returns for JSON numbers.
NUMERIC_TYPES = "'BIGINT', 'DECIMAL', 'DOUBLE'"
DOCUMENT_PATH = "$[0]"


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, schema: StructType
) -> DataFrame:
    """Add a struct column in which each field of ``schema`` holds ``json_col`` parsed as its type.

    The struct is null unless the input is exactly one well-formed JSON value. The Python fallback
    UDF receives only the strings that Spark rejects, and null for all other rows.
    """
    # JSON allows duplicate keys, and the last value is kept. Spark rejects them by default.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    field_exprs = {
        field.name: cast_variant("sealed", field.dataType, DOCUMENT_PATH)
        for field in schema
    }
    # The generator blocks predicate and projection pushdown, so each string is parsed only once.
    parsed_df = df.withColumn(
        "sealed", F.expr(parse_with_sentinel(json_col))
    ).selectExpr(
        "* EXCEPT (sealed)",
        f"explode(array(if({has_valid_sentinel('sealed', json_col)}, {struct_of(field_exprs)}, NULL))) AS {output_col}",
    )
    rejected_json = F.expr(f"if({output_col} IS NULL, {json_col}, NULL)")
    return parsed_df.withColumn(
        output_col, F.coalesce(output_col, scan_json(rejected_json, schema))
    )


def parse_with_sentinel(json_col: str) -> str:
    """Return SQL that parses ``[json, sentinel]`` as a variant, or null if it is invalid JSON.

    The sentinel is the input's hash. Spark stops parsing after the first complete value, so finding
    the sentinel at index 1 proves that the input was exactly one value, found at ``DOCUMENT_PATH``.
    """
    return f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"


def has_valid_sentinel(variant: str, json_col: str) -> str:
    """Return SQL that checks whether a ``parse_with_sentinel`` result came from valid JSON."""
    return f"try_variant_get({variant}, '$[1]', 'bigint') <=> xxhash64({json_col})"


def cast_variant(variant: str, data_type: DataType, path: str = "$") -> str:
    """Return SQL that casts the variant value at ``path`` to ``data_type``.

    Missing, null and mistyped fields become null, as do non-object elements in an array of
    structs. Numbers cast to an integer type are truncated.
    """

    def extract_as(sql_type: str) -> str:
        return f"try_variant_get({variant}, {literal(path)}, '{sql_type}')"

    lambda_var = f"{variant}_"
    variant_at_path = variant if path == "$" else extract_as("variant")
    actual_type = f"schema_of_variant({variant_at_path})"
    match data_type:
        case StructType():
            field_exprs = (
                f"{literal(field.name)}, "
                + cast_variant(variant, field.dataType, f'{path}["{field.name}"]')
                for field in data_type
            )
            return f"named_struct({', '.join(field_exprs)})"
        case ArrayType():
            element = cast_variant(lambda_var, data_type.elementType)
            if isinstance(data_type.elementType, StructType):
                # The struct cast succeeds only for JSON objects, regardless of their fields.
                element = f"if(try_cast({lambda_var} AS struct<_ variant>) IS NULL, NULL, {element})"
            return (
                f"transform({extract_as('array<variant>')}, {lambda_var} -> {element})"
            )
        case MapType():
            value = cast_variant(lambda_var, data_type.valueType)
            return f"transform_values({extract_as('map<string,variant>')}, (_name, {lambda_var}) -> {value})"
        case VariantType():
            return variant_at_path
        case StringType():
            # Only strings cast to binary, so one call checks the type and extracts the value.
            return f"string({extract_as('binary')})"
        case BooleanType():
            return f"if({actual_type} = 'BOOLEAN', {extract_as('boolean')}, NULL)"
        case NumericType():
            return f"if(left({actual_type}, 7) IN ({NUMERIC_TYPES}), {extract_as(data_type.simpleString())}, NULL)"
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")
