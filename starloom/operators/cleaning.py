"""Column name normalisation, type enforcement and replacement of placeholder values."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from starloom.functions import parsing
from starloom.functions.expressions import sql_in, quoted

# Placeholder strings that sources use for suppressed values.
PLACEHOLDERS = ("Not Available", "N/A", "")

# Logical type names accepted in configuration in addition to Spark SQL types.
TYPE_ALIASES = {
    "int": "bigint",
    "float": "double",
    "str": "string",
    "bool": "boolean",
    "datetime": "timestamp_ntz",
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names, replacing spaces and hyphens with underscores."""
    names = [re.sub("[ -]", "_", name.strip().lower()) for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}.")
    return df.toDF(*names)


def enforce_types(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns. Unparseable values become null; missing columns are skipped."""
    return df.withColumns(
        {
            field.name: _convert(field, TYPE_ALIASES.get(target_type, target_type))
            for field in df.schema
            if (target_type := column_types.get(field.name))
        }
    )


def _convert(field: StructField, sql_type: str) -> Column:
    column = F.col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        match DataType.fromDDL(sql_type):
            case IntegralType():
                return parsing.to_whole_number(column, sql_type)
            case DecimalType():
                return parsing.to_decimal(column, sql_type)
            case FractionalType():
                return parsing.to_number(column).cast(sql_type)
            case DateType():
                return parsing.to_date(column)
            case TimestampNTZType():
                return parsing.to_timestamp(column)
            case BooleanType():
                return parsing.to_boolean(column)
    return column.try_cast(sql_type)


def null_placeholders(
    df: DataFrame, columns: Iterable[str], placeholders: Iterable[str] = PLACEHOLDERS
) -> DataFrame:
    """Replace placeholder values with null in the given string columns."""
    placeholders = list(placeholders)
    return df.withColumns(
        {
            name: F.expr(
                f"if({sql_in(quoted(name), placeholders)}, NULL, {quoted(name)})"
            )
            for name in columns
        }
    )
