"""Helpers for mixing SQL expression strings with ``Column`` objects.

Wherever the library accepts an ``Expression``, a string is parsed as a Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Return ``expression`` as a ``Column``."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Return each expression as a column aliased to its keyword, for ``select`` and ``agg``."""
    return [
        (
            F.expr(f"{value} AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Datetimes become ``timestamp_ntz`` literals."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value}')"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case Mapping():
            return f"map({_format_literals(part for entry in value.items() for part in entry)})"
        case list() | tuple():
            return f"array({_format_literals(value)})"
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def sql_in(expression: str, values: Iterable[object]) -> str:
    """Return a SQL ``IN`` predicate for ``expression``, or ``false`` if ``values`` is empty."""
    literals = _format_literals(values)
    return f"{expression} IN ({literals})" if literals else "false"


def struct_of(fields: Mapping[str, str]) -> str:
    """Return SQL for a struct of named SQL expressions."""
    return f"struct({', '.join(f'{sql} AS {quoted(name)}' for name, sql in fields.items())})"


def _format_literals(values: Iterable[object]) -> str:
    return ", ".join(map(literal, values))
