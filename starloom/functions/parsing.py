"""Strict parsers for numbers, dates and booleans stored as strings. Invalid input becomes null.

Spark's casts are lenient: they accept ``NaN``, ``1d`` or ``2024-1``. Each parser therefore checks
the format first and casts only matching values, which also avoids the cost of a failed cast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.expressions import Expression, as_column
from starloom.functions.text import strip

INTEGER_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
# Fast path: most numeric strings need neither trimming nor an overflow check.
PLAIN_NUMBER_PATTERN = r"-?\d{1,18}+\.?\d*+"
YEAR_PATTERN = r"(?!0000)\d{4}"
ISO_DATE_PATTERN = rf"{YEAR_PATTERN}-\d\d-\d\d"

# Release date formats used in store listings, each mapped to the regex that validates it.
RELEASE_DATE_FORMATS = {
    "MMM d, yyyy": rf"[A-Z][a-z][a-z] \d\d?, {YEAR_PATTERN}",
    "d MMM, yyyy": rf"\d\d? [A-Z][a-z][a-z], {YEAR_PATTERN}",
    "yyyy-MM-dd": ISO_DATE_PATTERN,
    "MMMM d, yyyy": rf"[A-Z][a-z]+ \d\d?, {YEAR_PATTERN}",
}


def matches(col: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return col.rlike(rf"\A{pattern}\z")


def _read(col: Column, pattern: str, sql_type: str) -> Column:
    return F.when(matches(col, pattern), col.try_cast(sql_type))


def to_number(col: Expression) -> Column:
    """Parse a numeric string as a finite double, ignoring surrounding whitespace."""
    col = as_column(col)
    number = _read(strip(col), NUMBER_PATTERN, "double")
    return _read(col, PLAIN_NUMBER_PATTERN, "double").when(
        F.abs(number) < math.inf, number
    )


def to_decimal(col: Expression, decimal_type: str) -> Column:
    """Read a decimal numeral exactly, as a type such as ``decimal(18,2)``."""
    return _read(strip(col), NUMBER_PATTERN, decimal_type)


def to_integer(col: Expression, integer_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits in ``integer_type``."""
    return _read(strip(col), INTEGER_PATTERN, integer_type)


def to_whole_number(col: Expression, integer_type: str = "bigint") -> Column:
    """Like ``to_integer``, but also accept values with a zero fractional part, such as ``12.0``."""
    number = to_decimal(col, "decimal(38,18)")
    return to_integer(col, integer_type).when(
        number % 1 == 0, number.try_cast(integer_type)
    )


def to_boolean(col: Expression) -> Column:
    """Parse true/false, t/f, yes/no, y/n or 1/0 as a boolean, ignoring case."""
    return strip(col).try_cast("boolean")


def to_date(col: Expression) -> Column:
    """Parse a valid date formatted exactly as ``yyyy-MM-dd``."""
    return _read(as_column(col), ISO_DATE_PATTERN, "date")


def to_hour(col: Expression) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-ddTHH``."""
    return _read(as_column(col), rf"{ISO_DATE_PATTERN}T\d\d", "timestamp_ntz")


def to_minute(col: Expression) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-ddTHH:mmZ``."""
    col = as_column(col)
    timestamp = F.rtrim(col, F.lit("Z")).try_cast("timestamp_ntz")
    return F.when(matches(col, rf"{ISO_DATE_PATTERN}T\d\d:\d\dZ"), timestamp)


def to_timestamp(col: Expression) -> Column:
    """Parse an ISO date with an optional time, keeping local time and ignoring any UTC offset."""
    without_offset = F.regexp_replace(
        strip(col), r"(:[\d.]++)(?:Z|[+-]\d\d:?\d\d)\z", "$1"
    )
    return _read(
        without_offset, rf"{ISO_DATE_PATTERN}(?:[T ][\d:.]++)?", "timestamp_ntz"
    )


def to_release_date(col: Expression) -> Column:
    """Parse a date in any of ``RELEASE_DATE_FORMATS``, ignoring surrounding whitespace."""
    trimmed = strip(col)
    return F.coalesce(
        *(
            F.when(matches(trimmed, pattern), F.try_to_date(trimmed, date_format))
            for date_format, pattern in RELEASE_DATE_FORMATS.items()
        )
    )
