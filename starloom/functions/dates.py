"""Fiscal periods and epoch conversions, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fiscal year starts on 1 October, three months ahead of the calendar year.
FISCAL_LEAD_MONTHS = 3
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def fiscal_year(date_col: str) -> Column:
    """Return the fiscal year: the calendar year, plus 1 for October to December."""
    return F.expr(f"year(add_months({date_col}, {FISCAL_LEAD_MONTHS}))")


def fiscal_quarter(date_col: str) -> Column:
    """Return the fiscal quarter, where Q1 is October to December."""
    return F.expr(f"quarter(add_months({date_col}, {FISCAL_LEAD_MONTHS}))")


def utc_day(epoch_col: str, ticks_per_second: int = 1) -> Column:
    """Convert a Unix timestamp, in seconds or a finer unit, to a UTC date."""
    epoch_days = f"floor(double({epoch_col}) / {SECONDS_PER_DAY * ticks_per_second})"
    return F.expr(f"date_from_unix_date(try_cast({epoch_days} AS int))")


def epoch_hours(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` to whole hours since the Unix epoch."""
    return F.expr(f"unix_date(date({timestamp_col})) * 24L + hour({timestamp_col})")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    seconds = (
        f"CAST({timestamp_col} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS decimal(18,6))"
    )
    return F.expr(f"bigint({seconds} * {MICROS_PER_SECOND})")


def from_epoch_micros(micros: int) -> datetime:
    """Convert an ``epoch_micros`` value back to a naive datetime."""
    return datetime(1970, 1, 1) + timedelta(microseconds=micros)


def period_start(timestamp_col: str, period_seconds: int) -> Column:
    """Round a ``timestamp_ntz`` down to a multiple of ``period_seconds`` since the Unix epoch."""
    offset_micros = F.pmod(
        epoch_micros(timestamp_col), F.lit(period_seconds * MICROS_PER_SECOND)
    )
    return F.col(timestamp_col) - F.expr("INTERVAL '0.000001' SECOND") * offset_micros
