"""Calendar and fiscal dimensions. Their size is bounded by the date range, not the data volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns
from starloom.functions.keys import date_key

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)
FIRST_PEAK_HOUR = 14
LAST_PEAK_HOUR = 19


def is_weekend(timestamp: str) -> str:
    """Return a SQL predicate for whether a date or timestamp falls on a Saturday or Sunday."""
    return f"weekday({timestamp}) >= 5"


def is_peak_hour(timestamp: str) -> str:
    """Return a SQL predicate for whether a timestamp falls in the afternoon peak hours."""
    return f"hour({timestamp}) BETWEEN {FIRST_PEAK_HOUR} AND {LAST_PEAK_HOUR}"


def _day_attributes(date_expr: str) -> list[Column]:
    """Return the calendar attribute columns for a date. Weeks are ISO weeks and Monday is day 0."""
    return alias_columns(
        year=f"year({date_expr})",
        quarter=f"quarter({date_expr})",
        month=f"month({date_expr})",
        month_name=f"date_format({date_expr}, 'MMMM')",
        week=f"weekofyear({date_expr})",
        day_of_month=f"day({date_expr})",
        day_of_week=f"weekday({date_expr})",
        day_name=f"date_format({date_expr}, 'EEEE')",
        is_weekend=is_weekend(date_expr),
    )


def build_calendar_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per day from ``start`` to ``end`` inclusive, keyed by ``yyyyMMdd``."""
    days = spark.range((end - start).days + 1, numPartitions=1).selectExpr(
        f"date_add({literal(start)}, int(id)) AS full_date"
    )
    boundary_flags = {
        f"is_{period}_{boundary}": f"trunc({date_expr}, '{period}') = {date_expr}"
        for period in ("month", "quarter", "year")
        for boundary, date_expr in (("start", "full_date"), ("end", "full_date + 1"))
    }
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        *_day_attributes("full_date"),
        *alias_columns(**boundary_flags),
    )


def _select_distinct_non_null(rows: DataFrame, expr: str, alias: str) -> DataFrame:
    return rows.selectExpr(f"{expr} AS {alias}").dropna().distinct()


def observed_hours(rows: DataFrame, hour_expr: str) -> DataFrame:
    """Return one row per distinct ``hour_expr`` (a whole-hour timestamp), as ``period_start``."""
    return _select_distinct_non_null(rows, hour_expr, "period_start").select(
        "period_start",
        *alias_columns(
            full_date="date(period_start)",
            hour="hour(period_start)",
            is_peak_hour=is_peak_hour("period_start"),
        ),
        *_day_attributes("date(period_start)"),
    )


def observed_days(rows: DataFrame, date_expr: str) -> DataFrame:
    """Return one row per distinct date in the data, as ``full_date``."""
    return _select_distinct_non_null(rows, date_expr, "full_date").select(
        "full_date", *_day_attributes("full_date")
    )


def observed_months(rows: DataFrame, date_expr: str) -> DataFrame:
    """Return one row per distinct month of ``date_expr``, with a label such as ``2024-03``."""
    return _select_distinct_non_null(
        rows, f"trunc({date_expr}, 'month')", "first_day"
    ).select(
        *alias_columns(
            year_month="date_format(first_day, 'yyyy-MM')",
            year="year(first_day)",
            quarter="quarter(first_day)",
            month="month(first_day)",
        )
    )


def observed_years(rows: DataFrame, year: str) -> DataFrame:
    """Return one row per distinct ``year`` in the data, with its decade."""
    return _select_distinct_non_null(rows, year, "year").withColumn(
        "decade", F.expr("year - pmod(year, 10)")
    )


def with_period_id(
    periods: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a sequential id starting at 1. Calendars are small enough to sort in one partition."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return periods.select(row_number.cast("bigint").alias(id_column), "*")


def fiscal_dimension(rows: DataFrame, year: str) -> DataFrame:
    """Return five rows for each fiscal ``year`` in the data: the year (FY) and its quarters."""
    periods = _select_distinct_non_null(rows, year, "fiscal_year").selectExpr(
        "fiscal_year", "explode(array('FY', 'Q1', 'Q2', 'Q3', 'Q4')) AS fiscal_period"
    )
    label = F.expr("concat('FY', fiscal_year, replace(fiscal_period, 'FY'))")
    labelled = periods.withColumn("period_label", label)
    return with_period_id(labelled, "date_id", ["fiscal_year", "fiscal_period"])
