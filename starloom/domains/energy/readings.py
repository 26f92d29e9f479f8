"""Parse grid readings and deduplicate them to the latest revision."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starloom.functions.expressions import literal, alias_columns
from starloom.functions.parsing import to_hour, to_number
from starloom.operators.joins import lookup
from starloom.operators.selection import union_by_name

IS_DEMAND = "data_type = 'demand'"
IS_GENERATION = "data_type = 'generation'"
# Forecasts are stored in the same table but are not measurements.
IS_MEASURED = "data_type IN ('demand', 'generation')"
READING_KEY = ("ba_code", "data_type", "fueltype", "period_start")


def union_feeds(feeds: Mapping[str, DataFrame], authorities: DataFrame) -> DataFrame:
    """Union feeds keyed by ``data_type`` and join the authority attributes."""
    tagged_feeds = (
        feed.select("*", *alias_columns(data_type=literal(data_type)))
        for data_type, feed in feeds.items()
    )
    return lookup(union_by_name(tagged_feeds), authorities, ["ba_code"])


def parse_readings(readings: DataFrame) -> DataFrame:
    """Add ``period_start`` and ``value``, each null if its source text cannot be parsed."""
    return readings.withColumns(
        {"period_start": to_hour("period_text"), "value": to_number("value_text")}
    )


def get_latest_values(
    parsed_readings: DataFrame, keys: tuple[str, ...] = READING_KEY
) -> DataFrame:
    """Return the most recently fetched non-null value per key, breaking ties by highest value."""
    latest_expr = "max(struct(fetched_at, value))"
    return (
        parsed_readings.where("period_start IS NOT NULL AND value IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *alias_columns(
                value=f"{latest_expr}.value",
                fetched_at=f"{latest_expr}.fetched_at",
                first_fetched_at="min(fetched_at)",
            )
        )
    )


def summarize_authorities(readings: DataFrame) -> DataFrame:
    """Return each balancing authority's row count and alphabetically first name and region."""
    return (
        readings.groupBy("ba_code", "ba_name", "ba_region")
        .count()
        .groupBy("ba_code")
        .agg(
            *alias_columns(
                ba_name="min(ba_name)",
                ba_region="min(ba_region)",
                source_rows="sum(count)",
            )
        )
    )
