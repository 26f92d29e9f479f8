"""Service log event helpers. Redelivered events can appear as exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.expressions import literal

EVENT_ORDER = ("event_time", "event_id")
IS_SERVER_ERROR = "http_status >= 500"
ERROR_TYPE = "ifnull(error_type, 'unknown')"


def filter_events_by_kind(log: DataFrame, kind: str) -> DataFrame:
    """Return events of the given kind, including duplicates."""
    return log.where(f"kind = {literal(kind)}")


def get_distinct_events(log: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Return deduplicated events of the given kind with their service, time, ID and ``columns``."""
    return (
        filter_events_by_kind(log, kind)
        .select("service_name", *EVENT_ORDER, *columns)
        .distinct()
    )
