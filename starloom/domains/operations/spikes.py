"""Sliding-window error spike detection over the service log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.domains.operations.events import ERROR_TYPE, get_distinct_events
from starloom.functions.dates import MICROS_PER_SECOND, epoch_micros
from starloom.functions.expressions import alias_columns
from starloom.operators.intervals import min_covering_value
from starloom.operators.ordering import with_running_aggregates
from starloom.operators.reshape import unpivot_records

SPIKE_THRESHOLD = 10
SPIKE_WINDOW_SECONDS = 60


def detect_error_spikes(
    log: DataFrame,
    threshold: int = SPIKE_THRESHOLD,
    window_seconds: int = SPIKE_WINDOW_SECONDS,
) -> DataFrame:
    """Return error timestamps where a service's trailing window has at least ``threshold`` errors.

    Uses a sweep line: the count is a running sum of errors entering and leaving the window,
    sampled by a probe row at each error timestamp. Each error type's count is constant over an
    interval of probes, and the highest-count interval covering a probe gives its most frequent
    type. This avoids a self-join and distributes even a single burst across all tasks.
    """
    timeline = with_running_aggregates(
        _build_window_events(log, window_seconds * MICROS_PER_SECOND),
        groups=["service_name"],
        order=["at", "probe", "error_type"],
        sums={"error_count": "change", "slot": "probe"},
    )
    type_counts = with_running_aggregates(
        timeline.where("probe = 0").select(
            "service_name", "error_type", "at", "change", "slot"
        ),
        groups=["service_name", "error_type"],
        order=["at"],
        sums={"type_count": "change"},
        maxima={"start": "slot"},
    )
    type_intervals = type_counts.where("type_count > 0").selectExpr(
        "service_name",
        "start",
        "slot AS stop",
        "struct(-type_count AS rank, error_type) AS leader",
    )
    top_types = min_covering_value(
        type_intervals, ["service_name"], "start", "stop", "leader"
    )
    return (
        timeline.where(f"probe = 1 AND error_count >= {threshold}")
        .join(top_types, ["service_name", "slot"])
        .selectExpr(
            "service_name",
            "event_time AS spike_time",
            "error_count",
            "leader.error_type AS top_error_type",
            "-leader.rank AS top_type_count",
        )
        .distinct()
    )


def _build_window_events(log: DataFrame, window_micros: int) -> DataFrame:
    """Build window entry, probe and exit events for errors, with ``at`` in epoch microseconds."""
    error_counts = (
        get_distinct_events(log, "error", "error_type")
        .groupBy("service_name", "event_time", *alias_columns(error_type=ERROR_TYPE))
        .count()
        .withColumn("micros", epoch_micros("event_time"))
    )
    window_events = [
        {"at": "micros", "change": "count", "probe": "0"},
        {"at": "micros", "change": "0", "probe": "1"},
        {"at": f"micros + {window_micros} + 1", "change": "-count", "probe": "0"},
    ]
    return error_counts.select(
        "service_name", "event_time", "error_type", unpivot_records(window_events)
    )
