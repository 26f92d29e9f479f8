"""Predefined queries that stream an extract to completion and return the stored result."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.domains.energy.upkeep import GridAggregates
from starloom.session import scratch_path
from starloom.sources.extracts import EXTRACTS_AS_OF, stream_extract
from starloom.streaming import grid, intake, monitors, watchdog


def _run_available_now(
    spark: SparkSession,
    data_dir: str,
    extract_name: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> str:
    """Run a streaming query over all available data and return its output directory."""
    output = scratch_path(spark, "stream")
    start_query(
        stream_extract(spark, data_dir, extract_name), output
    ).awaitTermination()
    return output


def stream_sli_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability, error rate and latency percentiles per service and 5-minute window."""
    output = _run_available_now(
        spark, data_dir, "service_log", monitors.start_sli_windows
    )
    return monitors.sli_windows(spark, output).current().drop("latencies")


def stream_sli_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly SLIs per service, rolled up from the stored 5-minute counts and sketches."""
    output = _run_available_now(
        spark, data_dir, "service_log", monitors.start_sli_windows
    )
    return monitors.roll_up_indicators(
        monitors.sli_windows(spark, output).current(), 3600
    )


def stream_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute sliding windows in which a service logged ten or more errors."""
    output = _run_available_now(
        spark, data_dir, "service_log", monitors.start_error_alerts
    )
    return monitors.error_alerts(spark, output).current()


def stream_job_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every job."""
    output = _run_available_now(
        spark, data_dir, "service_log", monitors.start_job_tracker
    )
    return monitors.job_states(spark, output).current().drop("last_event_id")


def _run_watchdog(spark: SparkSession, data_dir: str) -> watchdog.Watchdog:
    """Run the watchdog over the log, then advance its clock to ``EXTRACTS_AS_OF`` and rerun it."""
    start_query = partial(watchdog.start_watchdog, until=EXTRACTS_AS_OF)
    output = _run_available_now(spark, data_dir, "service_log", start_query)
    watchdog.advance_clock(spark, output, EXTRACTS_AS_OF)
    start_query(
        stream_extract(spark, data_dir, "service_log"), output
    ).awaitTermination()
    return watchdog.Watchdog(spark, output)


def stream_job_watchdog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts for running jobs idle for over 30 minutes, with any resolving event."""
    return _run_watchdog(spark, data_dir).alerts.current()


def stream_queue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchdog's queue depth, running job count and last-hour throughput."""
    return _run_watchdog(spark, data_dir).metrics.current()


def stream_grid_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of every grid reading."""
    output = _run_available_now(
        spark, data_dir, "grid_readings", grid.start_grid_upsert
    )
    return grid.current_readings(spark, output).current()


def _grid_aggregates(spark: SparkSession, data_dir: str) -> GridAggregates:
    output = _run_available_now(
        spark, data_dir, "grid_readings", grid.start_grid_aggregates
    )
    return GridAggregates(spark, output)


def stream_daily_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation per balancing authority, day and fuel category, with revisions applied."""
    return _grid_aggregates(spark, data_dir).daily_generation.report()


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per balancing authority and hour of day, with revisions applied."""
    return _grid_aggregates(spark, data_dir).hourly_demand.report()


def stream_response_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of usable and quarantined responses per feed, day and outcome."""
    output = _run_available_now(spark, data_dir, "api_responses", intake.start_intake)
    return intake.intake_summary(intake.read_stored_responses(spark, output))
