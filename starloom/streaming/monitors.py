"""Streaming monitors over a service log: SLIs, error spikes and job state.

Each monitor merges a batch into the affected table rows, so late events are included and nothing
accumulates in Spark's state store. Pass ``max_lateness``, such as "6 hours", only when results
should become final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom import files
from starloom.domains.operations.events import (
    ERROR_TYPE,
    EVENT_ORDER,
    IS_SERVER_ERROR,
    filter_events_by_kind,
)
from starloom.domains.operations.jobs import JOB_KEY, get_job_events
from starloom.domains.operations.objectives import LATENCY_QUANTILES
from starloom.domains.operations.spikes import SPIKE_THRESHOLD, SPIKE_WINDOW_SECONDS
from starloom.functions.dates import period_start
from starloom.functions.expressions import literal, alias_columns
from starloom.functions.numbers import percent
from starloom.session import stage
from starloom.sources.changelog import ChangeLogTable
from starloom.streaming.folding import (
    merge_partial_aggregates,
    start_incremental_aggregation,
)

SERVICE_WINDOW = ("service_name", "window_start")
WINDOW_DAY = "date(window_start)"
SLI_WINDOW_SECONDS = 300
SPIKE_SLIDE_SECONDS = 10
# A KLL sketch is exact for up to SKETCH_SIZE values. Beyond that it takes about 25 KB and has a
# rank error of at most about 0.3%.
SKETCH_SIZE = 1024

SLI_SCHEMA = """
    service_name string, window_start timestamp_ntz, requests bigint, errors bigint,
    error_rate_pct double, availability_pct double, p50_ms double, p95_ms double, p99_ms double,
    latencies binary"""
COUNT_SCHEMA = (
    "service_name string, window_start timestamp_ntz, error_type string, count bigint"
)
ALERT_SCHEMA = """
    service_name string, window_start timestamp_ntz, error_count bigint, top_error_type string,
    top_type_count bigint"""
JOB_SCHEMA = """
    service_name string, job_id string, job_status string, updated_at timestamp_ntz,
    engine_name string, first_seen_at timestamp_ntz, attempts bigint, last_event_id bigint"""
SLI_MERGES = {
    "requests": "sum(requests)",
    "errors": "sum(errors)",
    "latencies": f"kll_merge_agg_double(latencies, {SKETCH_SIZE})",
}


def sli_windows(spark: SparkSession, output: str) -> ChangeLogTable:
    """Open the table of SLIs per service and window. Each row includes a ``latencies`` sketch."""
    path = files.join(output, "sli_windows")
    return ChangeLogTable(
        spark, path, SERVICE_WINDOW, SLI_SCHEMA, WINDOW_DAY, SERVICE_WINDOW
    )


def error_alerts(spark: SparkSession, output: str) -> ChangeLogTable:
    """Open the table of windows in which a service reached the error threshold."""
    path = files.join(output, "error_alerts")
    return ChangeLogTable(spark, path, SERVICE_WINDOW, ALERT_SCHEMA, WINDOW_DAY)


def job_states(spark: SparkSession, output: str) -> ChangeLogTable:
    """Open the table that holds the current state of every job."""
    return ChangeLogTable(
        spark, files.join(output, "job_states"), JOB_KEY, JOB_SCHEMA, index=JOB_KEY
    )


def roll_up_indicators(windows: DataFrame, period_seconds: int) -> DataFrame:
    """Roll up stored SLI windows into longer periods without rereading the source log."""
    period = alias_columns(period_start=period_start("window_start", period_seconds))
    totals = windows.groupBy("service_name", *period).agg(*alias_columns(**SLI_MERGES))
    return _with_indicators(totals).drop("latencies")


def start_sli_windows(
    log: DataFrame,
    output: str,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain availability, error rate and latency percentiles per service and window."""
    table = sli_windows(log.sparkSession, output)
    window = alias_columns(window_start=period_start("event_time", SLI_WINDOW_SECONDS))
    agg_exprs = alias_columns(
        requests="count(*)",
        errors=f"count_if({IS_SERVER_ERROR})",
        latencies=f"kll_sketch_agg_double(duration_ms, {SKETCH_SIZE})",
    )

    def merge_batch(requests: DataFrame, label: str) -> None:
        partials = table.meet(requests.groupBy("service_name", *window).agg(*agg_exprs))
        windows = _with_indicators(
            merge_partial_aggregates(table, partials, **SLI_MERGES)
        )
        table.commit(label, windows, expected_rows=partials.size)

    requests = _select_event_columns(
        filter_events_by_kind(log, "request"), "http_status", "duration_ms"
    )
    return start_incremental_aggregation(
        requests, merge_batch, output, interval, max_lateness
    )


def start_error_alerts(
    log: DataFrame,
    output: str,
    interval: str | None = None,
    max_lateness: str | None = None,
    threshold: int = SPIKE_THRESHOLD,
) -> StreamingQuery:
    """Alert on one-minute sliding windows in which a service logged at least ``threshold`` errors.

    Errors are counted per window and type. Each batch updates only the affected windows.
    """
    spark = log.sparkSession
    path = files.join(output, "error_counts")
    keys = [*SERVICE_WINDOW, "error_type"]
    counts = ChangeLogTable(spark, path, keys, COUNT_SCHEMA, WINDOW_DAY, SERVICE_WINDOW)
    alerts = error_alerts(spark, output)
    bucket_cols = alias_columns(
        step=period_start("event_time", SPIKE_SLIDE_SECONDS), error_type=ERROR_TYPE
    )
    offsets = literal(list(range(0, SPIKE_WINDOW_SECONDS, SPIKE_SLIDE_SECONDS)))
    window_starts = (
        f"explode(transform({offsets}, back -> step - INTERVAL 1 SECOND * back))"
    )

    def merge_batch(errors: DataFrame, label: str) -> None:
        bucket_counts = errors.groupBy("service_name", *bucket_cols).count()
        windows = bucket_counts.select(
            "*", *alias_columns(window_start=window_starts)
        ).drop("step")
        partials = counts.meet(windows, SERVICE_WINDOW)
        merged_counts = stage(
            merge_partial_aggregates(counts, partials, count="sum(count)")
        )
        window_totals = merged_counts.groupBy(*SERVICE_WINDOW).agg(
            *alias_columns(
                error_count="sum(count)",
                top_error_type="min(struct(-count, error_type)).error_type",
                top_type_count="max(count)",
            )
        )
        # Commit the counts last, because the alerts are derived from the counts before this batch.
        alerts.commit(label, window_totals.where(f"error_count >= {threshold}"))
        counts.commit(label, merged_counts, expected_rows=partials.size)

    errors = _select_event_columns(filter_events_by_kind(log, "error"), "error_type")
    return start_incremental_aggregation(
        errors, merge_batch, output, interval, max_lateness
    )


def start_job_tracker(
    log: DataFrame,
    output: str,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain each job's latest state. Out-of-order events never overwrite newer state."""
    table = job_states(log.sparkSession, output)
    latest_cols = ("updated_at", "last_event_id", "job_status", "engine_name")
    merge_exprs = {
        name: f"max(struct({', '.join(latest_cols)})).{name}" for name in latest_cols
    }
    merge_exprs |= {"first_seen_at": "min(first_seen_at)", "attempts": "sum(attempts)"}
    state_cols = alias_columns(
        updated_at="event_time",
        last_event_id="event_id",
        first_seen_at="event_time",
        attempts="bigint(job_status = 'processing')",
    )

    def merge_batch(events: DataFrame, label: str) -> None:
        states = events.select(*JOB_KEY, "job_status", "engine_name", *state_cols)
        partials = table.meet(
            states.groupBy(*JOB_KEY).agg(*alias_columns(**merge_exprs))
        )
        table.commit(
            label,
            merge_partial_aggregates(table, partials, **merge_exprs),
            expected_rows=partials.size,
        )

    events = _select_event_columns(
        get_job_events(log), "job_id", "job_status", "engine_name"
    )
    return start_incremental_aggregation(
        events, merge_batch, output, interval, max_lateness
    )


def _select_event_columns(events: DataFrame, *columns: str) -> DataFrame:
    return events.select("service_name", *EVENT_ORDER, *columns)


def _with_indicators(totals: DataFrame) -> DataFrame:
    """Add error rate and availability from the counts, and latency percentiles from the sketch."""
    error_rate = percent("errors", "requests")
    percentiles = {
        name: f"""if(kll_sketch_get_n_double(latencies) > 0,
            kll_sketch_get_quantile_double(latencies, {rank}D), 0)"""
        for name, rank in LATENCY_QUANTILES.items()
    }
    rates = alias_columns(
        error_rate_pct=error_rate, availability_pct=f"100 - {error_rate}"
    )
    return totals.select("*", *rates, *alias_columns(**percentiles))
