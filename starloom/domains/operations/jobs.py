"""Background job state derived from job events. Jobs are keyed by service and ``job_id``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from starloom.domains.operations.events import EVENT_ORDER
from starloom.functions.expressions import literal, alias_columns, sql_in
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.selection import last_per_key

JOB_KEY = ("service_name", "job_id")
JOB_EVENTS = ("queued", "started", "validating", "completed", "failed")
IS_JOB_EVENT = (
    f"kind = 'job' AND job_id IS NOT NULL AND {sql_in('job_event', JOB_EVENTS)}"
)
JOB_STATUS = "if(job_event = 'started', 'processing', job_event)"
MAX_IDLE_MINUTES = 30
THROUGHPUT_WINDOW = timedelta(hours=1)


def get_job_events(log: DataFrame) -> DataFrame:
    """Return recognized job events that have a ``job_id``, adding the resulting ``job_status``."""
    return log.where(IS_JOB_EVENT).select("*", *alias_columns(job_status=JOB_STATUS))


def queue_metrics(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return queued and running job counts per service, with last-hour throughput and durations."""
    events = get_job_events(log).where(
        f"job_event != 'validating' AND event_time <= {literal(as_of)}"
    )
    status_counts = (
        last_per_key(events, JOB_KEY, EVENT_ORDER)
        .groupBy("service_name")
        .agg(
            *alias_columns(
                queue_depth="count_if(job_status = 'queued')",
                jobs_processing="count_if(job_status = 'processing')",
            )
        )
    )
    return with_throughput(status_counts, get_recent_terminal_events(events, as_of))


def get_recent_terminal_events(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the last hour's distinct completions and failures, with durations for completions."""
    return (
        events.where("job_event IN ('completed', 'failed')")
        .where(f"event_time >= {literal(as_of - THROUGHPUT_WINDOW)}")
        .selectExpr(
            "service_name",
            *EVENT_ORDER,
            "job_event",
            "if(job_event = 'completed' AND duration_ms > 0, duration_ms, NULL) AS duration_ms",
        )
        .distinct()
    )


def with_throughput(status_counts: DataFrame, terminal_events: DataFrame) -> DataFrame:
    """Add counts and duration metrics from ``get_recent_terminal_events`` to each service's row."""
    throughput = terminal_events.groupBy("service_name").agg(
        *alias_columns(
            completed_1h="count_if(job_event = 'completed')",
            failed_1h="count_if(job_event = 'failed')",
            avg_processing_ms="avg(duration_ms)",
        )
    )
    service_key = ["service_name"]
    p95_durations = exact_quantiles(
        terminal_events, "duration_ms", {"p95_processing_ms": 0.95}, service_key
    )
    return (
        status_counts.join(throughput, service_key, "left")
        .join(p95_durations, service_key, "left")
        .fillna(0)
    )


def stuck_jobs(
    log: DataFrame, as_of: datetime, max_idle_minutes: int = MAX_IDLE_MINUTES
) -> DataFrame:
    """Return processing or validating jobs with no update for more than ``max_idle_minutes``."""
    events = get_job_events(log).where(f"event_time <= {literal(as_of)}")
    return (
        last_per_key(events, JOB_KEY, EVENT_ORDER)
        .where("job_status IN ('processing', 'validating')")
        .where(f"event_time < {literal(as_of - timedelta(minutes=max_idle_minutes))}")
        .selectExpr(
            *JOB_KEY,
            "job_status",
            "event_time AS updated_at",
            "engine_name",
            f"({literal(as_of)} - event_time) div INTERVAL 1 MINUTE AS idle_minutes",
        )
    )
