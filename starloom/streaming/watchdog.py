"""Job watchdog that alerts on stalled jobs and maintains queue metrics.

Timers in Spark's state store fire when a running job times out, and are removed when it finishes.
An activity table stores the first and last event per job and period, where a period is as long as
the idle timeout. Only a period's last event can start a gap that long, and only its first can end
one. Each batch uses those rows to re-evaluate jobs with new events or expired timers, so late
events are applied and can retract an alert, and duplicates have no effect.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom import files
from starloom.domains.operations import jobs
from starloom.domains.operations.jobs import JOB_KEY
from starloom.functions.dates import epoch_micros, from_epoch_micros, period_start
from starloom.functions.expressions import literal, alias_columns, sql_in
from starloom.operators.history import scd1_changes, with_content_hash
from starloom.operators.selection import union_by_name
from starloom.session import run_concurrently, scratch_scope, stage
from starloom.sources.changelog import ChangeLogTable
from starloom.streaming.folding import EVENT_HOUR, EVENT_KEY, event_hour
from starloom.streaming.sinks import start_update_stream
from starloom.streaming.timers import detect_timed_out_keys

RUNNING_EVENTS = ("started", "validating")
# Maps each queue metric to the job state it counts, given by the latest non-validation event.
QUEUE_STATES = {"queue_depth": "queued", "jobs_processing": "started"}
TICKS = "ticks"

_EVENT = "struct<event_time timestamp_ntz, event_id bigint, job_event string, engine_name string>"
ACTIVITY_SCHEMA = f"""
    service_name string, job_id string, period timestamp_ntz,
    first_event {_EVENT}, last_event {_EVENT}, queue_event {_EVENT}"""
ALERT_SCHEMA = """
    service_name string, job_id string, event_id bigint, job_status string, engine_name string,
    alert_at timestamp_ntz, resolved_at timestamp_ntz, resolved_by string"""
FINISH_SCHEMA = """
    event_time timestamp_ntz, event_id bigint, service_name string, job_event string,
    duration_ms double"""
METRICS_SCHEMA = """
    service_name string, queue_depth bigint, jobs_processing bigint, completed_1h bigint,
    failed_1h bigint, avg_processing_ms double, p95_processing_ms double"""


def start_watchdog(
    log: DataFrame,
    output: str,
    interval: str | None = None,
    until: datetime | None = None,
    max_idle_minutes: int = jobs.MAX_IDLE_MINUTES,
) -> StreamingQuery:
    """Alert on running jobs that exceed the idle timeout, and maintain the queue metrics.

    The stream's clock is the latest timestamp from any event or ``advance_clock`` call. Events
    after ``until`` are ignored. ``max_idle_minutes`` must not change for a given output directory.
    """
    spark = log.sparkSession
    idle_timeout = timedelta(minutes=max_idle_minutes)
    events = log.select(
        "service_name",
        *alias_columns(job_id=f"if({jobs.IS_JOB_EVENT}, job_id, NULL)"),
        *EVENT_KEY,
        "job_event",
        "engine_name",
        "duration_ms",
    )
    ticks = spark.readStream.schema("event_time timestamp_ntz")
    events = union_by_name(
        [events, ticks.json(files.join(output, TICKS, "*.json"), multiLine=True)]
    )
    if until is not None:
        events = events.where(f"event_time <= {literal(until)}")
    timed_out = detect_timed_out_keys(
        events, JOB_KEY, sql_in("job_event", RUNNING_EVENTS), idle_timeout
    )
    watchdog = Watchdog(spark, output, idle_timeout)
    return start_update_stream(
        union_by_name([events, timed_out]), watchdog.handle, output, interval
    )


def advance_clock(spark: SparkSession, output: str, timestamp: datetime) -> None:
    """Advance the clock of the watchdog in ``output`` to ``timestamp``, even if its log is idle."""
    tick_path = files.join(output, TICKS, f"{uuid.uuid4().hex}.json")
    files.publish_json(spark, tick_path, {"event_time": timestamp.isoformat()})


class Watchdog:
    """Maintains the ``alerts`` and queue ``metrics`` tables and their supporting state tables.

    An alert is open while its ``resolved_at`` is null.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        idle_timeout: timedelta = timedelta(minutes=jobs.MAX_IDLE_MINUTES),
    ):
        def open_table(name: str, *args: object, **kwargs: object) -> ChangeLogTable:
            return ChangeLogTable(spark, files.join(output, name), *args, **kwargs)

        self.spark = spark
        self._limit_seconds = idle_timeout // timedelta(seconds=1)
        self.alerts = open_table(
            "alerts", [*JOB_KEY, "event_id"], ALERT_SCHEMA, index=JOB_KEY
        )
        self.metrics = open_table("queue_metrics", ["service_name"], METRICS_SCHEMA)
        self.activity = open_table(
            "activity", [*JOB_KEY, "period"], ACTIVITY_SCHEMA, index=JOB_KEY
        )
        self.finishes = open_table("finishes", EVENT_KEY, FINISH_SCHEMA, EVENT_HOUR)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of events and timed-out jobs (rows with a null ``event_time``).

        The activity table is committed last, so a batch replayed after a restart reads the same
        history and skips the tables it has already committed to.
        """
        label = str(batch_id)
        prev_progress = self.activity.head.progress
        observation = Observation()
        batch_metrics = alias_columns(
            clock=F.greatest(
                F.max(epoch_micros("event_time")), F.lit(prev_progress.get("clock"))
            ),
            events="count(event_time)",
            size="count(job_id)",
        )
        with scratch_scope(self.spark):
            # Timers advance only if the batch is evaluated, so materialize it before any return.
            job_rows = batch.observe(observation, *batch_metrics).where(
                "job_id IS NOT NULL"
            )
            job_rows = stage(job_rows, session=self.spark)
            micros, event_count, row_count = (
                observation.get[name] for name in ("clock", "events", "size")
            )
            if label == self.activity.head.label or not (event_count or row_count):
                return
            clock = from_epoch_micros(micros)
            activity = stage(self._activity_with(job_rows))

            def update_alerts() -> None:
                self.alerts.commit(
                    label, self._alert_changes(activity, clock), expected_rows=row_count
                )

            def update_metrics() -> None:
                if event_count:
                    self.finishes.commit(
                        label, jobs.get_recent_terminal_events(job_rows, clock)
                    )
                    self.metrics.commit(label, self._metric_changes(activity, clock))

            run_concurrently(self.spark, [update_alerts, update_metrics])
            if event_count:
                updated = activity.where("has_moved")
                progress = {"clock": micros}
                self.activity.commit(
                    label, updated, progress=progress, expected_rows=row_count
                )

    def _activity_with(self, job_rows: DataFrame) -> DataFrame:
        """Return all activity periods for the jobs in a batch, with its events merged in."""
        event_struct = "struct(event_time, event_id, job_event, engine_name)"
        incoming = job_rows.where("event_time IS NOT NULL").select(
            *JOB_KEY,
            *alias_columns(
                period=period_start("event_time", self._limit_seconds),
                first_event=event_struct,
                last_event=event_struct,
                queue_event=f"if(job_event != 'validating', {event_struct}, NULL)",
                has_moved="true",
            ),
        )
        stored = self.activity.current(matching=job_rows.select(*JOB_KEY))
        periods = union_by_name(
            [incoming, stored.withColumn("stored_event", stored["queue_event"])]
        )
        return periods.groupBy(*self.activity.keys).agg(
            *alias_columns(
                first_event="min(first_event)",
                last_event="max(last_event)",
                queue_event="max(queue_event)",
                stored_event="max(stored_event)",
                has_moved="bool_or(has_moved)",
            )
        )

    def _alert_changes(self, activity: DataFrame, clock: datetime) -> DataFrame:
        """Return the alerts that are raised, resolved or retracted."""
        deadlines = activity.select(
            *JOB_KEY,
            "last_event.*",
            *alias_columns(
                alert_at=f"last_event.event_time + INTERVAL {self._limit_seconds} SECONDS",
                next=f"lead(first_event) OVER (PARTITION BY {', '.join(JOB_KEY)} ORDER BY period)",
            ),
        )
        overdue = deadlines.where(sql_in("job_event", RUNNING_EVENTS)).where(
            f"alert_at < ifnull(next.event_time, {literal(clock)})"
        )
        stored = self.alerts.current(matching=activity.select(*JOB_KEY))
        status_cols = alias_columns(
            job_status=jobs.JOB_STATUS,
            resolved_at="next.event_time",
            resolved_by="next.job_event",
        )
        recomputed = overdue.select("*", *status_cols).select(*stored.columns)
        hashed = (
            with_content_hash(alerts, alerts.columns) for alerts in (recomputed, stored)
        )
        return scd1_changes(*hashed, self.alerts.keys)

    def _metric_changes(self, activity: DataFrame, clock: datetime) -> DataFrame:
        """Return changed metrics after applying state deltas and recomputing hourly throughput."""
        states = activity.groupBy(*JOB_KEY).agg(
            *alias_columns(
                now="max(queue_event).job_event", before="max(stored_event).job_event"
            )
        )
        delta_exprs = {
            name: f"int(now = '{event}') - int(before <=> '{event}')"
            for name, event in QUEUE_STATES.items()
        }
        deltas = states.where("now IS NOT NULL").select(
            "service_name", *alias_columns(**delta_exprs)
        )
        stored = self.metrics.current()
        counts = deltas.union(stored.select(*deltas.columns)).groupBy("service_name")
        counts = counts.agg(
            *alias_columns(**{name: f"sum({name})" for name in QUEUE_STATES})
        )
        hours = map(event_hour, (clock - jobs.THROUGHPUT_WINDOW, clock))
        terminal_events = jobs.get_recent_terminal_events(
            self.finishes.current(hours), clock
        )
        return jobs.with_throughput(counts, terminal_events).subtract(stored)
