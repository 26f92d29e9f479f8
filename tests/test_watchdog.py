"""Tests for the job watchdog: inactivity timeouts, late events, state eviction and restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from starloom.domains.operations.jobs import stuck_jobs
from starloom.sources.changelog import ChangeLogTable
from starloom.sources.extracts import EXTRACTS_AS_OF, read_extract, stream_extract
from starloom.streaming import duckdb_sql
from starloom.streaming.watchdog import Watchdog, advance_clock, start_watchdog
from tests.compare import assert_matches_sql, collect_sorted_rows


def timestamp_at_minute(minute):
    return datetime(2025, 6, 30) + timedelta(minutes=minute)


@pytest.fixture
def watch(spark, tmp_path, settings):
    """Return a helper that appends any given rows and runs the watchdog until it catches up.

    The helper returns the number of rows in the state store.
    """
    settings({"spark.sql.shuffle.partitions": "2"})

    def run(df=None):
        if df is not None:
            df.coalesce(1).write.parquet(
                str(tmp_path / "service_log.parquet"), mode="append"
            )
        log_df = stream_extract(spark, tmp_path, "service_log")
        query = start_watchdog(log_df, tmp_path / "out", until=EXTRACTS_AS_OF)
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    return run


def test_timeouts_raise_alerts_and_late_events_retract_them(
    spark, extract, watch, tmp_path
):
    def make_events(*rows):
        columns = ("event_id", "event_time", "job_id", "job_event")
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        return extract("service_log", records, kind="job", service_name="s")

    def collect_alerts():
        alerts_df = Watchdog(spark, tmp_path / "out").alerts.current()
        return collect_sorted_rows(alerts_df, "job_id", "alert_at", "resolved_by")

    start_events = [
        (1, timestamp_at_minute(0), "done", "started"),
        (2, timestamp_at_minute(0), "late", "started"),
    ]
    other_events = [
        (3, timestamp_at_minute(10), "done", "completed"),
        (4, timestamp_at_minute(5), "slow", "validating"),
    ]
    assert (
        watch(make_events(*start_events, *other_events)) == 2 and collect_alerts() == []
    )

    # An event with no job ID advances event time. The slow job is exactly at its timeout threshold.
    assert watch(make_events((5, timestamp_at_minute(35), None, None))) == 1
    assert collect_alerts() == [("late", timestamp_at_minute(30), None)]

    # One late event retracts an alert, and another reveals an inactivity gap in the evicted job.
    advance_clock(spark, tmp_path / "out", timestamp_at_minute(36))
    late_events = [
        (6, timestamp_at_minute(29), "late", "failed"),
        (7, timestamp_at_minute(-45), "done", "started"),
        start_events[0],
    ]
    assert watch(make_events(*late_events)) == 0
    assert collect_alerts() == [
        ("done", timestamp_at_minute(-15), "started"),
        ("slow", timestamp_at_minute(35), None),
    ]


@pytest.fixture
def job_log(extract):
    """Return a helper that builds one service's log from (ID, time, job, event) tuples."""

    def make_log(rows, service="s"):
        columns = ("event_id", "event_time", "job_id", "job_event")
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        return extract("service_log", records, kind="job", service_name=service)

    return make_log


def get_open_alert_job_ids(spark, output_dir):
    alerts_df = (
        Watchdog(spark, output_dir).alerts.current().where("resolved_at IS NULL")
    )
    return {job_id for (job_id,) in collect_sorted_rows(alerts_df, "job_id")}


def test_jobs_sharing_state_rows_time_out_independently(
    spark, job_log, watch, tmp_path, settings
):
    output_dir, job_ids = tmp_path / "out", range(600)
    start_events = [
        (job_id, timestamp_at_minute(job_id % 20), str(job_id), "started")
        for job_id in job_ids
    ]
    assert 0 < watch(job_log(start_events)) <= 64

    # A third of the jobs finish in time. Of the rest, those started before minute 10 time out.
    end_events = [
        (1000 + job_id, timestamp_at_minute(25), str(job_id), "completed")
        for job_id in job_ids
        if job_id % 3 == 0
    ]
    advance_clock(spark, output_dir, timestamp_at_minute(40))
    watch(job_log(end_events))
    assert get_open_alert_job_ids(spark, output_dir) == {
        str(job_id) for job_id in job_ids if job_id % 3 and job_id % 20 < 10
    }

    # Changing the partition count reshards the jobs. Stale timers in the old shards are harmless.
    settings({"spark.sql.shuffle.partitions": "3"})
    end_events = [
        (1000 + job_id, timestamp_at_minute(39), str(job_id), "failed")
        for job_id in job_ids
        if job_id % 3 == 1
    ]
    advance_clock(spark, output_dir, timestamp_at_minute(50))
    assert watch(job_log(end_events)) == 0
    assert get_open_alert_job_ids(spark, output_dir) == {
        str(job_id) for job_id in job_ids if job_id % 3 == 2
    }


def test_incomplete_and_duplicate_events_do_not_affect_other_timers(
    spark, job_log, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    output_dir = tmp_path / "out"
    job_ids = range(100)
    base_event_id = 1 << 60

    def run(df):
        df.coalesce(1).write.parquet(
            str(tmp_path / "service_log.parquet"), mode="append"
        )
        start_watchdog(
            stream_extract(spark, tmp_path, "service_log"), output_dir
        ).awaitTermination()

    start_events = [
        (base_event_id + 2 * job_id + 1, timestamp_at_minute(0), str(job_id), "started")
        for job_id in job_ids
    ]
    null_id_events = [
        (None, timestamp_at_minute(0), f"no id {job_id}", "completed")
        for job_id in job_ids
    ]
    null_time_events = [
        (job_id, None, f"no time {job_id}", "started") for job_id in job_ids
    ]
    null_service_df = job_log(
        [(-1, timestamp_at_minute(0), "no service", "started")], service=None
    )
    run(
        job_log(
            [*null_time_events, *null_id_events, *start_events, *start_events]
        ).union(null_service_df)
    )

    # Each end event has the same timestamp as its start event, but sorts just before it by ID.
    end_events = [
        (base_event_id + 2 * job_id, timestamp_at_minute(0), str(job_id), "completed")
        for job_id in job_ids
    ]
    run(job_log([*end_events, *start_events[::2]]))
    run(job_log([(-2, timestamp_at_minute(31), None, None)]))
    assert get_open_alert_job_ids(spark, output_dir) == set(map(str, job_ids))


def test_stream_matches_batch_results_after_out_of_order_events_and_crash(
    spark, data_dir, watch, tmp_path, monkeypatch
):
    log_df = read_extract(spark, data_dir, "service_log")
    first_df, second_df = log_df.randomSplit([1.0, 1.0], seed=1)
    original_publish = ChangeLogTable._publish

    def crash_before_activity_commit(table, commit):
        if commit.progress:
            raise InterruptedError
        original_publish(table, commit)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ChangeLogTable, "_publish", crash_before_activity_commit)
        watch(first_df)
    advance_clock(spark, tmp_path / "out", EXTRACTS_AS_OF)
    watch(second_df.union(first_df.sample(0.3, seed=1)))

    watchdog = Watchdog(spark, tmp_path / "out")
    assert_matches_sql(
        watchdog.alerts.current(), duckdb_sql.STREAM_JOB_WATCHDOG, data_dir
    )
    assert_matches_sql(
        watchdog.metrics.current(), duckdb_sql.STREAM_QUEUE_METRICS, data_dir
    )
    job_columns = ["service_name", "job_id", "job_status"]
    open_alerts = collect_sorted_rows(
        watchdog.alerts.current().where("resolved_at IS NULL"), *job_columns
    )
    assert (
        open_alerts
        == collect_sorted_rows(stuck_jobs(log_df, EXTRACTS_AS_OF), *job_columns)
        != []
    )
