"""Streaming results match batch results regardless of event order, batching and restarts."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from starloom.domains.energy.readings import parse_readings
from starloom.operators.selection import union_by_name
from starloom.sources import changelog
from starloom.sources.changelog import ChangeLogTable
from starloom.sources.extracts import read_extract, stream_extract
from starloom.streaming import duckdb_sql, folding, grid, intake, monitors
from tests.compare import assert_matches_sql, collect_sorted_rows

UPSERTS = {
    "alerts": ("service_log", monitors.start_error_alerts, monitors.error_alerts),
    "jobs": ("service_log", monitors.start_job_tracker, monitors.job_states),
    "grid": ("grid_readings", grid.start_grid_upsert, grid.current_readings),
}
EXPECTED_SQL = {
    "alerts": duckdb_sql.STREAM_ERROR_SPIKES,
    "jobs": duckdb_sql.STREAM_JOB_STATE,
    "grid": duckdb_sql.STREAM_GRID_UPSERT,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends a file to an extract and runs a stream until it catches up."""

    def run(name, df, start_query, **options):
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"), mode="append")
        stream_df = stream_extract(spark, tmp_path, name, max_files_per_batch=1)
        start_query(stream_df, tmp_path / "out", **options).awaitTermination()

    return run


@pytest.mark.parametrize("name", UPSERTS)
def test_crash_after_commit_does_not_lose_or_duplicate_rows(
    spark, data_dir, deliver, tmp_path, monkeypatch, name
):
    extract_name, start_query, open_table = UPSERTS[name]
    first_df, second_df, third_df = read_extract(
        spark, data_dir, extract_name
    ).randomSplit([1.0] * 3, seed=1)
    original_commit = ChangeLogTable.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(changelog, "MAX_CHANGE_SETS", 3)
    deliver(extract_name, first_df, start_query)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ChangeLogTable, "commit", commit_and_crash)
        deliver(extract_name, second_df, start_query)
    deliver(extract_name, third_df.union(first_df), start_query)
    result_df = open_table(spark, tmp_path / "out").current().drop("last_event_id")
    assert_matches_sql(result_df, EXPECTED_SQL[name], data_dir)


def test_rejected_readings_are_counted(spark, sample, deliver, tmp_path):
    readings_df = sample("grid_readings")
    deliver("grid_readings", readings_df, grid.start_grid_upsert)
    valid_count = (
        parse_readings(readings_df).dropna(subset=["period_start", "value"]).count()
    )
    (commit,) = grid.current_readings(spark, tmp_path / "out").commits
    assert commit.counts["rejected"] == readings_df.count() - valid_count > 0


def test_merge_reads_only_affected_date_partitions(spark, extract, tmp_path):
    def make_readings(*values):
        records = [
            {"period_text": f"2025-06-0{day}T10", "value_text": mw}
            for day, mw in values
        ]
        defaults = {
            "ba_code": "A",
            "data_type": "demand",
            "fetched_at": "2025-06-09T00:00:00",
        }
        return extract("grid_readings", records, **defaults)

    table = grid.current_readings(spark, tmp_path)
    grid.merge_readings(table, make_readings((1, "1"), (2, "2"), (3, "3")), 0)
    (unaffected_file,) = tmp_path.rglob("part=2025-06-02/*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    unaffected_file.write_bytes(b"unreadable")
    grid.merge_readings(table, make_readings((1, "10"), (3, "30")), 1)
    assert collect_sorted_rows(
        table.current(["2025-06-01", "2025-06-03"]), "value_mw"
    ) == [(10,), (30,)]


@pytest.mark.parametrize(
    ("max_lateness", "expected"), [(None, (2, 1)), ("1 hour", (1, 0))]
)
def test_late_requests_are_counted_unless_max_lateness_is_exceeded(
    spark, extract, deliver, tmp_path, max_lateness, expected
):
    early = {"event_id": 1, "event_time": "2025-06-30T00:04:59.999", "http_status": 200}
    noon = {"event_id": 2, "event_time": "2025-06-30T12:00:00", "duration_ms": 9}
    late = {"event_id": 3, "event_time": "2025-06-30T00:00:00", "http_status": 503}
    for events in ([early, noon], [late, early, noon]):
        log_df = extract("service_log", events, kind="request", service_name="s")
        deliver(
            "service_log", log_df, monitors.start_sli_windows, max_lateness=max_lateness
        )
    assert not any((tmp_path / "out" / "checkpoint").glob("state/*"))
    windows_df = monitors.sli_windows(spark, tmp_path / "out").current()
    assert collect_sorted_rows(
        windows_df, "window_start", "requests", "errors", "p95_ms"
    ) == [
        (datetime(2025, 6, 30), *expected, 0),
        (datetime(2025, 6, 30, 12), 1, 0, 9),
    ]


def test_max_lateness_evicts_old_event_ids_without_counting_duplicates(
    spark, extract, deliver, tmp_path
):
    def make_log(*time_tuples):
        timestamps = [datetime(2025, 6, *time_tuple) for time_tuple in time_tuples]
        events = [
            {"event_id": int(f"{ts:%d%H%M}"), "event_time": ts} for ts in timestamps
        ]
        return extract("service_log", events, kind="request", service_name="s")

    for day in (1, 2):
        events_df = make_log((day, 0, 0), (day, 11, 30), (day, 12, 30))
        deliver(
            "service_log", events_df, monitors.start_sli_windows, max_lateness="1 hour"
        )
        processed_events = folding.open_processed_events(spark, tmp_path / "out")
        assert set(processed_events.head.live) == {
            f"2025-06-0{day}-11",
            f"2025-06-0{day}-12",
        }
    deliver(
        "service_log",
        make_log((1, 12, 30), (2, 11, 30), (2, 11, 40)),
        monitors.start_sli_windows,
    )
    windows_df = monitors.sli_windows(spark, tmp_path / "out").current()
    assert collect_sorted_rows(windows_df, "requests") == [(1,)] * 7


def test_late_batch_reads_only_its_hour_partition_and_merges_into_existing_sketch(
    spark, extract, deliver, tmp_path
):
    def make_requests(start_id, end_id, offset_sql):
        events_df = spark.range(start_id, end_id).selectExpr(
            "id AS event_id",
            f"TIMESTAMP_NTZ'2025-06-01' + {offset_sql} AS event_time",
            "double(id) AS duration_ms",
            "'request' AS kind",
            "'s' AS service_name",
        )
        return union_by_name([extract("service_log", []), events_df])

    other_days_df = make_requests(10**6, 10**6 + 8, "INTERVAL 1 DAY * (id % 8 + 1)")
    first_df, late_df = (
        make_requests(*id_range, "INTERVAL 0 DAYS")
        for id_range in ((0, 30_000), (10_000, 50_000))
    )
    deliver("service_log", first_df.union(other_days_df), monitors.start_sli_windows)
    for unaffected_file in (tmp_path / "out" / "counted").rglob(
        "part=2025-06-0[2-9]-0/*.parquet"
    ):
        # Corrupt the file so that any attempt to read it fails.
        unaffected_file.write_bytes(b"unreadable")
    deliver("service_log", late_df, monitors.start_sli_windows)
    windows_table = monitors.sli_windows(spark, tmp_path / "out")
    assert windows_table.head.rows == 1
    (window,) = windows_table.current(["2025-06-01"]).collect()
    assert window.requests == 50_000 and len(window.latencies) < 30_000
    assert window[6:9] == pytest.approx((25_000, 47_500, 49_500), abs=500)


def test_intake_partitions_by_feed_and_resumes_after_restart(
    spark, data_dir, deliver, tmp_path
):
    for batch_df in read_extract(spark, data_dir, "api_responses").randomSplit(
        [1.0, 1.0], seed=1
    ):
        deliver("api_responses", batch_df, intake.start_intake)
    responses_df = intake.read_stored_responses(spark, tmp_path / "out")
    assert_matches_sql(
        intake.intake_summary(responses_df), duckdb_sql.STREAM_RESPONSE_INTAKE, data_dir
    )
    assert (tmp_path / "out" / "responses" / "area=usable" / "feed=cves").is_dir()
    assert responses_df.where("(area = 'quarantine') = (outcome = 'usable')").isEmpty()
