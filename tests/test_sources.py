"""Tests for file I/O, table stores, manifests, change logs and raw API responses."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starloom import files
from starloom.session import run_concurrently, scratch_path, stage
from starloom.sources import changelog, manifest, responses
from starloom.sources import store as store_module
from starloom.sources.changelog import ChangeLogTable
from starloom.sources.extracts import read_extract, stream_extract
from starloom.sources.formats import read_csv
from starloom.sources.store import TableStore
from starloom.streaming.intake import read_stored_responses, start_intake
from tests.compare import collect_by_key, collect_sorted_rows

# Synthetic strings that are often corrupted when written to a file and read back.
EDGE_CASE_TEXTS = [
    " padded\t",
    'a,"b"',
    "back\\slash\\",
    '\\"',
    "a\nb",
    "a\r\nb\r",
    "#x",
    "霧😀",
    None,
]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_tables_round_trip_exactly(store, table, file_format):
    other_values = (
        0.1,
        Decimal("-0.50"),
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30, 0, 7),
    )
    df = table(
        "text string, x double, money decimal(18,2), day date, at timestamp_ntz",
        [(text, *other_values) for text in EDGE_CASE_TEXTS],
    )
    assert store.write("rows", df, file_format) == len(EDGE_CASE_TEXTS)
    assert collect_sorted_rows(store["rows"]) == collect_sorted_rows(df)


def test_write_overwrites_only_target_table(spark, store, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    store.write_all({"a": spark.range(5), "b": spark.range(3)})
    store.write("a", spark.range(0))
    assert (store.row_counts, store["a"].count()) == ({"a": 0, "b": 3}, 0)
    assert "b" in store and "c" not in store
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_failed_and_successful_overwrites_retain_previous_version(
    spark, store, tmp_path
):
    store.write("a", spark.range(5))
    with pytest.raises(Exception, match="broken row"):
        store.write(
            "a", spark.range(1).selectExpr("bigint(raise_error('broken row')) AS id")
        )
    assert store.write("a", store["a"].where("id < 2")) == 2
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 5
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 2


@pytest.mark.parametrize("atomic", [True, False], ids=["file system", "object store"])
def test_table_stays_readable_when_overwrite_fails_at_any_step(
    spark, store, monkeypatch, atomic
):
    original_rename = files.rename
    remaining_renames = []

    def rename_or_fail(*args):
        remaining_renames.pop()
        original_rename(*args)

    monkeypatch.setattr(files, "renames_atomically", lambda *_: atomic)
    for num_renames in range(2 + atomic):
        name = f"t{num_renames}"
        store.write(name, spark.range(1))
        remaining_renames[:] = range(num_renames)
        with monkeypatch.context() as patch, pytest.raises(IndexError):
            patch.setattr(files, "rename", rename_or_fail)
            store.write(name, spark.range(2))
        assert store[name].count() == (2 if num_renames else 1)
        store.write(name, spark.range(3))
        assert store[name].count() == 3
        assert (store.folder(name) == store.path(name)) is atomic


def test_narrow_rows_are_split_into_files_by_estimated_row_size(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FILE_BYTES", 8 * 1000)
    store.write("facts", spark.range(1001, numPartitions=1))
    assert len(store["facts"].inputFiles()) == 2


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_wide_rows_respect_max_file_size(
    spark, store, tmp_path, monkeypatch, file_format
):
    monkeypatch.setattr(store_module, "MAX_FILE_BYTES", 100_000)
    text_expr = "concat_ws('\n', transform(sequence(0, id div 4), n -> md5(concat(id, '-', n))))"
    df = spark.range(400, numPartitions=1).selectExpr(
        "id % 2 AS part", "id", f"{text_expr} AS text"
    )
    assert store.write("wide", df, file_format, ["part"]) == 400
    file_sizes = [
        path.stat().st_size for path in tmp_path.rglob(f"part-*.{file_format}")
    ]
    assert max(file_sizes) <= 100_000 < sum(file_sizes) / 5
    assert collect_sorted_rows(store["wide"]) == collect_sorted_rows(df)
    assert [path.name for path in tmp_path.iterdir()] == ["wide"]


def test_read_csv_splits_file_unless_it_has_multiline_values(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    lines = "".join(f'{n},"say ""{n}"""\n' for n in range(5000))
    (tmp_path / "flat.csv").write_text(f"n,text\n{lines}")
    (tmp_path / "broken.csv").write_text(f'n,text\n{lines}x,"two\nlines"\n')
    single_line_df, multiline_df = (
        read_csv(spark, tmp_path / name) for name in ("flat.csv", "broken.csv")
    )
    assert single_line_df.selectExpr("input_file_block_start()").distinct().count() > 10
    assert collect_sorted_rows(multiline_df) == [
        *collect_sorted_rows(single_line_df),
        ("x", "two\nlines"),
    ]


@pytest.mark.parametrize("name", ["", ".", "..", "a/../b", "/a", "*"])
def test_store_rejects_unsafe_table_names(store, name):
    with pytest.raises(ValueError, match="table name"):
        store.path(name)


def test_manifest_detects_data_changes_and_ignores_layout(store, table):
    schema = "part string, a int, b int"
    original = [("007", 1, None), ("007", 2, 2), ("007", 2, 2), ("8", 3, 3)]
    manifest.write_with_manifest(store, "t", table(schema, original), ["part"])
    manifest_doc = store.read_document("t_manifest")
    assert (manifest_doc["row_count"], len(manifest_doc["statistics"])) == (4, 3)

    cases = {
        "reordered": (original[::-1], True),
        "null moved": ([("007", None, 1), *original[1:]], False),
        "copies swapped": ([original[0], *[original[3]] * 3], False),
        "row lost": (original[1:], False),
        "emptied": ([], False),
    }
    for case_name, (rows, expected) in cases.items():
        store.write("t", table(schema, rows), partition_by=["part"])
        assert manifest.verify_table(store, "t").first().verified is expected, case_name

    store.write("bare", table(schema, original))
    assert manifest.verify_table(store, "bare").first() == (
        False,
        4,
        3,
        manifest_doc["checksum"],
    )


def test_change_log_commits_are_idempotent_and_atomic(spark, table, tmp_path):
    def open_log():
        return ChangeLogTable(spark, tmp_path, ["id"], "id int, name string")

    log = open_log()
    assert collect_sorted_rows(log.current()) == []
    log.commit("one", table("id int, name string", [(1, "a"), (2, "b"), (None, "c")]))
    changes_df = table(
        "id int, name string, is_removed boolean", [(1, "A", False), (2, "b", True)]
    )
    log.commit("two", changes_df, lambda: {"seen": 2})
    log.commit("two", table("id int, name string", [(9, "replayed")]))
    with pytest.raises(ZeroDivisionError):
        log.commit(
            "three", table("id int, name string", [(9, "lost")]), lambda: {"n": 1 // 0}
        )

    log = open_log()
    assert [(c.label, c.counts) for c in log.commits] == [
        ("one", {}),
        ("two", {"seen": 2}),
    ]
    assert collect_sorted_rows(log.current()) == [(None, "c"), (1, "A")]
    log.commit("three", table("id int, name string", [(2, "back")]))
    assert collect_sorted_rows(open_log().current()) == [
        (None, "c"),
        (1, "A"),
        (2, "back"),
    ]


def test_compaction_skips_old_change_sets_and_keeps_tombstones(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "MAX_CHANGE_SETS", 2)
    log = ChangeLogTable(spark, tmp_path, ["id"], "id int, n int")
    expected = {}
    for step, key in enumerate([1, 2, 3, -2, -1, 3, 2], 1):
        changes_df = table(
            "id int, n int, is_removed boolean", [(abs(key), step, key < 0)]
        )
        log.commit(str(step), changes_df)
        expected[abs(key)] = step if key > 0 else None
        assert collect_by_key(log.current(), "id", "n") == {
            k: n for k, n in expected.items() if n
        }
    assert list(log.head.live["0"].values()) == [2, 1, 0]
    assert log.commits[3].live["0"].keys() <= log.head.live["0"].keys()

    read_calls, read_json = [], files.read_json
    monkeypatch.setattr(
        files, "read_json", lambda *args: read_calls.append(args) or read_json(*args)
    )
    assert (
        ChangeLogTable(spark, tmp_path, ["id"], "id int, n int").current().count() == 2
    )
    assert len(read_calls) == 1


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer, second_writer = (
        ChangeLogTable(spark, tmp_path, ["id"], "id bigint") for _ in range(2)
    )
    assert second_writer.commits == []
    first_writer.commit("one", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.commit("other", spark.range(2))


def make_api_responses(extract, *payloads):
    records = [{"payload": payload} for payload in payloads]
    return extract("api_responses", records, feed="f", request_key="k", http_status=200)


def test_usable_payload_must_be_a_single_valid_json_value(extract):
    # The malformed payloads are synthetic test data.
    cases = {
        "usable": ['{"a": 1} \n', "[]", "null", '{"a": 1, "a": 2}'],
        "empty": [None, "", " \u00a0"],
        "malformed": [
            '{"a": 1',
            "{} x",
            "{}{}",
            "{}]",
            "1,2",
            "{'a': 1}",
            "[NaN]",
            "[1,]",
            "<p>",
        ],
    }
    expected = {
        payload: outcome for outcome, payloads in cases.items() for payload in payloads
    }
    df = make_api_responses(extract, *expected)
    assert collect_by_key(responses.with_outcome(df), "payload", "outcome") == expected
    assert responses.Feed("f", "a int").usable(df).count() == len(cases["usable"])


def test_type_mismatch_nulls_only_the_affected_field(extract):
    feed = responses.Feed(
        "f", "text string, n int, flag boolean, list array<struct<x double>>"
    )
    df = make_api_responses(
        extract,
        '{"text": "\\u00e9", "n": 6.9, "flag": true, "list": [{"x": 1}, 5, {"x": "2"}]}',
        '{"text": 1, "n": "6", "flag": "true", "list": {"x": 1}}',
    )
    bodies = collect_by_key(feed.usable(df), "response_seq", "body")
    assert bodies == {1: ("é", 6, True, [(1.0,), None, (None,)]), 2: (None,) * 4}


def test_latest_returns_last_usable_response_after_failed_retry(extract):
    # The truncated payload is synthetic test data.
    df = make_api_responses(extract, '{"n": 1}', '{"n": 2}', '{"n": 3')
    assert collect_sorted_rows(responses.Feed("f", "n int").latest(df), "body.n") == [
        (2,)
    ]


def test_unwrap_records_handles_each_envelope_format(extract):
    df = make_api_responses(
        extract,
        '[{"id": 1}, {"id": 2}]',
        '{"data": {"id": 0}, "items": [{"id": 3}]}',
        '{"data": [], "results": [{"id": 0}]}',
        '{"id": 4}',
    )
    records_df = responses.unwrap_records(df, "f", "id int")
    expected = [(1, 0, 1), (1, 1, 2), (2, 0, 3), (4, 0, 4)]
    assert (
        collect_sorted_rows(records_df, "response_seq", "position", "record.id")
        == expected
    )


def test_partitioned_extract_matches_single_file_in_batch_and_streaming(
    spark, sample, tmp_path
):
    landing_df = sample("api_responses")
    landing_df.write.parquet(
        str(tmp_path / "api_responses.parquet"), partitionBy="feed"
    )
    assert collect_sorted_rows(
        read_extract(spark, tmp_path, "api_responses"), *landing_df.columns
    ) == collect_sorted_rows(landing_df)

    stream_df = stream_extract(spark, tmp_path, "api_responses")
    start_intake(stream_df, tmp_path / "out").awaitTermination()
    assert collect_sorted_rows(
        read_stored_responses(spark, tmp_path / "out"), *landing_df.columns
    ) == collect_sorted_rows(landing_df)


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    scratch_dir = urlparse(scratch_path(spark, "x")).path.rpartition("/")[0]
    assert all(scratch_dir in path for path in stage(spark.range(3)).inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 // 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
