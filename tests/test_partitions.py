"""Tests for tables with per-partition checksums. Files are deliberately corrupted and deleted."""

import json
import shutil

import pytest

from starloom import files
from starloom.operators.profile import content_checksum
from starloom.plans.archive import archive_extract, audit_archive
from starloom.sources.partitions import PartitionedTable
from tests.compare import collect_sorted_rows

SCHEMA = "year int, code string, n int"
FOLDERS = ["year", "code"]
INITIAL_ROWS = [
    (2020, "007", 1),
    (2020, "007", 1),
    (2020, None, 2),
    (2021, "a/b", None),
]
APPENDED_ROWS = [(2021, "c", 3), (2022, "c", 4)]


@pytest.fixture
def archive(spark, table, tmp_path):
    archive_table = PartitionedTable(spark, tmp_path / "archive")
    archive_table.append(table(SCHEMA, INITIAL_ROWS), FOLDERS)
    return archive_table


def test_append_reads_only_new_partitions_and_manifest_matches_full_load(
    spark, table, archive, tmp_path
):
    for path in tmp_path.rglob("*.parquet"):
        path.write_bytes(b"unreadable")
    full_df = table(SCHEMA, INITIAL_ROWS + APPENDED_ROWS)
    assert archive.append(full_df, FOLDERS) == [("2021", "c"), ("2022", "c")]
    rebuilt_archive = PartitionedTable(spark, tmp_path / "fresh")
    rebuilt_archive.append(full_df, FOLDERS)
    tree = archive.manifest().tree
    assert archive.manifest() == rebuilt_archive.manifest()
    assert tree.checksum == full_df.select(content_checksum(full_df.schema)).first()[0]
    assert list(tree.differences(archive.manifest(1).tree)) == [
        ("2021", "c"),
        ("2022", "c"),
    ]


def test_verify_reports_changed_missing_and_unlisted_partitions(
    table, archive, tmp_path
):
    shutil.rmtree(tmp_path / "archive" / "data" / "year=2021")
    table(SCHEMA, [INITIAL_ROWS[0], APPENDED_ROWS[1]]).write.parquet(
        archive.folder, "append", FOLDERS
    )
    assert collect_sorted_rows(archive.verify().drop("checksum")) == [
        (2020, None, "intact", 1, 1),
        (2020, "007", "changed", 2, 3),
        (2021, "a/b", "missing", 1, None),
        (2022, "c", "unlisted", None, 1),
    ]


def test_append_recovers_on_retry_and_rejects_conflicts(table, archive, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_json", lambda *_: 1 // 0)
        archive.append(table(SCHEMA, APPENDED_ROWS), FOLDERS)
    archive.append(table(SCHEMA, APPENDED_ROWS), FOLDERS)
    assert set(collect_sorted_rows(archive.verify(), "status")) == {("intact",)}
    assert (archive.version, archive.manifest().tree.row_count) == (2, 6)
    with pytest.raises(ValueError, match="other rows"):
        archive.append(table(SCHEMA, INITIAL_ROWS[1:]), FOLDERS)
    with pytest.raises(ValueError, match="other columns"):
        archive.append(table(SCHEMA, APPENDED_ROWS), ["year"])


def test_jobs_archive_extract_and_log_audit_results(spark, data_root, tmp_path):
    archive_extract(
        spark, data_root / "sf0.001", tmp_path / "a", "prescriptions", ["data_year"]
    )
    audit_archive(spark, tmp_path / "a", tmp_path / "b")
    assert json.loads((tmp_path / "b" / "run_log.json").read_text())["partitions"] == {
        "intact": 3
    }
