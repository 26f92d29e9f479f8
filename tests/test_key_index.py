"""File pruning tests: merges read only files that may hold their keys, so cost tracks batch size."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.domains.awards.deliveries import load_deliveries
from starloom.domains.games.dimensions import load_developers, load_game_history
from starloom.operators.selection import union_by_name
from starloom.plans.versions import History
from starloom.sources import changelog, key_index
from starloom.sources.changelog import ChangeLogTable
from tests.compare import collect_sorted_rows


@pytest.fixture
def scanned(monkeypatch):
    """Shrink key ranges and record the scanned directories, keyed by table name."""
    monkeypatch.setattr(key_index, "RANGE_ROWS", 100)
    dirs_by_table = defaultdict(set)
    original_scan = ChangeLogTable._scan

    def record_scan(table, names):
        names = list(names)
        dirs_by_table[Path(table.root).name].update(
            Path(table.root, name) for name in names
        )
        return original_scan(table, names)

    monkeypatch.setattr(ChangeLogTable, "_scan", record_scan)
    return dirs_by_table


def find_folders_containing(root, column, *values):
    """Return directories in a table's first change set where ``column`` has any of ``values``."""
    paths = list(root.glob("changes/00000001-*/part=*/key_range=*/*.parquet"))
    assert len(paths) >= 4
    return {
        p.parent
        for p in paths
        if set(pq.read_table(p)[column].to_pylist()) & set(values)
    }


def ranges(directories):
    return {
        directory
        for directory in directories
        if directory.name.startswith("key_range=")
    }


def test_key_lookups_are_correct_after_deletes_and_compaction(
    spark, table, tmp_path, scanned, monkeypatch
):
    def make_rows(start, end, *columns):
        return spark.range(start, end).selectExpr("nullif(id, 0) AS id", *columns)

    def open_table():
        return ChangeLogTable(
            spark, tmp_path / "t", ["id"], "id bigint, n int", "id <=> 7", ["id"]
        )

    def look_up(*keys):
        scanned.clear()
        return collect_sorted_rows(
            open_table().current(matching=table("id int", [(key,) for key in keys]))
        )

    monkeypatch.setattr(changelog, "MAX_CHANGE_SETS", 3)
    log_table = open_table()
    log_table.commit("load", make_rows(0, 400, "1 AS n"))
    assert look_up(*range(1000, 1100)) == [] and not scanned["t"]
    log_table.commit("cut", make_rows(200, 400, "2 AS n", "id % 2 = 0 AS is_removed"))
    assert look_up(None, 7, 300, 301) == [(None, 1), (7, 1), (301, 2)]

    log_table.commit("one", make_rows(300, 301, "3 AS n"), expected_rows=1)
    (compacted,) = log_table.head.live["false"]
    layout = log_table.head.layouts[compacted]
    assert layout["range_bits"] == 3 and layout["filled"]["false"] == "ff"
    assert look_up(300, 302) == [(300, 3)] and len(scanned["t"]) == 1
    log_table.commit(
        "none", make_rows(0, 400, "4 AS n").where("n < id - 999"), expected_rows=400
    )
    assert (log_table.head.rows, log_table.current().count()) == (0, 301)


def count_scanned_rows(df):
    """Return the number of rows output by the Parquet scans when ``df`` was collected."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def test_sparse_lookup_across_all_ranges_skips_most_rows(
    spark, tmp_path, scanned, monkeypatch, settings
):
    monkeypatch.setattr(key_index, "RANGE_ROWS", 100_000)
    log_table = ChangeLogTable(
        spark, tmp_path / "t", ["id"], "id bigint, n bigint", index=["id"]
    )
    log_table.commit(
        "load", spark.range(400_000).selectExpr("id", "-id AS n"), expected_rows=400_000
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    matched_df = log_table.current(matching=spark.range(0, 400_000, 25_000))
    assert sorted(map(tuple, matched_df.collect())) == [
        (n, -n) for n in range(0, 400_000, 25_000)
    ]
    assert len(scanned["t"]) == 4
    assert 16 <= count_scanned_rows(matched_df) < 80_000


def test_key_join_count_does_not_grow_with_scan_count(spark, tmp_path, scanned):
    def count_key_reads(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Range (")

    log_table = ChangeLogTable(
        spark, tmp_path / "t", ["id"], "id bigint, n bigint", index=["id"]
    )
    log_table.commit(
        "load", spark.range(800).selectExpr("id", "-id AS n"), expected_rows=800
    )
    single_key_df = log_table.current(matching=spark.range(1))
    multi_key_df = log_table.current(
        matching=spark.range(48).selectExpr("id % 16 AS id")
    )
    assert collect_sorted_rows(multi_key_df) == [(n, -n) for n in range(16)]
    assert count_key_reads(multi_key_df) == count_key_reads(single_key_df) > 0


@given(
    st.dictionaries(
        st.text(max_size=2), st.sets(st.integers(0, 31), min_size=1).map(sorted)
    )
)
def test_scan_plan_is_bounded_and_covers_each_requested_slice_once(requested):
    scans = key_index.plan_scans(requested)
    scan_counts = Counter(
        (folder, slice_id)
        for scan in scans
        for folder in scan.folders
        for slice_id in scan.slices or range(key_index.SLICES)
    )
    assert len(scans) <= key_index.SLICES + 1 and set(scan_counts.values()) <= {1}
    assert all(
        (folder, slice_id) in scan_counts
        for folder in requested
        for slice_id in requested[folder]
    )


def test_late_arriving_history_rows_scan_only_matching_key_ranges(
    spark, tmp_path, scanned
):
    def make_snapshot(start, end, day, name):
        columns = ("id", f"DATE'{day}' AS effective_date", f"'{name}' AS name")
        return spark.range(start, end).selectExpr(*columns)

    history = History(("id",), ("name",), lambda df: df)
    snapshots = {"2025-06-02": make_snapshot(0, 400, "2025-06-02", "new")}
    snapshots["2025-06-01"] = make_snapshot(17, 18, "2025-06-01", "old")
    expected_df = history.build(union_by_name(snapshots.values()))
    root = tmp_path / "members"
    schema = ", ".join(map(" ".join, expected_df.dtypes))
    history_table = ChangeLogTable(
        spark, root, ["id", "version_no"], schema, index=["id"]
    )
    for day, snapshot_df in snapshots.items():
        history.extend(
            history_table, snapshot_df, {day: 1}, lambda changes_df: changes_df
        )
    assert ranges(scanned["members"]) == find_folders_containing(root, "id", 17)
    assert ranges(scanned["ledger"]) == find_folders_containing(
        root / "ledger", "id", 17
    )
    assert collect_sorted_rows(
        history_table.current().drop("content_hash")
    ) == collect_sorted_rows(expected_df.drop("content_hash"))


def test_small_late_delivery_prunes_table_and_ledger_files(
    spark, extract, tmp_path, scanned, monkeypatch
):
    initial_df = spark.range(10, 810).selectExpr(
        "id AS row_seq", "concat('a', id) AS award_id", "DATE'2025-06-02' AS fetched_on"
    )
    late_records = [{"award_id": "a17", "description": "earlier"}, {"award_id": "new"}]
    awards_df = union_by_name(
        [extract("awards", late_records, fetched_on="2025-06-01"), initial_df]
    )
    load_deliveries(awards_df.where("row_seq >= 10"), tmp_path / "awards")
    scanned.clear()
    merged_table = load_deliveries(awards_df, tmp_path / "awards")
    for name, root in (
        ("awards", tmp_path / "awards"),
        ("ledger", tmp_path / "awards" / "ledger"),
    ):
        assert (
            ranges(scanned[name])
            == find_folders_containing(root, "award_id", "a17")
            != set()
        )

    monkeypatch.undo()
    rebuilt_table = load_deliveries(awards_df, tmp_path / "fresh")
    assert not rebuilt_table.head.layouts
    assert collect_sorted_rows(merged_table.current()) == collect_sorted_rows(
        rebuilt_table.current()
    )


@pytest.fixture
def games(spark, extract):
    """Return snapshots of 400 games with one developer each; one changes developer on day two."""
    first_day_df = spark.range(10, 410).selectExpr(
        "id AS snap_seq",
        "id AS appid",
        "concat('Studio ', id) AS developers",
        "TIMESTAMP_NTZ'2025-06-01' AS extracted_at",
    )
    updated_game = {
        "appid": 17,
        "developers": "Studio 18",
        "extracted_at": "2025-06-02T00:00:00",
    }
    return union_by_name([extract("game_snapshots", [updated_game]), first_day_df])


def test_new_game_version_scans_one_key_range(games, tmp_path, scanned):
    load_game_history(games.where("snap_seq >= 10"), tmp_path / "history")
    history_table = load_game_history(games, tmp_path / "history")
    assert (
        scanned["history"]
        == find_folders_containing(tmp_path / "history", "appid", 17)
        != set()
    )
    initial_versions = [
        (appid, 1, appid != 17, f"Studio {appid}") for appid in range(10, 410)
    ]
    actual = collect_sorted_rows(
        history_table.current(), "appid", "version_no", "is_current", "developers"
    )
    assert actual == sorted([*initial_versions, (17, 2, True, "Studio 18")])


def test_credit_change_scans_only_affected_game_and_developer_ranges(
    games, tmp_path, scanned
):
    load_developers(games.where("snap_seq >= 10"), tmp_path)
    scanned.clear()
    dimension = load_developers(games, tmp_path)
    studios = ("Studio 17", "Studio 18")
    assert ranges(scanned["credits"]) == find_folders_containing(
        tmp_path / "credits", "appid", 17
    )
    assert not any(
        "00000001-" in str(f) for f in scanned["credits"] - ranges(scanned["credits"])
    )
    assert ranges(scanned["portfolios"]) == find_folders_containing(
        tmp_path / "portfolios", "name", *studios
    )
    assert scanned["members"] == find_folders_containing(
        tmp_path / "members", "developer_name", *studios
    )
    expected = [(f"Studio {n}", 1 + (n == 18)) for n in range(10, 410) if n != 17]
    assert collect_sorted_rows(
        dimension.current(), "developer_name", "game_count"
    ) == sorted(expected)
