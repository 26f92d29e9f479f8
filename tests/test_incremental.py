"""Incremental load tests: reruns, interruptions and restarts must not change the result."""

import json
from datetime import date

import pytest

from starloom import files
from starloom.domains.awards.deliveries import (
    current_awards,
    load_deliveries,
    merge_delivery,
)
from starloom.domains.games import duckdb_sql as games_sql
from starloom.domains.games.dimensions import (
    DeveloperDimension,
    load_developers,
    load_game_history,
)
from starloom.domains.sports.scoreboards import backfill, flatten_scoreboards
from starloom.sources import changelog
from tests.compare import assert_matches_sql, collect_sorted_rows


def june(day):
    return date(2025, 6, day)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a runner that interrupts a job between writing a change set and committing it."""

    def interrupt(*_):
        raise InterruptedError

    def run_interrupted(job, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "rename", interrupt)
            job(*args)

    return run_interrupted


@pytest.fixture
def deliveries(extract):
    rows = [
        (1, "a", "draft"),
        (1, "a", None),
        (1, "b", "same"),
        (1, None, "rejected"),
        (2, "a", ""),
        (2, "b", "same"),
        (4, "a", None),
        (4, "c", "new"),
    ]
    records = [
        {"fetched_on": june(day), "award_id": key, "description": text}
        for day, key, text in rows
    ]
    return extract("awards", records)


def test_delivery_load_resumes_and_writes_only_changes(
    spark, deliveries, tmp_path, stop_before_commit
):
    load_deliveries(deliveries.where("day(fetched_on) = 1"), tmp_path)
    stop_before_commit(load_deliveries, deliveries, tmp_path)
    committed_df = current_awards(spark, tmp_path).current()
    assert collect_sorted_rows(committed_df, "award_id", "description") == [
        ("a", None),
        ("b", "same"),
    ]

    table = load_deliveries(deliveries, tmp_path)
    merge_delivery(table, deliveries, june(2))
    awards_df = table.current()
    assert collect_sorted_rows(
        awards_df, "award_id", "first_loaded_on", "last_changed_on", "versions"
    ) == [
        ("a", june(1), june(4), 3),
        ("b", june(1), june(1), 1),
        ("c", june(4), june(4), 1),
    ]
    assert [(commit.rows, commit.counts) for commit in table.commits] == [
        (2, {"inserted": 2, "updated": 0, "unchanged": 0, "rejected": 1}),
        (1, {"inserted": 0, "updated": 1, "unchanged": 1, "rejected": 0}),
        (2, {"inserted": 1, "updated": 1, "unchanged": 0, "rejected": 0}),
    ]


def test_late_arriving_awards_match_full_rebuild(extract, tmp_path, monkeypatch):
    batches = [
        [
            (1, "back", "x"),
            (3, "back", "x"),
            (1, "undo", "x"),
            (2, "undo", "y"),
            (3, "old", "x"),
        ],
        [
            (2, "back", "y"),
            (2, "undo", "x"),
            (1, "old", "x"),
            (1, "new", "z"),
            (1, None, "z"),
        ],
        [(3, "old", "w"), (4, "back", "x"), (4, "new", "v")],
    ]
    records = [
        {
            "row_seq": 10 * batch_id + i,
            "fetched_on": june(day),
            "award_id": key,
            "description": text,
        }
        for batch_id, rows in enumerate(batches)
        for i, (day, key, text) in enumerate(rows)
    ]
    awards_df = extract("awards", records)
    monkeypatch.setattr(changelog, "MAX_CHANGE_SETS", 3)
    for batch_id in (0, 1, 1, 0, 2):
        resumed = load_deliveries(
            awards_df.where(f"row_seq div 10 = {batch_id}"), tmp_path / "resumed"
        )
    assert resumed.head.version == 7
    assert collect_sorted_rows(resumed.current()) == collect_sorted_rows(
        load_deliveries(awards_df, tmp_path / "a").current()
    )
    columns = [
        "award_id",
        "description",
        "first_loaded_on",
        "last_changed_on",
        "versions",
    ]
    assert collect_sorted_rows(resumed.current(), *columns) == [
        ("back", "x", june(1), june(3), 3),
        ("new", "v", june(1), june(4), 2),
        ("old", "w", june(1), june(3), 2),
        ("undo", "x", june(1), june(1), 1),
    ]


def test_incremental_game_dimensions_match_full_rebuild(spark, sample, tmp_path):
    # Permute the sequence numbers so that most rows in the second batch arrive late.
    games_df = sample("game_snapshots").where("extracted_at >= '2025-06-10'")
    games_df = games_df.withColumn("snap_seq", games_df.snap_seq * 7919 % 100_003)
    games_df.write.parquet(str(tmp_path / "game_snapshots.parquet"))
    for predicate in ("snap_seq < 50000", "snap_seq >= 50000", "true"):
        history_df = load_game_history(
            games_df.where(predicate), tmp_path / "history"
        ).current()
        developers_df = load_developers(
            games_df.where(predicate), tmp_path / "developers"
        ).current()
    versions_df = history_df.select(
        *history_df.columns[:6], "is_free", "publishers", "critic_score"
    )
    assert_matches_sql(versions_df, games_sql.GAME_DIMENSION_HISTORY, tmp_path)
    assert_matches_sql(developers_df, games_sql.DEVELOPER_DIMENSION_UPSERT, tmp_path)


def test_day_with_only_rejected_rows_is_still_committed(extract, tmp_path):
    table = load_deliveries(extract("awards", [{"fetched_on": june(1)}]), tmp_path)
    expected_counts = {"inserted": 0, "updated": 0, "unchanged": 0, "rejected": 1}
    assert [commit.counts for commit in table.commits] == [expected_counts]
    assert table.current().isEmpty()


def make_snapshots(extract, column, rows):
    records = [
        {"extracted_at": f"{june(day)}T23:59:59.999999", "appid": appid, column: value}
        for day, appid, value in rows
    ]
    return extract("game_snapshots", records, release_date="Mar 4, 2017")


def test_history_versions_reverted_values_and_keeps_missing_games_current(
    extract, tmp_path
):
    names = [
        (3, 1, "first"),
        (1, 1, "first"),
        (2, 1, None),
        (1, 2, "steady"),
        (3, 2, "steady"),
    ]
    games_df = make_snapshots(extract, "game_name", names)
    load_game_history(games_df.where("day(extracted_at) < 3"), tmp_path)
    load_game_history(games_df, tmp_path)
    history_df = load_game_history(games_df, tmp_path).current()
    assert collect_sorted_rows(history_df, *history_df.columns[:6]) == [
        (1, 1, june(1), june(2), False, "first"),
        (1, 2, june(2), june(3), False, None),
        (1, 3, june(3), None, True, "first"),
        (2, 1, june(1), None, True, "steady"),
    ]


def test_late_correction_deletes_invalidated_version(extract, tmp_path):
    games_df = make_snapshots(
        extract, "game_name", [(1, 1, "a"), (2, 1, "typo"), (3, 1, "b"), (2, 1, "a")]
    )
    load_game_history(games_df.where("snap_seq < 4"), tmp_path)
    history_df = load_game_history(games_df.where("snap_seq = 4"), tmp_path).current()
    assert collect_sorted_rows(history_df, *history_df.columns[:6]) == [
        (1, 1, june(1), june(3), False, "a"),
        (1, 2, june(3), None, True, "b"),
    ]


def test_developers_are_inserted_updated_and_deleted(extract, tmp_path):
    credits = [
        (1, 1, "Gone"),
        (1, 2, "kept, Still"),
        (3, 1, "KEPT, kept ,New"),
        (2, 1, "Late"),
    ]
    games_df = make_snapshots(extract, "developers", credits)
    dimension = load_developers(games_df.where("day(extracted_at) != 2"), tmp_path)
    expected = [("KEPT", 2), ("New", 1), ("Still", 1)]
    assert (
        collect_sorted_rows(dimension.current(), "developer_name", "game_count")
        == expected
    )
    assert [commit.rows for commit in dimension.members.commits] == [3, 3]

    dimension = load_developers(games_df, tmp_path)
    dimension.apply(games_df, [june(3)])
    assert (
        collect_sorted_rows(dimension.current(), "developer_name", "game_count")
        == expected
    )
    assert [commit.rows for commit in dimension.members.commits] == [3, 3, 0]


def test_only_developers_with_changed_credits_are_recomputed(
    extract, tmp_path, new_scratch
):
    credits = [
        (1, 1, "Old"),
        (1, 2, "Steady"),
        (1, 3, "Absent"),
        (2, 1, "New"),
        (2, 2, "Steady"),
    ]
    dimension = load_developers(
        make_snapshots(extract, "developers", credits), tmp_path
    )
    changes_df = dimension.credits.changes_since(1).where("developer_key IS NOT NULL")
    assert collect_sorted_rows(changes_df, "name", "is_removed") == [
        ("New", False),
        ("Old", True),
    ]
    assert collect_sorted_rows(dimension.current(), "developer_name") == [
        ("Absent",),
        ("New",),
        ("Steady",),
    ]
    assert not new_scratch()


def test_developer_dimension_recovers_from_partial_update(
    extract, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    credits = [
        (1, 1, "First"),
        (1, 2, "Dropped"),
        (2, 1, "Second"),
        (2, 2, None),
        (3, 3, "Other"),
    ]
    games_df = make_snapshots(extract, "developers", credits)
    load_developers(games_df.where("day(extracted_at) = 1"), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DeveloperDimension, "_follow_credits", interrupt)
        load_developers(games_df.where("day(extracted_at) = 2"), tmp_path)
    resumed = load_developers(games_df.where("day(extracted_at) = 3"), tmp_path)
    assert collect_sorted_rows(resumed.current(), "developer_name") == [
        ("Other",),
        ("Second",),
    ]


def test_late_arriving_day_within_loaded_date_range_is_applied(extract, tmp_path):
    games_df = make_snapshots(
        extract, "developers", [(day, day, "Busy") for day in (1, 2, 3, 4)]
    )
    load_developers(games_df.where("appid != 2"), tmp_path)
    assert collect_sorted_rows(
        load_developers(games_df, tmp_path).current(), "game_count"
    ) == [(4,)]


def test_resumed_backfill_matches_uninterrupted_run(
    sample, tmp_path, stop_before_commit
):
    responses_df = sample("api_responses")
    expected = collect_sorted_rows(flatten_scoreboards(responses_df))
    initial_commits = backfill(responses_df, tmp_path, leagues=[expected[0][0]]).commits
    stop_before_commit(backfill, responses_df, tmp_path)
    games_table = backfill(responses_df, tmp_path)
    assert collect_sorted_rows(games_table.current()) == expected
    assert games_table.commits[:1] == initial_commits and len(games_table.commits) > 1


def test_event_without_valid_competition_does_not_overwrite_game(extract):
    def make_scoreboard(competition):
        event = {"id": "g", "status": {"type": {"name": "STATUS_FINAL"}}}
        return {
            "payload": json.dumps({"events": [event | {"competitions": [competition]}]})
        }

    valid_competition = {"competitors": [{"homeAway": "home", "score": "99"}]}
    records = [
        make_scoreboard(valid_competition),
        make_scoreboard(None),
        make_scoreboard("text"),
    ]
    responses_df = extract(
        "api_responses", records, feed="scoreboard", request_key="x", http_status=200
    )
    assert collect_sorted_rows(flatten_scoreboards(responses_df), "home_score") == [
        (99,)
    ]
