"""Incremental loads of snapshot star schemas must match a full build and process only new days."""

from dataclasses import replace

import pytest

from starloom.cli import SNAPSHOTS
from starloom.functions.keys import date_key
from starloom.operators.selection import first_per_key, last_per_key
from starloom.plans.snapshot import AUDIT_COLUMNS, SnapshotJob, open_star
from starloom.plans.versions import History
from starloom.sources.changelog import ChangeLogTable
from tests.compare import collect_sorted_rows


def shop_star(responses):
    visits_df = responses.select(
        "*",
        responses.request_key.alias("shop_key"),
        date_key("fetched_at").alias("date_key"),
    )
    shops_df = first_per_key(visits_df, ["shop_key"], ["response_seq"])
    daily_df = last_per_key(visits_df, ["shop_key", "date_key"], ["response_seq"])
    return {
        "dim_shop": shops_df.select("shop_key", "payload"),
        "fact_visits": daily_df.select("shop_key", "date_key", "payload"),
    }


SHOPS = SnapshotJob(
    "shops", "tills", ("api_responses",), shop_star, "fact_visits", ("shop_key",)
)
VISITS = [("a", 20250601, "late"), ("a", 20250602, "next"), ("b", 20250601, None)]


@pytest.fixture
def responses(extract):
    rows = [(1, "a", "first"), (1, "b", None), (2, "a", "next"), (1, "a", "late")]
    records = [
        {
            "fetched_at": f"2025-06-0{day}T00:00:00",
            "request_key": shop,
            "payload": payload,
        }
        for day, shop, payload in rows
    ]
    return extract("api_responses", records)


def content(table):
    return collect_sorted_rows(table.current().drop(*AUDIT_COLUMNS))


def test_late_row_upserts_one_fact_and_prunes_other_partitions(
    responses, tmp_path, monkeypatch
):
    assert SHOPS.append(responses.limit(0), output=tmp_path) == {}
    SHOPS.append(responses.where("response_seq < 4"), output=tmp_path)
    original_read = ChangeLogTable._read
    scanned_partitions = set()

    def spy_read(table, partitions):
        scanned_partitions.update(partitions)
        return original_read(table, partitions)

    monkeypatch.setattr(ChangeLogTable, "_read", spy_read)
    SHOPS.append(responses, output=tmp_path)
    star = SHOPS.append(responses, output=tmp_path)
    assert scanned_partitions == {"0", "20250601"}
    assert [commit.rows for commit in star["fact_visits"].commits] == [3, 1]
    assert content(star["fact_visits"]) == VISITS
    assert content(star["dim_shop"]) == [("a", "first"), ("b", None)]


def test_recovers_from_failure_before_fact_commit(
    spark, responses, tmp_path, monkeypatch
):
    original_publish = ChangeLogTable._publish

    def fail_on_fact_commit(table, commit):
        if commit.progress:
            raise InterruptedError
        original_publish(table, commit)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ChangeLogTable, "_publish", fail_on_fact_commit)
        SHOPS.append(responses, output=tmp_path)
    assert content(open_star(spark, tmp_path)["fact_visits"]) == []
    star = SHOPS.append(responses, output=tmp_path)
    assert content(star["fact_visits"]) == VISITS
    assert [commit.rows for commit in star["dim_shop"].commits] == [2]


@pytest.mark.parametrize("job", SNAPSHOTS, ids=lambda job: job.name)
def test_incremental_facts_and_dimensions_match_full_build(job, sample, tmp_path):
    daily_df, *other_dfs = map(sample, job.inputs)
    offset_column = job.landing.position
    median_offset = daily_df.approxQuantile(offset_column, [0.5], 0)[0]
    job.append(
        daily_df.where(f"{offset_column} <= {median_offset}"),
        *other_dfs,
        output=tmp_path,
    )
    star = job.append(daily_df, *other_dfs, output=tmp_path)
    full_build = job.build_star(daily_df, *other_dfs)
    assert content(star[job.fact]) == collect_sorted_rows(full_build[job.fact]) != []
    name, dim_df = next(iter(full_build.items()))
    key = dim_df.columns[0]
    assert set(collect_sorted_rows(star[name].current(), key)) == set(
        collect_sorted_rows(dim_df, key)
    )
    if name not in job.histories:
        assert star[name].current().count() == dim_df.count()
    for name, history in job.histories.items():
        columns = [
            *history.member,
            *history.tracked,
            "version_no",
            "effective_date",
            "end_date",
        ]
        assert collect_sorted_rows(
            star[name].current(), *columns
        ) == collect_sorted_rows(history.build(daily_df), *columns)


def shop_states(responses):
    visits_df = responses.selectExpr(
        "*", "request_key AS shop_key", "date(fetched_at) AS day"
    )
    daily_df = last_per_key(visits_df, ["shop_key", "day"], ["response_seq"])
    return daily_df.selectExpr("shop_key", "payload", "day AS effective_date")


def test_rename_creates_scd2_versions_and_late_data_revises_them(extract, tmp_path):
    history = History(("shop_key",), ("payload",), shop_states)
    job = replace(SHOPS, histories={"dim_shop": history})
    rows = [(1, "Old"), (3, "Old"), (5, "New"), (2, "Odd"), (5, "Old")]
    records = [
        {"fetched_at": f"2025-06-0{day}T00:00:00", "payload": name}
        for day, name in rows
    ]
    source_df = extract("api_responses", records, request_key="a")

    def append_and_get_versions(max_offset):
        star = job.append(
            source_df.where(f"response_seq <= {max_offset}"), output=tmp_path
        )
        dim_df = star["dim_shop"].current()
        fact_df = history.with_version(star["fact_visits"].current(), dim_df)
        scd_df = dim_df.selectExpr(
            "day(effective_date)", "day(end_date)", "is_current", "payload"
        )
        return collect_sorted_rows(scd_df), [
            version
            for _, version in collect_sorted_rows(fact_df, "date_key", "version_no")
        ]

    job.append(source_df.where("response_seq <= 2"), output=tmp_path)
    assert append_and_get_versions(3) == (
        [(1, 5, False, "Old"), (5, None, True, "New")],
        [1, 1, 2],
    )
    revised_versions = [
        (1, 2, False, "Old"),
        (2, 3, False, "Odd"),
        (3, None, True, "Old"),
    ]
    assert append_and_get_versions(5) == (revised_versions, [1, 2, 3, 3])
