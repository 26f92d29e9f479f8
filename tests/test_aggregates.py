"""Incrementally maintained aggregates: corrections, retractions, recovery and idempotency."""

import random
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime

import pytest

from starloom.domains.awards.spending import (
    AGENCY_SPENDING,
    agency_spending,
    build_spending_report,
    update_spending,
)
from starloom.domains.energy.upkeep import GridAggregates
from starloom.domains.prescriptions.upkeep import update_prescriber_years
from starloom.operators.selection import union_by_name
from starloom.plans.aggregates import Aggregate, MaintainedAggregate
from starloom.sources import key_index
from starloom.sources.changelog import ChangeLogTable
from tests.compare import collect_sorted_rows

# Day, award, agency, fiscal year, amount and recipient.
INPUT_ROWS = [
    (1, "a", "X", 2020, 100, "Ann"),
    (1, "b", "X", 2021, 50, "Ann"),
    (1, "c", "X", 2022, 150, "Bob"),
    (1, "d", "X", 2022, 50, "Bob"),
    (1, "e", "Y", 2020, 10, "Cy"),
    (1, "f", "Z", 2020, 1, "Di"),
    (1, None, "Z", 2020, 999, "Nobody"),
    (3, "b", "Y", 2020, 30, "Ann"),
    (3, "f", "Z", 2020, 1, "Di"),
    (2, "b", "X", 2021, 777, "Outdated"),
    (2, "d", None, 2022, 50, "Bob"),
]
# Agency, fiscal year, total, recipients and growth.
EXPECTED_AFTER_DAY_1 = [
    ("X", 2020, 100, 1, None),
    ("X", 2021, 50, 1, -50),
    ("X", 2022, 200, 1, 300),
    ("Y", 2020, 10, 1, None),
    ("Z", 2020, 1, 1, None),
]
EXPECTED_FINAL = [
    ("X", 2020, 100, 1, None),
    ("X", 2022, 150, 1, 50),
    ("Y", 2020, 40, 2, None),
    ("Z", 2020, 1, 1, None),
]
PRICES = Aggregate(
    schema="item int, seq int, shop string, cents int",
    key="item",
    order=["seq"],
    groups=["shop"],
    condition="shop IS DISTINCT FROM 'closed'",
    sums=["cents"],
    extremes=["cents"],
)
PRICE_STATS_COLUMNS = ("shop", "row_count", "sum_cents", "min_cents", "max_cents")


@pytest.fixture
def awards(extract):
    columns = "fetched_on award_id awarding_agency start_date award_amount recipient_name".split()
    records = [
        dict(
            zip(
                columns,
                (date(2025, 6, day), key, agency, f"{year}-01-01", *rest),
                strict=True,
            )
        )
        for day, key, agency, year, *rest in INPUT_ROWS
    ]
    return extract("awards", records)


def report(spending):
    columns = [
        "awarding_agency",
        "fiscal_year",
        "total_obligated",
        "recipient_count",
        "yoy_growth",
    ]
    return collect_sorted_rows(build_spending_report(spending), *columns)


def test_correction_rewrites_only_affected_groups_and_subsequent_growth(
    awards, tmp_path
):
    assert (
        report(update_spending(awards, tmp_path, date(2025, 6, 1)))
        == EXPECTED_AFTER_DAY_1
    )
    corrected = update_spending(awards, tmp_path, date(2025, 6, 3))
    changes_df = corrected.totals.last_changes()
    changed_rows = collect_sorted_rows(
        changes_df, "awarding_agency", "fiscal_year", "is_removed"
    )
    assert changed_rows == [("X", 2021, True), ("X", 2022, False), ("Y", 2020, False)]

    # Day 2 arrives late. Bob still counts as a recipient because of his remaining award.
    assert report(update_spending(awards, tmp_path)) == EXPECTED_FINAL
    assert update_spending(awards, tmp_path).totals.head.version == 3


@pytest.mark.parametrize("stopped_at", ["values", "totals"])
def test_interrupted_update_preserves_previous_state_and_recovers_on_retry(
    spark, awards, tmp_path, monkeypatch, stopped_at
):
    original_publish = ChangeLogTable._publish

    def failing_publish(table, commit):
        if table.root.endswith(stopped_at) and table.head.version == 1:
            raise InterruptedError
        original_publish(table, commit)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ChangeLogTable, "_publish", failing_publish)
        update_spending(awards, tmp_path)
    assert report(agency_spending(spark, tmp_path)) == EXPECTED_AFTER_DAY_1
    assert report(update_spending(awards, tmp_path)) == EXPECTED_FINAL


def delivered(spark, day, id_range, amount, recipient_expr="concat('R', id)"):
    """Return a daily batch of awards for one agency, with unique recipients by default."""
    return spark.range(id_range.start, id_range.stop, id_range.step, 2).selectExpr(
        f"{day} * 1000000 + id AS row_seq",
        f"make_date(2025, 6, {day}) AS fetched_on",
        "string(id) AS award_id",
        "'X' AS awarding_agency",
        "string(NULL) AS awarding_sub_agency",
        "'2020-01-01' AS start_date",
        f"CAST({amount} AS decimal(18,2)) AS award_amount",
        "CAST(NULL AS decimal(18,2)) AS total_outlays",
        f"{recipient_expr} AS recipient_name",
    )


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_sparse_corrections_do_not_shuffle_existing_rows(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(key_index, "RANGE_ROWS", 50_000)
    update_spending(delivered(spark, 1, range(100_000), 1), tmp_path)
    shuffle_counts = []
    original_commit = ChangeLogTable.commit

    def spy_commit(table, label, changes, **options):
        changes.collect()
        shuffle_counts.append(
            count_shuffled_rows(changes._jdf.queryExecution().executedPlan())
        )
        original_commit(table, label, changes, **options)

    monkeypatch.setattr(ChangeLogTable, "commit", spy_commit)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    corrected = update_spending(
        delivered(spark, 2, range(0, 100_000, 500), 3, "'Ann'"), tmp_path
    )
    assert len(shuffle_counts) == 3 and 200 <= max(shuffle_counts) < 2000
    assert report(corrected) == [("X", 2020, 100_400, 99_801, None)]


def test_saturated_batch_filter_does_not_affect_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_index, "RANGE_ROWS", 1000)
    monkeypatch.setattr(key_index, "MAX_BATCH_BLOCK_BITS", 1)
    batches = [
        delivered(spark, 1, range(3000), 1),
        delivered(spark, 2, range(2000, 4000), 2, "'Ann'"),
        delivered(spark, 3, range(1700, 2300), 5),
    ]
    total = 1700 * 1 + 600 * 5 + 1700 * 2
    assert report(update_spending(union_by_name(batches), tmp_path)) == [
        ("X", 2020, total, 2301, None)
    ]


def test_rejects_floating_point_sum_columns(spark, tmp_path):
    float_schema = AGENCY_SPENDING.schema.replace("decimal(18,2)", "double")
    with pytest.raises(TypeError, match="exactly"):
        MaintainedAggregate(
            spark, tmp_path, replace(AGENCY_SPENDING, schema=float_schema)
        )


def recompute_price_stats(rows):
    latest_by_item = {
        item: rest for item, _, *rest in sorted(rows, key=lambda row: row[1])
    }
    prices_by_shop = defaultdict(list)
    for shop, cents in latest_by_item.values():
        prices_by_shop[shop].append(cents)
    prices_by_shop.pop("closed", None)
    for shop, prices in prices_by_shop.items():
        values = [cents for cents in prices if cents is not None]
        yield shop, len(prices), sum(values), min(values, default=None), max(
            values, default=None
        )


def test_min_max_match_full_recompute_after_each_out_of_order_batch(
    spark, table, tmp_path
):
    rng = random.Random(3)
    shops = [None, "closed", *"abcdefgh"]
    rows = [
        (rng.randrange(30), seq, rng.choice(shops), rng.choice([None, *range(-4, 5)]))
        for seq in rng.sample(range(90), 90)
    ]
    aggregate = MaintainedAggregate(spark, tmp_path, PRICES)
    for start, end in [(0, 0), (0, 30), (30, 60), (50, 90)]:
        aggregate.merge(str(end), table(PRICES.schema, rows[start:end]))
        assert set(
            collect_sorted_rows(aggregate.current(), *PRICE_STATS_COLUMNS)
        ) == set(recompute_price_stats(rows[:end]))


def test_rescans_group_only_when_min_or_max_is_retracted(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_index, "RANGE_ROWS", 32)
    aggregate = MaintainedAggregate(spark, tmp_path, PRICES)
    aggregate.merge(
        "stock", table(PRICES.schema, [(n, 0, str(n // 4), n % 4) for n in range(128)])
    )
    scans = []
    original_current = aggregate.members.current

    def spy_current(**options):
        scans.append(original_current(**options))
        return scans[-1]

    monkeypatch.setattr(aggregate.members, "current", spy_current)
    aggregate.merge("wider", table(PRICES.schema, [(1, 1, "0", 2), (7, 1, "1", 9)]))
    assert not scans
    aggregate.merge("narrower", table(PRICES.schema, [(3, 2, "0", 1)]))
    key_ranges = {
        path.split("/")[-2] for path in scans[0].inputFiles() if "key_range=" in path
    }
    assert len(scans) == len(key_ranges) == 1
    assert collect_sorted_rows(
        aggregate.totals.last_changes(), *PRICE_STATS_COLUMNS
    ) == [("0", 4, 5, 0, 2)]


def test_hot_key_is_looked_up_once_and_sum_does_not_overflow(
    spark, tmp_path, monkeypatch
):
    bigint_spec = replace(
        PRICES, schema="item bigint, seq int, shop string, cents bigint"
    )
    aggregate = MaintainedAggregate(spark, tmp_path, bigint_spec)
    lookup_keys = []
    original_current = aggregate.totals.current

    def spy_current(partitions=None, matching=None):
        lookup_keys.extend(collect_sorted_rows(matching))
        return original_current(partitions, matching)

    monkeypatch.setattr(aggregate.totals, "current", spy_current)
    columns = (
        "id AS item",
        "0 AS seq",
        "if(id = 0, 'rare', 'busy') AS shop",
        f"{2**62} AS cents",
    )
    aggregate.merge("stock", spark.range(101).selectExpr(*columns))
    assert lookup_keys == [("busy",), ("rare",)]
    assert collect_sorted_rows(original_current(), "shop", "sum_cents") == [
        ("busy", 100 * 2**62),
        ("rare", 2**62),
    ]


def test_revised_readings_update_totals_peaks_and_shares_after_interruption(
    spark, extract, tmp_path, monkeypatch
):
    def make_batch(day, *readings):
        columns = ("data_type", "fueltype", "period_text", "value_text")
        records = [dict(zip(columns, reading, strict=True)) for reading in readings]
        return extract(
            "grid_readings", records, ba_code="A", fetched_at=datetime(2025, 6, day)
        )

    initial_df = make_batch(
        3,
        ("generation", "SUN", "2025-06-01T10", "30"),
        ("generation", "WND", "2025-06-01T10", "900.5"),
        ("generation", "COL", "2025-06-01T10", "60"),
        ("demand", None, "2025-06-01T10", "500"),
        ("demand", None, "2025-06-02T10", "200"),
        ("demand", None, "2025-06-01T11", "50"),
        ("forecast", None, "2025-06-01T11", "7"),
    )
    revised_df = make_batch(
        4,
        ("generation", "WND", "2025-06-01T10", "10"),
        ("generation", "WND", "2025-06-01T10", "9"),
        ("generation", "COL", "2025-06-01T10", "1e30"),
        ("demand", None, "2025-06-01T10", "100"),
        ("demand", None, "2025-06-01T11", "n/a"),
    )
    interrupted = GridAggregates(spark, tmp_path)
    interrupted.merge("0", initial_df)

    def failing_publish(commit):
        raise InterruptedError

    monkeypatch.setattr(interrupted.hourly_demand.totals, "_publish", failing_publish)
    with pytest.raises(InterruptedError):
        interrupted.merge("1", revised_df)

    recovered = GridAggregates(spark, tmp_path)
    recovered.merge("1", revised_df)
    assert collect_sorted_rows(recovered.daily_generation.report()) == [
        ("A", date(2025, 6, 1), "Fossil", 1, 60, 60, 60, 60),
        ("A", date(2025, 6, 1), "Renewable", 2, 40, 10, 30, 40),
    ]
    assert collect_sorted_rows(recovered.hourly_demand.report()) == [
        ("A", 10, 2, 150, 100, 200, 1.5),
        ("A", 11, 1, 50, 50, 50, 0.5),
    ]


def test_supplement_updates_its_year_and_next_and_preserves_drug_class(
    extract, tmp_path
):
    input_columns = ("npi", "data_year", "brand_name", "generic_name", "total_claims")
    rows = [
        ("1", 2020, "Calm", "aspirin", 30),
        ("1", 2021, "Dull", "morphine", 10),
        ("2", 2021, "Dull", "morphine", 5),
        ("1", 2020, "Dull", "aspirin", 10),
    ]
    df = extract(
        "prescriptions", [dict(zip(input_columns, row, strict=True)) for row in rows]
    )
    update_prescriber_years(df.where("line_seq < 4"), tmp_path)
    changes_df = update_prescriber_years(df, tmp_path).totals.last_changes()
    columns = ("npi", "data_year", "unique_drugs", "opioid_rate", "opioid_rate_change")
    assert collect_sorted_rows(changes_df, *columns) == [
        ("1", 2020, 2, 25, None),
        ("1", 2021, 1, 100, 75),
    ]
    assert update_prescriber_years(df, tmp_path).totals.head.version == 3
