"""Compare incrementally maintained distributions with exact statistics of the current rows."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from starloom.domains.awards.amounts import REPORT_TABLE, update_amounts
from starloom.plans.distributions import Distribution, MaintainedDistribution
from starloom.sources import key_index
from starloom.sources.changelog import ChangeLogTable
from tests.compare import collect_by_key, collect_sorted_rows

PRICES = Distribution(
    "id int, seq int, shop string, cents int", "id", ["seq"], ["shop"], "cents"
)
QUANTILES = {"low": 0.0, "lower": 0.1, "middle": 0.5, "high": 1.0}


def expected_distribution_stats(values):
    stats = [len(values), sum(values), np.mean(values), min(values), max(values)]
    return pytest.approx([*stats, *np.quantile(values, list(QUANTILES.values()))])


def test_quantiles_stay_exact_after_corrections_late_rows_and_failed_commit(
    spark, table, tmp_path, monkeypatch
):
    def make_row(seq):
        cents = rng.choice(
            [None, 0, 500, 501, -rng.randrange(99), rng.randrange(10**6)]
        )
        return rng.randrange(150), seq, rng.choice(["a", "a", "b", None]), cents

    rng = random.Random(8)
    rows = list(map(make_row, rng.sample(range(1000), 400)))
    interrupted = MaintainedDistribution(spark, tmp_path, PRICES)
    interrupted.merge("first", table(PRICES.schema, rows[:250]))
    monkeypatch.setattr(interrupted.totals, "commit", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        interrupted.merge("second", table(PRICES.schema, rows[200:]))

    latest = {item: rest for item, _, *rest in sorted(rows)}
    prices_by_shop = defaultdict(list)
    for shop, cents in latest.values():
        prices_by_shop[shop] += [] if cents is None else [cents]
    prices = MaintainedDistribution(spark, tmp_path, PRICES)
    actual = {
        shop: stats for shop, *stats in prices.summary(["shop"], QUANTILES).collect()
    }
    assert actual == {
        shop: expected_distribution_stats(values)
        for shop, values in prices_by_shop.items()
    }
    assert list(prices.summary([], QUANTILES).first()) == expected_distribution_stats(
        sum(prices_by_shop.values(), [])
    )


def test_median_scans_only_files_for_its_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_index, "RANGE_ROWS", 300)
    prices = MaintainedDistribution(spark, tmp_path, PRICES)
    df = spark.range(2001).selectExpr(
        "int(id)", "1 AS seq", "'a' AS shop", "int(id) AS cents"
    )
    prices.merge("load", df)
    scanned_paths = []
    original_scan = ChangeLogTable._scan

    def spy_scan(table, paths):
        paths = list(paths)
        scanned_paths.extend(paths if table is prices.members else [])
        return original_scan(table, paths)

    monkeypatch.setattr(ChangeLogTable, "_scan", spy_scan)
    assert collect_by_key(
        prices.summary(["shop"], {"median": 0.5}), "shop", "median"
    ) == {"a": 1000}
    key_ranges = Path(prices.members.root).glob("changes/*/part=0/key_range=*")
    assert (len(scanned_paths), len(list(key_ranges))) == (1, 8)


def test_award_correction_retracts_previous_amount(extract, tmp_path):
    rows = [
        (1, "a", "2020-01-01", 10),
        (1, "b", "2020-01-01", 20),
        (1, "c", "2020-01-01", 9000),
        (1, "d", "2018-01-01", 7),
        (1, None, "2020-01-01", 555),
        (2, "c", "2020-10-01", 30),
        (2, "d", "2018-01-01", None),
        (2, "e", "soon", 100),
    ]
    input_columns = ("fetched_on", "award_id", "start_date", "award_amount")
    records = [
        dict(zip(input_columns, (f"2025-06-0{day}", *rest))) for day, *rest in rows
    ]
    columns = (
        "scope",
        "award_count",
        "total_amount",
        "max_amount",
        "p25_amount",
        "median_amount",
    )
    assert update_amounts(extract("awards", []), tmp_path)[REPORT_TABLE].isEmpty()
    report_df = update_amounts(extract("awards", records), tmp_path)[REPORT_TABLE]
    assert collect_sorted_rows(report_df, *columns) == [
        ("2020", 2, 30, 20, 12.5, 15),
        ("2021", 1, 30, 30, 30, 30),
        ("all", 4, 160, 100, 17.5, 25),
    ]
