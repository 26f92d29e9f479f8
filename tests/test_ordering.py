"""Compare distributed IDs, ranks, quantiles, intervals and components with brute-force results."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.intervals import min_covering_value
from starloom.operators.ordering import (
    with_ordinal_ranks,
    with_rank,
    with_record_id,
    with_row_id,
    with_running_aggregates,
    with_serial_id,
)
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.selection import top_n_per_group
from tests.compare import collect_by_key, collect_sorted_rows


@pytest.fixture(scope="module")
def values():
    """Return grouped rows with many ties, mixed signs, extreme and near-equal values, and nulls."""
    rng = random.Random(7)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 30) for _ in range(400)],
        "tied": [rng.choice([0.0, 0.0, 0.0, 1.0, -2.5, None]) for _ in range(300)],
        "close": [1e9 + rng.random() / 100 for _ in range(200)],
        "edges": [5e-324, -5e-324, 0.0, 1e307, -1e307],
        "single": [3.0],
        "empty": [None],
        None: [2.0, 1.0],
    }
    pairs = [
        (group, value)
        for group, group_values in groups.items()
        for value in group_values
    ]
    return [(row_id, *pair) for row_id, pair in enumerate(pairs)]


def test_serial_ids_preserve_order_of_sparse_negative_and_dense_positions(table):
    rng = random.Random(1)
    positions = {
        rng.getrandbits(bits) - 2**20 for bits in (8, 18, 40, 62) for _ in range(200)
    }
    numbered_df = with_serial_id(
        table("seq bigint", [(pos,) for pos in positions]), "id", "seq"
    )
    assert collect_sorted_rows(numbered_df) == list(enumerate(sorted(positions), 1))


def test_serial_ids_use_tiebreaker_columns(table):
    df = table("seq bigint, part int", [(9, 1), (9, 0), (2, 5)])
    assert collect_sorted_rows(with_serial_id(df, "id", "seq", ["part"])) == [
        (1, 2, 5),
        (2, 9, 0),
        (3, 9, 1),
    ]


def test_row_ids_are_consecutive_for_duplicate_rows(spark):
    duplicates_df = (
        spark.range(0, 1000, numPartitions=7)
        .where("id % 3 > 0")
        .selectExpr("'same' AS text")
    )
    assert collect_sorted_rows(with_row_id(duplicates_df, "id")) == [
        (row_id, "same") for row_id in range(1, 667)
    ]


def test_running_aggregates_span_range_partitions_and_reset_per_group(table):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), pos, rng.randint(-9, pos))
        for pos in range(500)
    ]
    prior_values, expected = defaultdict(list), {}
    for team, pos, value in rows:
        expected[pos] = (sum(prior_values[team]), max(prior_values[team], default=None))
        prior_values[team].append(value)
    result_df = with_running_aggregates(
        table("team string, at int, x int", rows),
        ["team"],
        ["at"],
        {"sum": "x"},
        {"max": "x"},
    )
    assert {row.at: (row.sum, row.max) for row in result_df.collect()} == expected


@pytest.mark.parametrize("ties", ["min", "dense", "average"])
def test_ranks_match_pandas(table, values, ties):
    pandas_df = pd.DataFrame(values, columns=["id", "team", "value"])
    expected = pandas_df.groupby("team", dropna=False)["value"].rank(
        method=ties, ascending=False
    )
    ranked_df = with_rank(
        table("id int, team string, value double", values), "r", "value", ["team"], ties
    )
    assert collect_by_key(ranked_df, "id", "r") == {
        row_id: None if pd.isna(rank) else rank for row_id, rank in expected.items()
    }


@pytest.mark.parametrize("max_band_rows", [1, 1000])
def test_quantiles_match_numpy(table, values, max_band_rows):
    quantiles = {"least": 0.0, "p05": 0.05, "median": 0.5, "p99": 0.99, "most": 1.0}
    df = table("id int, team string, value double", values)
    actual = collect_by_key(
        exact_quantiles(df, "value", quantiles, ["team"], max_band_rows), "team"
    )
    values_by_team = defaultdict(list)
    for _, team, value in values:
        if value is not None:
            values_by_team[team].append(value)
    assert actual.keys() == values_by_team.keys()
    for team, team_values in values_by_team.items():
        expected = np.quantile(team_values, list(quantiles.values()))
        assert list(actual[team][1:]) == pytest.approx(expected, rel=1e-13, abs=0)


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_below_and_above_map_side_limit(spark, limit):
    df = spark.range(6000).selectExpr("id", "if(id % 10 = 0, NULL, 'hot') AS team")
    top_df = top_n_per_group(df, ["team"], [F.desc("id")], limit)
    expected = [
        (row_id, team, rank)
        for team, remainders in (("hot", range(1, 10)), (None, [0]))
        for rank, row_id in enumerate(
            (n for n in range(5999, -1, -1) if n % 10 in remainders), 1
        )
        if rank <= limit
    ]
    assert collect_sorted_rows(top_df) == sorted(expected)


def test_min_covering_value_matches_brute_force(table):
    rng = random.Random(3)
    intervals = [
        (
            rng.choice("ab"),
            start,
            start + rng.choice([0, 1, 2, 7, 64, 150]),
            rng.randrange(999),
        )
        for start in (rng.randrange(600) for _ in range(80))
    ]
    expected = {}
    for key, start, stop, value in [*intervals, ("a", 0, 5, 1)]:
        for slot in range(start, stop):
            expected[key, slot] = min(value, expected.get((key, slot), value))
    df = table(
        "key string, start bigint, stop bigint, value int", [*intervals, ("a", 0, 5, 1)]
    )
    result_df = min_covering_value(df, ["key"], "start", "stop", "value")
    assert collect_sorted_rows(result_df) == sorted(
        (*key_slot, value) for key_slot, value in expected.items()
    )


def test_connected_components_match_brute_force(table):
    rng = random.Random(5)
    chain_edges = [(node, node + 1) for node in range(70)]
    star_edges = [(500, leaf) for leaf in range(400, 460)]
    random_edges = [
        (rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, (900, 900)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        table("a int, b int", [*edges, (None, 1)]), "a", "b"
    )
    expected = {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
    assert collect_by_key(result_df, "node", "root") == expected


def test_record_ids_are_consecutive_across_lists(table):
    records_df = table("seq bigint, at int", [(9, 1), (-2, 0), (9, 0), (40, 0)])
    numbered_df = with_record_id(records_df, "id", "seq", "at")
    assert collect_sorted_rows(numbered_df) == [
        (1, -2, 0),
        (2, 9, 0),
        (3, 9, 1),
        (4, 40, 0),
    ]


def test_ordinal_ranks_break_ties_by_key_and_skip_null_measures(table):
    df = table(
        "name string, n int, x double", [("b", 5, 0.5), ("a", 5, None), ("c", 7, 0.25)]
    )
    ranked_df = with_ordinal_ranks(df, "name", {"by_n": "n", "by_x": "x"})
    assert collect_sorted_rows(ranked_df, "name", "by_n", "by_x") == [
        ("a", 2, None),
        ("b", 3, 1),
        ("c", 1, 2),
    ]
