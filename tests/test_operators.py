"""Tests for cleaning, join, reshape and dimensional modelling operators on small DataFrames."""

from datetime import date, datetime

import pytest

from starloom.operators import (
    calendars,
    cleaning,
    dimensional,
    joins,
    reshape,
    selection,
)
from starloom.operators.profile import profile_columns
from tests.compare import collect_sorted_rows


def test_normalize_columns_cleans_names_and_rejects_collisions(table):
    assert cleaning.normalize_columns(table("` Row-No 1` int", [])).columns == [
        "row_no_1"
    ]
    with pytest.raises(ValueError, match="a_b"):
        cleaning.normalize_columns(table("`A B` int, `a-b` int", []))


def test_enforce_types_returns_null_for_missing_or_invalid_values(table):
    df = table(
        "n string, x string, flag string, at string, code int",
        [("12.0", "1.5", "no", "2024-01-02", 7), ("1.5", "nan", "maybe", "soon", None)],
    )
    types = {
        "n": "int",
        "x": "float",
        "flag": "bool",
        "at": "datetime",
        "code": "str",
        "gone": "int",
    }
    assert collect_sorted_rows(cleaning.enforce_types(df, types)) == [
        (None, None, None, None, None),
        (12, 1.5, False, datetime(2024, 1, 2), "7"),
    ]


def test_placeholders_become_null(table):
    df = table("score string", [("Not Available",), ("N/A",), ("",), ("0",)])
    assert collect_sorted_rows(cleaning.null_placeholders(df, ["score"]).dropna()) == [
        ("0",)
    ]


def test_lookup_is_null_safe_and_distinguishes_empty_strings(table):
    df = table("key string", [(None,), ("",), ("a",), ("a",)])
    joined_df = joins.lookup(
        df, table("key string, id int", [(None, 1), ("a", 2)]), ["key"]
    )
    assert collect_sorted_rows(joined_df) == [(None, 1), ("", None), ("a", 2), ("a", 2)]


def test_enrich_overwrites_shared_columns_on_match_even_with_null(table):
    base_df = table("id int, name string", [(1, "old"), (2, "old"), (3, "old")])
    feed_df = table(
        "id int, name string, size int", [(1, "new", 5), (2, None, 6), (4, "extra", 7)]
    )
    expected = [(1, "new", 5), (2, None, 6), (3, "old", None)]
    assert collect_sorted_rows(joins.enrich(base_df, [feed_df], ["id"])) == expected


def test_restrict_to_parents_drops_orphans_and_null_keys(table):
    child_df = table("id int", [(1,), (1,), (2,), (None,)])
    parent_df = table("id int", [(1,), (1,), (None,)])
    assert collect_sorted_rows(
        joins.restrict_to_parents(child_df, parent_df, ["id"])
    ) == [(1,), (1,)]


def test_priority_union_prefers_earlier_feeds(table):
    first_df = table("id int, seq int", [(1, 9), (1, 8)])
    second_df = table("id int, seq int, note string", [(1, 1, "late"), (2, 2, "only")])
    merged_df = selection.priority_union([first_df, second_df], ["id"], ["seq"])
    assert collect_sorted_rows(merged_df) == [(1, 8, None), (2, 2, "only")]


def test_explode_zipped_arrays_uses_first_array_length(table):
    df = table(
        "a array<int>, b array<int>",
        [([1, 2], [7]), ([3], [8, 9]), ([4], None), (None, [5])],
    )
    exploded_df = reshape.explode_zipped_arrays(df, {"x": "a", "y": "b"}, "n")
    assert collect_sorted_rows(exploded_df, "x", "y", "n") == [
        (1, 7, 1),
        (2, None, 2),
        (3, 8, 1),
        (4, None, 1),
    ]


def test_histogram_keeps_empty_bins(table):
    df = table("x int", [(0,), (5,), (5,), (21,), (None,)])
    bins_df = reshape.histogram(df, "x", [0, 5, 20], measures={"mean": "avg(x)"})
    assert collect_sorted_rows(bins_df) == [(0, 5, 2, 5.0), (5, 20, 0, None)]


def test_profile_handles_special_column_names_mixed_types_and_empty_input(table):
    schema = "`a.b` string, `n m` int, day date"
    df = table(schema, [("x", 1, None), ("X", 3, date(2024, 1, 1)), ("x", None, None)])
    assert collect_sorted_rows(profile_columns(df)) == [
        ("a.b", 3, 0, None, None, None, 2),
        ("day", 3, 2, None, None, None, None),
        ("n m", 3, 1, 1.0, 3.0, 2.0, None),
    ]
    assert collect_sorted_rows(profile_columns(table(schema, [])))[0] == (
        "a.b",
        0,
        0,
        None,
        None,
        None,
        0,
    )


def test_serial_dimension_keeps_null_keys_and_fact_keeps_unmatched_rows(table):
    df = table(
        "seq bigint, code string, name string",
        [(7, "a", "late"), (3, None, "x"), (5, "a", None)],
    )
    dim_df = dimensional.build_serial_dimension(df, "id", ["code"], "seq", ["name"])
    assert collect_sorted_rows(dim_df, "id", "code", "name") == [
        (1, None, "x"),
        (2, "a", None),
    ]
    foreign_key = dimensional.ForeignKey(dim_df.where("id = 2"), "id", ["code"])
    assert collect_sorted_rows(dimensional.build_fact(df, [foreign_key], ["seq"])) == [
        (None, 3),
        (2, 5),
        (2, 7),
    ]


def test_hashed_dimension_and_bridge_deduplicate_on_normalized_key(table):
    df = table("seq int, code string, game int", [(2, "A", 1), (1, " a", 1)])
    dim_df = dimensional.build_hashed_dimension(
        df, "key", ["code"], ["absent"], ["seq"]
    )
    bridge_df = dimensional.build_bridge(df, {"key": ["code"], "game_key": ["game"]})
    assert collect_sorted_rows(dim_df, "code") == [(" a",)]
    assert collect_sorted_rows(bridge_df, "key") == collect_sorted_rows(dim_df, "key")


def test_date_time_keys_parse_iso_strings_without_timezone_conversion(table):
    df = table("at string", [("2026-02-05T23:30:45-08:00",), ("soon",)])
    keyed_df = dimensional.add_date_time_keys(df, "at", with_time=True)
    assert collect_sorted_rows(keyed_df, "date_key", "time_key") == [
        (None, None),
        (20260205, 233045),
    ]


def test_explode_list_marks_first_item_as_primary(table):
    items_df = dimensional.explode_list(
        table("tags string", [(" ,b,a,b",), (None,)]), "tags", "tag"
    )
    assert collect_sorted_rows(items_df, "tag", "is_primary") == [
        ("a", False),
        ("b", True),
    ]


def test_calendar_matches_the_standard_library(spark):
    calendar_rows = calendars.build_calendar_dimension(spark).collect()
    assert len(calendar_rows) == 4018
    for row in calendar_rows:
        day = row.full_date
        assert row.date_key == int(f"{day:%Y%m%d}")
        assert (row.week, row.day_of_week) == (day.isocalendar().week, day.weekday())
        assert (row.month_name, row.day_name) == (f"{day:%B}", f"{day:%A}")
        assert row.is_quarter_end == (f"{day:%m%d}" in ("0331", "0630", "0930", "1231"))
        assert row.is_year_start == (f"{day:%m%d}" == "0101")


def test_fiscal_dimension_has_a_year_row_and_four_quarters(table):
    fiscal_df = calendars.fiscal_dimension(
        table("year int", [(2024,), (2024,), (None,)]), "year"
    )
    labels = ["FY2024", "FY2024Q1", "FY2024Q2", "FY2024Q3", "FY2024Q4"]
    assert collect_sorted_rows(fiscal_df, "date_id", "period_label") == list(
        enumerate(labels, 1)
    )
