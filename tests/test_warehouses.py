"""Tests for the keys, SQL views and reports of the eight persisted star schemas."""

import importlib
from pathlib import Path

import pytest

from starloom.domains.awards import warehouse as awards
from starloom.domains.portfolio import views
from starloom.sources.store import TableStore
from tests.compare import assert_same_rows, collect_by_key, connect, collect_sorted_rows

VIEWS = [
    (domain, view)
    for domain, warehouse in views.WAREHOUSES.items()
    for view in warehouse.views
]


def load_sql_module(domain):
    return importlib.import_module(f"starloom.domains.{domain}.duckdb_sql")


def assert_columns_match_sql(result_df, sql, data_dir):
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        expected_rows = expected.fetchall()
        assert expected_rows, "the sample data should give rows"
        assert_same_rows(result_df.select(expected.columns).collect(), expected_rows)


@pytest.fixture(scope="module")
def stars(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stars")
    views.write_all_stars(spark, data_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def registered(spark, stars):
    return views.register_all_views(spark, stars)


def test_all_views_are_listed_with_row_counts(spark, registered):
    row_counts = collect_by_key(
        views.describe_views(spark, registered), "view_name", "row_count"
    )
    assert row_counts.keys() == {f"{domain}_{view}" for domain, view in VIEWS}
    assert len(row_counts) == 27 and all(row_counts.values())


@pytest.mark.usefixtures("registered")
@pytest.mark.parametrize(("domain", "view"), VIEWS)
def test_view_matches_reference_sql_on_extracts(spark, data_dir, domain, view):
    result_df = spark.sql(f"SELECT * FROM {domain}_{view}")
    assert_columns_match_sql(
        result_df, load_sql_module(domain).VIEW_COLUMNS[view], data_dir
    )


def test_first_column_of_each_dimension_is_a_unique_key(stars):
    dimension_dirs = list(stars.glob("*/dim_*"))
    assert len(dimension_dirs) >= 30
    with connect(stars) as conn:
        for dimension_dir in dimension_dirs:
            dimension = conn.read_parquet(str(dimension_dir / "*.parquet"))
            keys = sorted(row[0] for row in dimension.fetchall())
            assert len(set(keys)) == len(keys) > 0, dimension_dir
            if dimension.columns[0].endswith("_id"):
                assert keys == list(range(1, len(keys) + 1)), dimension_dir


@pytest.mark.parametrize("domain", views.WAREHOUSES)
def test_refresh_reports_requires_only_persisted_star_schema(
    spark, data_dir, stars, domain
):
    row_counts = (
        views.WAREHOUSES[domain].refresh_reports(spark, stars / domain).row_counts
    )
    assert all(row_counts.values())
    sql_by_table = {
        name: sql
        for name in row_counts
        if not name.startswith("reports/") and name != "analytics/top_games"
        if (sql := getattr(load_sql_module(domain), Path(name).name.upper(), None))
    }
    assert sql_by_table
    for name, sql in sql_by_table.items():
        assert_columns_match_sql(TableStore(spark, stars / domain)[name], sql, data_dir)


@pytest.fixture
def awards_fact(spark, extract, tmp_path):
    """Return a helper that writes the awards star schema from tuples and returns its fact table."""

    def write(columns, rows, **defaults):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        store = TableStore(spark, tmp_path)
        awards.write_star(store, extract("awards", records, **defaults))
        return store["fact_awards"]

    return write


def test_awards_fact_preserves_values_with_null_keys_and_duplicate_ids(
    awards_fact, new_scratch
):
    columns = "row_seq award_id awarding_agency recipient_name place_state start_date award_amount"
    rows = [
        (70_000, "a", "Navy", "Acme", "OH", "2023-10-01", 3),
        (9, "a", "Army", "Acme", None, "never", None),
        (2, None, None, None, "OH", "2023-09-30", 1),
        (5, "b", "Navy", "", "", None, 2),
    ]
    fact_df = awards_fact(columns, rows)
    id_columns = ["agency_id", "recipient_id", "location_id", "date_id", "fact_id"]
    assert (
        fact_df.columns[:6] == [*id_columns, "award_id"]
        and fact_df.columns[-1] == "description"
    )
    assert collect_sorted_rows(
        fact_df, "fact_id", *id_columns[:4], "award_id", "award_amount", "description"
    ) == [
        (1, None, None, 1, 1, None, 1, None),
        (2, 1, 1, 2, None, "b", 2, None),
        (3, 2, 2, 3, None, "a", None, None),
        (4, 1, 2, 1, 6, "a", 3, None),
    ]
    assert not new_scratch()


def test_awards_with_duplicate_row_seq_do_not_swap_amounts(awards_fact):
    rows = [
        (1, "Acme", 1),
        (2, "Bo", 2),
        (3, "Acme", 10),
        (3, "Bo", 20),
        (None, "Bo", 99),
    ]
    fact_df = awards_fact("row_seq recipient_name award_amount", rows)
    # row_seq is assumed to be unique: duplicates fan out to one row per matching description.
    expected = [(1, 1), (1, 10), (1, 10), (2, 2), (2, 20), (2, 20)]
    assert collect_sorted_rows(fact_df, "recipient_id", "award_amount") == expected


def test_empty_awards_input_produces_empty_fact_table(awards_fact):
    assert collect_sorted_rows(awards_fact("row_seq", [])) == []
