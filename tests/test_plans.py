"""Tests for physical plan properties that the library relies on at scale."""

import re

import pytest

from starloom.domains.awards import procurement, warehouse
from starloom.domains.awards.cleaning import clean_awards, parse_award_dates
from starloom.domains.awards.queries import agency_spending_growth
from starloom.domains.financials.queries import company_period_ratios
from starloom.domains.hospitals.feeds import parse_hospital_records
from starloom.domains.hospitals.job import build_hospital_dimension
from starloom.domains.operations.objectives import compute_slis
from starloom.domains.sports.scoreboards import flatten_scoreboards
from starloom.operators.joins import lookup
from starloom.operators.selection import last_per_key
from starloom.quality import gates
from starloom.sources.store import TableStore
from tests.compare import collect_sorted_rows


@pytest.fixture
def plan_of(settings):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def get_final_plan(df):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    df = spark.range(0, 90_000, numPartitions=30)
    return df.selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS filler"
    )


def test_last_per_key_deduplicates_before_shuffle(hot_rows, plan_of):
    plan = plan_of(last_per_key(hot_rows, ["key"], ["id"]))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_lookup_uses_skew_join_when_too_large_to_broadcast(hot_rows, plan_of, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    assert "skew=true" in plan_of(
        lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    )


def test_gates_share_one_scan(sample, plan_of):
    suite = [
        gates.completeness(["award_id", "place_zip"]),
        gates.uniqueness(["award_id"]),
        gates.in_range("amount", "award_amount", 0, 9),
    ]
    assert plan_of(gates.evaluate_gates(sample("awards"), suite)).count("FileScan") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir, plan_of):
    assert "description" not in plan_of(agency_spending_growth(spark, data_dir))
    pushed_filters = plan_of(company_period_ratios(spark, data_dir)).partition(
        "PushedFilters"
    )[2]
    assert "In(form" in pushed_filters and "In(concept" in pushed_filters


def test_payload_is_parsed_once_and_request_filter_is_pushed_down(sample, plan_of):
    responses_df = sample("api_responses")
    league = responses_df.where("feed = 'scoreboard'").first().request_key
    plan = plan_of(flatten_scoreboards(responses_df).where(f"league = '{league}'"))
    assert plan.count("parseJson") == 1
    assert f"EqualTo(request_key,{league})" in plan


def shuffled_columns(df):
    """Return the set of column names for each shuffle exchange in the physical plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffles = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


@pytest.fixture
def large_tables(settings):
    """Disable auto-broadcast and AQE so joins are planned as if both sides were large."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def test_fact_builds_shuffle_description_column_once(
    spark, sample, tmp_path, large_tables
):
    awards_df = sample("awards")
    star_store = TableStore(spark, tmp_path)
    warehouse.write_star(star_store, awards_df)
    cleaned_df = clean_awards(awards_df)
    for fact_df in (
        warehouse.build_awards_fact(parse_award_dates(awards_df), star_store),
        procurement.build_procurement_fact(
            cleaned_df, procurement.build_party_foreign_keys(cleaned_df)
        ),
    ):
        assert (
            sum("description" in columns for columns in shuffled_columns(fact_df)) == 1
        )


def test_awards_fact_shuffles_only_keys_for_lookups_and_id_assignment(
    spark, sample, tmp_path, large_tables, monkeypatch
):
    awards_df = sample("awards")
    star_store = TableStore(spark, tmp_path)
    warehouse.write_star(star_store, awards_df)
    # Disable staging so the lookup shuffles also appear in the plan.
    monkeypatch.setattr(warehouse, "stage", lambda df: df)
    fact_df = warehouse.build_awards_fact(parse_award_dates(awards_df), star_store)
    shuffles = shuffled_columns(fact_df)
    value_columns = {
        "award_id",
        "award_amount",
        "naics_code",
        "end_date",
        "description",
    }
    assert [
        value_columns <= columns for columns in shuffles if value_columns & columns
    ] == [True]
    assert not any({"_block", "recipient_name"} <= columns for columns in shuffles)
    plan = fact_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ShuffledHashJoin .*recipient_name.* BuildRight", plan)


def test_compute_slis_deduplicates_and_salts_requests_in_one_shuffle(
    sample, large_tables
):
    shuffles = shuffled_columns(compute_slis(sample("service_log")))
    assert ["_salt" in columns for columns in shuffles] == [False, True]


def test_hospital_keys_are_assigned_without_sorting_records(sample, plan_of):
    records_df = parse_hospital_records(sample("api_responses"))
    dim_df = build_hospital_dimension(records_df)
    assert "row_number" not in plan_of(dim_df)
    source_rows = collect_sorted_rows(
        records_df, "response_seq", "position", "facility_id"
    )
    expected = [(key, row[-1]) for key, row in enumerate(source_rows, 1)]
    assert collect_sorted_rows(dim_df, "hospital_key", "facility_id") == expected
