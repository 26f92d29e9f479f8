"""Tests for catalog queries on small synthetic datasets with hand-calculated expected results."""

import json
import math
from datetime import date

import pytest

from starloom.catalog import discover_queries
from starloom.domains.financials.warehouse import WAREHOUSE as FINANCIALS
from tests.compare import assert_same_rows

SQRT_TRADING_DAYS = math.sqrt(252)
NOON = "2025-06-02T12:00:00"


@pytest.fixture
def given(extract, tmp_path):
    """Return a helper that writes an extract from column names and tuples.

    Keyword arguments supply column values shared by all rows.
    """

    def write_extract(name, columns, rows, **defaults):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        extract(name, records, **defaults).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    return write_extract


@pytest.fixture
def landed(given):
    """Return a helper that writes successful responses from ``(feed, request_key, payload)``."""

    def write_responses(*responses):
        rows = [(feed, key, json.dumps(payload)) for feed, key, payload in responses]
        given(
            "api_responses",
            "feed request_key payload",
            rows,
            http_status=200,
            fetched_at=NOON,
        )

    return write_responses


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the stored extracts and checks some or all columns."""

    def assert_query_result(query_name, expected_rows, columns="*"):
        result_df = discover_queries()[query_name](spark, str(tmp_path))
        assert_same_rows(result_df.select(*columns.split()).collect(), expected_rows)

    return assert_query_result


def test_risk_metrics(given, expect):
    # The returns are 0.4, -0.1 and -0.2: mean 1/30, variance 31/300, 5% quantile -0.19.
    bars = [
        (f"2025-01-0{day}", price)
        for day, price in enumerate([100, 140, 126, 100.8], 1)
    ]
    given("price_bars", "trade_date adj_close", bars, ticker="T", close_price=1)
    stddev = math.sqrt(31 / 300)
    downside_stddev = math.sqrt(0.005)
    excess_return = 1 / 30 - 0.02 / 252
    values_at_risk = [
        z * stddev - 1 / 30 for z in (1.6448536269514722, 2.3263478740408408)
    ]
    ratios = [
        SQRT_TRADING_DAYS * excess_return / volatility
        for volatility in (stddev, downside_stddev)
    ]
    expected_row = (
        "T",
        0.008,
        8.4,
        SQRT_TRADING_DAYS * stddev,
        *values_at_risk,
        0.19,
        *ratios,
    )
    expect("risk_report_arithmetic", [expected_row])
    annualized_return = 1.008**84 - 1
    expect(
        "risk_report_geometric",
        [
            (
                annualized_return,
                annualized_return / (SQRT_TRADING_DAYS * stddev),
                -0.28,
                -0.19,
                -0.198,
                1 / 3,
            )
        ],
        "annualized_return sharpe_ratio max_drawdown var_95 var_99 positive_share",
    )


def test_prescribing_metrics(given, expect):
    prescriptions = [
        ("1", 2020, "Calm", "OXYCODONE HCL", 10, 100, 4, "CA"),
        ("1", 2020, None, "Amoxicillin", 30, 60, None, "CA"),
        ("1", 2022, "Calm", "renamed", 20, 150, 6, "CA"),
        ("2", 2022, "Plain", "plain", 0, 5, None, "VT"),
    ]
    columns = "npi data_year brand_name generic_name total_claims total_drug_cost"
    given(
        "prescriptions",
        f"{columns} total_beneficiaries state_code",
        prescriptions,
        total_day_supply=90,
    )
    summaries = [("1", None, 60, 310.0, 10, 270, 2, 31.0, 6.0, 310 / 60)]
    expect(
        "prescriber_summary",
        [*summaries, ("2", None, 0, 5.0, 0, 90, 1, None, None, None)],
    )
    expect("opioid_prescribing_rates", [("1", 30, 250.0, 10, 180, 60, 50.0)])
    expect(
        "prescriber_yearly_load",
        [
            ("1", 2020, 40, 160.0, 4, 2, 10, 25.0, None),
            ("1", 2022, 20, 150.0, 6, 1, 20, 100.0, 75.0),
            ("2", 2022, 0, 5.0, 0, 1, 0, None, None),
        ],
    )
    expect(
        "drug_class_trends",
        [
            ("opioid", "Urban", 2020, 10, 100.0, 1, 0.0, None),
            ("opioid", "Urban", 2022, 20, 150.0, 1, 0.0, 50.0),
            ("antibiotic", "Urban", 2020, 30, 60.0, 1, 100.0, None),
            ("other", "Suburban/Rural", 2022, 0, 5.0, 1, None, None),
        ],
    )


FILING = {
    "cik": "1",
    "taxonomy": "us-gaap",
    "unit": "USD",
    "form": "10-K",
    "fiscal_year": 2024,
}


def test_filing_quality_checks(given, landed, expect):
    facts = [
        ("1", "Revenues", "USD", 10),
        ("1", "Revenues", "USD", 12),
        ("1", "Assets", "USD", 50),
        ("2", "Assets", "EUR", 70),
    ]
    given(
        "filing_facts",
        "cik concept unit fact_value",
        facts,
        **FILING,
        end_date="2024-12-31",
    )
    landed()
    expected_checks = [
        ("unit_consistency", 0.5, False),
        ("period_logic", 1.0, True),
        ("coverage", 0.375, False),
        ("restatement", 2 / 3, True),
        ("outliers", 1.0, True),
        ("overall", 0.69375, None),
    ]
    expect("filing_cohort_run", expected_checks)
    expect("restated_facts", [("1", 10.0, 12.0)], "cik earliest_value latest_value")


def test_capital_and_efficiency_metrics(given, expect):
    balances = {
        "Assets": 400,
        "AssetsCurrent": 90,
        "LiabilitiesCurrent": 0,
        "InventoryNet": 30,
    }
    balances |= {"LongTermDebt": 100, "StockholdersEquity": 150}
    income_items = {
        "OperatingIncomeLoss": 50,
        "Revenues": 730,
        "CostOfRevenue": 365,
        "NetIncomeLoss": 40,
    }
    facts = [(*fact, None) for fact in balances.items()]
    facts += [(*fact, "2024-01-01") for fact in income_items.items()]
    given(
        "filing_facts",
        "concept fact_value start_date",
        facts,
        **FILING,
        end_date="2024-12-31",
    )
    notes = [
        ("receivables", "USD", 1),
        ("receivables", "usd", 146),
        ("receivables", "USD", None),
    ]
    notes += [
        ("payables", "USD", 10),
        ("depreciation", "EUR", 9),
        ("dividends", "USD", 10),
    ]
    given("filing_notes", "item unit amount", notes, cik="1", fiscal_year=2024)
    expect(
        "company_capital_measures", [("1", 2024, None, 90.0, 250.0, None, 25.0, 20.0)]
    )
    company_year = ("1", 2024, "USD", date(2024, 12, 31))
    expect(
        "company_efficiency_ratios",
        [(*company_year, 5.0, 36.5, 73.0 + 30 - 10, None, 0.25)],
    )


def test_ratio_coverage_is_written_to_run_log(extract, tmp_path):
    reported_concepts = [
        ("1", "Assets"),
        ("1", "StockholdersEquity"),
        ("2", "Assets"),
        ("2", "ProfitLoss"),
    ]
    records = [{"cik": cik, "concept": concept} for cik, concept in reported_concepts]
    facts_df = extract("filing_facts", records, **FILING, fact_value=1)
    coverage_rows = FINANCIALS.load(facts_df, output=tmp_path).read_document("run_log")[
        "kpi_coverage"
    ]
    coverage_by_kpi = {
        row["item"]: row["coverage_pct"] for row in coverage_rows if row["row_count"]
    }
    assert (len(coverage_rows), coverage_by_kpi) == (
        11,
        {"equity_ratio": 50, "roa": 50},
    )


def test_delisted_company_valuation_uses_filings_as_of_last_close(given, expect):
    facts = [
        (
            concept,
            value * scale,
            has_start_date and f"{year}-01-01",
            f"{year}-12-31",
            f"{year + 1}-02-01",
        )
        for year, scale in ((2015, 1), (2024, 3))
        for concept, value, has_start_date in (
            ("NetIncomeLoss", 50, True),
            ("EntityCommonStockSharesOutstanding", 100, None),
        )
    ]
    columns = "concept fact_value start_date end_date filed"
    given("filing_facts", columns, facts, **FILING, ticker="T")
    bars = [("2016-06-01", 9, 6), ("2016-06-01", 10, 7), ("2016-06-02", None, None)]
    given("price_bars", "trade_date close_price adj_close", bars, ticker="T")
    expect(
        "valuation_multiples",
        [(date(2015, 12, 31), 1000.0, 20.0)],
        "period_end market_cap price_to_earnings",
    )


def test_grid_metrics(given, expect):
    demand = [("01T10", "demand", None, "100"), ("02T10", "demand", None, "300")]
    mw_by_fuel = {"BIO": "10", "BAT": "20", "NUC": "30", "COL": "40"}
    generation = [
        ("01T10", "generation", *fuel_reading) for fuel_reading in mw_by_fuel.items()
    ]
    generation.append(("02T10", "generation", "COL", "100"))
    readings = [(f"2025-06-{hour}", *rest) for hour, *rest in demand + generation]
    defaults = {"ba_code": "A", "fetched_at": NOON}
    columns = "period_text data_type fueltype value_text"
    given("grid_readings", columns, readings, ba_region="West", **defaults)
    stddev = 100 * math.sqrt(2)
    expect(
        "authority_demand_profile",
        [("A", 2, 400.0, 200.0, 300.0, 100.0, stddev, 2 / 3, 1.5)],
    )
    fuel_shares = [("BIO", 5.0), ("BAT", 10.0), ("NUC", 15.0), ("COL", 70.0)]
    expect("generation_mix", fuel_shares, "fueltype pct_of_total")
    expect(
        "regional_energy_balance", [(-200.0, 5.0)] * 2, "net_generation renewable_pct"
    )
    expect(
        "grid_stability_indicators",
        [(20.0, -200.0)],
        "clean_pct implied_interchange_mwh",
    )
    weekday_profile = [(6, True, 0.5), (0, False, 1.5)]
    expect(
        "weekday_load_profile", weekday_profile * 2, "day_of_week is_weekend day_factor"
    )

    capacities = [
        ("COL", "2025-06-02", 999),
        ("COL", "2025-06-02", 200),
        ("COL", "2025-06-02", 0),
    ]
    capacities += [("NUC", "2020-01-01", 40), ("NUC", "2025-06-02", 80)]
    given(
        "grid_capacity", "fueltype effective_date nameplate_mw", capacities, ba_code="A"
    )
    capacity_factors = [
        ("COL", 2, 1, 0.5),
        ("NUC", 1, 1, 0.75),
        ("BIO", 1, 0, None),
        ("BAT", 1, 0, None),
    ]
    expect(
        "grid_capacity_factors",
        capacity_factors,
        "fueltype hours rated_hours capacity_factor",
    )

    flows = [("B", "10", "5"), ("B", "10", "7"), ("B", "10", "n/a"), ("B", "11", "-2")]
    flows += [("C", "10", "1"), (None, "10", "9")]
    interchange_rows = [
        (neighbor, f"2025-06-01T{hour}", mw) for neighbor, hour, mw in flows
    ]
    given(
        "grid_interchange",
        "neighbor_code period_text value_text",
        interchange_rows,
        **defaults,
    )
    expect(
        "grid_interchange_load",
        [("West", "Unknown", date(2025, 6, 1), 3, 2, 8.0, 2.0, 6.0)],
    )


def test_game_market_metrics(given, expect):
    games = [
        (1, "1,000 .. 3,001", 10, 9, 1, "Action, Action,Indie", "Ant, Bee", "Ant"),
        (2, "500", None, 1, 1, "Indie", "Ant", None),
    ]
    columns = "appid owners_text price_usd positive_reviews negative_reviews genres"
    given(
        "game_snapshots", f"{columns} developers publishers", games, extracted_at=NOON
    )
    expect(
        "game_market_scorecard",
        [(2500, 250 / 3, 70.0, 1, 14000.0, 5.6)],
        "total_owners positive_review_pct median_score free_games total_revenue revenue_per_owner",
    )
    genres = [("Action", 1, 2000, 14000.0, 90.0, 0.0, 2, 2, 1)]
    expect(
        "game_genre_performance",
        [*genres, ("Indie", 2, 2500, 14000.0, 70.0, 0.0, 1, 1, 2)],
    )
    studios = [("Ant", "developer", 2, 2500, 70.0), ("Ant", "publisher", 1, 2000, 90.0)]
    expect(
        "game_studio_load",
        [*studios, ("Bee", "developer", 1, 2000, 90.0)],
        "studio_name role game_count total_owners avg_review_score",
    )


def test_season_team_betting_and_player_stats(given, landed, expect):
    games = [("1", "a", "b", 10, 7, -3, 15), ("2", "b", "a", 9, 5, 2, 20)]
    games.append(("3", "a", "b", 4, 4, None, None))
    columns = (
        "game_id home_team_id away_team_id home_score away_score spread over_under"
    )
    defaults = {"game_status": "STATUS_FINAL", "played_at": "2024-05-01T18:00Z"}
    given(
        "match_results", columns, games, league="L", is_neutral_site=False, **defaults
    )
    team_records = [
        ("a", 1, 1, 1, "1-0", "0-1", -0.5),
        ("b", 1, 1, 1, "1-0", "0-1", 0.5),
    ]
    expect(
        "team_records",
        team_records,
        "team_id wins losses ties home_record away_record point_diff",
    )
    betting_stats = (
        "L",
        2024,
        1,
        0,
        1,
        100.0,
        -0.5,
        3.0,
        50.0,
        1,
        1,
        0,
        50.0,
        17.5,
        -2.0,
    )
    expect("betting_trends", [betting_stats])
    expect(
        "home_advantage",
        [(3, 200 / 3, 7 / 3)] * 3,
        "games home_win_pct avg_home_margin",
    )

    athletes = [
        {"athlete": {"id": "p", "displayName": "Zed"}, "stats": ["31.5", "8", "3-7"]},
        {
            "athlete": {"id": "p", "displayName": "Al"},
            "stats": ["-", "12", "9-x"],
            "starter": True,
        },
        {"athlete": {"id": "bench"}, "stats": []},
    ]
    player_stats = {"names": ["MIN", "pts", "FG"], "athletes": athletes}
    team = {"team": {"id": "a"}, "statistics": [player_stats]}
    landed(
        *(
            ("boxscore", game_id, {"boxscore": {"players": [team]}})
            for game_id in ("1", "unplayed")
        )
    )
    expect(
        "player_stats_load",
        [("1", "Al", True, 31.5, 12, 0, 3, 7)],
        "game_id player_name is_starter minutes_played points rebounds fg_made fg_attempted",
    )


def test_movie_rankings_and_genre_analysis(given, expect):
    lines = [
        ("titles", "t1\tmovie\tOne\tOne\t0\t1999\t\\N\t90\tDrama,Comedy"),
        ("titles", "t2\tmovie\tTwo\tTwo\t0\t2001\t\\N\t90\tDrama"),
        ("titles", "t3\tvideoGame\tThree\tThree\t0\t2001\t\\N\t90\tDrama"),
        ("ratings", "t1\t9.0\t25000"),
        ("ratings", "t2\t8.5\t75000"),
        ("ratings", "t2\t1.0\t5"),
    ]
    given("title_dump", "file_name line_text", lines)
    expect(
        "top_rated_movies",
        [(1, "t2", 8.12), (2, "t1", 8.0)],
        "place tconst weighted_rating",
    )
    genres = [("Drama", 2, 8.75, 100_000, 1, None), ("Comedy", 1, 9.0, 25_000, 2, None)]
    expect("title_genre_analysis", genres)


def test_title_discovery_keeps_movie_and_show_with_same_id(landed, expect):
    title = {
        "id": 5,
        "title": "Film",
        "name": "Show",
        "vote_average": 8,
        "vote_count": 100,
    }
    page = {"results": [title]}
    landed(("popular_movies", "1", page), ("popular_tv", "1", page))
    expect("title_discovery", [("movie", "Film"), ("tv", "Show")], "media_type title")


def test_hospital_rankings_exclude_duplicates_and_invalid_ratings(landed, expect):
    ratings = [("a", "9"), ("b", "2"), (" b", "4"), ("c", "0"), (None, "1"), ("d", "3")]
    records = [
        {"facility_id": facility_id, "hospital_overall_rating": rating}
        for facility_id, rating in ratings
    ]
    landed(("hospitals", "1", {"results": records}))
    rankings = [
        ("best", 1, "b"),
        ("best", 2, "d"),
        ("worst", 1, "d"),
        ("worst", 2, "b"),
    ]
    expect("hospital_extremes", rankings, "board place facility_id")
    expect(
        "hospital_rating_comparison", [("all", "", 6, 6, 19 / 6, 2.5, 1, 1, 1, 1, 0)]
    )


def test_drug_reports_count_distinct_prescribers_and_use_first_specialty(given, expect):
    prescriptions = [
        ("1", 2020, "Calm", None, 10, 100, 4, "Dentist", "CA"),
        ("1", 2021, None, "Calm", 30, 60, None, "Surgeon", "VT"),
        ("2", 2021, "Calm", "other", 0, 40, 1, None, "ZZ"),
    ]
    columns = "npi data_year brand_name generic_name total_claims total_drug_cost"
    columns += " total_beneficiaries specialty state_code"
    given("prescriptions", columns, prescriptions, total_day_supply=60)
    utilization = [
        ("Calm", "2020", 10, 100.0, 4, 60, 1, 10.0, 6.0),
        ("Calm", "2021", 30, 100.0, 1, 120, 2, 10 / 3, 4.0),
        ("Calm", "all", 40, 200.0, 5, 180, 2, 5.0, 4.5),
    ]
    expect("drug_utilization", utilization)
    groups = [
        ("specialty", "Dentist", 40, 160.0, 4, 1, 1, 40.0, 4.0, 40.0, 10.0),
        ("state", "CA", 10, 100.0, 4, 1, 1, 10.0, 10.0, 25.0, 2.5),
        ("state", "VT", 30, 60.0, 0, 1, 1, 30.0, 2.0, None, None),
    ]
    expect("prescribing_by_specialty_and_state", groups)


def test_two_company_cohort_metrics_with_restatement(given, expect):
    facts = [
        ("1", "Revenues", 100, "2024-01-01"),
        ("1", "Revenues", 120, "2024-01-01"),
        ("1", "ProfitLoss", 10, "2024-01-01"),
        ("1", "Assets", 200, None),
        ("2", "SalesRevenueNet", 300, "2024-01-01"),
        ("2", "Goodwill", 7, None),
    ]
    columns = "cik concept fact_value start_date"
    given("filing_facts", columns, facts, **FILING, end_date="2024-12-31")
    metrics = [("1", False, 100.0, 0.1, None), ("1", True, 100.0, 0.1, 0.05)]
    metrics += [
        ("2", include_instant, 300.0, None, None) for include_instant in (False, True)
    ]
    expect(
        "latest_company_metrics", metrics, "cik include_instant revenue net_margin roa"
    )
    income_benchmarks = [
        ("revenue", 2, 150.0, 250.0, 100 * math.sqrt(2)),
        ("net_income", 1, 10.0, 10.0, None),
    ]
    benchmarks = [
        *income_benchmarks,
        *income_benchmarks,
        ("assets", 1, 200.0, 200.0, None),
    ]
    expect("cohort_benchmarks", benchmarks, "metric companies p25 p75 std_value")
    coverage_rows = [(coverage, 0.8) for coverage in [1.0, 0.5, 0.5] + [0.0] * 13]
    expect("concept_coverage", coverage_rows, "coverage mapping_rate")
    latest_values = [
        ("1", "revenue", 120.0),
        ("1", "net_income", 10.0),
        ("1", "total_assets", 200.0),
    ]
    expect(
        "latest_annual_values",
        [*latest_values, ("2", "revenue", 300.0)],
        "cik metric fact_value",
    )


def test_load_profile_and_renewable_penetration(given, expect):
    demand = [("01T03", "50"), ("02T03", "150"), ("01T18", "300"), ("02T18", "n/a")]
    generation = [("01T03", "SUN", "30"), ("01T18", "NG", "90"), ("02T03", "WND", "60")]
    generation += [("02T03", "NUC", "30"), ("02T18", None, "-10")]
    readings = [(f"2025-06-{hour}", "demand", None, mw) for hour, mw in demand]
    readings += [
        (f"2025-06-{hour}", "generation", fuel, mw) for hour, fuel, mw in generation
    ]
    columns = "period_text data_type fueltype value_text"
    given("grid_readings", columns, readings, ba_code="A", fetched_at=NOON)
    hourly_profile = [
        (3, 2, 200.0, 100.0, 50.0, 150.0, 0.5),
        (18, 1, 300.0, 300.0, 300.0, 300.0, 1.5),
    ]
    expect(
        "hourly_load_profile",
        [(code, *row) for code in ("A", None) for row in hourly_profile],
    )
    daily_metrics = [(30.0, 0.0, 120.0, 75.0), (60.0, -10.0, 80.0, 0.0)]
    expect(
        "renewable_penetration_run",
        daily_metrics,
        "renewable_mwh other_mwh total_mwh fossil_pct",
    )
    expect(
        "penetration_summary",
        [(code, 2, 50.0, 25.0, 75.0, 200.0) for code in ("A", None)],
    )
    expect("generation_summary", [(code, 5, 2, 200.0, 40.0) for code in ("A", None)])


def test_game_engagement_critic_bands_and_price_models(given, expect):
    games = [(1, "1,000", 10, 90, 150, 3, 30), (2, "200", 0, 69, 0, 0, 0)]
    games.append((3, "?", 30, None, 600, 1, 150))
    columns = (
        "appid owners_text price_usd critic_score average_forever positive_reviews"
    )
    defaults = {"players_2weeks": 50, "ccu": 10, "negative_reviews": 1}
    given(
        "game_snapshots",
        f"{columns} median_forever",
        games,
        extracted_at=NOON,
        **defaults,
    )
    ratios = [(1, 1000, 5.0, 0.01, 2, 0.2, 0.5), (2, 200, 25.0, 0.05, 0, None, -1.0)]
    expect("game_engagement_ratios", ratios)
    expect(
        "critic_bands",
        [("from 90", 1, 90.0, 75.0, 7000.0), ("below 70", 1, 69.0, 0.0, 0.0)],
    )
    expect("top_games", [(1, 1), (2, 2), (3, 3)], "place appid")
    price_models = [
        ("free", 1, 0.0, 0.0),
        ("paid", 2, 20.0, 1.5),
        ("all", 3, 40 / 3, 0.5),
    ]
    expect(
        "game_price_models",
        price_models,
        "price_model games avg_price median_playtime_hours",
    )


def test_scoring_distribution_at_bin_boundaries(given, expect):
    games = [("1", 75, 75), ("2", 60, 70), ("3", 77, 74), ("4", None, None)]
    defaults = {"game_status": "STATUS_FINAL", "played_at": "2024-05-01T18:00Z"}
    given(
        "match_results", "game_id home_score away_score", games, league="L", **defaults
    )
    bins = [(150, 2, 1, 140.0, 5.0), (180, 1, 1, 151.0, 3.0)]
    bins += [(edge, 0, 0, None, None) for edge in (200, 220, 240, 260, 500)]
    expect(
        "scoring_distribution",
        bins,
        "upper_edge games close_games avg_total avg_margin",
    )
    summary = (4, 53.0, 54.75, 3.25, 0, 107.75, 151, 75.0)
    expect("scoring_summary", [(league, *summary) for league in ("L", None)])


def test_duplicate_credit_is_weighted_twice_but_counts_as_one_title(given, expect):
    lines = [("names", "n1\tAda"), ("principals", "t0\t2\tn1\tdirector")]
    for index, (year, rating, votes) in enumerate(
        [(1999, 6, 10), (1990, 7, 20), (2015, 9, 5)]
    ):
        lines += [
            ("titles", f"t{index}\tmovie\tA\tA\t0\t{year}"),
            ("ratings", f"t{index}\t{rating}\t{votes}"),
            ("principals", f"t{index}\t1\tn1\tdirector"),
        ]
    given("title_dump", "file_name line_text", lines)
    expect("talent_leaders", [("prolific_directors", 1, "n1", "Ada", 3, 7.0, 45)])
    groups = [(name, 3, 11, 7.0) for name in ("", "movie")]
    groups += [(name, 1, 5, 9.0) for name in ("2010s", "2015", "8-9")]
    groups += [("1990s", 2, 15, 6.5), ("5-6", 1, 10, 6.0), ("6-7", 1, 20, 7.0)]
    expect(
        "title_rating_trends", groups, "group_name title_count avg_votes median_rating"
    )
