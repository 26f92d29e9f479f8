"""Test all SQL views on small synthetic star schemas against hand-calculated results."""

import json
import math
from datetime import date

import pytest

from starloom.domains.portfolio.views import WAREHOUSES
from starloom.sources.store import TableStore
from tests.compare import assert_same_rows

NOON = "2025-06-03T12:00:00"


@pytest.fixture
def rows(extract):
    """Build an extract from column names and tuples. Keyword arguments apply to all rows."""

    def make_extract(name, columns, values, **defaults):
        records = [dict(zip(columns.split(), row, strict=True)) for row in values]
        return extract(name, records, **defaults)

    return make_extract


@pytest.fixture
def responses(rows):
    """Build successful API responses for one feed from a mapping of request key to payload."""

    def make_responses(feed, payloads):
        response_rows = [
            (key, json.dumps(payload)) for key, payload in payloads.items()
        ]
        defaults = {"feed": feed, "http_status": 200, "fetched_at": NOON}
        return rows("api_responses", "request_key payload", response_rows, **defaults)

    return make_responses


@pytest.fixture
def star(spark, tmp_path):
    """Write a domain's star schema and aggregates, and return a view assertion helper.

    The helper compares all columns unless a subset is specified.
    """

    def write_star_schema(domain, *input_dfs):
        warehouse = WAREHOUSES[domain]
        store = TableStore(spark, tmp_path)
        warehouse.write_star(store, *input_dfs)
        warehouse.write_aggregates(store)

        def assert_view(view_name, expected, columns="*"):
            actual_df = warehouse.view(view_name, store).select(*columns.split())
            assert_same_rows(actual_df.collect(), expected)

        return assert_view

    return write_star_schema


def test_financial_views(rows, star):
    facts = [
        ("Revenues", 200, "10-Q"),
        ("NetIncomeLoss", 30, "10-Q"),
        ("Assets", 9, "8-K"),
    ]
    defaults = {
        "cik": "1",
        "taxonomy": "us-gaap",
        "fiscal_year": 2024,
        "fiscal_period": "Q3",
    }
    assert_view = star(
        "financials", rows("filing_facts", "concept fact_value form", facts, **defaults)
    )
    expected_facts = [("Income Statement", "2024Q3", value) for value in (200.0, 30.0)]
    assert_view(
        "v_financial_facts", expected_facts, "category quarter_label fact_value"
    )
    assert_view("v_company_kpis", [(15.0, None)], "net_margin roa")


def test_award_views(rows, star):
    awards = [
        ("Acme Inc", 10, "2023-10-01"),
        ("Acme Inc", None, "2024-09-30"),
        ("Bo", 5, "never"),
    ]
    columns = "recipient_name award_amount start_date"
    assert_view = star(
        "awards", rows("awards", columns, awards, awarding_agency="A", place_state="OH")
    )
    assert_view(
        "v_award_facts", [("Corporation", 2024)] * 2, "recipient_type fiscal_year"
    )
    assert_view("v_state_spending", [("OH", "Ohio", 2024, 2, 10.0, 10.0)])
    expected_recipients = [("Acme Inc", 2, 10.0), ("Bo", 1, 5.0)]
    assert_view(
        "v_top_recipients", expected_recipients, "recipient_name award_count avg_award"
    )


def test_prescription_views(rows, star):
    prescriptions = [
        ("1", "Codeine", 10, 50),
        ("1", "Aspirin", 4, 4),
        ("2", "Aspirin", 0, 6),
    ]
    columns = "npi generic_name total_claims total_drug_cost"
    defaults = {"specialty": "Dentist", "data_year": 2021, "state_code": "VT"}
    assert_view = star(
        "prescriptions", rows("prescriptions", columns, prescriptions, **defaults)
    )
    expected_costs = [(True, 5.0), (False, 1.0), (False, None)]
    assert_view("v_prescription_facts", expected_costs, "is_opioid avg_cost_per_claim")
    assert_view(
        "v_opioid_prescribers", [("1", "VT", 10)], "npi state_code opioid_claims"
    )
    summary_columns = "prescriber_count total_claims avg_cost_per_claim"
    assert_view("v_specialty_summary", [(2, 14, 3.0)], summary_columns)


def test_grid_views(rows, star):
    readings = [("A", "demand", None, "10"), ("B", "demand", None, "30")]
    readings += [("A", "generation", "SUN", "1"), ("A", "generation", "COL", "2")]
    defaults = {"ba_region": "West", "period_text": "2025-06-01T14", "fetched_at": NOON}
    columns = "ba_code data_type fueltype value_text"
    assert_view = star("energy", rows("grid_readings", columns, readings, **defaults))
    expected_operations = [
        ("Sunday", True, fuel) for fuel in (None, None, "Solar", "Coal")
    ]
    assert_view(
        "v_grid_operations", expected_operations, "day_name is_peak_hour fuel_name"
    )
    assert_view("v_regional_demand", [("West", date(2025, 6, 1), 14, 40.0, 20.0, 30.0)])
    assert_view(
        "v_renewable_share", [(1.0, 3.0, 33.33)], "renewable_mw total_mw renewable_pct"
    )


def test_game_views(rows, star):
    games = [
        (1, "Hit", "100", 1, 0),
        (1, "Hit", "300", 100, 119),
        (2, "Unsold", "none", 0, 0),
    ]
    columns = "appid game_name owners_text players_2weeks average_forever"
    defaults = {"extracted_at": NOON, "price_usd": 10, "genres": "Puzzle"}
    assert_view = star("games", rows("game_snapshots", columns, games, **defaults))
    expected_revenues = [("Hit", 2100.0), ("Unsold", 0.0)]
    assert_view(
        "v_top_games_revenue", expected_revenues, "game_name revenue_estimate_usd"
    )
    assert_view("v_genre_performance", [("Puzzle", 2, 300, 2100.0, None)])
    assert_view("v_player_engagement", [("Hit", 300, 100, 0, 33.33, 1)])


def test_sports_views(rows, responses, star):
    # Home scores range from 0 to 9; the away score is always 3.
    scores = [(str(points), points) for points in range(10)]
    defaults = {
        "game_status": "STATUS_FINAL",
        "played_at": "2024-05-01T18:00Z",
        "league": "L",
    }
    defaults |= {"home_team_id": "a", "away_team_id": "b", "is_neutral_site": False}
    defaults |= {"away_score": 3, "spread": -2, "over_under": 9.5}
    stats = {
        "names": ["PTS", "AST"],
        "athletes": [{"athlete": {"id": "p"}, "stats": ["7", "2"]}],
    }
    payload = {"boxscore": {"players": [{"team": {"id": "a"}, "statistics": [stats]}]}}
    boxscores_df = responses("boxscore", {game_id: payload for game_id, _ in scores})
    assert_view = star(
        "sports",
        rows("match_results", "game_id home_score", scores, **defaults),
        boxscores_df,
    )
    expected_records = [("a", 6, 3, 4.5), ("b", 3, 6, 3.0)]
    assert_view(
        "v_team_performance", expected_records, "team_id wins losses avg_points_for"
    )
    assert_view("v_betting_trends", [("L", 2024, 10, 4, 3, 7, 9.5, 2.0)])
    assert_view(
        "v_player_leaders",
        [(10, 70, 7.0, None, 2.0)],
        "games_played total_points ppg rpg apg",
    )
    assert_view("v_home_advantage", [("L", 2024, 10, 6, 60.0, 1.5, None)])


def test_film_views(rows, star):
    lines = [("names", "n1\tBusy\t1970")]
    for n in range(10):
        lines += [
            ("titles", f"t{n}\tmovie\tFilm {n}\t\\N\t0\t{1995 + n}\t\\N\t100\tDrama"),
            ("ratings", f"t{n}\t{n + 1}\t{25_000 if n == 9 else 1000}"),
            ("principals", f"t{n}\t1\tn1\tactor"),
        ]
    assert_view = star("media", rows("title_dump", "file_name line_text", lines))
    assert_view("v_top_rated_movies", [("Film 9", 2004, 100, 10.0, 25_000, 8.5)])
    assert_view("v_genre_performance", [("Drama", 10, 34_000, 5.5, 100.0)])
    assert_view(
        "v_movies_by_decade",
        [(1990, 5, 3.0, 1000.0, 100.0), (2000, 5, 8.0, 5800.0, 100.0)],
    )
    assert_view("v_prolific_actors", [("Busy", 1970, 10, 34_000, 5.5)])


def test_crypto_views(rows, responses, star):
    quotes = [
        (day, "big", "btc", price, 9e7, 5) for day, price in enumerate([10, 20, 10], 1)
    ]
    quotes.append((3, "small", "uni", 1, 1e7, -9))
    timestamped_quotes = [(f"2025-06-0{day}T00:00:00", *rest) for day, *rest in quotes]
    columns = (
        "extracted_at coin_id symbol current_price market_cap price_change_pct_24h"
    )
    payload = {
        "data": {"total_market_cap": {"usd": 2e8}, "market_cap_percentage": {"btc": 45}}
    }
    markets_df = rows("coin_markets", columns, timestamped_quotes)
    assert_view = star(
        "crypto", markets_df, responses("global_market", {"all": payload})
    )
    assert_view(
        "v_top_by_market_cap", [(1, "BTC"), (2, "UNI")], "market_cap_rank symbol"
    )
    assert_view("v_top_gainers_24h", [("big",)], "coin_id")
    assert_view("v_top_losers_24h", [("big",)], "coin_id")
    assert_view(
        "v_high_volatility", [("big", 1.5 / math.sqrt(2))], "coin_id volatility_30d"
    )
    assert_view("v_dominance_trend", [(date(2025, 6, 3), 2e8, 45.0, None, 100.0, 10.0)])
