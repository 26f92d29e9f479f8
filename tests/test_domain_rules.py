"""Test business rules on hand-computed cases to catch errors the reference SQL might share."""

import json
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from starloom.domains.awards import analytics as award_analytics
from starloom.domains.awards.cleaning import clean_awards
from starloom.domains.awards.identity import resolve_recipient_identities
from starloom.domains.energy.readings import union_feeds, parse_readings
from starloom.domains.energy.series import (
    find_missing_intervals,
    compute_stability_indicators,
)
from starloom.domains.financials.ratios import compute_period_ratios
from starloom.domains.financials.valuation import compute_valuation_multiples
from starloom.domains.games.feeds import parse_ownership_records
from starloom.domains.games.listings import parse_owner_range
from starloom.domains.hospitals.feeds import clean_patient_survey
from starloom.domains.markets import fx, risk
from starloom.domains.media.analytics import with_weighted_rating
from starloom.domains.operations.objectives import compute_error_budgets, compute_slis
from starloom.domains.operations.spikes import detect_error_spikes
from starloom.domains.sports.games import get_final_games, settle_bets
from starloom.domains.sports.standings import parse_daily_standings, parse_team_listings
from starloom.domains.vulnerabilities.analytics import PRIORITY_SCORE
from tests.compare import collect_by_key, collect_sorted_rows

DAY = date(2024, 1, 1)


@pytest.fixture
def prices(table):
    """Return a factory that builds a daily price DataFrame from per-ticker price lists."""

    def make_prices(**prices_by_ticker):
        rows = [
            (ticker, DAY + timedelta(day_offset), price)
            for ticker, values in prices_by_ticker.items()
            for day_offset, price in enumerate(values)
        ]
        return table("ticker string, trade_date date, price double", rows)

    return make_prices


def test_drawdown_uses_earliest_peak_and_trough(prices):
    prices_df = prices(dip=[100, 120, 120, 90, 120, 90], rise=[1, 2])
    assert collect_sorted_rows(risk.compute_max_drawdowns(prices_df)) == [
        ("dip", 0.25, date(2024, 1, 2), date(2024, 1, 4), 120, 90),
        ("rise", 0, DAY, DAY, 1, 1),
    ]
    assert collect_by_key(
        risk.build_geometric_report(prices_df), "ticker", "max_drawdown"
    ) == {"dip": -0.25}


def test_risk_ratios_of_degenerate_series(prices):
    prices_df = prices(
        flat=[5, 5, 5], rising=[1, 2, 4], one_fall=[4, 2, 3], short=[1, 2]
    )
    columns = ["ticker", "sortino_ratio"]
    assert collect_sorted_rows(risk.build_arithmetic_report(prices_df), *columns) == [
        ("flat", 0),
        ("one_fall", None),
        ("rising", math.inf),
    ]
    geometric = collect_by_key(risk.build_geometric_report(prices_df), "ticker")
    assert (geometric["flat"].sortino_ratio, geometric["rising"].sharpe_ratio) == (
        math.inf,
        0,
    )


def test_beta_is_two_for_double_market_returns(prices):
    prices_df = prices(index=[100, 110, 99, 99], geared=[100, 120, 96, 96], new=[1, 2])
    betas = collect_by_key(risk.compute_betas(prices_df, "index"), "ticker", "beta")
    assert betas == pytest.approx({"index": 1, "geared": 2, "new": 1})


def test_missing_latest_quote_does_not_fall_back_to_stale_quote(table):
    next_day = DAY + timedelta(1)
    rates_df = table(
        "rate_date date, provider string, base_currency string, quote_currency string, rate double",
        [
            (next_day, "primary", "EUR", "usd", 1.25),
            (next_day, "primary", "EUR", "GBP", 0.5),
            (DAY, "primary", "EUR", "JPY", 160),
            (next_day, "primary", "EUR", "JPY", 0),
            (DAY, "fallback", "JPY", "USD", 0.01),
            (DAY, "fallback", "USD", "CHF", 2),
        ],
    )
    amounts_df = table(
        "x double, unit string",
        [(10, unit) for unit in ("gbp", "JPY", "USD", "CHF", "pure")],
    )
    converted_df = fx.convert_amounts(amounts_df, "x", "unit", rates_df, ["usd"])
    assert collect_sorted_rows(
        converted_df, "from_currency", "converted_amount", "rate_source"
    ) == [
        ("CHF", None, None),
        ("GBP", 25, "primary"),
        ("JPY", 0.1, "fallback"),
        ("USD", 10, "identity"),
    ]


def test_tied_vendors_get_average_rank(extract):
    spending = {
        "2023-01-01": {"a": 9, "b": 5, "c": 5},
        "2023-10-01": {"a": 1, "b": 2, " c": 3},
    }
    records = [
        {"start_date": day, "recipient_name": name, "award_amount": amount}
        for day, amounts in spending.items()
        for name, amount in amounts.items()
    ]
    movers_df = award_analytics.vendor_rank_movers(
        clean_awards(extract("awards", records))
    )
    expected = [(1, "c", 1.5), (2, "b", 0.5), (3, "a", -2)]
    assert (
        collect_sorted_rows(movers_df, "place", "recipient_name", "rank_gain")
        == expected
    )


def test_entity_resolution_is_transitive_and_ignores_blanks(extract):
    pairs = [
        ("C", "1"),
        (" b", "1"),
        ("B", "2"),
        ("a", "2"),
        ("x", ""),
        ("y", ""),
        ("", "1"),
    ]
    records = [{"recipient_name": name, "recipient_uei": uei} for name, uei in pairs]
    groups = collect_by_key(
        resolve_recipient_identities(extract("awards", records, award_amount=2)),
        "recipient",
    )
    assert {name: row.group_name for name, row in groups.items()} == dict(
        zip("abcxy", "aaaxy")
    )
    assert groups["c"][2:] == (3, 4, 8)


def test_ratios_use_first_concept_synonym_and_treat_zero_as_missing(extract):
    facts = [
        ("SalesRevenueNet", 200),
        ("Revenues", 900),
        ("NetIncomeLoss", 50),
        ("GrossProfit", 0),
    ]
    records = [{"concept": concept, "fact_value": value} for concept, value in facts]
    ratios = compute_period_ratios(
        extract("filing_facts", records, cik="1", fiscal_year=2024)
    ).first()
    assert (ratios.net_margin, ratios.gross_margin, ratios.roe) == (25, None, None)


def test_valuation_multiples_use_latest_restated_year_in_usd(extract):
    full_year = {"start_date": "2024-01-01"}
    facts = [
        {"concept": "Revenues", "fact_value": 500, "filed": "2025-06-01", **full_year},
        {"concept": "Revenues", "fact_value": 400, "filed": "2025-02-01", **full_year},
        {"concept": "Revenues", "fact_value": 90, "start_date": "2024-10-01"},
        {
            "concept": "Revenues",
            "fact_value": 7,
            "start_date": "2023-01-01",
            "end_date": "2023-12-31",
        },
        {"concept": "NetIncomeLoss", "fact_value": -10, **full_year},
        {"concept": "CostOfRevenue", "fact_value": 365, **full_year},
        {"concept": "InventoryNet", "fact_value": 73},
        {"concept": "Assets", "fact_value": 1000},
        {"concept": "Assets", "fact_value": None},
        {"concept": "StockholdersEquity", "fact_value": 250},
        {"concept": "LongTermDebt", "fact_value": 500},
        {
            "concept": "EntityCommonStockSharesOutstanding",
            "fact_value": 100,
            "taxonomy": "dei",
        },
    ]
    currency_by_cik = {"1": "USD", "2": "eur"}
    records = [
        {"cik": cik, "unit": unit, **fact}
        for cik, unit in currency_by_cik.items()
        for fact in facts
    ]
    facts_df = extract(
        "filing_facts", records, taxonomy="us-gaap", ticker="T", end_date="2024-12-31"
    )
    bars_df = extract(
        "price_bars", [{"ticker": "T", "trade_date": "2025-06-30", "close_price": 10}]
    )
    multiples = collect_by_key(compute_valuation_multiples(facts_df, bars_df), "cik")

    usd_row, eur_row = multiples["1"], multiples["2"]
    assert (usd_row.market_cap, usd_row.enterprise_value, usd_row.ev_to_revenue) == (
        1000,
        1500,
        3,
    )
    assert (
        usd_row.price_to_sales,
        usd_row.price_to_book,
        usd_row.price_to_earnings,
    ) == (2, 4, None)
    assert (usd_row.inventory_turnover, usd_row.days_of_inventory) == (5, 73)
    assert (eur_row.currency, eur_row.price_to_sales, eur_row.asset_turnover) == (
        "EUR",
        None,
        0.5,
    )


@pytest.fixture
def readings(extract):
    def make_reading(hour, value, fuel=None, fetched_at="2025-06-02T00:00:00"):
        return {
            "period_text": f"2025-06-01T{hour}",
            "data_type": "generation" if fuel else "demand",
            "fueltype": fuel,
            "value_text": value,
            "fetched_at": fetched_at,
        }

    records = [
        make_reading(13, "100", fetched_at="2025-06-03T00:00:00"),
        make_reading(13, "999"),
        make_reading(14, "150"),
        make_reading(14, "150"),
        make_reading(16, "NA"),
        make_reading(19, " 250"),
        make_reading(25, "5"),
        make_reading(13, "120", "COL"),
        make_reading(14, "60", "SUN"),
        make_reading(14, "20", "BAT"),
    ]
    return parse_readings(extract("grid_readings", records, ba_code="A"))


def test_stability_uses_revisions_and_skips_ramps_across_gaps(readings):
    assert compute_stability_indicators(readings).first().asDict() == pytest.approx(
        {
            "ba_code": "A",
            "hours": 3,
            "demand_reported_share": 1,
            "demand_variation": math.sqrt(21) / 10,
            "avg_ramp_pct": 50,
            "max_ramp_pct": 50,
            "peak_to_off_peak": 2,
            "peak_storage_pct": 5,
            "implied_interchange_mwh": -50,
            "self_sufficiency": 0.8,
            "deficit_hours": 1,
            "mean_to_peak_output": 100 / 120,
            "clean_pct": 30,
        }
    )


def test_unparseable_reading_counts_as_missing(readings):
    expected_gap = ("A", datetime(2025, 6, 1, 15), datetime(2025, 6, 1, 18), 4, True)
    assert collect_sorted_rows(find_missing_intervals(readings)) == [expected_gap]


def test_grid_feeds_are_unioned_and_tagged(table):
    feeds = {
        "demand": table("ba_code string", [("A",)]),
        "generation": table("ba_code string, fueltype string", [("B", "SUN")]),
    }
    union_df = union_feeds(
        feeds, table("ba_code string, ba_region string", [("A", "Texas")])
    )
    assert collect_sorted_rows(union_df) == [
        ("A", "demand", None, "Texas"),
        ("B", "generation", "SUN", None),
    ]


def test_patient_survey_percentages_are_cast_to_numeric(table):
    survey_df = table(
        "`Facility ID` string, `Answer Percent` string, note string", [(" 1", "7", "8")]
    )
    assert collect_sorted_rows(clean_patient_survey(survey_df)) == [("1", 7.0, "8")]


@pytest.mark.parametrize(("allow_single", "single"), [(True, 2000), (False, 0)])
def test_parses_owner_ranges(table, allow_single, single):
    expected = {
        "1,000 .. 2,001": 1500,
        "2,000": single,
        "5 .. many": 0,
        "1 .. 2 .. 3": 0,
        None: 0,
    }
    df = parse_owner_range(
        table("text string", [(text,) for text in expected]), "text", allow_single
    )
    assert collect_by_key(df, "text", "owners_estimate") == expected


def make_api_response(extract, feed, payload):
    record = {
        "feed": feed,
        "request_key": "k",
        "http_status": 200,
        "payload": json.dumps(payload),
    }
    return extract("api_responses", [record], fetched_at="2025-06-01T00:00:00")


def test_keeps_first_twenty_tags_in_payload_order(extract):
    tags = [f"tag {i}" for i in range(30, 0, -1)]
    apps = {"1": {"tags": dict.fromkeys(tags, 1)}, "2": {"tags": []}, "3": None}
    ownership_df = parse_ownership_records(
        make_api_response(extract, "ownership", apps)
    )
    assert collect_by_key(ownership_df, "app_id", "tags") == {
        "1": tags[:20],
        "2": None,
        "3": None,
    }


def test_teams_use_first_logo_and_clubhouse_link(extract):
    team = {
        "id": "1",
        "logos": [{"href": "first"}, {"href": "second"}],
        "links": [{"rel": [], "href": "other"}, {"rel": ["clubhouse"], "href": "home"}],
        "venue": {"address": {"city": "Town"}},
    }
    payload = {"sports": [{"leagues": [{}, {"teams": [{"team": team}, {"team": {}}]}]}]}
    teams_df = parse_team_listings(make_api_response(extract, "teams", payload))
    assert collect_sorted_rows(teams_df, "logo_url", "team_url", "city") == [
        ("first", "home", "Town")
    ]


def test_standings_distinguish_missing_stats_from_null_stats(extract):
    stats = [
        {"name": "WINS", "value": 1},
        {"name": "wins", "value": 7.9},
        {"name": "runsFor", "value": None},
        {"name": "playoffSeed", "value": None},
        {"name": "divisionRecord", "displayValue": "4-2"},
    ]
    payload = {
        "children": [
            {"standings": {"entries": [{"team": {"id": "1"}, "stats": stats}]}}
        ]
    }
    standings_df = parse_daily_standings(
        make_api_response(extract, "standings", payload)
    )
    columns = ["wins", "losses", "points_for", "playoff_seed", "division_record"]
    assert collect_sorted_rows(standings_df, *columns) == [(7, None, 0, None, "4-2")]


def test_bet_settlement_handles_pushes(extract):
    games = {"a": (110, 105, -3.5, 220.5), "b": (3, 3, 0, 6), "c": (None, 1, 0.5, None)}
    columns = ("home_score", "away_score", "spread", "over_under")
    records = [
        {"game_id": game_id, **dict(zip(columns, row))}
        for game_id, row in games.items()
    ]
    results_df = extract(
        "match_results",
        records,
        game_status="STATUS_FINAL",
        played_at="2024-01-01T00:00Z",
    )
    bets_df = settle_bets(get_final_games(results_df))
    assert collect_sorted_rows(
        bets_df, "game_id", "spread_winner", "total_result", "moneyline_winner"
    ) == [
        ("a", "home", "under", "home"),
        ("b", "push", "push", "away"),
        ("c", "away", None, "away"),
    ]


def test_weighted_ratings_round_half_to_even(table):
    expected = [
        (7.01, 25_000, 7.0),
        (7.03, 25_000, 7.02),
        (7.5, 50_000, 7.33),
        (8.0, 0, None),
    ]
    df = table("average_rating double, num_votes bigint", [row[:2] for row in expected])
    assert collect_sorted_rows(with_weighted_rating(df)) == expected


def test_patch_priority(table):
    cases = [
        (None, None, None, False),
        (9.8, 1.0, 0.9, True),
        (None, 4.0, 0.015, False),
    ]
    df = table(
        "cvss_v3 double, cvss_v2 double, epss double, is_exploited boolean", cases
    )
    assert collect_sorted_rows(df.selectExpr(PRIORITY_SCORE)) == [
        (2.04,),
        (2.53,),
        (10.6,),
    ]


def test_error_budgets_use_latest_deduplicated_requests(extract):
    statuses = [(1, 500), (2, None), (3, 200), (3, 200)]
    records = [
        {"event_id": event_id, "http_status": status} for event_id, status in statuses
    ]
    log_df = extract(
        "service_log", records, kind="request", service_name="s", duration_ms=300
    )
    budgets_df = compute_error_budgets(compute_slis(log_df, recent_requests=2))
    assert collect_sorted_rows(
        budgets_df, "slo", "requests", "burn_rate_pct", "service_budget"
    ) == [
        ("availability", 2, 0, "warning"),
        ("error_rate", 2, 0, "warning"),
        ("p95_latency", 2, 60, "warning"),
    ]


def test_error_spikes_match_brute_force_window_counts(extract):
    rng = random.Random(11)
    start = datetime(2025, 6, 30)
    window_size = timedelta(seconds=60)
    errors = [
        (
            start
            + timedelta(
                seconds=rng.randrange(span), microseconds=rng.choice([0, 0, 1])
            ),
            rng.choice([None, "unknown", "B", "a", f"rare {i}"]),
        )
        for i in range(250)
        for span in (200, 2000)
    ]
    expected = []
    for window_end in sorted({ts for ts, _ in errors}):
        counts = Counter(
            error or "unknown"
            for ts, error in errors
            if window_end - window_size <= ts <= window_end
        )
        if counts.total() >= 10:
            top_error = min(counts.items(), key=lambda item: (-item[1], item[0]))
            expected.append(("s", window_end, counts.total(), *top_error))
    records = [
        {"event_time": ts.isoformat(), "error_type": error} for ts, error in errors
    ]
    log_df = extract("service_log", records, kind="error", service_name="s")
    assert collect_sorted_rows(detect_error_spikes(log_df.union(log_df))) == expected
