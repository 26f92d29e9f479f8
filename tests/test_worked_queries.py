"""Test catalog queries on small synthetic datasets against hand-calculated results."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.catalog import discover_queries
from starloom.sources.extracts import SCHEMAS
from tests.compare import collect_sorted_rows


@pytest.fixture
def land(spark, tmp_path):
    """Write rows to a Parquet extract in ingestion order. Keyword arguments apply to all rows."""

    def write_extract(name, columns, rows, **defaults):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [
            {schema.names[0]: row_number}
            | defaults
            | dict(zip(columns.split(), row, strict=True))
            for row_number, row in enumerate(rows, 1)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
        )

    return write_extract


@pytest.fixture
def respond(land):
    """Write ``(feed, request key, payload)`` tuples as successful API responses."""

    def write_responses(*responses):
        rows = [(feed, key, json.dumps(payload)) for feed, key, payload in responses]
        defaults = {"http_status": 200, "fetched_at": datetime(2025, 6, 30)}
        land("api_responses", "feed request_key payload", rows, **defaults)

    return write_responses


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on the test extracts and collect selected columns, with floats to six places."""

    def run_query(name, columns, where="true"):
        result_df = discover_queries()[name](spark, str(tmp_path)).where(where)
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in collect_sorted_rows(result_df, *columns.split())
        ]

    return run_query


def test_flattens_company_feeds(respond, ask):
    observations = [
        {"val": 5, "fy": 2023, "end": "2023-12-31"},
        {"val": "6", "end": "2023-02-30"},
    ]
    concept = {"Assets": {"units": {"USD": observations}}}
    tickers = {
        "0": {"cik_str": 7, "ticker": "ZZ"},
        "1": {"cik_str": 7, "ticker": "AA"},
        "2": {},
    }
    recent = {
        "form": ["4", "10-K", "10-K/A", "8-K", *["4"] * 46, "10-Q"],
        "filingDate": [""] * 2,
    }
    recent["accessionNumber"] = ["a", "b"]
    respond(
        (
            "company_facts",
            "0000000007",
            {"entityName": "Old", "facts": {"dei": concept}},
        ),
        (
            "company_facts",
            "0000000007",
            {"facts": {"us-gaap": concept, "other": concept}},
        ),
        *[("tickers", "1", tickers)] * 2,
        ("submissions", "0000000007", {"name": "Seven", "filings": {"recent": recent}}),
    )
    columns = "taxonomy obs_no entity_name ticker fact_value fiscal_year end_date"
    assert ask("company_facts_flatten", columns) == [
        ("us-gaap", 1, "Unknown", "AA", 5, 2023, date(2023, 12, 31)),
        ("us-gaap", 2, "Unknown", "AA", None, None, None),
    ]
    assert ask("ticker_directory", "cik ticker") == [
        ("0000000007", "AA"),
        ("0000000007", "ZZ"),
    ]
    filings = ask(
        "recent_filings_flatten", "filing_no form accession_number filing_date"
    )
    assert filings == [(2, "10-K", "b", None), (4, "8-K", None, None)]


def test_flattens_parallel_arrays_in_price_charts_and_box_scores(respond, ask):
    arrays = {
        "quote": [{"close": [1, None, 3], "volume": [9]}],
        "adjclose": [{"adjclose": [1] * 3}],
    }
    chart = {"timestamp": [86_399, 86_400, 172_800], "indicators": arrays}
    athletes = [
        {"athlete": {"id": "p"}, "stats": ["7-12", "18", "extra"]},
        {"starter": True},
    ]
    statistics = [{"names": ["Field Goals", "PTS"], "athletes": athletes}]
    respond(
        ("price_chart", "A", {"chart": {"result": [chart]}}),
        ("price_chart", "B", {"chart": {"result": None}}),
        ("boxscore", "g", {"boxscore": {"players": [{"statistics": statistics}]}}),
    )
    bars = ask("price_chart_flatten", "ticker bar_no trade_date close_price volume")
    assert bars == [
        ("A", 1, date(1970, 1, 1), 1, 9),
        ("A", 3, date(1970, 1, 3), 3, None),
    ]
    assert ask(
        "boxscore_flatten", "team_id player_id is_starter stat_name stat_value"
    ) == [
        (None, "p", False, "field_goals", None),
        (None, "p", False, "pts", 18),
    ]


def test_parses_award_search_responses(respond, ask):
    first = {"generated_internal_id": "", "Award ID": "a", "Award Amount": " 1e2 "}
    second = {
        "generated_internal_id": "b",
        "Award Amount": True,
        "Start Date": "2020-10-01",
    }
    respond(
        ("award_search", "1", {"results": [first, second]}),
        ("award_search", "2", first),
    )
    columns = "response_seq record_no award_id award_amount fiscal_year"
    expected = [(1, 1, "a", 100, None), (1, 2, "b", None, 2021), (2, 1, "a", 100, None)]
    assert ask("json_records_etl_run", columns) == expected


def test_vulnerability_priorities_and_summaries(respond, ask):
    def make_advisory(cve_id, version, cvss_data, *cwe_ids):
        weakness_entries = [{"description": [{"value": cwe_id} for cwe_id in cwe_ids]}]
        metrics = {f"cvssMetric{version}": [{"cvssData": cvss_data}]}
        return {
            "cve": {"id": cve_id, "metrics": metrics, "weaknesses": weakness_entries}
        }

    advisories = [
        make_advisory("A", "V31", {"baseScore": 1}, "CWE-1"),
        make_advisory(
            "A",
            "V30",
            {"baseScore": 8, "baseSeverity": "HIGH"},
            "CWE-79",
            "CWE-79",
            "cwe-2",
        ),
        make_advisory("B", "V2", {"baseScore": 4}, "CWE-20", "CWE-79"),
        make_advisory("C", "V2", {}),
    ]
    kevs = [
        {"cveID": "A", "dateAdded": "2025-06-01"},
        {"cveID": "Z", "dateAdded": "2025-05-31"},
    ]
    respond(
        ("cves", "1", {"vulnerabilities": advisories}),
        ("exploited", "1", {"vulnerabilities": kevs}),
        ("exploit_scores", "1", {"data": [{"cve": "A", "epss": "0.015"}]}),
    )
    # A scores 4 + 0.045 + 3 = 7.045, which rounds half-even to 7.04.
    assert ask("vulnerability_priority_run", "cve_id cwe_ids priority") == [
        ("A", "CWE-79,CWE-79", 7.04),
        ("B", "CWE-20,CWE-79", 2.03),
        ("C", None, 2.53),
    ]
    severities = ask(
        "severity_summary", "severity vulnerabilities exploited avg_priority"
    )
    assert severities == [
        (None, 3, 1, 3.866667),
        ("HIGH", 1, 1, 7.04),
        ("UNKNOWN", 2, 0, 2.28),
    ]
    weaknesses = ask("weakness_frequency", "place cwe_id mentions vulnerabilities")
    assert weaknesses == [(1, "CWE-79", 3, 2), (2, "CWE-20", 1, 1)]
    assert ask("exploited_catalog_stats", "catalog_size recent_additions") == [(2, 1)]


def test_enriches_game_details_and_loads_platforms(land, respond, ask):
    def make_response(app_id, success=True, **data):
        return "app_details", app_id, {app_id: {"success": success, "data": data}}

    price = {"final": 1999}
    respond(
        make_response(
            "7",
            name="Listed",
            is_free=True,
            price_overview=price,
            platforms={"mac": True},
        ),
        make_response("07", developers=["First", "Second"], price_overview=price),
        make_response("9", name="Withdrawn"),
        make_response("9", success=False),
        ("ownership", "all", {"7": {"ccu": 3}, "9": {"ccu": 4}}),
    )
    land(
        "game_snapshots",
        "appid game_name",
        [(7, None), (7, "Renamed"), (8, "Unlisted")],
    )
    assert ask(
        "game_details_enrich", "app_id developer price_usd ccu positive_reviews"
    ) == [
        ("07", "First", 19.99, None, None),
        ("7", "", 0, 3, 0),
    ]
    assert ask("game_platform_load", "app_id game_name platform_code is_supported") == [
        (app_id, name, code, (app_id, code) == ("7", "MAC"))
        for app_id, name in (("07", ""), ("7", None))
        for code in ("LNX", "MAC", "WIN")
    ]


def test_award_spending_metrics(land, ask):
    rows = [
        ("Ann", Decimal(10), "2020-09-30", "A", "TX", "5415"),
        (" Ann", Decimal(30), "2020-10-01", "02", "tx", "99"),
        ("Bob", Decimal(30), "2021-07-01", "02", "PR", None),
        ("Cy", Decimal(130), None, "A", None, "54"),
        (None, None, "2021-07-02", None, "TX", None),
    ]
    columns = "recipient_name award_amount start_date award_type place_state naics_code"
    land("awards", columns, rows)
    quarters = ask(
        "spend_trends", "group_name sub_name avg_award qoq_change", "grain = 'quarter'"
    )
    assert quarters == [
        ("2020", "Q4", 10, None),
        ("2021", "Q1", 30, 2),
        ("2021", "Q4", 30, 0),
    ]
    columns = "total_awards avg_award std_award p25 p75 p95 unique_vendors"
    stddev = round(math.sqrt(8800 / 3), 6)
    summary = ask("award_amount_summary", columns, "scope = 'all'")
    assert summary == [(5, 50, stddev, 25, 55, 115, 4)]
    ranks = ask("recipient_rankings", "spend_rank recipient_name")
    assert ranks == [(1, "Cy"), (2, " Ann"), (2, "Bob"), (3, "Ann")]
    assert ask(
        "award_spend_mix", "code label pct_of_total", "breakdown != 'sector'"
    ) == [
        ("02", "Financial Assistance", 30),
        ("A", "Contract", 70),
        ("PR", None, 75),
        ("TX", None, 25),
    ]
    sectors = ask("award_spend_mix", "code label total_amount", "breakdown = 'sector'")
    assert sectors == [("54", "Professional Services", 140), ("99", "Other", 30)]
    assert ask("award_type_mix", "type_name pct_of_total", "award_type = 'A'") == [
        ("BPA Call", 70)
    ]


def test_attributes_award_modifications_to_latest_program(land, ask):
    rows = [
        ("a", 1, "old", 100, None),
        ("a", 2, "old", None, None),
        ("a", 3, "old", 999, None),
        ("a", 3, "old", 150, None),
        ("a", 4, "new", 120, 30),
        ("b", 1, "new", 80, None),
        ("b", 2, "new", 80, None),
        ("c", 1, None, -5, 1),
        (None, 1, "new", 7, 7),
    ]
    rows = [(award_id, date(2025, 6, day), *rest) for award_id, day, *rest in rows]
    land("awards", "award_id fetched_on cfda_number award_amount total_outlays", rows)
    columns = "cfda_number total_obligated outlay_pct modified_awards increases net_modification"
    expected = [(None, -5, None, 0, 0, 0), ("new", 200, 25, 1, 1, 20)]
    assert ask("award_program_run", columns) == expected


def test_job_monitoring_and_audit_trail_search(land, ask):
    rows = [
        ("job", "22:59", "a", "completed", 999.0),
        ("job", "23:00", "a", "completed", 100.0),
        ("job", "23:10", "a", "queued", None),
        ("job", "23:20", "b", "completed", 300.0),
        ("job", "22:00", "c", "started", None),
        ("job", "23:29", "c", "validating", None),
        ("job", "23:30", "d", "started", None),
        *(("audit", hhmm, None, None, None) for hhmm in ("11:59", "12:00", "12:00")),
    ]
    rows = [
        (kind, datetime.fromisoformat(f"2025-06-30 {hhmm}"), *rest)
        for kind, hhmm, *rest in rows
    ]
    columns = "kind event_time job_id job_event duration_ms"
    land("service_log", columns, rows, service_name="s", audit_type="auth")
    columns = (
        "queue_depth jobs_processing completed_1h avg_processing_ms p95_processing_ms"
    )
    assert ask("job_queue_metrics", columns) == [(1, 2, 2, 200, 290)]
    assert ask("stuck_jobs", "job_id job_status idle_minutes") == [
        ("c", "validating", 31)
    ]
    actual = ask(
        "audit_trail_search", "search_name place event_id", "search_name != 'recent'"
    )
    assert actual == [("auth_since_noon", 1, 10), ("auth_since_noon", 2, 9)]


def test_grid_time_series_quality_scores(land, ask):
    rows = [("A", 0, "5"), ("A", 0, "5"), ("A", 4, "0"), ("A", 9, "x"), ("B", 2, "1")]
    rows = [(ba_code, f"2025-06-01T0{hour}", value) for ba_code, hour, value in rows]
    land("grid_readings", "ba_code period_text value_text", rows, data_type="demand")
    assert ask(
        "grid_timeseries_gates", "consistency in_range coverage continuity overall"
    ) == [
        (0.75, 0.5, 0.3, 0.5, 0.5125),
        (1, 1, 0.1, 1, 0.775),
    ]


def test_empirical_bayes_ratings_and_kpi_scorecard(land, ask):
    titles = [("a", "movie", 9, 10), ("b", "short", 5, 50), ("c", "video", 1, 999)]
    lines = [
        ("titles", f"{tconst}\t{title_type}") for tconst, title_type, _, _ in titles
    ]
    lines += [
        ("ratings", f"{tconst}\t{rating}\t{votes}")
        for tconst, _, rating, votes in titles
    ]
    land("title_dump", "file_name line_text", lines)
    ratings = ask(
        "empirical_bayes_ratings", "tconst prior_votes prior_rating weighted_rating"
    )
    assert ratings == [("a", 20, 7, 7.666667), ("b", 20, 7, 5.571429)]

    games = [("1", 3, 1, False), ("2", None, 2, False), ("3", 9, 0, True)]
    game_defaults = {
        "league": "x",
        "game_status": "STATUS_FINAL",
        "played_at": "2025-01-01T00:00Z",
    }
    land(
        "match_results",
        "game_id home_score away_score is_neutral_site",
        games,
        **game_defaults,
    )
    quotes = [("a", 5.0, 1.0), ("b", None, None)]
    quote_defaults = {"extracted_at": datetime(2025, 6, 1)}
    land(
        "coin_markets",
        "coin_id market_cap price_change_pct_24h",
        quotes,
        **quote_defaults,
    )
    assert dict(ask("kpi_scorecard", "kpi kpi_value")) == {
        **{"avg_total_score": 5, "avg_margin": 4.333333, "home_win_rate": 50},
        **{"rated_titles": 2, "avg_rating": 7, "total_votes": 60},
        **{"active_assets": 2, "total_market_cap": 5, "positive_24h_pct": 50},
    }


def test_company_risk_profile_and_filing_summary(land, respond, ask):
    facts = [
        ("SalesRevenueNet", "10-K", date(2024, 12, 31), 1.0),
        ("Revenues", "10-K", date(2023, 12, 31), 2.0),
        ("Revenues", "10-Q", date(2024, 3, 31), 3.0),
    ]
    defaults = {"cik": "1", "ticker": "T", "taxonomy": "us-gaap", "unit": "USD"}
    land("filing_facts", "concept form end_date fact_value", facts, **defaults)
    bars = [
        (date(2025, 6, day), price)
        for day, price in enumerate([100.0, 150.0, 0.0, 75.0], 1)
    ]
    land("price_bars", "trade_date adj_close", bars, ticker="T", close_price=1.0)
    columns = "revenue net_income trading_days total_return volatility max_drawdown"
    volatility = round(math.sqrt(0.5 * 252), 6)
    assert ask("company_risk_profile_run", columns) == [
        (2, None, 2, -0.25, volatility, -0.5)
    ]

    respond(("submissions", "1", {"sicDescription": "Tools"}))
    assert ask("filing_summary", "breakdown group_name row_count") == [
        ("companies", "", 1),
        ("companies_by_sector", "Tools", 1),
        ("facts", "", 3),
        ("facts_by_form", "10-K", 2),
        ("facts_by_form", "10-Q", 1),
        ("facts_by_period_type", "instant", 3),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "agency_spending_upkeep",
        "award_program_run",
        "awards_incremental_upsert",
        "coin_performance_load",
        "game_platform_load",
        "snapshot_history_load",
        "stream_job_watchdog",
        "stream_sli_hours",
    ],
)
def test_returns_no_rows_for_empty_extracts(land, ask, name):
    for extract_name in SCHEMAS:
        land(extract_name, "", [])
    assert ask(name, "") == []
