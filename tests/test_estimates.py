"""Compare sketch estimates with exact results and evaluate the demand model on a holdout day."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import mean

import pytest

from starloom.domains.awards.queries import approx_award_quantiles
from starloom.domains.energy.forecast import run_demand_forecast
from starloom.domains.energy.queries import demand_forecast_model
from starloom.domains.prescriptions.analytics import estimate_distinct_counts
from starloom.domains.prescriptions.queries import approx_prescriber_reach
from starloom.streaming.queries import stream_sli_hours, stream_sli_windows
from tests.compare import collect_by_key, connect


def assert_near_rank(estimate, values, quantile, tolerance):
    exclusive_rank = sum(value < estimate for value in values)
    inclusive_rank = sum(value <= estimate for value in values)
    assert exclusive_rank <= (quantile + tolerance) * len(values) + 1
    assert inclusive_rank >= (quantile - tolerance) * len(values) - 1


def test_approx_award_quantiles_are_within_rank_tolerance(spark, data_dir):
    amounts_by_agency = defaultdict(list)
    with connect(data_dir) as conn:
        query = "SELECT awarding_agency, award_amount::double AS x FROM awards WHERE x IS NOT NULL"
        for agency, amount in conn.sql(query).fetchall():
            amounts_by_agency[(agency or "").strip()].append(amount)
            amounts_by_agency[None].append(amount)
    actual = collect_by_key(approx_award_quantiles(spark, data_dir), "awarding_agency")
    assert actual.keys() == amounts_by_agency.keys()
    for agency, values in amounts_by_agency.items():
        assert actual[agency][1:4] == (len(values), min(values), max(values))
        for percentile in (25, 50, 75, 95):
            assert_near_rank(
                actual[agency][f"p{percentile}"], values, percentile / 100, 0.005
            )


def test_approx_prescriber_reach_is_close_to_exact_counts(spark, data_dir):
    with connect(data_dir) as conn:
        expected = conn.sql("""
            SELECT state_code, data_year, count(*), count(DISTINCT npi),
                   count(DISTINCT coalesce(brand_name, generic_name))
            FROM prescriptions WHERE state_code IS NOT NULL GROUP BY CUBE (state_code, data_year)
        """).fetchall()
    actual = {
        row[:2]: row for row in approx_prescriber_reach(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    for row in expected:
        assert actual[row[:2]].row_count == row[2]
        assert actual[row[:2]][3:] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_approx_distinct_counts_handle_high_cardinality_empty_strings_and_nulls(spark):
    df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS npi",
        "if(id % 3 = 0, '', NULL) AS drug_name",
        "'TX' AS state_code",
        "int(id % 3) AS data_year",
    )
    by_year = collect_by_key(
        estimate_distinct_counts(df).where("state_code IS NULL"), "data_year"
    )
    assert {year: row.drugs for year, row in by_year.items()} == {
        None: 1,
        0: 1,
        1: 0,
        2: 0,
    }
    assert [row.prescribers for row in by_year.values()] == pytest.approx(
        [100_000] * 4, rel=0.03
    )


@pytest.mark.parametrize(
    ("query", "minutes"), [(stream_sli_windows, 5), (stream_sli_hours, 60)]
)
def test_streaming_slis_match_batch_results(spark, data_dir, query, minutes):
    with connect(data_dir) as conn:
        expected = conn.sql(f"""
            SELECT service_name, time_bucket(INTERVAL {minutes} MINUTE, event_time), count(*),
                   count(*) FILTER (http_status >= 500),
                   list(duration_ms) FILTER (duration_ms IS NOT NULL)
            FROM (SELECT DISTINCT * FROM service_log) WHERE kind = 'request' GROUP BY ALL
        """).fetchall()
    actual = {row[:2]: row for row in query(spark, data_dir).collect()}
    assert len(actual) == len(expected)
    for service, window_start, requests, errors, durations in expected:
        window = actual[service, window_start]
        assert window[2:5] == (requests, errors, pytest.approx(100 * errors / requests))
        for percentile in (50, 95, 99):
            assert window[f"p{percentile}_ms"] in (durations or [0])
            assert_near_rank(
                window[f"p{percentile}_ms"], durations or [], percentile / 100, 0.01
            )


def test_demand_model_halves_baseline_mape(spark, data_dir):
    rows = (
        demand_forecast_model(spark, data_dir).where("actual_mw IS NOT NULL").collect()
    )
    model_mape, baseline_mape = (
        mean(abs(row[column] / row.actual_mw - 1) for row in rows)
        for column in ("predicted_mw", "baseline_mw")
    )
    assert model_mape <= baseline_mape / 2


def test_demand_model_trains_only_on_historical_demand(extract, tmp_path):
    def simulate_demand(ts):
        return (100 + 10 * ts.hour) * (0.5 if ts.weekday() >= 5 else 1)

    def make_reading(ts, value, **overrides):
        return {
            "period_text": f"{ts:%Y-%m-%dT%H}",
            "value_text": str(value),
            **overrides,
        }

    saturday = datetime(2025, 6, 28)
    history = [saturday - timedelta(hours=lag) for lag in range(1, 14 * 24 + 1)]
    records = [
        *(make_reading(ts, simulate_demand(ts)) for ts in history),
        *(make_reading(ts, 5, ba_code="too new") for ts in history[:11]),
        *(make_reading(ts, 5, ba_code="half a day") for ts in history[:12]),
        make_reading(history[3], 1e9),
        make_reading(history[4], "NA"),
        make_reading(history[5], 1e9, data_type="forecast"),
        make_reading(saturday, 100),
    ]
    defaults = {
        "ba_code": "A",
        "data_type": "demand",
        "fetched_at": "2025-07-01T00:00:00",
    }
    store = run_demand_forecast(
        extract("grid_readings", records, **defaults), tmp_path, date(2025, 6, 28)
    )

    forecast = store["forecast"].collect()
    assert len(forecast) == 2 * 24
    for row in forecast:
        expected = simulate_demand(row.period_start) if row.ba_code == "A" else 5
        assert row.predicted_mw == pytest.approx(expected)
    errors = collect_by_key(store["forecast_errors"], "ba_code", "model_mape_pct")
    assert errors == {"A": pytest.approx(50), "half a day": None}
