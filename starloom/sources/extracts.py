"""Schemas and readers for the raw extracts used by the built-in jobs.

An extract is the Parquet file or folder ``<data_dir>/<name>.parquet``. Timestamps are
timezone-naive and represent UTC. A ``*_seq`` column holds a row's unique ingestion sequence number,
which defines the ordering for "first" and "last".
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom import files

# Cutoff timestamp of the extracts. The built-in queries use it instead of the current time.
EXTRACTS_AS_OF = datetime(2025, 7, 1)

SCHEMAS = {
    "awards": """
        row_seq bigint, award_id string, recipient_name string, recipient_uei string,
        award_amount decimal(18,2), total_outlays decimal(18,2), description string,
        start_date string, end_date string, awarding_agency string, awarding_sub_agency string,
        funding_agency string, award_type string, place_city string, place_state string,
        place_zip string, naics_code string, cfda_number string, fetched_on date""",
    "prescriptions": """
        line_seq bigint, npi string, provider_last_name string, provider_first_name string,
        city string, state_code string, specialty string, brand_name string, generic_name string,
        total_claims bigint, total_30day_fills double, total_day_supply bigint,
        total_drug_cost decimal(18,2), total_beneficiaries bigint, data_year int""",
    "filing_facts": """
        fact_seq bigint, cik string, entity_name string, ticker string, taxonomy string,
        concept string, unit string, fact_value double, fiscal_year int, fiscal_period string,
        form string, filed date, start_date date, end_date date, accession_number string""",
    "filing_notes": """
        note_seq bigint, cik string, fiscal_year int, item string, unit string, amount double""",
    "price_bars": """
        bar_seq bigint, ticker string, trade_date date, open_price double, high_price double,
        low_price double, close_price double, adj_close double, volume bigint""",
    "fx_rates": """
        rate_date date, provider string, base_currency string, quote_currency string,
        rate double""",
    "grid_readings": """
        ba_code string, ba_name string, ba_region string, period_text string, data_type string,
        fueltype string, value_text string, fetched_at timestamp_ntz""",
    "grid_capacity": """
        capacity_seq bigint, ba_code string, fueltype string, effective_date date,
        nameplate_mw double""",
    "grid_interchange": """
        flow_seq bigint, ba_code string, neighbor_code string, period_text string,
        value_text string, fetched_at timestamp_ntz""",
    "game_snapshots": """
        snap_seq bigint, appid bigint, extracted_at timestamp_ntz, game_name string,
        app_type string, is_free boolean, short_description string, developers string,
        publishers string, genres string, price_usd double, critic_score int, release_date string,
        coming_soon boolean, achievements_total int, owners_text string, players_2weeks bigint,
        average_forever int, median_forever int, ccu bigint, positive_reviews bigint,
        negative_reviews bigint""",
    "match_results": """
        match_seq bigint, game_id string, played_at string, league string, game_status string,
        home_team_id string, home_team_name string, home_score int, away_team_id string,
        away_team_name string, away_score int, venue_id string, venue_name string,
        venue_city string, attendance int, is_neutral_site boolean, spread double,
        over_under double, home_moneyline int, away_moneyline int""",
    "coin_markets": """
        quote_seq bigint, coin_id string, extracted_at timestamp_ntz, symbol string,
        coin_name string, platform string, current_price double, market_cap double,
        total_volume double, circulating_supply double, price_change_pct_24h double, ath double,
        atl double""",
    "title_dump": "line_seq bigint, file_name string, line_text string",
    "service_log": """
        event_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, kind string,
        service_name string, endpoint string, http_status int, duration_ms double,
        error_type string, job_id string, job_event string, engine_name string, actor string,
        audit_type string, audit_action string, audit_status string, details string""",
    "api_responses": """
        response_seq bigint, feed string, request_key string, fetched_at timestamp_ntz,
        http_status int, payload string""",
}


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def stream_extract(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read an extract as a streaming DataFrame that picks up files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    path = files.join(data_dir, f"{name}.parquet")
    if files.is_file(spark, path):
        # Streaming a single file requires a glob pattern; this one matches only the extract.
        path = files.join(data_dir, f"{name}[.]parquet")
    return reader.parquet(path)
