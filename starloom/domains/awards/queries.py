"""Predefined queries over the ``awards`` extract and the raw award search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.domains.awards import amounts, analytics, cleaning, programs, spending
from starloom.domains.awards.deliveries import load_deliveries
from starloom.domains.awards.identity import resolve_recipient_identities
from starloom.domains.awards.procurement import run_procurement
from starloom.domains.awards.search import run_search_etl
from starloom.domains.awards.warehouse import WAREHOUSE
from starloom.operators import dimensional
from starloom.plans.etl import RESULT_TABLE
from starloom.plans.runs import GATES_TABLE
from starloom.quality import validation
from starloom.session import scratch_path
from starloom.sources.extracts import EXTRACTS_AS_OF, read_extract
from starloom.sources.store import TableStore

AWARDS_SPEC = validation.TableSpec(
    columns={
        "award_id": validation.ColumnSpec("str", nullable=False),
        "award_amount": validation.ColumnSpec("float"),
        "start_date": validation.ColumnSpec("datetime"),
    },
    key_columns=["award_id"],
    rules=[
        validation.within_range("award_amount", 0, 100_000_000),
        validation.starts_with_pattern("place_zip", "[0-9]{5}"),
        validation.allowed_values("award_type", cleaning.AWARD_TYPES),
    ],
)


def _read_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "awards")


def _read_cleaned_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_awards(_read_awards(spark, data_dir))


def procurement_spend_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the procurement job and return its quality gate scores."""
    output = scratch_path(spark, "procurement")
    store = run_procurement(
        _read_awards(spark, data_dir), output, EXTRACTS_AS_OF.date()
    )
    return store[GATES_TABLE].select("gate", "score", "passed")


def awards_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the awards warehouse and return the fact table with its main dimension attributes."""
    output = scratch_path(spark, "awards")
    star = WAREHOUSE.load(_read_awards(spark, data_dir), output=output)
    return dimensional.with_attributes(
        star["fact_awards"],
        agency_id=star["dim_agency"],
        recipient_id=star["dim_recipient"],
        date_id=star["dim_date"],
    ).select(
        "fact_id",
        "award_id",
        "agency_id",
        "agency_code",
        "recipient_id",
        "recipient_type",
        "location_id",
        "fiscal_year",
        "award_amount",
    )


def awards_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the awards star schema, then query it for spending per state and fiscal year."""
    output = scratch_path(spark, "awards")
    WAREHOUSE.write_star(TableStore(spark, output), _read_awards(spark, data_dir))
    WAREHOUSE.register_views(spark, output)
    return spark.table("awards_v_state_spending").drop("state_name")


def awards_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily deliveries in order and return each award's current row."""
    table = load_deliveries(
        _read_awards(spark, data_dir), scratch_path(spark, "current-awards")
    )
    return table.current().select(
        "award_id",
        "recipient_name",
        "award_amount",
        "total_outlays",
        "first_loaded_on",
        "last_changed_on",
        "versions",
    )


def json_records_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the records in the raw award search responses and return the written rows."""
    responses = read_extract(spark, data_dir, "api_responses")
    return run_search_etl(responses, scratch_path(spark, "award-search"))[RESULT_TABLE]


def table_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw awards against ``AWARDS_SPEC`` and return the issues."""
    return validation.validate(_read_awards(spark, data_dir), AWARDS_SPEC).issues


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hashed, prefixed, namespaced and date keys to each award row, and audit key formats."""
    audited_keys = ["recipient_key", "prefixed_key"]
    return (
        cleaning.parse_award_dates(_read_awards(spark, data_dir))
        .transform(dimensional.add_surrogate_key, "recipient_key", cleaning.VENDOR)
        .transform(
            dimensional.add_surrogate_key,
            "prefixed_key",
            cleaning.VENDOR,
            prefix="RCP_",
        )
        .transform(
            dimensional.add_namespaced_key,
            "namespaced_key",
            "recipient",
            cleaning.VENDOR,
        )
        .transform(dimensional.add_date_time_keys, "start_date")
        .select("row_seq", *audited_keys, "namespaced_key", "date_key")
        .transform(dimensional.audit_key_format, audited_keys)
    )


def award_record_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate award records, keeping the first of each with its hash and occurrence count."""
    return cleaning.dedupe_records(_read_cleaned_awards(spark, data_dir))


def spend_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending by agency, fiscal year and fiscal quarter."""
    return analytics.spend_trends(_read_cleaned_awards(spark, data_dir))


def vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor spend concentration, overall and per fiscal year."""
    return analytics.vendor_concentration(_read_cleaned_awards(spark, data_dir))


def vendor_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five vendors with the largest spending rank gain in the latest fiscal year."""
    return analytics.vendor_rank_movers(_read_cleaned_awards(spark, data_dir))


def award_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics for award amounts, overall and per fiscal year."""
    return analytics.amount_summary(_read_cleaned_awards(spark, data_dir))


def approx_award_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate amount quantiles per agency, using a single-pass sketch."""
    return analytics.approx_amount_quantiles(_read_cleaned_awards(spark, data_dir))


def agency_spending_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return obligations and year-over-year growth per agency and fiscal year."""
    return analytics.agency_spending_growth(
        cleaning.parse_award_dates(_read_awards(spark, data_dir))
    )


def recipient_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all recipients by total award amount."""
    return analytics.recipient_rankings(_read_awards(spark, data_dir))


def award_spend_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending broken down by state, award type and industry sector."""
    return analytics.compute_spend_mix(_read_awards(spark, data_dir))


def award_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending per award type, with each type's official name."""
    return analytics.award_type_mix(_read_awards(spark, data_dir))


def recipient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipient names grouped by shared identifiers, with each group's spending."""
    return resolve_recipient_identities(_read_awards(spark, data_dir))


def agency_spending_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally apply deliveries to the agency spending aggregate and return the final report."""
    aggregate = spending.update_spending(
        _read_awards(spark, data_dir), scratch_path(spark, "spending")
    )
    return spending.build_spending_report(aggregate)


def award_amount_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deliveries to the stored amount distribution and return its exact summary statistics."""
    output = scratch_path(spark, "amounts")
    return amounts.update_amounts(_read_awards(spark, data_dir), output)[
        amounts.REPORT_TABLE
    ]


def award_program_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the program job and return totals, outlay percentage and modifications per program."""
    output = scratch_path(spark, "programs")
    return programs.run_programs(_read_awards(spark, data_dir), output)[
        programs.REPORT_TABLE
    ]
