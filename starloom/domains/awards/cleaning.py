"""Parsing, cleaning and deduplication of raw award rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.dates import fiscal_quarter, fiscal_year
from starloom.functions.expressions import alias_columns
from starloom.functions.keys import record_hash
from starloom.functions.parsing import to_date
from starloom.functions.text import strip_or_empty

# Award type codes and their official names.
CONTRACT_TYPES = {
    "A": "BPA Call",
    "B": "Purchase Order",
    "C": "Delivery Order",
    "D": "Definitive Contract",
}
ASSISTANCE_TYPES = {
    "02": "Block Grant",
    "03": "Formula Grant",
    "04": "Project Grant",
    "05": "Cooperative Agreement",
    "06": "Direct Payment",
    "07": "Direct Loan",
    "08": "Guaranteed Loan",
    "09": "Insurance",
    "10": "Direct Payment with Unrestricted Use",
    "11": "Other Financial Assistance",
}
AWARD_TYPES = CONTRACT_TYPES | ASSISTANCE_TYPES

AGENCY = ("awarding_agency", "awarding_sub_agency")
VENDOR = ("recipient_name", "recipient_uei")
# Rows that match on these columns after cleaning are treated as duplicates.
DEDUPE_KEY = ("award_id", "recipient_name", "award_amount")


def parse_award_dates(awards: DataFrame) -> DataFrame:
    """Parse the dates (null if invalid) and derive fiscal year and quarter from ``start_date``."""
    parsed_df = awards.withColumns(
        {name: to_date(name) for name in ("start_date", "end_date")}
    )
    return parsed_df.withColumns(
        {
            "fiscal_year": fiscal_year("start_date"),
            "fiscal_quarter": fiscal_quarter("start_date"),
        }
    )


def clean_awards(awards: DataFrame) -> DataFrame:
    """Parse dates, trim text columns (nulls become empty strings) and add ``record_hash``."""
    text_cols = ("recipient_name", *AGENCY, "funding_agency", "description")
    trimmed_df = parse_award_dates(awards).withColumns(
        {name: strip_or_empty(name) for name in text_cols}
    )
    return trimmed_df.withColumn("record_hash", record_hash(*DEDUPE_KEY))


def dedupe_records(cleaned: DataFrame) -> DataFrame:
    """Deduplicate records, returning each key's first ``row_seq``, count and latest fetch date."""
    return (
        cleaned.groupBy(*DEDUPE_KEY)
        .agg(
            *alias_columns(
                row_seq="min(row_seq)",
                copies="count(*)",
                last_fetched_on="max(fetched_on)",
            )
        )
        .withColumn("record_hash", record_hash(*DEDUPE_KEY))
        .select("row_seq", *DEDUPE_KEY, "record_hash", "copies", "last_fetched_on")
    )
