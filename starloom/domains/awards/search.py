"""Extract award rows from raw search responses with varying JSON envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.dates import fiscal_year
from starloom.functions.expressions import alias_columns
from starloom.functions.parsing import to_date, to_number
from starloom.plans import etl
from starloom.plans.runs import JobRun
from starloom.sources.responses import count_outcomes, unwrap_records
from starloom.sources.store import TableStore

FEED = "award_search"
# The amount is a variant because it can be a JSON number or a string.
RECORD_SCHEMA = """
    generated_internal_id string, `Award ID` string, `Recipient Name` string,
    `Award Amount` variant, `Start Date` string, `Award Type` string,
    `Place of Performance State` string"""


def standardize_search_results(responses: DataFrame) -> DataFrame:
    """Return one award row per record, with its ``response_seq`` and 1-based position in the response."""
    records = unwrap_records(responses, FEED, RECORD_SCHEMA)
    return records.select(
        "response_seq",
        *alias_columns(
            record_no="position + 1",
            award_id="coalesce(nullif(record.generated_internal_id, ''), record.`Award ID`)",
            recipient_name="record.`Recipient Name`",
            award_type="record.`Award Type`",
            place_state="record.`Place of Performance State`",
            award_amount=to_number("try_cast(record.`Award Amount` AS string)"),
            start_date=to_date("record.`Start Date`"),
        ),
    ).withColumn("fiscal_year", fiscal_year("start_date"))


def run_search_etl(responses: DataFrame, output: str) -> TableStore:
    """Write the standardized records as Parquet and run quality gates on ``award_id``."""
    config = etl.EtlConfig(key_columns=["award_id"], output_format="parquet")
    with JobRun(responses.sparkSession, "award_search", output) as run:
        run.record(responses=count_outcomes(responses, [FEED]))
        etl.load(run, standardize_search_results(responses), config)
    return run.store
