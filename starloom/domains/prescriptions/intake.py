"""Ingest yearly prescriber CSV files with differing schemas into a single typed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import files
from starloom.domains.prescriptions.drugs import with_drug_name
from starloom.functions.expressions import alias_columns, quoted
from starloom.operators.cleaning import enforce_types
from starloom.operators.selection import union_by_name
from starloom.plans.runs import JobRun
from starloom.sources.formats import read_csv
from starloom.sources.store import TableStore

# Source CSV header -> (standardized column name, SQL type).
SOURCE_COLUMNS = {
    "Line": ("line_seq", "bigint"),
    "Prscrbr_NPI": ("npi", "string"),
    "Prscrbr_Last_Org_Name": ("provider_last_name", "string"),
    "Prscrbr_First_Name": ("provider_first_name", "string"),
    "Prscrbr_City": ("city", "string"),
    "Prscrbr_State_Abrvtn": ("state_code", "string"),
    "Prscrbr_State_FIPS": ("state_fips", "string"),
    "Prscrbr_Type": ("specialty", "string"),
    "Prscrbr_Type_Src": ("specialty_source", "string"),
    "Brnd_Name": ("brand_name", "string"),
    "Gnrc_Name": ("generic_name", "string"),
    "Tot_Clms": ("total_claims", "bigint"),
    "Tot_30day_Fills": ("total_30day_fills", "double"),
    "Tot_Day_Suply": ("total_day_supply", "bigint"),
    "Tot_Drug_Cst": ("total_drug_cost", "decimal(18,2)"),
    "Tot_Benes": ("total_beneficiaries", "bigint"),
    "GE65_Sprsn_Flag": ("ge65_suppress_flag", "string"),
    "GE65_Tot_Clms": ("ge65_claims", "bigint"),
    "GE65_Tot_30day_Fills": ("ge65_30day_fills", "double"),
    "GE65_Tot_Drug_Cst": ("ge65_drug_cost", "decimal(18,2)"),
    "GE65_Tot_Day_Suply": ("ge65_day_supply", "bigint"),
    "GE65_Tot_Benes": ("ge65_beneficiaries", "bigint"),
}
COMBINED_TABLE = "prescriptions"


def read_year(
    spark: SparkSession, source: str, year: int, multi_line: bool | None = None
) -> DataFrame:
    """Read ``<source>/<year>``, mapping columns by header and filling missing ones with nulls."""
    year_dir = files.join(source, str(year))
    if not files.list_names(spark, year_dir):
        raise FileNotFoundError(
            f"There are no prescriber files for {year} in {source}."
        )
    # Fail on mismatched headers within a year instead of silently misaligning columns.
    raw_df = read_csv(spark, year_dir, multi_line, enforceSchema="false")
    column_exprs = {
        name: (
            quoted(header) if header in raw_df.columns else f"CAST(NULL AS {sql_type})"
        )
        for header, (name, sql_type) in SOURCE_COLUMNS.items()
    }
    typed_df = enforce_types(
        raw_df.select(*alias_columns(**column_exprs)), dict(SOURCE_COLUMNS.values())
    )
    return with_drug_name(typed_df).withColumn("data_year", F.lit(year))


def ingest_yearly_files(
    spark: SparkSession,
    source: str,
    years: Sequence[int],
    output: str,
    multi_line: bool | None = None,
) -> TableStore:
    """Write the records for all ``years`` to one Parquet table, raising if a year is missing.

    ``multi_line`` specifies whether values contain line breaks. If None, it is detected by
    scanning the files.
    """
    if not years:
        raise ValueError("Name at least one year to ingest.")
    with JobRun(spark, "prescriber_intake", output) as run:
        run.record(years=list(years))
        combined_df = union_by_name(
            read_year(spark, source, year, multi_line) for year in sorted(set(years))
        )
        run.store.write(COMBINED_TABLE, combined_df)
    return run.store
