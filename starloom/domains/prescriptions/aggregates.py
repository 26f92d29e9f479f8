"""Jobs that write the yearly prescribing aggregate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.domains.prescriptions import analytics
from starloom.domains.prescriptions.drugs import with_drug_name
from starloom.plans.runs import JobRun
from starloom.sources.store import TableStore

PRESCRIBER_YEARLY_TABLE = "agg_prescriber_yearly"
DRUG_YEARLY_TABLE = "agg_drug_utilization"
DRUG_REPORT_TABLE = "analytics/drug_utilization"


def load_prescriber_years(prescriptions: DataFrame, output: str) -> TableStore:
    """Write volume, distinct drug count and opioid rate per prescriber and year."""
    with JobRun(prescriptions.sparkSession, "prescriber_years", output) as run:
        classified_df = analytics.with_drug_class(with_drug_name(prescriptions))
        run.store.write(
            PRESCRIBER_YEARLY_TABLE, analytics.prescriber_years(classified_df)
        )
    return run.store


def load_drug_utilization(prescriptions: DataFrame, output: str) -> TableStore:
    """Write yearly and overall drug utilization, plus an aggregate table of the yearly rows."""
    with JobRun(prescriptions.sparkSession, "drug_utilization", output) as run:
        run.store.write(
            DRUG_REPORT_TABLE, analytics.drug_utilization(with_drug_name(prescriptions))
        )
        run.store.write(
            DRUG_YEARLY_TABLE, run.store[DRUG_REPORT_TABLE].where("scope != 'all'")
        )
    return run.store
