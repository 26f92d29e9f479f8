"""Exact distribution of award amounts, maintained incrementally from daily deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom import files
from starloom.domains.awards.deliveries import FEED
from starloom.functions.dates import fiscal_year
from starloom.functions.expressions import alias_columns
from starloom.functions.parsing import to_date
from starloom.operators.selection import union_by_name
from starloom.plans.distributions import Distribution, MaintainedDistribution
from starloom.plans.runs import JobRun
from starloom.sources.store import TableStore

AWARD_AMOUNTS = Distribution(
    schema="""award_id string, fetched_on date, row_seq bigint, fiscal_year int,
        award_amount decimal(18,2)""",
    key=FEED.key,
    order=(FEED.moment, FEED.position),
    groups=("fiscal_year",),
    value="award_amount",
)
QUANTILES = {
    "p25_amount": 0.25,
    "median_amount": 0.5,
    "p75_amount": 0.75,
    "p99_amount": 0.99,
}
REPORT_TABLE = "amount_summary"


def award_amounts(spark: SparkSession, output: str) -> MaintainedDistribution:
    """Open the award amount distribution stored under ``output``."""
    return MaintainedDistribution(spark, files.join(output, "amounts"), AWARD_AMOUNTS)


def build_amount_report(distribution: MaintainedDistribution) -> DataFrame:
    """Compute summary statistics of award amounts per fiscal year and overall (``scope`` "all").

    Awards with a missing or invalid start date count only towards the overall row.
    """
    yearly_df = distribution.summary(["fiscal_year"], QUANTILES).where(
        "fiscal_year IS NOT NULL"
    )
    report_cols = alias_columns(
        scope="ifnull(string(fiscal_year), 'all')",
        award_count="count",
        total_amount="total",
        avg_amount="mean",
        min_amount="least",
        max_amount="most",
    )
    return union_by_name([yearly_df, distribution.summary([], QUANTILES)]).select(
        *report_cols, *QUANTILES
    )


def update_amounts(awards: DataFrame, output: str) -> TableStore:
    """Apply pending deliveries to the stored amount distribution and refresh its report.

    Only the latest row per award counts, so a correction retracts the previous amount. Rows with
    a null id are excluded. Late-arriving and duplicate rows produce the same result as a single
    on-time delivery.
    """
    parsed_df = awards.withColumn("start_date", to_date("start_date"))
    parsed_df = parsed_df.withColumn("fiscal_year", fiscal_year("start_date"))
    with JobRun(awards.sparkSession, "award_amounts", output) as run:
        distribution = award_amounts(awards.sparkSession, output)
        distribution.apply(
            FEED, parsed_df.select(StructType.fromDDL(AWARD_AMOUNTS.schema).names)
        )
        run.record(days=sorted(distribution.sources.head.progress))
        run.store.write(REPORT_TABLE, build_amount_report(distribution))
    return run.store
