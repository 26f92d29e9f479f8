"""Incrementally maintained aggregate of award spending per agency and fiscal year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.domains.awards.cleaning import AGENCY
from starloom.domains.awards.deliveries import FEED
from starloom.functions.dates import fiscal_year
from starloom.functions.expressions import literal
from starloom.functions.parsing import to_date
from starloom.plans.aggregates import Aggregate, MaintainedAggregate

_OBLIGATED = "double(sum_award_amount)"
_PRIOR_YEAR_OBLIGATED = (
    f"lag({_OBLIGATED}) OVER (PARTITION BY {', '.join(AGENCY)} ORDER BY fiscal_year)"
)
AGENCY_SPENDING = Aggregate(
    schema="""award_id string, fetched_on date, row_seq bigint, awarding_agency string,
        awarding_sub_agency string, fiscal_year int, award_amount decimal(18,2),
        total_outlays decimal(18,2), recipient_name string""",
    key=FEED.key,
    order=(FEED.moment, FEED.position),
    groups=(*AGENCY, "fiscal_year"),
    condition="awarding_agency IS NOT NULL AND fiscal_year IS NOT NULL",
    sums=("award_amount", "total_outlays"),
    distinct=("recipient_name",),
    derived={
        "total_obligated": _OBLIGATED,
        "total_outlays": "double(sum_total_outlays)",
        "award_count": "count_award_amount",
        "avg_award": f"try_divide({_OBLIGATED}, count_award_amount)",
        "recipient_count": "distinct_recipient_name",
        "yoy_growth": f"100 * (try_divide({_OBLIGATED}, {_PRIOR_YEAR_OBLIGATED}) - 1)",
    },
    series=AGENCY,
)


def agency_spending(spark: SparkSession, path: str) -> MaintainedAggregate:
    """Open the agency spending aggregate stored at ``path``."""
    return MaintainedAggregate(spark, path, AGENCY_SPENDING)


def build_spending_report(aggregate: MaintainedAggregate) -> DataFrame:
    """Return totals, award and recipient counts, and percent growth per agency and fiscal year."""
    return aggregate.report()


def update_spending(
    awards: DataFrame, output: str, day: date | None = None
) -> MaintainedAggregate:
    """Apply unprocessed deliveries to the spending aggregate, restricted to ``day`` if given.

    Only an award's latest row is counted, so a correction can move it to another agency or year.
    """
    if day is not None:
        awards = awards.where(f"fetched_on = {literal(day)}")
    typed = awards.withColumn("start_date", to_date("start_date"))
    typed = typed.withColumn("fiscal_year", fiscal_year("start_date"))
    aggregate = agency_spending(awards.sparkSession, output)
    aggregate.apply(
        FEED, typed.select(StructType.fromDDL(AGENCY_SPENDING.schema).names)
    )
    return aggregate
