"""Obligations, outlays and award modifications per assistance program."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.expressions import alias_columns
from starloom.functions.numbers import divide_if_positive, total
from starloom.operators.selection import last_per_key
from starloom.plans.runs import JobRun
from starloom.session import stage
from starloom.sources.store import TableStore

REPORT_TABLE = "program_report"
DETAIL_COLUMNS = ("cfda_number", "recipient_name", "award_amount", "total_outlays")


def award_deliveries(awards: DataFrame) -> DataFrame:
    """Return the latest row per award and day, with the prior non-null amount as ``amount_before``."""
    awards_with_id = awards.where("award_id IS NOT NULL")
    previous_amount = "lag(award_amount) IGNORE NULLS OVER (PARTITION BY award_id ORDER BY fetched_on)"
    daily = last_per_key(awards_with_id, ["award_id", "fetched_on"], ["row_seq"])
    return daily.select(
        "award_id",
        "fetched_on",
        *DETAIL_COLUMNS,
        *alias_columns(amount_before=previous_amount),
    )


def modifications(deliveries: DataFrame) -> DataFrame:
    """Return one row per award and day on which the award amount changed."""
    return deliveries.where("award_amount != amount_before").selectExpr(
        "award_id",
        "fetched_on",
        "amount_before",
        "award_amount AS amount_after",
        "award_amount - amount_before AS difference",
    )


def program_report(deliveries: DataFrame) -> DataFrame:
    """Return totals, outlay percentage and modification statistics per program.

    Each award is attributed to the program in its latest delivery. The outlay percentage only
    includes awards where both the amount and the outlays are non-null.
    """
    award_summaries = deliveries.groupBy("award_id").agg(
        *alias_columns(
            latest=f"max_by(struct({', '.join(DETAIL_COLUMNS)}), fetched_on)",
            increases="count_if(award_amount > amount_before)",
            decreases="count_if(award_amount < amount_before)",
            net="sum(award_amount - amount_before)",
        )
    )
    outlay_sum = total("nvl2(award_amount, total_outlays, NULL)")
    obligation_sum = total("nvl2(total_outlays, award_amount, NULL)")
    return (
        award_summaries.select("latest.*", "increases", "decreases", "net")
        .groupBy("cfda_number")
        .agg(
            *alias_columns(
                award_count="count(*)",
                recipient_count="count(DISTINCT recipient_name)",
                total_obligated=total("award_amount"),
                total_outlays=total("total_outlays"),
                outlay_pct=divide_if_positive(f"100 * {outlay_sum}", obligation_sum),
                modified_awards="count_if(increases + decreases > 0)",
                increases="sum(increases)",
                decreases="sum(decreases)",
                net_modification=total("net"),
            )
        )
    )


def run_programs(awards: DataFrame, output: str) -> TableStore:
    """Write the award modifications table and the assistance program report."""
    with JobRun(awards.sparkSession, "award_programs", output) as run:
        table_builders = {
            "award_modifications": modifications,
            REPORT_TABLE: program_report,
        }
        run.store.write_derived(stage(award_deliveries(awards)), table_builders)
    return run.store
