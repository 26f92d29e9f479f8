"""Procurement job: clean contract awards, build a star schema, and compute quality gates and KPIs."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.awards import analytics
from starloom.domains.awards.cleaning import (
    AGENCY,
    CONTRACT_TYPES,
    DEDUPE_KEY,
    VENDOR,
    clean_awards,
)
from starloom.functions import dates
from starloom.functions.expressions import alias_columns, sql_in
from starloom.functions.keys import date_key
from starloom.operators.calendars import observed_days
from starloom.operators.dimensional import (
    ForeignKey,
    build_fact,
    build_serial_dimension,
    with_wide_columns,
)
from starloom.operators.joins import is_broadcast_size
from starloom.operators.selection import union_by_name
from starloom.plans.runs import JobRun
from starloom.quality import gates
from starloom.quality.integrity import Relationship, check_referential_integrity
from starloom.session import run_concurrently, stage, stage_all
from starloom.sources.store import Tables, TableStore

REQUIRED_COLUMNS = ("award_id", "recipient_name", "award_amount", "awarding_agency")
PARTIES = {"agency": AGENCY, "recipient": VENDOR}
PLACE = ("place_state", "place_city")
FACT_COLUMNS = (
    "award_id",
    "award_amount",
    "total_outlays",
    "start_date",
    "end_date",
    "fiscal_year",
    "fiscal_quarter",
    "naics_code",
    "record_hash",
)
KPIS = {
    "kpis/spend_trends": analytics.spend_trends,
    "kpis/vendor_concentration": analytics.vendor_concentration,
    "kpis/vendor_rank_movers": analytics.vendor_rank_movers,
    "kpis/award_amount_summary": analytics.amount_summary,
}


def build_party_foreign_keys(awards: DataFrame) -> dict[str, ForeignKey]:
    """Build the agency and recipient dimensions and return a foreign key definition for each."""
    dimensions = (
        build_serial_dimension(awards, f"{party}_id", on, "row_seq")
        for party, on in PARTIES.items()
    )
    return {
        party: ForeignKey(dimension, f"{party}_id", on)
        for (party, on), dimension in zip(
            PARTIES.items(), stage_all(*dimensions), strict=True
        )
    }


def build_procurement_dimensions(
    awards: DataFrame, foreign_keys: dict[str, ForeignKey]
) -> dict[str, DataFrame]:
    """Return the agency, recipient, time and geography dimensions."""
    dim_time = observed_days(awards, "start_date").select(
        *alias_columns(
            date_key=date_key("full_date"), fiscal_year=dates.fiscal_year("full_date")
        ),
        "*",
    )
    return {
        **{f"dim_{party}": key.dimension for party, key in foreign_keys.items()},
        "dim_time": dim_time,
        "dim_geography": build_serial_dimension(awards, "geo_id", PLACE, "row_seq"),
    }


def build_procurement_fact(
    awards: DataFrame, foreign_keys: dict[str, ForeignKey]
) -> DataFrame:
    """Return one fact row per award with its agency and recipient foreign keys.

    Descriptions are not shuffled if both dimensions can be broadcast, and are shuffled once otherwise.
    """
    if all(is_broadcast_size(key.dimension) for key in foreign_keys.values()):
        return build_fact(
            awards, list(foreign_keys.values()), [*FACT_COLUMNS, "description"]
        )
    fact = build_fact(awards, list(foreign_keys.values()), [*FACT_COLUMNS, "row_seq"])
    return with_wide_columns(fact, awards, "row_seq", ["description"])


def evaluate_procurement_gates(
    awards: DataFrame, star: Tables, as_of: date
) -> DataFrame:
    """Score five quality gates on the awards and one on the star schema, plus their weighted mean."""
    single_pass_gates = [
        gates.schema_drift(awards.columns, REQUIRED_COLUMNS, keys=["award_id"]),
        gates.freshness("start_date", as_of),
        gates.completeness(["awarding_agency", "recipient_name", "award_amount"]),
        gates.uniqueness(DEDUPE_KEY, 0.95, name="duplicates"),
    ]
    relationships = [
        Relationship(party, star["fact_awards"], star[f"dim_{party}"], f"{party}_id")
        for party in PARTIES
    ]
    results = [
        gates.evaluate_gates(awards, single_pass_gates),
        gates.check_value_sanity(awards, "award_amount"),
        check_referential_integrity(relationships),
    ]
    return gates.with_overall_score(
        union_by_name(results), {"completeness": 0.2, "value_sanity": 0.2}, 0.15
    )


def run_procurement(
    awards: DataFrame, output: str, as_of: date, fiscal_year: int | None = None
) -> TableStore:
    """Write cleaned contract awards and their star schema as CSV, and KPIs and gate results as JSON."""
    spark = awards.sparkSession
    with JobRun(spark, "procurement", output) as run:
        run.record(as_of=as_of, fiscal_year=fiscal_year)
        cleaned = clean_awards(awards.where(sql_in("award_type", CONTRACT_TYPES)))
        if fiscal_year is not None:
            cleaned = cleaned.where(F.col("fiscal_year") == fiscal_year)
        # Descriptions make up most of the data size, and only the two row-level exports need them.
        narrow_awards = stage(cleaned.drop("description"))

        def write_and_validate_star() -> None:
            foreign_keys = build_party_foreign_keys(narrow_awards)
            star = {"fact_awards": build_procurement_fact(cleaned, foreign_keys)}
            star |= build_procurement_dimensions(narrow_awards, foreign_keys)
            # Stage the fact's keys as Parquet so the integrity check avoids parsing the wide CSV.
            fact_keys = build_fact(narrow_awards, list(foreign_keys.values()), [])
            write_tasks = [
                partial(stage, fact_keys),
                partial(run.store.write_all, star, "csv"),
            ]
            integrity_tables = {"fact_awards": run_concurrently(spark, write_tasks)[0]}
            integrity_tables |= {
                f"dim_{party}": run.store[f"dim_{party}"] for party in PARTIES
            }
            run.record_gates(
                evaluate_procurement_gates(narrow_awards, integrity_tables, as_of)
            )

        run_concurrently(
            spark,
            [
                write_and_validate_star,
                lambda: run.store.write("cleaned_awards", cleaned, "csv"),
                lambda: run.store.write_derived(narrow_awards, KPIS, "json"),
            ],
        )
    return run.store
