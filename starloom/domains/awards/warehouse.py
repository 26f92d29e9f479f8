"""Awards warehouse: a star schema over all award rows, plus analytics and reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.awards import analytics
from starloom.domains.awards.cleaning import AGENCY, parse_award_dates
from starloom.domains.awards.views import VIEWS
from starloom.domains.geography import STATE_NAMES, TERRITORY_NAMES
from starloom.functions.expressions import alias_columns
from starloom.functions.text import classify_by_keywords, decode, extract_initials
from starloom.operators.calendars import fiscal_dimension
from starloom.operators.dimensional import (
    ForeignKey,
    build_fact,
    build_serial_dimension,
    with_attributes,
    with_wide_columns,
)
from starloom.operators.joins import is_broadcast_size, is_unique
from starloom.operators.ordering import with_serial_id
from starloom.operators.selection import top_n_rows
from starloom.plans.warehouse import FactChecks, Warehouse
from starloom.session import scratch_scope, stage
from starloom.sources.store import Tables, TableStore

# Keywords used to classify recipients by name. The first matching type takes precedence.
RECIPIENT_TYPES = {
    "Corporation": ("llc", "inc", "corp", "ltd", "company"),
    "Educational": ("university", "college", "school"),
    "Healthcare": ("hospital", "medical", "health"),
    "Government": ("state of", "county", "city of", "government"),
    "Nonprofit": ("foundation", "nonprofit", "association"),
}
LOCATION = ("place_city", "place_state", "place_zip")
FACT_IDS = ("agency_id", "recipient_id", "location_id", "date_id", "fact_id")
FACT_COLUMNS = (
    "award_id",
    "award_amount",
    "total_outlays",
    "award_type",
    "naics_code",
    "cfda_number",
    "start_date",
    "end_date",
)
NULL_LIMITS = {
    "agency_id": 0.1,
    "recipient_id": 0.1,
    "location_id": 0.1,
    "date_id": 0.1,
    "award_amount": 0.05,
}


def agency_dimension(typed: DataFrame) -> DataFrame:
    """Assign ids to non-null agencies in first-seen order, using their initials as the agency code."""
    with_agency = typed.where("awarding_agency IS NOT NULL")
    code = F.when(F.expr("awarding_agency = ''"), "UNK").otherwise(
        extract_initials("awarding_agency", 3)
    )
    return build_serial_dimension(
        with_agency, "agency_id", AGENCY, "row_seq"
    ).withColumn("agency_code", code)


def recipient_dimension(typed: DataFrame) -> DataFrame:
    """Assign ids to non-null recipients in first-seen order and classify them by name."""
    with_recipient = typed.where("recipient_name IS NOT NULL")
    dimension = build_serial_dimension(
        with_recipient, "recipient_id", ["recipient_name"], "row_seq"
    )
    recipient_type = classify_by_keywords("recipient_name", RECIPIENT_TYPES, "Other")
    return dimension.withColumn("recipient_type", recipient_type)


def location_dimension(typed: DataFrame) -> DataFrame:
    """Assign ids to locations in first-seen order, including those with null fields."""
    dimension = build_serial_dimension(typed, "location_id", LOCATION, "row_seq")
    return dimension.withColumn(
        "state_name", decode("place_state", STATE_NAMES | TERRITORY_NAMES)
    )


def _build_foreign_key(
    dimension: DataFrame, key: str, join_keys: Sequence[str]
) -> ForeignKey:
    """Build a foreign key, hinting a shuffle hash join if the dimension is too large to broadcast.

    Dimension rows are evenly distributed across partitions, whereas a sort-merge join would sort
    all fact rows for a skewed key in one task.
    """
    key_lookup = dimension.select(key, *join_keys)
    can_broadcast = is_broadcast_size(key_lookup)
    return ForeignKey(
        key_lookup if can_broadcast else key_lookup.hint("shuffle_hash"), key, join_keys
    )


def build_awards_fact(typed: DataFrame, star: Tables) -> DataFrame:
    """Build the fact table with sequential ids and foreign keys to the dimensions in ``star``.

    The joins and id assignment shuffle only ``row_seq`` and the keys. The other columns are joined
    back on ``row_seq`` afterwards, so they are shuffled once regardless of dimension size.
    """
    # Join small dimensions first, so ids replace their string keys before a large join shuffles.
    foreign_keys = [
        _build_foreign_key(
            star["dim_date"].where("fiscal_period = 'FY'"), "date_id", ["fiscal_year"]
        ),
        _build_foreign_key(star["dim_agency"], "agency_id", AGENCY),
        _build_foreign_key(star["dim_location"], "location_id", LOCATION),
        _build_foreign_key(star["dim_recipient"], "recipient_id", ["recipient_name"]),
    ]
    # If row_seq is not unique, joining back would mix up rows, so pass the fact columns through.
    deferred_columns, passthrough_columns = (
        (FACT_COLUMNS, ()) if is_unique(typed, "row_seq") else ((), FACT_COLUMNS)
    )
    # Stage first: id assignment scans its input twice, which would recompute the joins.
    keyed = stage(build_fact(typed, foreign_keys, ["row_seq", *passthrough_columns]))
    with_fact_id = with_serial_id(keyed, "fact_id", "row_seq")
    fact = with_wide_columns(
        with_fact_id, typed, "row_seq", [*deferred_columns, "description"]
    )
    return fact.select(*FACT_IDS, *FACT_COLUMNS, "description")


def write_star(store: TableStore, awards: DataFrame) -> None:
    """Write the dimensions, then a fact table with one row per input row, partitioned by fiscal year."""
    typed = parse_award_dates(awards)
    dimension_builders = {
        "dim_agency": agency_dimension,
        "dim_recipient": recipient_dimension,
        "dim_location": location_dimension,
        "dim_date": partial(fiscal_dimension, year="fiscal_year"),
    }
    store.write_derived(typed, dimension_builders)
    with scratch_scope(store.spark):
        store.write(
            "fact_awards", build_awards_fact(typed, store), partition_by=["date_id"]
        )


def write_reports(store: TableStore) -> None:
    """Write the analytics tables and top-N reports using only the stored star schema."""

    def build_spending_growth(fact: DataFrame) -> DataFrame:
        awards = with_attributes(
            fact, agency_id=store["dim_agency"], date_id=store["dim_date"]
        )
        return analytics.agency_spending_growth(awards)

    def build_recipient_rankings(fact: DataFrame) -> DataFrame:
        ranked = analytics.recipient_rankings(fact, recipient="recipient_id")
        return with_attributes(ranked, recipient_id=store["dim_recipient"])

    def build_spend_mix(fact: DataFrame) -> DataFrame:
        return analytics.compute_spend_mix(
            with_attributes(fact, location_id=store["dim_location"])
        )

    store.write_derived(
        store["fact_awards"],
        {
            "analytics/agency_spending_growth": build_spending_growth,
            "analytics/recipient_rankings": build_recipient_rankings,
            "analytics/award_spend_mix": build_spend_mix,
        },
    )
    agencies = (
        store["analytics/agency_spending_growth"]
        .groupBy(*AGENCY)
        .agg(
            *alias_columns(
                total_obligated="sum(total_obligated)", award_count="sum(award_count)"
            )
        )
    )
    recipients = store["analytics/recipient_rankings"]
    top_n_reports = {
        "reports/top_agencies": top_n_rows(
            agencies, [F.desc("total_obligated"), *AGENCY], 50
        ),
        "reports/top_recipients": top_n_rows(
            recipients, ["spend_rank", "recipient_name"], 100
        ),
    }
    store.write_all(top_n_reports, "csv")


WAREHOUSE = Warehouse(
    domain="awards",
    inputs=("awards",),
    write_star=write_star,
    write_reports=write_reports,
    views=VIEWS,
    checks=[FactChecks("fact_awards", NULL_LIMITS, ["award_amount", "total_outlays"])],
)
