"""Financials warehouse: a star schema over periodic filing facts, with ratios and top-N reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.financials.facts import filter_periodic_facts
from starloom.domains.financials.ratios import (
    compute_period_ratios,
    compute_ratio_coverage,
)
from starloom.domains.financials.views import VIEWS
from starloom.functions.expressions import literal, alias_columns
from starloom.functions.text import classify_by_keywords
from starloom.operators.dimensional import (
    ForeignKey,
    build_fact,
    build_serial_dimension,
    with_attributes,
)
from starloom.operators.ordering import with_serial_id
from starloom.operators.selection import union_by_name, top_n_rows
from starloom.plans.warehouse import FactChecks, Warehouse
from starloom.sources.store import TableStore

# Keywords that map a concept to a financial statement category. The first match wins.
CONCEPT_CATEGORIES = {
    "Income Statement": (
        "revenue",
        "sales",
        "income",
        "expense",
        "cost",
        "profit",
        "loss",
        "earning",
    ),
    "Balance Sheet - Assets": (
        "asset",
        "cash",
        "inventory",
        "receivable",
        "property",
        "equipment",
    ),
    "Balance Sheet - Liabilities": ("liabilit", "payable", "debt", "obligation"),
    "Balance Sheet - Equity": ("equity", "stock", "retain", "capital"),
    "Cash Flow": ("cashflow", "operating", "investing", "financing"),
    "Per Share Data": ("share", "eps", "dilut"),
}
METRIC_KEY = ("concept", "taxonomy")
PERIOD_KEY = ("fiscal_year", "fiscal_period")
FACT_COLUMNS = (
    "fact_id",
    "fact_value",
    "unit",
    "form",
    "filed",
    "start_date",
    "end_date",
    "accession_number",
)
MAX_NULL_RATES = {
    "company_id": 0.0,
    "metric_id": 0.0,
    "date_id": 0.0,
    "fact_value": 0.1,
}
TOP_N = 50


def company_dimension(periodic: DataFrame) -> DataFrame:
    """Build the company dimension. Each company's first fact sets its ID order, name and ticker."""
    return build_serial_dimension(
        periodic, "company_id", ["cik"], "fact_seq", ["entity_name", "ticker"]
    )


def metric_dimension(periodic: DataFrame) -> DataFrame:
    """Build the metric dimension, with IDs in first-seen order and a statement category."""
    dimension = build_serial_dimension(periodic, "metric_id", METRIC_KEY, "fact_seq")
    return dimension.withColumn(
        "category", classify_by_keywords("concept", CONCEPT_CATEGORIES, "Other")
    )


def period_dimension(periodic: DataFrame) -> DataFrame:
    """Build the fiscal period dimension, with labels such as 2024Q3. Null years are excluded."""
    facts_with_year = periodic.where("fiscal_year IS NOT NULL")
    dimension = build_serial_dimension(
        facts_with_year, "date_id", PERIOD_KEY, "fact_seq"
    )
    return dimension.withColumn("quarter_label", F.concat_ws("", *PERIOD_KEY))


def write_star(store: TableStore, facts: DataFrame) -> None:
    """Write the dimensions, then the fact table: one row per periodic fact, partitioned by year."""
    periodic_facts = filter_periodic_facts(facts)
    dimension_builders = {
        "dim_company": company_dimension,
        "dim_metric": metric_dimension,
        "dim_date": period_dimension,
    }
    store.write_derived(periodic_facts, dimension_builders)
    foreign_keys = [
        ForeignKey(store["dim_company"], "company_id", ["cik"]),
        ForeignKey(store["dim_metric"], "metric_id", METRIC_KEY),
        ForeignKey(store["dim_date"], "date_id", PERIOD_KEY),
    ]
    facts_with_id = with_serial_id(periodic_facts, "fact_id", "fact_seq")
    fact_table = build_fact(facts_with_id, foreign_keys, [*FACT_COLUMNS, "fiscal_year"])
    store.write("fact_financials", fact_table, partition_by=["fiscal_year"])


def stored_ratios(store: TableStore) -> DataFrame:
    """Compute the ratios per company and period from the stored star schema."""
    facts = with_attributes(
        store["fact_financials"],
        metric_id=store["dim_metric"],
        date_id=store["dim_date"],
    )
    ratios = compute_period_ratios(
        facts.withColumnRenamed("fact_id", "fact_seq"), company="company_id"
    )
    return with_attributes(ratios, company_id=store["dim_company"])


def kpi_coverage(store: TableStore) -> DataFrame:
    """Return the count and percentage of non-null rows for each stored ratio."""
    return compute_ratio_coverage(store["company_period_ratios"])


def summarize_star(store: TableStore) -> DataFrame:
    """Return fact and dimension row counts and ratio coverage, labeled by ``section``."""
    row_counts = (
        store[name].select(
            *alias_columns(section="'table'", item=literal(name), row_count="count(*)")
        )
        for name in ("fact_financials", "dim_company", "dim_metric", "dim_date")
    )
    return union_by_name(
        [*row_counts, kpi_coverage(store).withColumn("section", F.lit("kpi"))]
    )


def write_reports(store: TableStore) -> None:
    """Write CSV reports of all ratios and of the top rows by return on equity and by net margin."""
    ratios = store["company_period_ratios"]
    top_n_reports = {
        f"reports/top_by_{ratio}": top_n_rows(
            ratios.where(F.isnotnull(ratio)), [F.desc(ratio), "cik", *PERIOD_KEY], TOP_N
        )
        for ratio in ("roe", "net_margin")
    }
    store.write_all({"reports/company_period_ratios": ratios, **top_n_reports}, "csv")


WAREHOUSE = Warehouse(
    domain="financials",
    inputs=("filing_facts",),
    write_star=write_star,
    write_reports=write_reports,
    views=VIEWS,
    aggregates={"company_period_ratios": stored_ratios},
    checks=[FactChecks("fact_financials", MAX_NULL_RATES, ["fact_value"])],
    summaries={"kpi_coverage": kpi_coverage},
)
