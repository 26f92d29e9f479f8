"""Company profiles combining the latest annual metrics with stock performance and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.financials.facts import METRIC_CONCEPTS
from starloom.domains.markets.prices import get_daily_prices
from starloom.domains.markets.risk import build_geometric_profile, with_returns
from starloom.functions.expressions import literal, alias_columns, sql_in
from starloom.functions.text import decode, invert_mapping
from starloom.operators.joins import lookup
from starloom.operators.selection import first_per_key, last_per_key
from starloom.plans.runs import JobRun
from starloom.session import run_concurrently
from starloom.sources.store import TableStore

# XBRL concepts for each annual metric, highest priority first.
CONCEPT_PRIORITY = {
    "revenue": (
        "Revenues",
        "RevenueFromContractWithCustomerExcludingAssessedTax",
        "SalesRevenueNet",
        "RevenueFromContractWithCustomerIncludingAssessedTax",
    ),
    "net_income": (
        "NetIncomeLoss",
        "ProfitLoss",
        "NetIncomeLossAvailableToCommonStockholdersBasic",
    ),
    "total_assets": ("Assets",),
    "stockholders_equity": METRIC_CONCEPTS["equity"],
    "eps_basic": ("EarningsPerShareBasic", "EarningsPerShareDiluted"),
}


def get_latest_annual_values(facts: DataFrame) -> DataFrame:
    """Return the latest 10-K value in USD per company and metric, with its accession number.

    Concept priority (``CONCEPT_PRIORITY``) takes precedence over recency.
    """
    concept_to_metric = invert_mapping(CONCEPT_PRIORITY)
    candidates_df = (
        facts.where(
            "taxonomy = 'us-gaap' AND form = '10-K' AND unit IN ('USD', 'USD/shares')"
        )
        .where(sql_in("concept", concept_to_metric))
        .withColumn("metric", decode("concept", concept_to_metric))
    )
    order_by = [
        F.expr(f"array_position({literal(list(concept_to_metric))}, concept)"),
        F.expr("unit != 'USD'"),
        F.desc("end_date"),
        F.desc("fact_seq"),
    ]
    return first_per_key(candidates_df, ["cik", "metric"], order_by).select(
        "cik", "metric", "concept", "fact_value", "end_date", "accession_number"
    )


def get_current_tickers(facts: DataFrame) -> DataFrame:
    """Return the most recently reported ticker for each company."""
    tickers_df = (
        facts.where("ticker IS NOT NULL")
        .groupBy("cik", "ticker")
        .agg(*alias_columns(seen="max(fact_seq)"))
    )
    return last_per_key(tickers_df, ["cik"], ["seen"]).drop("seen")


def company_profiles(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row of annual and risk metrics for each company whose ticker has price data."""
    annual_values_df = get_latest_annual_values(facts)
    metrics_df = (
        annual_values_df.groupBy("cik")
        .pivot("metric", list(CONCEPT_PRIORITY))
        .max("fact_value")
    )
    companies_df = get_current_tickers(facts).join(metrics_df, "cik", "left")
    return lookup(companies_df, build_geometric_profile(prices), ["ticker"], "inner")


def run_company_profiles(facts: DataFrame, bars: DataFrame, output: str) -> TableStore:
    """Write company profiles as JSON and daily prices with returns as CSV."""
    spark = facts.sparkSession
    with JobRun(spark, "company_profiles", output) as run:
        prices_df = get_daily_prices(bars)
        profiles_df = company_profiles(facts, prices_df)
        run_concurrently(
            spark,
            [
                lambda: run.store.write("company_profiles", profiles_df, "json"),
                lambda: run.store.write("prices", with_returns(prices_df), "csv"),
            ],
        )
    return run.store
