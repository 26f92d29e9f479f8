"""Predefined queries over filing facts and raw company API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.domains.financials import cohort, feeds, profiles, quality, valuation
from starloom.domains.financials.efficiency import compute_efficiency_ratios
from starloom.domains.financials.facts import clean_facts, filter_periodic_facts
from starloom.domains.financials.ratios import (
    compute_capital_measures,
    compute_period_ratios,
)
from starloom.domains.financials.warehouse import WAREHOUSE, summarize_star
from starloom.operators.dimensional import with_attributes
from starloom.plans.runs import GATES_TABLE
from starloom.session import scratch_path
from starloom.sources.extracts import read_extract


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "filing_facts")


def _read_cleaned_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_facts(_read_facts(spark, data_dir))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "api_responses")


def filing_cohort_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the filing cohort job and return its quality gate scores."""
    store = cohort.run_filing_cohort(
        _read_facts(spark, data_dir),
        _read_responses(spark, data_dir),
        scratch_path(spark, "filings"),
    )
    return store[GATES_TABLE].select("gate", "score", "passed")


def company_risk_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the company profile job and return key metrics for each company."""
    bars = read_extract(spark, data_dir, "price_bars")
    output = scratch_path(spark, "company-profiles")
    store = profiles.run_company_profiles(_read_facts(spark, data_dir), bars, output)
    return store["company_profiles"].select(
        "cik",
        "ticker",
        "revenue",
        "net_income",
        "total_assets",
        "first_date",
        "last_date",
        "latest_close",
        "trading_days",
        "total_return",
        "volatility",
        "max_drawdown",
    )


def financials_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the financials warehouse and return the fact table joined to its dimensions."""
    output = scratch_path(spark, "financials")
    store = WAREHOUSE.load(_read_facts(spark, data_dir), output=output)
    return with_attributes(
        store["fact_financials"],
        company_id=store["dim_company"],
        metric_id=store["dim_metric"],
        date_id=store["dim_date"],
    ).select(
        "fact_id",
        "company_id",
        "metric_id",
        "cik",
        "entity_name",
        "concept",
        "category",
        "quarter_label",
        "unit",
        "fact_value",
    )


def company_facts_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract company facts from the raw API responses and return the written rows."""
    output = scratch_path(spark, "company-facts")
    return feeds.extract_company_facts(_read_responses(spark, data_dir), output)[
        feeds.FACTS_TABLE
    ]


def recent_filings_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's recent annual, quarterly and current reports."""
    return feeds.get_recent_filings(
        feeds.parse_company_submissions(_read_responses(spark, data_dir))
    )


def ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed ticker with its company."""
    return feeds.ticker_directory(_read_responses(spark, data_dir))


def filing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize facts by period type and form, and companies by sector."""
    companies = feeds.parse_company_submissions(_read_responses(spark, data_dir))
    return cohort.cohort_summary(_read_cleaned_facts(spark, data_dir), companies)


def restated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts reported with different values for the same period end."""
    return quality.find_restatements(_read_cleaned_facts(spark, data_dir))


def financial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values more than five standard deviations from the company's mean for the metric."""
    return quality.outliers(_read_cleaned_facts(spark, data_dir))


def company_period_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eleven financial ratios per company and fiscal period."""
    return compute_period_ratios(filter_periodic_facts(_read_facts(spark, data_dir)))


def latest_company_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's key metrics, margins and returns for its latest fiscal year."""
    return cohort.latest_metrics(_read_cleaned_facts(spark, data_dir))


def cohort_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles and spread of revenue, net income and assets across companies."""
    return cohort.benchmarks(_read_cleaned_facts(spark, data_dir))


def concept_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies that report each canonical metric."""
    return cohort.coverage(_read_cleaned_facts(spark, data_dir))


def latest_annual_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest annual-report values for five metrics."""
    return profiles.get_latest_annual_values(_read_facts(spark, data_dir))


def valuation_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valuation multiples and turnover ratios per company."""
    return valuation.compute_valuation_multiples(
        _read_facts(spark, data_dir), read_extract(spark, data_dir, "price_bars")
    )


def company_capital_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return working and invested capital, free cash flow, debt ratio and ROIC by fiscal period."""
    return compute_capital_measures(filter_periodic_facts(_read_facts(spark, data_dir)))


def company_efficiency_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AR and AP turnover, cash conversion cycle, EBITDA and payout per company and year."""
    return compute_efficiency_ratios(
        _read_facts(spark, data_dir), read_extract(spark, data_dir, "filing_notes")
    )


def financials_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the financials warehouse and return table row counts and ratio coverage."""
    output = scratch_path(spark, "financials")
    return summarize_star(WAREHOUSE.load(_read_facts(spark, data_dir), output=output))
