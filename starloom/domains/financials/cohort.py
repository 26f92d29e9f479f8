"""Filing cohort job and its KPIs: company metrics, benchmarks and reporting coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.financials.facts import clean_facts, build_concept_map
from starloom.domains.financials.feeds import (
    SUBMISSIONS,
    parse_company_submissions,
    get_recent_filings,
)
from starloom.domains.financials.quality import evaluate_filing_gates
from starloom.functions.expressions import literal, alias_columns, sql_in
from starloom.operators.joins import lookup
from starloom.operators.ordering import with_serial_id
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.reshape import unpivot_records, with_breakdowns
from starloom.operators.selection import first_per_key, last_per_key, union_by_name
from starloom.plans.runs import JobRun
from starloom.session import run_concurrently, stage
from starloom.sources.responses import count_outcomes
from starloom.sources.store import TableStore

HEADLINE_METRICS = (
    "revenue",
    "net_income",
    "gross_profit",
    "operating_income",
    "assets",
    "liabilities",
    "equity",
    "operating_cash_flow",
)
BENCHMARK_METRICS = ("revenue", "net_income", "assets")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Balance sheet values are point-in-time (instant) facts, so they require ``include_instant``.
ELIGIBLE_PERIOD_TYPES = {False: ("annual",), True: ("annual", "instant")}


def _first_value(include_instant: bool, condition: str = "true") -> str:
    period_filter = sql_in("period_type", ELIGIBLE_PERIOD_TYPES[include_instant])
    return (
        f"min_by(fact_value, fact_seq) FILTER (WHERE {period_filter} AND {condition})"
    )


def latest_metrics(cleaned: DataFrame) -> DataFrame:
    """Return each company's latest fiscal year metrics, with and without instant facts."""
    yearly_metrics_df = (
        cleaned.where("fiscal_year IS NOT NULL")
        .where(sql_in("period_type", ELIGIBLE_PERIOD_TYPES[True]))
        .groupBy("cik", "fiscal_year")
        .agg(
            *alias_columns(is_annual="bool_or(period_type = 'annual')"),
            *(
                F.expr(_first_value(instant, f"metric = '{metric}'")).alias(
                    f"{metric}_{instant}"
                )
                for instant in ELIGIBLE_PERIOD_TYPES
                for metric in HEADLINE_METRICS
            ),
        )
    )
    variants = (
        {"include_instant": literal(instant), "fiscal_year": "fiscal_year"}
        | {metric: f"{metric}_{instant}" for metric in HEADLINE_METRICS}
        for instant in ELIGIBLE_PERIOD_TYPES
    )
    return (
        last_per_key(yearly_metrics_df.where("is_annual"), ["cik"], ["fiscal_year"])
        .select("cik", unpivot_records(variants))
        .select(
            "*",
            *alias_columns(
                net_margin="try_divide(net_income, revenue)",
                gross_margin="try_divide(gross_profit, revenue)",
                roa="try_divide(net_income, assets)",
                roe="try_divide(net_income, equity)",
            ),
        )
    )


def benchmarks(cleaned: DataFrame) -> DataFrame:
    """Compute cohort statistics for revenue, net income and assets in the latest fiscal year."""
    latest_year = (
        cleaned.where("period_type = 'annual'").selectExpr("max(fiscal_year)").scalar()
    )
    variants = (
        {"include_instant": literal(instant), "value": _first_value(instant)}
        for instant in ELIGIBLE_PERIOD_TYPES
    )
    values_df = stage(
        cleaned.where(F.col("fiscal_year") == latest_year)
        .where(sql_in("metric", BENCHMARK_METRICS))
        .groupBy("cik", "metric", "fiscal_year")
        .agg(unpivot_records(variants))
        .where("value IS NOT NULL")
    )
    group_cols = ["metric", "include_instant", "fiscal_year"]
    stats_df = values_df.groupBy(*group_cols).agg(
        *alias_columns(
            companies="count(*)",
            min_value="min(value)",
            max_value="max(value)",
            mean_value="avg(value)",
            std_value="stddev(value)",
        )
    )
    return stats_df.join(
        exact_quantiles(values_df, "value", QUARTILES, group_cols), group_cols
    ).select(
        *group_cols,
        "companies",
        "min_value",
        *QUARTILES,
        "max_value",
        "mean_value",
        "std_value",
    )


def coverage(cleaned: DataFrame) -> DataFrame:
    """Compute company coverage per canonical metric and the overall concept mapping rate."""
    company_counts_df = (
        cleaned.where("metric IS NOT NULL")
        .groupBy("metric")
        .agg(*alias_columns(companies="count(DISTINCT cik)"))
    )
    cohort_size_df = cleaned.selectExpr("count(DISTINCT cik)")
    concept_counts_df = (
        cleaned.select("concept", "metric")
        .distinct()
        .selectExpr("struct(count(*) AS total, count(metric) AS mapped)")
    )
    return (
        build_concept_map(cleaned.sparkSession)
        .select("metric")
        .distinct()
        .join(company_counts_df, "metric", "left")
        .withColumns(
            {
                "cohort": cohort_size_df.scalar(),
                "vocabulary": concept_counts_df.scalar(),
            }
        )
        .selectExpr(
            "metric",
            "ifnull(companies, 0) AS companies",
            "ifnull(try_divide(companies, cohort), 0) AS coverage",
            "vocabulary.total AS total_concepts",
            "vocabulary.mapped AS mapped_concepts",
            "ifnull(try_divide(vocabulary.mapped, vocabulary.total), 0) AS mapping_rate",
        )
    )


def cohort_summary(cleaned: DataFrame, companies: DataFrame) -> DataFrame:
    """Count facts (total, by period type and by form) and companies (total and by sector)."""
    fact_breakdowns = {
        "facts": "''",
        "facts_by_period_type": "period_type",
        "facts_by_form": "form",
    }
    company_breakdowns = {"companies": "''", "companies_by_sector": "sector"}
    return union_by_name(
        with_breakdowns(df, breakdowns)
        .groupBy("breakdown", "group_name")
        .agg(*alias_columns(row_count="count(*)"))
        for df, breakdowns in (
            (cleaned, fact_breakdowns),
            (companies, company_breakdowns),
        )
    )


def build_filings_model(
    cleaned: DataFrame, submissions: DataFrame
) -> dict[str, DataFrame]:
    """Build the company, filing and concept dimensions and a fact table with ``company_id``."""
    numbered_df = with_serial_id(submissions, "company_id", "response_seq")
    companies_df = stage(numbered_df.drop("response_seq", "recent"))
    company_ids_df = companies_df.select("cik", "company_id")
    filings_df = get_recent_filings(submissions).where("accession_number IS NOT NULL")
    deduplicated_df = first_per_key(
        filings_df, ["accession_number"], ["cik", "filing_no"]
    )
    return {
        "dim_company": companies_df,
        "dim_filing": lookup(
            deduplicated_df.drop("company_name", "sic"), company_ids_df, ["cik"]
        ),
        "dim_concept": build_concept_map(cleaned.sparkSession),
        "fact_filings": lookup(cleaned, company_ids_df, ["cik"]),
    }


def run_filing_cohort(
    facts: DataFrame, responses: DataFrame, output: str
) -> TableStore:
    """Write cleaned facts and the star schema as CSV, and KPIs and quality gate results as JSON."""
    spark = facts.sparkSession
    with JobRun(spark, "filing_cohort", output) as run:
        cleaned_df = clean_facts(facts)
        submissions_df = stage(parse_company_submissions(responses))
        kpi_builders = {
            "kpis/company_metrics": latest_metrics,
            "kpis/cohort_benchmarks": benchmarks,
            "kpis/concept_coverage": coverage,
            "kpis/cohort_summary": lambda df: cohort_summary(df, submissions_df),
        }
        run_concurrently(
            spark,
            [
                lambda: run.record(
                    responses=count_outcomes(responses, [SUBMISSIONS.name])
                ),
                lambda: run.store.write("cleaned_facts", cleaned_df, "csv"),
                lambda: run.store.write_all(
                    build_filings_model(cleaned_df, submissions_df), "csv"
                ),
                lambda: run.store.write_derived(cleaned_df, kpi_builders, "json"),
                lambda: run.record_gates(evaluate_filing_gates(cleaned_df)),
            ],
        )
    return run.store
