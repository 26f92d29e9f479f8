"""Parse raw API responses into company facts, recent filings and ticker lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns, sql_in
from starloom.functions.parsing import to_date
from starloom.operators.joins import lookup
from starloom.operators.reshape import explode_zipped_arrays
from starloom.plans.runs import JobRun
from starloom.session import run_concurrently
from starloom.sources.responses import Feed, count_outcomes
from starloom.sources.store import TableStore

COMPANY_FACTS = Feed(
    "company_facts",
    """entityName string,
    facts map<string, map<string, struct<units map<string, array<struct<
        start string, end string, val double, accn string, fy int, fp string, form string,
        filed string>>>>>>""",
)
SUBMISSIONS = Feed(
    "submissions",
    """name string, sic string, sicDescription string, stateOfIncorporation string,
    filings struct<recent struct<
        accessionNumber array<string>, form array<string>, filingDate array<string>,
        reportDate array<string>, primaryDocument array<string>>>""",
)
TICKERS = Feed(
    "tickers", "map<string, struct<cik_str bigint, ticker string, title string>>"
)

TAXONOMIES = ("us-gaap", "dei")
REPORT_FORMS = ("10-K", "10-Q", "8-K")
MAX_RECENT_FILINGS = 50
FACTS_TABLE = "company_facts"


def ticker_directory(responses: DataFrame) -> DataFrame:
    """Return distinct tickers with their zero-padded ten-digit CIK and company title."""
    return (
        TICKERS.records(responses, "map_values(body)")
        .select("record.*")
        .where("cik_str IS NOT NULL")
        .selectExpr("format_string('%010d', cik_str) AS cik", "ticker", "title")
        .distinct()
    )


def flatten_company_facts(responses: DataFrame) -> DataFrame:
    """Flatten each company's latest response into one row per observation.

    Companies with multiple tickers are assigned the first in alphabetical order.
    """
    tickers_df = (
        ticker_directory(responses)
        .groupBy("cik")
        .agg(*alias_columns(ticker="min(ticker)"))
    )
    companies_df = COMPANY_FACTS.latest(responses).selectExpr(
        "request_key AS cik",
        "ifnull(body.entityName, 'Unknown') AS entity_name",
        "body.facts",
    )
    return (
        lookup(companies_df, tickers_df, ["cik"])
        .selectExpr("*", "explode(facts) AS (taxonomy, concepts)")
        .where(sql_in("taxonomy", TAXONOMIES))
        .selectExpr("*", "explode(concepts) AS (concept, reported)")
        .selectExpr("*", "explode(reported.units) AS (unit, observations)")
        .selectExpr("*", "posexplode(observations) AS (position, observed)")
        .select(
            "cik",
            "taxonomy",
            "concept",
            "unit",
            *alias_columns(
                obs_no="position + 1",
                entity_name="entity_name",
                ticker="ticker",
                fact_value="observed.val",
                fiscal_year="observed.fy",
                fiscal_period="observed.fp",
                form="observed.form",
                filed=to_date("observed.filed"),
                start_date=to_date("observed.start"),
                end_date=to_date("observed.`end`"),
                accession_number="observed.accn",
            ),
        )
    )


def extract_company_facts(
    responses: DataFrame, output: str, refresh: bool = False
) -> TableStore:
    """Write flattened facts as Parquet, reusing a complete extract unless ``refresh`` is set."""
    spark = responses.sparkSession
    feed_names = [COMPANY_FACTS.name, TICKERS.name]
    with JobRun(spark, "company_facts", output) as run:
        reuse_existing = not refresh and FACTS_TABLE in run.store
        run.record(reused=reuse_existing)
        if not reuse_existing:
            run_concurrently(
                spark,
                [
                    lambda: run.record(responses=count_outcomes(responses, feed_names)),
                    lambda: run.store.write(
                        FACTS_TABLE, flatten_company_facts(responses)
                    ),
                ],
            )
    return run.store


def parse_company_submissions(responses: DataFrame) -> DataFrame:
    """Return each company's attributes and its ``recent`` struct of parallel filing arrays."""
    return SUBMISSIONS.latest(responses).selectExpr(
        "response_seq",
        "request_key AS cik",
        "body.name AS company_name",
        "body.sic",
        "body.sicDescription AS sector",
        "body.stateOfIncorporation AS state",
        "body.filings.recent",
    )


def get_recent_filings(
    submissions: DataFrame, max_filings: int = MAX_RECENT_FILINGS
) -> DataFrame:
    """Return the 10-K, 10-Q and 8-K reports among each company's latest ``max_filings`` filings."""
    array_exprs = {
        "form": f"slice(recent.form, 1, {max_filings})",
        "accession_number": "recent.accessionNumber",
        "filing_date": "recent.filingDate",
        "report_date": "recent.reportDate",
        "primary_document": "recent.primaryDocument",
    }
    return (
        explode_zipped_arrays(submissions, array_exprs, "filing_no")
        .where(F.col("form").isin(*REPORT_FORMS))
        .withColumns({name: to_date(name) for name in ("filing_date", "report_date")})
        .select("cik", "filing_no", *array_exprs, "company_name", "sic")
    )
