"""Filtering and cleaning of reported financial facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.expressions import alias_columns, sql_in
from starloom.functions.keys import record_hash
from starloom.functions.text import decode, invert_mapping
from starloom.operators.reshape import constant_table

# Maps each financial statement to its canonical metrics, and each metric to its XBRL concepts.
STATEMENTS = {
    "Income Statement": {
        "revenue": (
            "Revenues",
            "RevenueFromContractWithCustomerExcludingAssessedTax",
            "SalesRevenueNet",
            "RevenuesNetOfInterestExpense",
        ),
        "cost_of_revenue": (
            "CostOfGoodsAndServicesSold",
            "CostOfRevenue",
            "CostOfGoodsSold",
        ),
        "gross_profit": ("GrossProfit",),
        "operating_income": ("OperatingIncomeLoss", "OperatingIncome"),
        "net_income": ("NetIncomeLoss", "NetIncome", "ProfitLoss"),
        "eps": ("EarningsPerShareDiluted", "EarningsPerShareBasic"),
    },
    "Balance Sheet": {
        "assets": ("Assets",),
        "liabilities": ("Liabilities",),
        "equity": (
            "StockholdersEquity",
            "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest",
        ),
        "cash": ("CashAndCashEquivalentsAtCarryingValue", "Cash"),
        "current_assets": ("AssetsCurrent",),
        "current_liabilities": ("LiabilitiesCurrent",),
    },
    "Cash Flow": {
        "operating_cash_flow": ("NetCashProvidedByUsedInOperatingActivities",),
        "investing_cash_flow": ("NetCashProvidedByUsedInInvestingActivities",),
        "financing_cash_flow": ("NetCashProvidedByUsedInFinancingActivities",),
        "capex": ("PaymentsToAcquirePropertyPlantAndEquipment",),
    },
}
METRIC_CONCEPTS = {
    metric: concepts
    for metrics in STATEMENTS.values()
    for metric, concepts in metrics.items()
}

# Annual and quarterly reports and their amendments.
PERIODIC_FORMS = ("10-K", "10-Q", "10-K/A", "10-Q/A")
PERIOD_TYPES = ("instant", "quarterly", "annual", "multi-year")
PERIOD_TYPE = """
    CASE WHEN start_date IS NULL THEN 'instant'
         WHEN datediff(end_date, start_date) < 100 THEN 'quarterly'
         WHEN datediff(end_date, start_date) < 400 THEN 'annual'
         ELSE 'multi-year' END"""


def clean_facts(facts: DataFrame) -> DataFrame:
    """Filter to US GAAP facts with a value and end date; add period type, metric and fact ID."""
    return facts.where(
        "taxonomy = 'us-gaap' AND fact_value IS NOT NULL AND end_date IS NOT NULL"
    ).select(
        "*",
        *alias_columns(
            period_type=PERIOD_TYPE,
            metric=decode("concept", invert_mapping(METRIC_CONCEPTS)),
            fact_id=record_hash("cik", "concept", "end_date", "accession_number"),
        ),
    )


def filter_periodic_facts(facts: DataFrame) -> DataFrame:
    """Filter to facts from annual and quarterly reports, including amendments."""
    return facts.where(sql_in("form", PERIODIC_FORMS))


def build_concept_map(spark: SparkSession) -> DataFrame:
    """Return every mapped concept with its canonical metric and statement."""
    rows = (
        {"concept": concept, "metric": metric, "statement": statement}
        for statement, metrics in STATEMENTS.items()
        for concept, metric in invert_mapping(metrics).items()
    )
    return constant_table(
        spark, rows, "concept string, metric string, statement string"
    )
