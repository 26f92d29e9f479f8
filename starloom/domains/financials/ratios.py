"""Profitability, liquidity, leverage and capital measures per company and fiscal period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.domains.financials.facts import METRIC_CONCEPTS
from starloom.functions.expressions import literal, alias_columns, sql_in
from starloom.functions.numbers import divide_if_positive, percent
from starloom.functions.text import invert_mapping
from starloom.operators.reshape import unpivot_records

# Concepts that map to each quantity. The first reported value is used, regardless of tuple order.
CONCEPT_SYNONYMS = {
    "revenue": (
        "Revenues",
        "RevenueFromContractWithCustomerExcludingAssessedTax",
        "SalesRevenueNet",
        "RevenueNet",
    ),
    "gross_profit": ("GrossProfit",),
    "operating_income": ("OperatingIncomeLoss", "OperatingExpenses"),
    "net_income": ("NetIncomeLoss", "ProfitLoss"),
    "assets": ("Assets",),
    "current_assets": ("AssetsCurrent",),
    "inventory": ("InventoryNet",),
    "cash": METRIC_CONCEPTS["cash"],
    "current_liabilities": ("LiabilitiesCurrent",),
    "debt": ("DebtLongtermAndShorttermCombinedAmount", "LongTermDebt"),
    "equity": METRIC_CONCEPTS["equity"],
}

RATIOS = {
    "gross_margin": percent("gross_profit", "revenue"),
    "operating_margin": percent("operating_income", "revenue"),
    "net_margin": percent("net_income", "revenue"),
    "roa": percent("net_income", "assets"),
    "roe": percent("net_income", "equity"),
    "debt_to_assets": percent("debt", "assets"),
    "equity_ratio": percent("equity", "assets"),
    "debt_to_equity": "debt / equity",
    "current_ratio": "current_assets / current_liabilities",
    "quick_ratio": "(current_assets - inventory) / current_liabilities",
    "cash_ratio": "cash / current_liabilities",
}

CAPITAL_QUANTITIES = {
    "assets": METRIC_CONCEPTS["assets"],
    "current_assets": METRIC_CONCEPTS["current_assets"],
    "current_liabilities": METRIC_CONCEPTS["current_liabilities"],
    "equity": METRIC_CONCEPTS["equity"],
    "operating_income": METRIC_CONCEPTS["operating_income"],
    "operating_cash_flow": METRIC_CONCEPTS["operating_cash_flow"],
    "capex": METRIC_CONCEPTS["capex"],
    "debt": CONCEPT_SYNONYMS["debt"],
    "long_term_debt": ("LongTermDebt", "LongTermDebtNoncurrent"),
}
CAPITAL_MEASURES = {
    "working_capital": "current_assets - current_liabilities",
    "invested_capital": "debt + equity",
    "free_cash_flow": "operating_cash_flow - capex",
    "long_term_debt_ratio": divide_if_positive("100 * long_term_debt", "assets"),
    "roic": divide_if_positive("100 * operating_income", "debt + equity"),
}


def compute_period_ratios(
    periodic_facts: DataFrame,
    company: str = "cik",
    synonyms: Mapping[str, Sequence[str]] = CONCEPT_SYNONYMS,
) -> DataFrame:
    """Compute ``RATIOS`` per company and fiscal period, dropping rows where all are null.

    A quantity reported as zero is treated as missing, so ratios that depend on it are null.
    """
    return _compute_period_measures(
        periodic_facts, company, synonyms, RATIOS, quantity="nullif({}, 0)"
    )


def compute_capital_measures(
    periodic_facts: DataFrame, company: str = "cik"
) -> DataFrame:
    """Compute ``CAPITAL_MEASURES`` per company and fiscal period, dropping rows where all are null.

    Zero is treated as a valid value. ROIC is pre-tax and is not annualized.
    """
    return _compute_period_measures(
        periodic_facts, company, CAPITAL_QUANTITIES, CAPITAL_MEASURES
    )


def compute_ratio_coverage(ratios: DataFrame) -> DataFrame:
    """Return the count and percentage of non-null rows for each ratio, identified by ``item``."""
    return ratios.select(
        unpivot_records(
            {
                "item": literal(name),
                "row_count": f"count({name})",
                "coverage_pct": f"ifnull({percent(f'count({name})', 'count(*)')}, 0)",
            }
            for name in RATIOS
        )
    )


def _compute_period_measures(
    periodic_facts: DataFrame,
    company: str,
    synonyms: Mapping[str, Sequence[str]],
    measures: Mapping[str, str],
    quantity: str = "{}",
) -> DataFrame:
    """Compute measures per company and period from the first reported value of each quantity."""
    group_keys = [company, "fiscal_year", "fiscal_period"]
    agg_template = quantity.format("min_by(fact_value, fact_seq) FILTER (WHERE {})")
    agg_exprs = {
        name: agg_template.format(sql_in("concept", concepts))
        for name, concepts in synonyms.items()
    }
    return (
        periodic_facts.where("fiscal_year IS NOT NULL AND fact_value IS NOT NULL")
        .where(sql_in("concept", invert_mapping(synonyms)))
        .groupBy(*group_keys)
        .agg(*alias_columns(**agg_exprs))
        .select(*group_keys, *alias_columns(**measures))
        .where(f"coalesce({', '.join(measures)}) IS NOT NULL")
    )
