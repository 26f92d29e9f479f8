"""Valuation multiples and turnover ratios from annual reports and share prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.domains.financials.facts import METRIC_CONCEPTS, clean_facts
from starloom.domains.financials.profiles import get_current_tickers
from starloom.domains.financials.ratios import CONCEPT_SYNONYMS
from starloom.domains.markets.fx import CURRENCY_CODE_PATTERN
from starloom.functions.expressions import alias_columns, sql_in
from starloom.functions.numbers import divide_if_positive
from starloom.functions.parsing import matches
from starloom.functions.text import invert_mapping
from starloom.operators.joins import lookup
from starloom.operators.selection import last_per_key
from starloom.session import stage

# Concepts that map to each metric.
VALUATION_CONCEPTS = {
    "revenue": METRIC_CONCEPTS["revenue"],
    "cost_of_revenue": METRIC_CONCEPTS["cost_of_revenue"],
    "operating_income": METRIC_CONCEPTS["operating_income"],
    "net_income": METRIC_CONCEPTS["net_income"],
    "assets": METRIC_CONCEPTS["assets"],
    "equity": METRIC_CONCEPTS["equity"],
    "cash": METRIC_CONCEPTS["cash"],
    "debt": CONCEPT_SYNONYMS["debt"],
    "inventory": CONCEPT_SYNONYMS["inventory"],
}
SHARES_OUTSTANDING = "EntityCommonStockSharesOutstanding"
PRICE_CURRENCY = "USD"


def build_annual_statements(facts: DataFrame) -> DataFrame:
    """Return metrics per company, year end and currency, using the latest restated values.

    ``fiscal_year`` comes from the first filing that reported the year.
    """
    return (
        clean_facts(facts)
        .where("period_type IN ('annual', 'instant')")
        .where(sql_in("concept", invert_mapping(VALUATION_CONCEPTS)))
        .where(matches(F.col("unit"), CURRENCY_CODE_PATTERN))
        .groupBy("cik", *alias_columns(period_end="end_date", currency="upper(unit)"))
        .agg(
            *alias_columns(
                annual_facts="count_if(period_type = 'annual')",
                fiscal_year="min(fiscal_year) FILTER (WHERE period_type = 'annual')",
                **{
                    name: "max_by(fact_value, struct(filed, fact_seq))"
                    f" FILTER (WHERE {sql_in('concept', concepts)})"
                    for name, concepts in VALUATION_CONCEPTS.items()
                },
            )
        )
        .where("annual_facts > 0")
    )


def get_latest_statements(facts: DataFrame) -> DataFrame:
    """Return each company's latest annual statement, in the currency with the most annual facts."""
    order_by = ["period_end", "annual_facts", "currency"]
    return last_per_key(build_annual_statements(facts), ["cik"], order_by).drop(
        "annual_facts"
    )


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest positive close, unadjusted as valuation needs the traded price."""
    latest_bar = "max(struct(trade_date, bar_seq, close_price))"
    bars_by_ticker = bars.where("close_price > 0").groupBy("ticker")
    return bars_by_ticker.agg(
        *alias_columns(
            price_date=f"{latest_bar}.trade_date", price=f"{latest_bar}.close_price"
        )
    )


def compute_valuation_multiples(facts: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute multiples for each company with an annual report, using filings as of its last close.

    Prices are in USD and financials are not converted, so multiples are null for companies that
    report in other currencies. Turnover ratios do not require a price; if a company has none, all
    of its filings are used. Missing debt or cash is treated as zero in the enterprise value.
    """
    quotes = stage(
        lookup(get_current_tickers(facts), get_latest_closes(bars), ["ticker"])
    )
    facts_with_price_date = lookup(facts, quotes.select("cik", "price_date"), ["cik"])
    as_of_facts = facts_with_price_date.where(
        "price_date IS NULL OR ifnull(filed, end_date) <= price_date"
    )
    shares = (
        as_of_facts.where(f"concept = '{SHARES_OUTSTANDING}' AND fact_value > 0")
        .groupBy("cik")
        .agg(
            *alias_columns(
                shares="max_by(fact_value, struct(end_date, filed, fact_seq))"
            )
        )
    )
    companies = (
        get_latest_statements(as_of_facts)
        .join(shares, "cik", "left")
        .join(quotes, "cik", "left")
    )
    equity_value = f"if(currency = '{PRICE_CURRENCY}', price * shares, NULL)"
    enterprise_value = f"{equity_value} + ifnull(debt, 0) - ifnull(cash, 0)"
    return companies.select(
        "cik",
        "ticker",
        "period_end",
        "currency",
        "price_date",
        "price",
        *alias_columns(
            market_cap="price * shares",
            enterprise_value=enterprise_value,
            price_to_earnings=divide_if_positive(equity_value, "net_income"),
            price_to_book=divide_if_positive(equity_value, "equity"),
            price_to_sales=divide_if_positive(equity_value, "revenue"),
            ev_to_revenue=divide_if_positive(enterprise_value, "revenue"),
            ev_to_operating_income=divide_if_positive(
                enterprise_value, "operating_income"
            ),
            asset_turnover=divide_if_positive("revenue", "assets"),
            equity_turnover=divide_if_positive("revenue", "equity"),
            inventory_turnover=divide_if_positive("cost_of_revenue", "inventory"),
            days_of_inventory=divide_if_positive("365 * inventory", "cost_of_revenue"),
        ),
    )
