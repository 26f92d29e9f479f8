"""Working capital efficiency and payout metrics from annual statements and filing notes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.domains.financials.valuation import build_annual_statements
from starloom.functions.expressions import alias_columns, sql_in
from starloom.functions.numbers import divide_if_positive
from starloom.operators.selection import last_per_key

REPORT_KEY = ("cik", "fiscal_year", "currency")
NOTE_ITEMS = ("receivables", "payables", "depreciation", "dividends")
MEASURES = {
    "receivables_turnover": divide_if_positive("revenue", "receivables"),
    "payables_turnover": divide_if_positive("cost_of_revenue", "payables"),
    "cash_conversion_days": (
        f"{divide_if_positive('365 * receivables', 'revenue')}"
        f" + {divide_if_positive('365 * (inventory - payables)', 'cost_of_revenue')}"
    ),
    "ebitda": "operating_income + depreciation",
    "payout_ratio": divide_if_positive("dividends", "net_income"),
}


def compute_efficiency_ratios(facts: DataFrame, notes: DataFrame) -> DataFrame:
    """Compute ``MEASURES`` per company, fiscal year and currency, dropping rows where all are null.

    Each note item uses its latest non-null amount and joins only to same-currency statements.
    """
    amount_exprs = {
        item: f"max_by(amount, note_seq) FILTER (WHERE item = '{item}')"
        for item in NOTE_ITEMS
    }
    note_amounts_df = (
        notes.where(f"amount IS NOT NULL AND {sql_in('item', NOTE_ITEMS)}")
        .groupBy("cik", "fiscal_year", *alias_columns(currency="upper(unit)"))
        .agg(*alias_columns(**amount_exprs))
    )
    # Deduplicate: a company's first filing also reports the prior year under the same fiscal year.
    statements_df = last_per_key(
        build_annual_statements(facts), REPORT_KEY, ["period_end"]
    )
    return (
        statements_df.join(note_amounts_df, list(REPORT_KEY))
        .select(*REPORT_KEY, "period_end", *alias_columns(**MEASURES))
        .where(f"coalesce({', '.join(MEASURES)}) IS NOT NULL")
    )
