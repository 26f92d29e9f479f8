"""Exchange rates and currency conversion.

The primary provider uses EUR as its base currency, so any two of its quotes give a cross rate.
The fallback provider quotes pairs directly; its quotes are never inverted or chained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns, sql_in
from starloom.functions.parsing import matches
from starloom.operators.reshape import constant_table
from starloom.operators.selection import priority_union
from starloom.plans.runs import JobRun
from starloom.sources.store import TableStore

PIVOT_CURRENCY = "EUR"
CURRENCY_CODE_PATTERN = "[A-Za-z]{3}"
CURRENCY_PAIR_KEY = ("from_currency", "to_currency")


def get_latest_quotes(rates: DataFrame) -> DataFrame:
    """Return the latest quote per provider and currency pair, breaking ties by highest rate.

    If that rate is null or zero, the pair is dropped rather than falling back to an older quote.
    """
    pair_columns = alias_columns(
        from_currency="upper(base_currency)", to_currency="upper(quote_currency)"
    )
    return (
        rates.groupBy("provider", *pair_columns)
        .agg(*alias_columns(rate="max(struct(rate_date, rate)).rate"))
        .where("rate != 0")
    )


def compute_cross_rates(
    rates: DataFrame, targets: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest rate and its source per pair, optionally only for rates into ``targets``."""
    quotes = get_latest_quotes(rates)
    pivot_quotes = quotes.where(
        f"provider = 'primary' AND from_currency = '{PIVOT_CURRENCY}' AND to_currency != '{PIVOT_CURRENCY}'"
    ).select(*CURRENCY_PAIR_KEY, "rate")
    identity_quote = {
        "from_currency": PIVOT_CURRENCY,
        "to_currency": PIVOT_CURRENCY,
        "rate": 1.0,
    }
    legs = pivot_quotes.union(
        constant_table(
            rates.sparkSession, [identity_quote], pivot_quotes.schema.toDDL()
        )
    )
    # Triangulate with a self-join. Each side has one row per currency, regardless of input size.
    primary = (
        legs.toDF("anchor", "from_currency", "from_quote")
        .join(legs.toDF("anchor", "to_currency", "to_quote"), "anchor")
        .select(
            *CURRENCY_PAIR_KEY,
            *alias_columns(rate="to_quote / from_quote", rate_source="'primary'"),
        )
    )
    fallback = quotes.where("provider = 'fallback'").withColumnRenamed(
        "provider", "rate_source"
    )
    cross_rates = priority_union([primary, fallback], CURRENCY_PAIR_KEY, []).where(
        "from_currency != to_currency"
    )
    return (
        cross_rates
        if targets is None
        else cross_rates.where(sql_in("to_currency", targets))
    )


def convert_amounts(
    amounts: DataFrame,
    amount_col: str,
    currency_col: str,
    rates: DataFrame,
    targets: Sequence[str],
) -> DataFrame:
    """Convert amounts with a three-letter currency code (case-insensitive) to each target currency.

    Rows with no matching rate are kept, with a null ``rate`` and ``converted_amount``.
    """
    targets = list(dict.fromkeys(target.upper() for target in targets))
    # Three-letter codes allow at most 17,576 rates per target, which bounds the broadcast size.
    cross_rates = compute_cross_rates(rates, targets).where(
        matches(F.col("from_currency"), CURRENCY_CODE_PATTERN)
    )
    amounts_by_target = amounts.where(
        matches(F.col(currency_col), CURRENCY_CODE_PATTERN)
    ).select(
        "*",
        *alias_columns(
            to_currency=f"explode({literal(targets)})",
            from_currency=F.upper(currency_col),
        ),
    )
    return (
        amounts_by_target.join(
            F.broadcast(cross_rates), list(CURRENCY_PAIR_KEY), "left"
        )
        .withColumns(
            {
                "rate": F.expr("if(from_currency = to_currency, 1, rate)"),
                "rate_source": F.expr(
                    "if(from_currency = to_currency, 'identity', rate_source)"
                ),
            }
        )
        .withColumn("converted_amount", F.bround(F.col(amount_col) * F.col("rate"), 4))
    )


def run_conversion(
    facts: DataFrame,
    rates: DataFrame,
    output: str,
    targets: Sequence[str] = ("USD", "EUR"),
) -> TableStore:
    """Write reported amounts in the target currencies; rows with no rate go to a separate table."""
    with JobRun(facts.sparkSession, "fx_conversion", output) as run:
        amounts = facts.where("fact_value IS NOT NULL")
        conversions = convert_amounts(amounts, "fact_value", "unit", rates, targets)
        base_columns = ["fact_seq", "to_currency", "from_currency", "fact_value"]
        result_columns = ["rate", "rate_source", "converted_amount"]
        converted = conversions.where("rate IS NOT NULL").select(
            *base_columns, *result_columns
        )
        unmatched = conversions.where("rate IS NULL").select(*base_columns)
        run.store.write_all(
            {"converted_amounts": converted, "missing_rates": unmatched}
        )
    return run.store
