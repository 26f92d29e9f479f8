"""Composable SQL expression strings for aggregation, exact rounding and binning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from starloom.functions.expressions import literal


def total(value: str) -> str:
    """Sum in the input type to keep monetary amounts exact, then cast to double; 0 if empty."""
    return f"double(coalesce(sum({value}), 0))"


def mean(value: str) -> str:
    """Return the mean as a double. Spark's ``avg`` would round a decimal to a limited scale."""
    return f"try_divide(double(sum({value})), count({value}))"


def share(condition: str) -> str:
    """Return the fraction of rows for which ``condition`` is true; null if there are no rows."""
    return f"try_divide(count_if({condition}), count(*))"


def percent(numerator: str, denominator: str) -> str:
    """Return ``100 * numerator / denominator``; null if the denominator is zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def divide_if_positive(numerator: str, denominator: str) -> str:
    """Divide if the denominator (such as earnings or equity) is positive; otherwise return null."""
    return f"if({denominator} > 0, ({numerator}) / ({denominator}), NULL)"


def rounded_quotient(dividend: str, divisor: str, places: int) -> str:
    """Divide two positive integers or decimals with half-even rounding, returning a double.

    The remainder determines the last digit, to avoid double rounding of a computed quotient.
    """
    scaled = f"(({dividend}) * {10**places})"
    quotient = f"({scaled} div ({divisor}))"
    midpoint_diff = f"(2 * ({scaled} % ({divisor})) - ({divisor}))"
    carry = f"int({midpoint_diff} > 0 OR ({midpoint_diff} = 0 AND {quotient} % 2 = 1))"
    return f"(({quotient} + {carry}) / {10**places}D)"


def bin_index(value: str, edges: Sequence[float]) -> str:
    """Return the 0-based bin with lower edge < value <= upper edge; null outside all bins."""
    cases = (
        f"WHEN {value} > {lower} AND {value} <= {upper} THEN {index}"
        for index, (lower, upper) in enumerate(pairwise(edges))
    )
    return f"CASE {' '.join(cases)} END"


def assign_tier(value: str, thresholds: Mapping[str, float], default: str) -> str:
    """Return the first label where value >= threshold, else ``default``; null for null input."""
    cases = (
        f"WHEN {value} >= {threshold} THEN {literal(label)}"
        for label, threshold in thresholds.items()
    )
    return (
        f"CASE {' '.join(cases)} WHEN {value} IS NOT NULL THEN {literal(default)} END"
    )
