"""Minimum value over the intervals that cover each point, computed without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_covering_value(
    intervals_df: DataFrame, keys: Sequence[str], start: str, stop: str, value_col: str
) -> DataFrame:
    """Return the minimum value per key and ``slot`` over intervals with start <= slot < stop.

    Slots are non-negative integers. As in a segment tree, an interval is covered by its first and
    last aligned block of each power-of-two size. Blocks are aggregated before they are exploded
    into slots, so the cost is O((intervals + slots) * log(length)) regardless of overlap.
    """
    first_block_sql = f"shiftright({start} - 1, level) + 1"
    last_block_sql = f"shiftright({stop}, level) - 1"
    slots_sql = "sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)"
    return (
        intervals_df.where(f"{start} < {stop}")
        .selectExpr(
            "*", f"explode(sequence(0, length(bin({stop} - {start})) - 1)) AS level"
        )
        .where(f"{first_block_sql} <= {last_block_sql}")
        .selectExpr(
            "*", f"explode(array({first_block_sql}, {last_block_sql})) AS block"
        )
        .groupBy(*keys, "level", "block")
        .agg(F.min(value_col).alias(value_col))
        .selectExpr(*keys, value_col, f"explode({slots_sql}) AS slot")
        .groupBy(*keys, "slot")
        .agg(F.min(value_col).alias(value_col))
    )
