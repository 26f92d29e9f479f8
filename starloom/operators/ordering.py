"""Sequential IDs, running aggregates and ranks without sorting a table or group in a single task.

Each function splits the sort order into ranges, counts the rows in each range, and converts those
counts into cumulative offsets. The ranges are then numbered independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns
from starloom.operators.joins import lookup
from starloom.operators.selection import Order
from starloom.session import stage

# A block spans 2^15 consecutive landing positions, and a zone spans 2^20 consecutive blocks.
BLOCK_BITS = 15
ZONE_BITS = 20


def _preceding_rows_window(groups: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def exclusive_running_sum(value_col: str, groups: Sequence[str], order: str) -> Column:
    """Sum ``value_col`` over the preceding rows of a group. Use only for groups of bounded size."""
    return F.zeroifnull(F.sum(value_col).over(_preceding_rows_window(groups, [order])))


def with_serial_id(
    df: DataFrame, id_col: str, position_col: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Prepend a column of consecutive IDs starting at 1.

    Rows are ordered by the non-null integer ``position_col``, then by ``tiebreakers``. If many
    rows share a position, use ``with_record_id`` instead.
    """
    blocks_df = df.withColumn(
        "_block", F.expr(f"ifnull(shiftright({position_col}, {BLOCK_BITS}), 0)")
    )
    block_counts_df = (
        blocks_df.groupBy("_block")
        .count()
        .withColumn("_zone", F.shiftright("_block", ZONE_BITS))
    )
    zone_offsets_df = (
        block_counts_df.groupBy("_zone")
        .agg(F.sum("count").alias("count"))
        .select(
            "_zone", exclusive_running_sum("count", [], "_zone").alias("_before_zone")
        )
    )
    block_offsets_df = (
        block_counts_df.withColumn(
            "_before_block", exclusive_running_sum("count", ["_zone"], "_block")
        )
        .join(zone_offsets_df, "_zone", "left")
        .selectExpr("_block", "_before_zone + _before_block AS _offset")
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy(position_col, *tiebreakers)
    )
    return (
        blocks_df.withColumn("_in_block", block_row_number)
        .join(block_offsets_df, "_block", "left")
        .select(F.expr("_offset + _in_block").alias(id_col), "*")
        .drop("_block", "_offset", "_in_block")
    )


def with_record_id(
    df: DataFrame, id_col: str, parent_col: str, index_col: str
) -> DataFrame:
    """Assign consecutive IDs from 1 to exploded array elements, by parent and 0-based index.

    ``df`` must contain every element of each array. Only the array lengths are sorted and summed,
    never the records themselves.
    """
    lengths_df = df.groupBy(parent_col).agg(*alias_columns(_length="count(*)"))
    offsets_df = with_running_aggregates(
        lengths_df, [], [parent_col], {"_offset": "_length"}
    )
    joined_df = df.join(offsets_df, parent_col)
    return joined_df.select(
        F.expr(f"_offset + {index_col} + 1").alias(id_col), *df.columns
    )


def with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Assign consecutive IDs from 1 to unordered rows without shuffling them.

    Staging materializes each row's partition and position, so a task retry cannot change its ID.
    """
    staged_df = stage(df.withColumn("_id", F.monotonically_increasing_id()))
    # These IDs hold the partition ID in the upper bits and a 0-based counter in the lower 33.
    tagged_df = staged_df.withColumn("_task", F.shiftright("_id", 33))
    # With one row per partition, the counts are small enough to sort in one task and broadcast.
    counts_df = tagged_df.groupBy("_task").count()
    offsets_df = counts_df.select(
        "_task", exclusive_running_sum("count", [], "_task").alias("_offset")
    )
    return (
        tagged_df.join(F.broadcast(offsets_df), "_task")
        .select(F.expr("_offset + _id - shiftleft(_task, 33) + 1").alias(id_col), "*")
        .drop("_id", "_task", "_offset")
    )


def with_running_aggregates(
    df: DataFrame,
    groups: Sequence[str],
    order: Order,
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each group, for groups of any size.

    ``sums`` and ``maxima`` map output names to input columns. The current row is excluded, so a
    group's first row gets 0 for sums and null for maxima.
    """
    agg_exprs = {name: F.sum(column) for name, column in sums.items()}
    agg_exprs |= {name: F.max(column) for name, column in (maxima or {}).items()}
    range_keys = [*groups, "_range"]
    # Range boundaries come from sampling, so stage the rows to fix them before aggregating.
    partitioned_df = stage(
        df.repartitionByRange(*groups, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    preceding_ranges = _preceding_rows_window(groups, ["_range"])
    prefix_aggs_df = partitioned_df.groupBy(*range_keys).agg(
        *(
            (F.sum if name in sums else F.max)(expr)
            .over(preceding_ranges)
            .alias(f"_carried_{name}")
            for name, expr in agg_exprs.items()
        )
    )
    preceding_rows = _preceding_rows_window(range_keys, order)
    local_aggs = {name: expr.over(preceding_rows) for name, expr in agg_exprs.items()}
    combined_aggs = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}") for name in sums
    }
    combined_aggs |= {
        name: F.greatest(name, f"_carried_{name}") for name in maxima or {}
    }
    return (
        lookup(partitioned_df.withColumns(local_aggs), prefix_aggs_df, range_keys)
        .withColumns(combined_aggs)
        .select(*df.columns, *agg_exprs)
    )


def with_ordinal_ranks(
    df: DataFrame, key: str, measures: Mapping[str, str]
) -> DataFrame:
    """Add a 1-based ordinal rank column for each named measure, in descending order.

    Ties are broken by ascending ``key``, which must be unique. A null measure gets a null rank.
    All rankings share one range-partitioned sort.
    """
    sort_exprs = {
        f"_{name}": f"if(_board = '{name}', {sql}, NULL)"
        for name, sql in measures.items()
    }
    exploded_df = df.select(
        "*", *alias_columns(_board=f"explode({literal(list(measures))})", _one="1")
    )
    exploded_df = exploded_df.select("*", *alias_columns(**sort_exprs))
    offsets_df = with_running_aggregates(
        exploded_df, ["_board"], [*map(F.desc, sort_exprs), key], {"_ahead": "_one"}
    )
    rank_exprs = {
        name: f"int(max(nvl2(_{name}, _ahead + 1, NULL)))" for name in measures
    }
    return offsets_df.groupBy(*df.columns).agg(*alias_columns(**rank_exprs))


def with_rank(
    df: DataFrame,
    rank_col: str,
    value_col: str,
    groups: Sequence[str] = (),
    ties: Literal["min", "dense", "average"] = "min",
) -> DataFrame:
    """Rank ``value_col`` in descending order within each group. A null value gets a null rank.

    Tied rows share their lowest position (``min``), a rank without gaps (``dense``) or the mean
    of their positions (``average``). Only distinct values are sorted, so ties cause no skew.
    ``df`` is read twice, so stage it first if it is expensive to compute.
    """
    weight_sql = "1L" if ties == "dense" else "count(*)"
    increment_sql = "(_weight + 1) / 2" if ties == "average" else "1"
    weights_df = (
        df.where(F.isnotnull(value_col))
        .groupBy(*groups, value_col)
        .agg(*alias_columns(_weight=weight_sql))
    )
    offsets_df = with_running_aggregates(
        weights_df, groups, [F.desc(value_col)], sums={"_ahead": "_weight"}
    )
    ranks_df = offsets_df.select(
        *groups, value_col, F.expr(f"_ahead + {increment_sql}").alias(rank_col)
    )
    return lookup(df, ranks_df, [*groups, value_col])
