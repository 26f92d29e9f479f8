"""Order-based row selection: deduplication by key, global top-N and top-N per group.

DataFrames have no inherent row order, so each selection takes an explicit sort order. End it with
a unique column as a tiebreaker to get deterministic results.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]

# Up to this value Spark applies the per-group limit before the shuffle (the default of
# spark.sql.optimizer.windowGroupLimitThreshold).
MAP_SIDE_LIMIT = 1000
# With a larger limit, a task merges the top rows of at most about this many salt buckets.
FAN_IN = 256


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Order,
    limit: int,
    rank_col: str = "place",
    distinct: bool = False,
) -> DataFrame:
    """Keep each group's first ``limit`` rows and add their 1-based row number as ``rank_col``.

    No task processes a whole group: small limits are applied before the shuffle, and large ones
    to each salt bucket first. With ``distinct``, duplicate rows are dropped; they share a salt
    bucket, so deduplication needs no extra shuffle.
    """
    if limit > MAP_SIDE_LIMIT or distinct:
        num_salts = max(
            2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        while num_salts > 1:
            salted_df = df.withColumn(
                "_salt", F.expr(f"pmod(xxhash64(*), {num_salts})")
            )
            if distinct:
                salted_df = salted_df.repartition(*groups, "_salt").distinct()
            df = _limit_by_row_number(
                salted_df, [*groups, "_salt"], order, limit, rank_col
            ).drop("_salt", rank_col)
            num_salts //= FAN_IN
    return _limit_by_row_number(df, groups, order, limit, rank_col)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Nulls are treated as equal."""
    return top_n_per_group(df, keys, order, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order`` column values."""
    return first_per_key(df, keys, [F.desc(name) for name in order])


def top_n_rows(
    df: DataFrame, order: Order, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Keep the first ``limit`` rows and prepend their 1-based row number as ``rank_col``."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(row_number.alias(rank_col), "*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def priority_union(
    dfs: Sequence[DataFrame], keys: Sequence[str], order: Order
) -> DataFrame:
    """Union and deduplicate on ``keys``, preferring earlier inputs, then the first by ``order``."""
    combined_df = union_by_name(
        df.withColumn("_feed", F.lit(priority)) for priority, df in enumerate(dfs)
    )
    return first_per_key(combined_df, keys, ["_feed", *order]).drop("_feed")


def _limit_by_row_number(
    df: DataFrame, groups: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit}")
