"""Many-to-one joins from a large table to a table with unique join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import quoted


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the other columns of ``table``, which is unique on ``keys``. Null keys match.

    There is no broadcast hint: Spark broadcasts ``table`` if it measures it as small. Otherwise
    the null-safe keys give both sides a shuffle of their own, which is the shape that adaptive
    execution needs to split a hot key over many tasks.
    """
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*aliases.values())


def enrich(
    base_df: DataFrame, lookup_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join ``base_df`` to lookup tables that are unique on ``keys``, without adding rows.

    Where a key matches, the lookup table's values overwrite existing columns of the same name.
    """
    for lookup_df in lookup_dfs:
        shared_cols = [
            name
            for name in lookup_df.columns
            if name in base_df.columns and name not in keys
        ]
        updates_df = lookup_df.withColumn(
            "_shared", F.struct(*keys, *shared_cols)
        ).drop(*shared_cols)
        overrides = {
            name: F.expr(f"if(_shared IS NULL, {quoted(name)}, _shared.{quoted(name)})")
            for name in shared_cols
        }
        base_df = (
            lookup(base_df, updates_df, keys).withColumns(overrides).drop("_shared")
        )
    return base_df


def restrict_to_parents(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the child rows whose key columns are all non-null and match a parent row."""
    return lookup(child_df, parent_df.select(*keys).dropna(), keys, "left_semi")


def is_unique(df: DataFrame, key: str) -> bool:
    """Return whether ``key`` has no duplicates. Null keys are treated as equal."""
    return df.groupBy(key).count().where("count > 1").isEmpty()


def is_broadcast_size(df: DataFrame) -> bool:
    """Return whether a stored table's estimated size is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
