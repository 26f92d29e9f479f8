"""Helpers for building constant tables, unpivoting columns and grouping rows for reports."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.expressions import (
    Expression,
    as_column,
    literal,
    alias_columns,
    struct_of,
)
from starloom.functions.numbers import bin_index


def constant_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame whose records are embedded in the query plan as a literal."""
    records_json = json.dumps(list(records), default=str)
    parsed = F.from_json(F.lit(records_json), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def unpivot_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Return a generator column that emits one row per record of SQL expressions.

    In ``select`` or ``agg`` the expressions may be aggregates, so a single pass produces a
    long-format report.
    """
    return F.expr(f"inline(array({', '.join(map(struct_of, records))}))")


def explode_zipped_arrays(
    df: DataFrame, arrays: Mapping[str, str], position_col: str
) -> DataFrame:
    """Zip and explode parallel arrays into one column each, with a 1-based ``position_col``.

    The first array determines the row count. Shorter or null arrays are padded with nulls, and
    longer ones are truncated.
    """
    non_null_arrays = [f"ifnull({array_sql}, array())" for array_sql in arrays.values()]
    zipped_sql = f"slice(arrays_zip({', '.join(non_null_arrays)}), 1, size({non_null_arrays[0]}))"
    element_cols = {name: F.col(f"_cells.{index}") for index, name in enumerate(arrays)}
    return (
        df.selectExpr("*", f"posexplode({zipped_sql}) AS ({position_col}, _cells)")
        .withColumns({position_col: F.col(position_col) + 1, **element_cols})
        .drop("_cells")
    )


def with_breakdowns(
    df: DataFrame, breakdowns: Mapping[str, Expression], group_col: str = "group_name"
) -> DataFrame:
    """Repeat each row once per ``breakdown`` with a non-null group value, cast to string."""
    breakdown_map = F.map_from_arrays(
        F.expr(literal(list(breakdowns))),
        F.array(*(as_column(expr).cast("string") for expr in breakdowns.values())),
    )
    return df.select("*", F.explode(breakdown_map).alias("breakdown", group_col)).where(
        F.isnotnull(group_col)
    )


def histogram(
    df: DataFrame,
    value: str,
    edges: Sequence[float],
    counts: Mapping[str, str] | None = None,
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per right-closed bin, including empty bins. Out-of-range values are ignored.

    ``counts`` and ``measures`` map output names to aggregate expressions. In an empty bin, counts
    are 0 and measures are null.
    """
    counts = counts or {"row_count": "count(*)"}
    bins_df = df.sparkSession.range(1, numPartitions=1).select(
        unpivot_records(
            {
                "_bin": literal(index),
                "lower_edge": literal(lower),
                "upper_edge": literal(upper),
            }
            for index, (lower, upper) in enumerate(pairwise(edges))
        )
    )
    bin_stats_df = df.groupBy(*alias_columns(_bin=bin_index(value, edges))).agg(
        *alias_columns(**counts, **(measures or {}))
    )
    return (
        bins_df.join(bin_stats_df, "_bin", "left").drop("_bin").fillna(0, list(counts))
    )
