"""Exact quantiles by bucket selection, for groups of any size.

Spark's ``percentile`` collects all of a group's values in one task. This module instead counts
values in narrow buckets to locate the target positions, and sorts only the buckets containing them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from starloom.functions.expressions import Expression, as_column, literal, alias_columns
from starloom.operators.joins import lookup
from starloom.operators.ordering import exclusive_running_sum
from starloom.session import stage

# Initial number of buckets per power of two, and the number an oversized bucket is split into.
NUM_BUCKETS = 1024
MAX_BUCKET_ROWS = 1_000_000
_INITIAL_POSITION_COLUMNS = {"_offset": "0L", "_total": "bigint(NULL)"}


def magnitude_bucket(value: str, num_buckets: int = NUM_BUCKETS) -> str:
    """Return SQL for a double's log-scale bucket index, which is non-decreasing in the value."""
    # Doubles have exponents from -1074 to 1023, followed by infinity and NaN.
    return f"""
    CASE WHEN {value} = 0 THEN 0
         WHEN isnan({value}) THEN 2101 * {num_buckets}
         ELSE int(sign({value})) * ceil((least(log2(abs({value})), 1025) + 1075) * {num_buckets}) END"""


def exact_quantiles(
    df: DataFrame,
    value: Expression,
    quantiles: Mapping[str, float],
    groups: Sequence[str] = (),
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return linearly interpolated quantiles, one column each, for groups with non-null values.

    ``df`` is read twice, plus once per round of splitting needed to keep each bucket's distinct
    values within ``max_bucket_rows``. Stage it first if it is expensive to compute or
    nondeterministic, as floating-point sums are.
    """
    candidates_df = (
        df.select(*groups, as_column(value).cast("double").alias("_value"))
        .where("_value IS NOT NULL")
        .select(
            "*",
            *alias_columns(
                _band=magnitude_bucket("_value"), **_INITIAL_POSITION_COLUMNS
            ),
        )
    )
    bucket_stats_df = _aggregate_buckets(candidates_df, groups)
    return _select_quantiles(
        bucket_stats_df, lambda _: candidates_df, quantiles, groups, max_bucket_rows
    )


def quantiles_from_buckets(
    buckets_df: DataFrame,
    read_values: Callable[[DataFrame], DataFrame],
    quantiles: Mapping[str, float],
    groups: Sequence[str] = (),
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Like ``exact_quantiles``, but start from precomputed bucket statistics.

    ``buckets_df`` has the ``count``, minimum (``least``) and maximum (``most``) of each group and
    bucket (``band``). ``read_values`` receives the target groups and buckets, and returns them
    with the ``value`` of each of their rows.
    """

    def read_candidates(target_buckets_df: DataFrame) -> DataFrame:
        values_df = read_values(
            target_buckets_df.select(*groups, *alias_columns(band="_band"))
        )
        return values_df.select(
            *groups,
            *alias_columns(
                _value="double(value)", _band="band", **_INITIAL_POSITION_COLUMNS
            ),
        )

    stat_cols = alias_columns(
        _band="band",
        _rows="count",
        _least="least",
        _most="most",
        **_INITIAL_POSITION_COLUMNS,
    )
    return _select_quantiles(
        buckets_df.select(*groups, *stat_cols),
        read_candidates,
        quantiles,
        groups,
        max_bucket_rows,
    )


def _select_quantiles(
    bucket_stats_df: DataFrame,
    read_candidates: Callable[[DataFrame], DataFrame],
    quantiles: Mapping[str, float],
    groups: Sequence[str],
    max_bucket_rows: int,
) -> DataFrame:
    """Split the target buckets until they are small enough to sort, then compute the quantiles."""
    positions = {
        name: f"({literal(q)} * (_total - 1))" for name, q in quantiles.items()
    }
    oversized_count_sql = f"count_if(_rows > {max_bucket_rows} AND _least < _most)"
    candidates_df = None
    while True:
        observation = Observation()
        target_buckets_df = _filter_target_buckets(
            bucket_stats_df, groups, list(positions.values())
        )
        buckets_df = stage(
            target_buckets_df.observe(
                observation, *alias_columns(crowded=oversized_count_sql)
            )
        )
        if candidates_df is None:
            candidates_df = read_candidates(buckets_df)
        candidates_df = lookup(
            candidates_df.drop("_total"),
            buckets_df,
            [*groups, "_offset", "_band"],
            "inner",
        ).select(
            *groups,
            "_value",
            "_total",
            *alias_columns(
                _offset="_first",
                _band=f"width_bucket(_value, _least, _most, {NUM_BUCKETS})",
            ),
        )
        if not observation.get["crowded"]:
            break
        bucket_stats_df = _aggregate_buckets(candidates_df, groups)

    preceding_count = exclusive_running_sum("_rows", [*groups, "_offset"], "_value")
    return (
        candidates_df.groupBy(*groups, "_offset", "_total", "_value")
        .agg(*alias_columns(_rows="count(*)"))
        .withColumn("_first", F.col("_offset") + preceding_count)
        .groupBy(*groups)
        .agg(
            *alias_columns(
                **{
                    name: _interpolate_at(position)
                    for name, position in positions.items()
                }
            )
        )
    )


def _aggregate_buckets(values_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    return values_df.groupBy(*groups, "_offset", "_total", "_band").agg(
        *alias_columns(_rows="count(*)", _least="min(_value)", _most="max(_value)")
    )


def _filter_target_buckets(
    buckets_df: DataFrame, groups: Sequence[str], positions: Sequence[str]
) -> DataFrame:
    """Keep buckets containing a position's floor or ceiling; ``_first`` is their start index."""
    group_row_count = F.sum("_rows").over(Window.partitionBy(*groups, "_offset"))
    predicates = (
        _bucket_contains(f"{round_fn}{position}")
        for position in positions
        for round_fn in ("floor", "ceil")
    )
    preceding_count = exclusive_running_sum("_rows", [*groups, "_offset"], "_band")
    return (
        buckets_df.withColumn("_first", F.col("_offset") + preceding_count)
        .withColumn("_total", F.coalesce("_total", group_row_count))
        .where(" OR ".join(predicates))
    )


def _bucket_contains(index: str) -> str:
    return f"({index} >= _first AND {index} < _first + _rows)"


def _interpolate_at(position: str) -> str:
    lower = f"max(_value) FILTER (WHERE {_bucket_contains(f'floor{position}')})"
    upper = f"max(_value) FILTER (WHERE {_bucket_contains(f'ceil{position}')})"
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({position} % 1))"
