"""Persisted distributions that keep exact quantiles correct under updates without a full scan.

A quantile sketch does not support retractions, but a histogram does. Rows are therefore stored in
an incrementally maintained aggregate over narrow value buckets, which also indexes them by bucket.
The counts identify the buckets that contain the target ranks, and only those buckets are read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.operators.joins import lookup
from starloom.operators.quantiles import magnitude_bucket, quantiles_from_buckets
from starloom.operators.selection import union_by_name
from starloom.plans.aggregates import Aggregate, MaintainedAggregate
from starloom.session import stage

# Number of buckets per power of two, which makes each bucket about 1% wide.
STORED_BUCKETS = 64


@dataclass(frozen=True)
class Distribution:
    """The distribution of ``value`` within ``groups``, over rows of ``schema``.

    Only the latest row per ``key`` by ``order`` counts, and it is excluded if its value is null.
    The value must be an integer or a decimal.
    """

    schema: str
    key: str
    order: Sequence[str]
    groups: Sequence[str]
    value: str


class MaintainedDistribution(MaintainedAggregate):
    """A persisted distribution. ``current`` returns its histogram, one row per group and bucket."""

    def __init__(self, spark: SparkSession, folder: str, distribution: Distribution):
        self.value = distribution.value
        histogram = Aggregate(
            schema=f"{distribution.schema}, band bigint",
            key=distribution.key,
            order=distribution.order,
            groups=[*distribution.groups, "band"],
            condition=f"{self.value} IS NOT NULL",
            sums=[self.value],
            extremes=[self.value],
        )
        super().__init__(spark, folder, histogram)

    def summary(
        self, group_by: Sequence[str], quantiles: Mapping[str, float]
    ) -> DataFrame:
        """Return ``count``, ``total``, ``mean``, ``least``, ``most`` and interpolated quantiles.

        ``group_by`` is any subset of the grouping columns. Groups with no values are omitted. An
        interrupted batch is completed first, so call this only from the distribution's writer.
        """
        self._follow_sources()
        histogram_df = stage(self.current())
        value_column = self.value
        bucket_aggs = alias_columns(
            count="sum(row_count)",
            total=f"sum(sum_{value_column})",
            least=f"double(min(min_{value_column}))",
            most=f"double(max(max_{value_column}))",
        )
        buckets_df = histogram_df.groupBy(*group_by, "band").agg(*bucket_aggs)

        def read_bucket_values(target_buckets_df: DataFrame) -> DataFrame:
            matched_df = lookup(
                histogram_df, target_buckets_df, [*group_by, "band"], "left_semi"
            )
            members_df = self.members.current(
                matching=matched_df.select(*self.aggregate.groups)
            )
            return members_df.select(
                *group_by, "band", *alias_columns(value=value_column)
            )

        quantiles_df = quantiles_from_buckets(
            buckets_df, read_bucket_values, quantiles, group_by
        )
        summary_aggs = alias_columns(
            count="sum(count)",
            total="double(sum(total))",
            mean="double(sum(total)) / sum(count)",
            least="min(least)",
            most="max(most)",
            **{name: f"max({name})" for name in quantiles},
        )
        return (
            union_by_name([buckets_df, quantiles_df])
            .groupBy(*group_by)
            .agg(*summary_aggs)
            .where("count > 0")
        )

    def _versions(self, df: DataFrame) -> DataFrame:
        bucket_sql = magnitude_bucket(f"double({self.value})", STORED_BUCKETS)
        return super()._versions(df.withColumn("band", F.expr(bucket_sql)))
