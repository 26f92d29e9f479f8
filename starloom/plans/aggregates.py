"""Incrementally maintained aggregates whose update cost scales with the number of upserted rows.

A new version of a row retracts the old version's contribution. Sums and counts are adjusted by the
delta. Distinct values are reference-counted, and are included while any row refers to them. Minima
and maxima are updated from new rows, and are recomputed from the group's rows when retracted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from starloom import files
from starloom.functions.expressions import literal, alias_columns, struct_of
from starloom.operators.joins import enrich
from starloom.operators.reshape import unpivot_records, constant_table
from starloom.operators.selection import last_per_key, union_by_name
from starloom.plans.increments import DailyFeed, format_commit_label
from starloom.session import scratch_scope, stage
from starloom.sources.changelog import ChangeLogTable


@dataclass(frozen=True)
class Aggregate:
    """An aggregate over rows of ``schema``, using the latest row per ``key`` by ``order``.

    Rows matching ``condition`` are grouped by ``groups``. Each group has a ``row_count``, a
    ``sum_x`` and ``count_x`` for each x in ``sums``, a ``distinct_x`` for each x in ``distinct``,
    and a ``min_x`` and ``max_x`` for each x in ``extremes``. Summed columns must be integers or
    decimals, since only those can be retracted exactly.

    ``derived`` maps column names to SQL over these metrics. It may use windows partitioned by
    ``series``, which is a subset of ``groups`` and defaults to all of them.
    """

    schema: str
    key: str
    order: Sequence[str]
    groups: Sequence[str]
    condition: str = "true"
    sums: Sequence[str] = ()
    distinct: Sequence[str] = ()
    extremes: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    series: Sequence[str] = ()


class MaintainedAggregate:
    """A materialized aggregate, stored in a folder with its source rows and distinct values.

    Each batch is committed to ``sources``, where each change holds the old and the new row. That
    commit is propagated to ``values``, ``members`` and finally ``totals``. Readers therefore see
    the state before or after a batch, and an interrupted update is completed before the next one.
    ``members`` indexes the rows by group, and is read only when a group's min or max is retracted.
    """

    def __init__(self, spark: SparkSession, folder: str, aggregate: Aggregate):
        def open_table(
            name: str,
            keys: Sequence[str],
            template_df: DataFrame,
            index: Sequence[str] = (),
        ):
            schema = ", ".join(map(" ".join, template_df.dtypes))
            path = files.join(folder, name)
            return ChangeLogTable(spark, path, keys, schema, index=index or keys)

        self.aggregate = aggregate
        key = aggregate.key
        groups = list(aggregate.groups)
        empty_df = constant_table(spark, [], aggregate.schema)
        self._figures = {"row_count": "bigint"}
        for name in aggregate.sums:
            data_type = empty_df.schema[name].dataType
            if not isinstance(data_type, DecimalType | IntegralType):
                raise TypeError(f"Sums of {name} could not be taken back exactly.")
            self._figures[f"sum_{name}"] = (
                f"decimal(38, {getattr(data_type, 'scale', 0)})"
            )
            self._figures[f"count_{name}"] = "bigint"
        self._figures |= {f"distinct_{name}": "bigint" for name in aggregate.distinct}
        self._ends = {
            f"{agg_fn}_{column}": (agg_fn, column)
            for column in aggregate.extremes
            for agg_fn in ("min", "max")
        }

        versions_df = self._versions(empty_df)
        self.sources = open_table(
            "sources", [key], versions_df.withColumn("old", versions_df["new"])
        )
        ref_counts_df = empty_df.select(
            *groups, *alias_columns(measure="''", value="''", uses="0L", step="0")
        )
        self.values = open_table("values", [*groups, "measure", "value"], ref_counts_df)
        members_df = empty_df.select(
            *dict.fromkeys([*groups, key, *aggregate.extremes])
        )
        self.members = open_table(
            "members", list(dict.fromkeys([*groups, key])), members_df, groups
        )
        placeholders = {
            name: f"CAST(0 AS {sql_type})" for name, sql_type in self._figures.items()
        }
        placeholders |= {metric: name for metric, (_, name) in self._ends.items()}
        totals_df = empty_df.select(*groups, *alias_columns(**placeholders)).select(
            "*", *alias_columns(**aggregate.derived)
        )
        self.totals = open_table("totals", groups, totals_df, aggregate.series)

    def current(self) -> DataFrame:
        """Return the non-empty groups with their metrics and derived columns."""
        return self.totals.current()

    def report(self) -> DataFrame:
        """Like ``current``, but return only the grouping and derived columns."""
        return self.current().select(*self.aggregate.groups, *self.aggregate.derived)

    def apply(self, feed: DailyFeed, df: DataFrame) -> None:
        """Apply a feed's pending rows in daily batches, oldest first.

        Rows with a null key are dropped. Late and duplicate rows are safe, because an older row
        never overwrites a newer one.
        """
        self._follow_sources()
        with scratch_scope(df.sparkSession):
            for batch in feed.due_days(df, self.sources.head.progress):
                versions_df = self._versions(batch.rows)
                stored_df = self.sources.candidates(
                    versions_df.select(self.aggregate.key), batch.size
                )
                self.sources.commit(
                    format_commit_label(batch.progress),
                    self._source_changes(versions_df, stored_df),
                    progress=batch.progress,
                    expected_rows=batch.size,
                )
                self._follow_sources()

    def merge(self, label: str, df: DataFrame) -> None:
        """Upsert ``df`` as a single batch, unless the last commit has the same ``label``.

        Use this for streams and feeds without landing positions. Batches may arrive out of order.
        """
        self._follow_sources()
        if label == self.sources.head.label:
            return
        with scratch_scope(self.sources.spark):
            batch = self.sources.meet(self._versions(df))
            changes_df = self._source_changes(batch.rows, batch.stored)
            self.sources.commit(label, changes_df, expected_rows=batch.size)
        self._follow_sources()

    def _versions(self, df: DataFrame) -> DataFrame:
        """Return each row's key, ordering values (``seen``) and contribution (``new``), if any."""
        aggregate = self.aggregate
        measures = (*aggregate.sums, *aggregate.distinct, *aggregate.extremes)
        input_fields = {name: name for name in (*aggregate.groups, *measures)}
        return df.where(F.isnotnull(aggregate.key)).selectExpr(
            aggregate.key,
            f"struct({', '.join(aggregate.order)}) AS seen",
            f"if({aggregate.condition}, {struct_of(input_fields)}, NULL) AS new",
        )

    def _source_changes(
        self, versions_df: DataFrame, stored_df: DataFrame
    ) -> DataFrame:
        key = self.aggregate.key
        existing_df = stored_df.selectExpr(key, "seen AS known", "new AS old")
        joined_df = last_per_key(versions_df, [key], ["seen"]).join(
            existing_df.hint("merge"), key, "left"
        )
        return joined_df.where("known IS NULL OR seen > known")

    def _follow_sources(self) -> None:
        """Propagate the latest ``sources`` commit. Tables that have already applied it skip it."""
        if self.sources.head.version == self.totals.head.version:
            return
        changes_df = self.sources.last_changes().where("NOT new <=> old")
        deltas_df = (
            changes_df.selectExpr("stack(2, 1, new, -1, old) AS (weight, row)")
            .where("row IS NOT NULL")
            .select("weight", "row.*")
        )
        label = str(self.sources.head.version)
        row_count = self.sources.head.rows
        if self.aggregate.distinct:
            self.values.commit(
                label,
                self._value_changes(deltas_df, row_count),
                expected_rows=row_count,
            )
        if self.aggregate.extremes:
            self.members.commit(
                label, self._member_changes(changes_df), expected_rows=row_count
            )
        with scratch_scope(self.totals.spark):
            delta_batch = self.totals.meet(
                self._group_moves(deltas_df), self.aggregate.series
            )
            total_changes_df = self._total_changes(delta_batch.rows, delta_batch.stored)
            self.totals.commit(label, total_changes_df, expected_rows=delta_batch.size)

    def _member_changes(self, changes_df: DataFrame) -> DataFrame:
        """Return an upsert for each changed row's new group and a delete for any group it left."""
        key = self.aggregate.key
        same_group_sql = " AND ".join(
            f"new.{name} <=> old.{name}" for name in self.aggregate.groups
        )
        deleted_row_sql = f"if(new IS NOT NULL AND {same_group_sql}, NULL, old)"
        stacked_df = changes_df.selectExpr(
            key, f"stack(2, false, new, true, {deleted_row_sql}) AS (is_removed, row)"
        )
        fields = [
            f"row.{name}"
            for name in stacked_df.schema["row"].dataType.names
            if name != key
        ]
        return stacked_df.where("row IS NOT NULL").select(key, "is_removed", *fields)

    def _value_changes(self, deltas_df: DataFrame, row_count: int) -> DataFrame:
        """Return the distinct values whose reference count (``uses``) changes.

        ``step`` is the distinct count delta: 1 for a new value, -1 for a removed one, otherwise 0.
        """
        keys = self.values.keys
        measures = self.aggregate.distinct
        unpivot_expr = unpivot_records(
            {"measure": literal(name), "value": f"string({name})"} for name in measures
        )
        value_deltas_df = deltas_df.select(
            *self.aggregate.groups, "weight", unpivot_expr
        ).where("value IS NOT NULL")
        stored_df = self.values.candidates(
            value_deltas_df.select(*keys), row_count * len(measures)
        )
        grouped = union_by_name([value_deltas_df, stored_df]).groupBy(*keys)
        return (
            grouped.agg(
                *alias_columns(before="zeroifnull(sum(uses))", moved="sum(weight)")
            )
            .where("moved != 0")
            .selectExpr(
                *keys,
                "before + moved AS uses",
                "int(before + moved > 0) - int(before > 0) AS step",
                "before + moved = 0 AS is_removed",
            )
        )

    def _group_moves(self, deltas_df: DataFrame) -> DataFrame:
        """Aggregate row-level additions and retractions into one delta row per group."""
        aggregate = self.aggregate
        groups = self.aggregate.groups
        delta_exprs = {"row_count": "weight"}
        for name in aggregate.sums:
            signed_value_sql = f"if(weight > 0, {name}, -{name})"
            sum_col = f"sum_{name}"
            delta_exprs[sum_col] = (
                f"CAST({signed_value_sql} AS {self._figures[sum_col]})"
            )
            delta_exprs[f"count_{name}"] = f"nvl2({name}, weight, 0)"
        for metric, (_, name) in self._ends.items():
            for column, sign in ((metric, 1), (f"gone_{metric}", -1)):
                delta_exprs[column] = f"if(weight = {sign}, {name}, NULL)"
        distinct_exprs = {
            f"distinct_{measure}": f"if(measure = '{measure}', step, 0)"
            for measure in aggregate.distinct
        }
        partial_dfs = [
            deltas_df.select(*groups, *alias_columns(**delta_exprs)),
            self.values.last_changes().select(
                *groups, *alias_columns(**distinct_exprs)
            ),
        ]
        return self._added_up(partial_dfs)

    def _added_up(
        self, partial_dfs: Sequence[DataFrame], **extra_aggs: str
    ) -> DataFrame:
        """Merge partial aggregates by group, also computing the SQL in ``extra_aggs``."""
        sum_exprs = {
            name: f"CAST(zeroifnull(sum({name})) AS {sql_type})"
            for name, sql_type in self._figures.items()
        }
        min_max_exprs = {
            column: f"{agg_fn}({column})"
            for metric, (agg_fn, _) in self._ends.items()
            for column in (metric, f"gone_{metric}")
        }
        return (
            union_by_name(partial_dfs)
            .groupBy(*self.aggregate.groups)
            .agg(*alias_columns(**sum_exprs, **min_max_exprs, **extra_aggs))
        )

    def _total_changes(
        self, group_deltas_df: DataFrame, stored_df: DataFrame
    ) -> DataFrame:
        """Return the groups in the affected series whose metrics or derived columns change."""
        aggregate = self.aggregate
        groups = self.aggregate.groups
        metrics = [*self._figures, *self._ends]
        content_sql = struct_of({name: name for name in (*metrics, *aggregate.derived)})
        previous_df = stored_df.select(
            *groups, *metrics, *alias_columns(stored=content_sql)
        )
        totals_df = self._added_up([previous_df, group_deltas_df], stored="max(stored)")
        if aggregate.extremes:
            totals_df = self._with_true_extremes(stage(totals_df))
        non_empty_df = totals_df.where("row_count > 0").select(
            "*", *alias_columns(**aggregate.derived)
        )
        change_dfs = [
            non_empty_df.where(f"NOT {content_sql} <=> stored"),
            totals_df.where("row_count = 0"),
        ]
        return union_by_name(change_dfs).withColumn(
            "is_removed", F.expr("row_count = 0")
        )

    def _with_true_extremes(self, totals_df: DataFrame) -> DataFrame:
        """Recompute minima and maxima for groups whose min or max value was retracted."""
        is_retracted_sql = " OR ".join(
            f"gone_{metric} = {metric}" for metric in self._ends
        )
        stale_groups_df = totals_df.where(
            f"row_count > 0 AND ({is_retracted_sql})"
        ).select(*self.aggregate.groups)
        if stale_groups_df.isEmpty():
            return totals_df
        min_max_exprs = {
            metric: f"{agg_fn}({name})" for metric, (agg_fn, name) in self._ends.items()
        }
        recomputed_df = (
            self.members.current(matching=stale_groups_df)
            .groupBy(*stale_groups_df.columns)
            .agg(*alias_columns(**min_max_exprs))
        )
        return enrich(totals_df, [recomputed_df], stale_groups_df.columns)
