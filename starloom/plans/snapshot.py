"""Daily star schema snapshots with hashed keys, a date dimension, audit columns and manifests."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom import files
from starloom.functions.expressions import literal, sql_in, quoted
from starloom.operators.calendars import build_calendar_dimension
from starloom.operators.dimensional import with_audit_columns
from starloom.operators.joins import lookup
from starloom.plans.increments import DailyFeed, format_commit_label
from starloom.plans.runs import JobRun
from starloom.plans.versions import History
from starloom.quality.integrity import score_relationships, star_relationships
from starloom.session import run_concurrently
from starloom.sources.changelog import ChangeLogTable
from starloom.sources.manifest import write_with_manifest
from starloom.sources.store import TableStore

AUDIT_COLUMNS = ("_loaded_at", "_source")
LANDED_RESPONSES = DailyFeed(
    key="request_key", moment="fetched_at", position="response_seq"
)
# Metadata file with the keys, schema and partitioning of each incrementally loaded table.
STAR_LAYOUT = "layout.json"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotJob:
    """A snapshot job. ``build_star`` takes one DataFrame for each extract named in ``inputs``.

    The ``fact`` table has one row per day and ``entity``, built from that day's rows of the first
    input. ``landing`` defines the day and ingestion position of those rows. When loading with
    ``append``, the SCD Type 2 dimensions in ``histories`` are built from the same rows.
    """

    name: str
    source: str
    inputs: tuple[str, ...]
    build_star: Callable[..., Mapping[str, DataFrame]]
    fact: str
    entity: tuple[str, ...]
    landing: DailyFeed = LANDED_RESPONSES
    histories: Mapping[str, History] = field(default_factory=dict)

    def run(self, *inputs: DataFrame, output: str) -> TableStore:
        """Write the star schema to ``output``, overwriting any previous one, and log the run."""
        with JobRun(inputs[0].sparkSession, f"{self.name}_snapshot", output) as run:
            self.publish(run, *inputs)
        return run.store

    def publish(self, run: JobRun, *inputs: DataFrame) -> None:
        """Write the star schema and date dimension, then warn about orphaned foreign keys.

        Each table is written as Parquet, with a manifest and audit columns for load time and source.
        """
        store = run.store
        tables = {
            **self.build_star(*inputs),
            "dim_date": build_calendar_dimension(store.spark),
        }

        def write_table(name: str) -> None:
            audited_df = with_audit_columns(tables[name], self.source, run.started_at)
            write_with_manifest(store, name, audited_df, with_statistics=False)

        run_concurrently(store.spark, [partial(write_table, name) for name in tables])

        relationships = star_relationships({name: store[name] for name in tables})
        violations = (
            score_relationships(relationships).where("orphan_keys > 0").collect()
        )
        warnings = [
            f"{row.relationship}: {row.orphan_keys} keys have no member"
            for row in violations
        ]
        for warning in warnings:
            logger.warning("%s: %s", run.job_id, warning)
        run.record(warnings=warnings)

    def append(
        self, daily_df: DataFrame, *other_inputs: DataFrame, output: str
    ) -> dict[str, ChangeLogTable]:
        """Incrementally load a separate star schema in ``output``, processing only days with new rows.

        Those days are rebuilt from all their rows in ``daily_df``, so late rows are included and the
        fact table matches that of ``run``. Only new or changed facts are written, and no files for
        other days are read. SCD Type 2 dimensions track changes; other tables only insert new keys.
        Raises ``ValueError`` if ``output`` contains a star schema with a different layout.
        """
        spark = daily_df.sparkSession
        with JobRun(spark, f"{self.name}_append", output) as run:
            existing_tables = open_star(spark, output)
            committed_progress = (
                existing_tables[self.fact].head.progress if existing_tables else {}
            )
            progress = self.landing.last_positions(
                self.landing.due(daily_df, committed_progress)
            )
            run.record(days=list(progress))
            if progress:
                timestamp_column = self.landing.moment
                # The lower bound can be pushed down to the scan; the IN filter on days cannot.
                recent_df = daily_df.where(
                    f"{timestamp_column} >= {literal(min(progress))}"
                )
                affected_df = recent_df.where(
                    sql_in(f"string(date({timestamp_column}))", list(progress))
                )
                self._merge(run, affected_df, other_inputs, progress)
        return open_star(spark, output)

    def _merge(
        self,
        run: JobRun,
        daily_df: DataFrame,
        other_inputs: Sequence[DataFrame],
        progress: dict[str, int],
    ) -> None:
        """Merge all tables, committing the fact last to avoid orphans and let failed runs resume."""
        spark, output = run.store.spark, run.store.root
        add_audit_columns = partial(
            with_audit_columns, source=self.source, loaded_at=run.started_at
        )
        star = {
            **self.build_star(daily_df, *other_inputs),
            "dim_date": build_calendar_dimension(spark),
        }
        star |= {
            name: history.build(daily_df) for name, history in self.histories.items()
        }
        audited_dfs = {name: add_audit_columns(df) for name, df in star.items()}
        layouts = {name: self._layout(name, df) for name, df in audited_dfs.items()}
        path = files.join(output, STAR_LAYOUT)
        if not files.exists(spark, path):
            files.publish_json(spark, path, layouts)
        elif files.read_json(spark, path) != layouts:
            raise ValueError(
                f"{output} holds a star with other tables. Use a new folder."
            )
        tables = open_star(spark, output)
        label = format_commit_label(progress)

        def merge_table(name: str) -> None:
            df, table = audited_dfs[name], tables[name]
            if name in self.histories:
                self.histories[name].extend(
                    table, daily_df, progress, add_audit_columns
                )
            else:
                existing_keys_df = table.current(
                    matching=df.select(*table.keys)
                ).select(*table.keys)
                table.commit(
                    label, lookup(df, existing_keys_df, table.keys, "left_anti")
                )

        run_concurrently(
            spark, [partial(merge_table, name) for name in tables if name != self.fact]
        )
        fact_table = tables[self.fact]
        existing_df = fact_table.current(day.replace("-", "") for day in progress).drop(
            *AUDIT_COLUMNS
        )
        changes_df = lookup(
            audited_dfs[self.fact], existing_df, existing_df.columns, "left_anti"
        )
        fact_table.commit(label, changes_df, progress=progress)
        run.record(rows={name: table.head.rows for name, table in tables.items()})

    def _layout(self, name: str, df: DataFrame) -> dict[str, object]:
        """Return a table's keys, schema and partitioning.

        Dimensions are keyed by surrogate key, or by member and version for SCD Type 2. The keys of
        other tables also include the entity columns.
        """
        natural_keys = () if name.startswith("dim_") else self.entity
        keys = [
            key for key in df.columns if key.endswith("_key") or key in natural_keys
        ]
        if name in self.histories:
            keys = [*self.histories[name].member, "version_no"]
        return {
            "keys": keys,
            "schema": ", ".join(
                f"{quoted(column)} {sql_type}" for column, sql_type in df.dtypes
            ),
            "partition": "date_key" if name == self.fact else "0",
        }


def open_star(spark: SparkSession, folder: str) -> dict[str, ChangeLogTable]:
    """Open the tables written by ``SnapshotJob.append``; the result is empty before the first load."""
    path = files.join(folder, STAR_LAYOUT)
    layouts = files.read_json(spark, path) if files.exists(spark, path) else {}
    return {
        name: ChangeLogTable(
            spark, files.join(folder, name), **layout, index=_get_index_columns(layout)
        )
        for name, layout in layouts.items()
    }


def _get_index_columns(layout: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the lookup index columns. The fact table has none, as it is read by date partition."""
    is_unpartitioned = layout["partition"] == "0"
    return (
        [key for key in layout["keys"] if key != "version_no"]
        if is_unpartitioned
        else []
    )
