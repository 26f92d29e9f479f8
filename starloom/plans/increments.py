"""Per-day high-water marks for incremental loads, and replay of late-arriving rows.

Each table records the highest ingestion position it has merged for each day. Rows above that
high-water mark are pending, whether the day is new or has been merged before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import files
from starloom.operators.history import build_scd2_versions, with_content_hash
from starloom.operators.reshape import constant_table
from starloom.operators.selection import last_per_key
from starloom.session import stage
from starloom.sources.changelog import ChangeLogTable


@dataclass(frozen=True)
class Delivery:
    """A batch of ``size`` pending rows for one day.

    The batch is late if that day or a later one has already been merged. ``replayed`` then holds
    the full version history of its keys, rebuilt to include these rows.
    """

    day: date
    rows: DataFrame
    size: int
    progress: Mapping[str, int]
    replayed: DataFrame | None = None


@dataclass(frozen=True)
class DailyFeed:
    """A daily extract with a ``key``, a timestamp (``moment``) and an ingestion ``position``.

    The timestamp determines a row's day. Within a day, positions must increase in arrival order,
    and the latest row per key represents that key's state.
    """

    key: str
    moment: str
    position: str

    def due(self, df: DataFrame, progress: Mapping[str, int]) -> DataFrame:
        """Return the rows above their day's high-water mark."""
        return self._join_merged(df, progress, "left_anti") if progress else df

    def last_positions(self, df: DataFrame) -> dict[str, int]:
        """Return the maximum position for each day, oldest day first."""
        positions_df = df.groupBy(F.to_date(self.moment).cast("string")).agg(
            F.max(self.position)
        )
        return dict(sorted(positions_df.dropna().collect()))

    def due_days(self, df: DataFrame, progress: Mapping[str, int]) -> list[Delivery]:
        """Return the pending daily batches, oldest first. ``df`` is scanned once for all days."""
        return self._by_day(self._staged(self.due(df, progress)))

    def deliveries(
        self, table: ChangeLogTable, df: DataFrame, tracked_columns: Sequence[str]
    ) -> Iterator[Delivery]:
        """Yield pending batches, oldest first, with the ``content_hash`` of the tracked columns.

        Each batch must be committed before the next. The table stores only changes, so a narrow
        ledger table alongside it stores every row's hash. The ledger is queried only for late rows.
        """
        pending_df = self._staged(
            with_content_hash(self.due(df, table.head.progress), tracked_columns)
        )
        batches = self._by_day(pending_df)
        if not batches:
            return
        hashes_df = pending_df.select(
            self.position, self.key, self.moment, "content_hash"
        ).dropna()
        ledger_path = files.join(table.root, "ledger")
        schema = hashes_df.schema.toDDL()
        ledger = ChangeLogTable(
            table.spark, ledger_path, [self.position], schema, index=[self.key]
        )
        ledger.commit(
            uuid.uuid4().hex,
            hashes_df,
            expected_rows=sum(batch.size for batch in batches),
        )

        for batch in batches:
            if str(batch.day) <= max(table.head.progress, default=""):
                ledger_df = ledger.current(matching=batch.rows.select(self.key))
                progress = {**table.head.progress, **batch.progress}
                replayed_df = self._versions(
                    self._join_merged(ledger_df, progress, "left_semi")
                )
                batch = replace(batch, replayed=replayed_df)
            yield batch

    def _staged(self, df: DataFrame) -> DataFrame:
        return stage(df.withColumn("day", F.to_date(self.moment)), partition_by="day")

    def _by_day(self, staged_df: DataFrame) -> list[Delivery]:
        daily_stats = (
            staged_df.groupBy("day")
            .agg(F.count("*"), F.max(self.position))
            .dropna()
            .collect()
        )
        return [
            Delivery(
                day,
                staged_df.where(f"day = DATE'{day}'").drop("day"),
                size,
                {str(day): max_position},
            )
            for day, size, max_position in sorted(daily_stats)
        ]

    def _versions(self, hashes_df: DataFrame) -> DataFrame:
        dated_df = hashes_df.withColumn("effective_date", F.to_date(self.moment))
        daily_df = last_per_key(
            dated_df, [self.key, "effective_date"], [self.moment, self.position]
        )
        return build_scd2_versions(daily_df.drop(self.moment), [self.key])

    def _join_merged(
        self, df: DataFrame, progress: Mapping[str, int], how: str
    ) -> DataFrame:
        """Match rows at or below their high-water mark, broadcasting the one mark per day."""
        records = (
            {"_day": day, "_merged": position} for day, position in progress.items()
        )
        progress_df = constant_table(
            df.sparkSession, records, "_day string, _merged bigint"
        )
        join_condition = (
            f"string(date({self.moment})) = _day AND {self.position} <= _merged"
        )
        return df.join(F.broadcast(progress_df), F.expr(join_condition), how)


def format_commit_label(progress: Mapping[str, int]) -> str:
    """Build a commit label from the committed days and their high-water marks."""
    return ",".join(f"{day}@{position}" for day, position in progress.items())
