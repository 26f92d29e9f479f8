"""SCD Type 2 dimensions for star schemas loaded in daily increments."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import files
from starloom.functions.keys import date_key
from starloom.operators.history import (
    reconcile_scd2_versions,
    build_scd2_versions,
    with_content_hash,
)
from starloom.operators.selection import priority_union
from starloom.plans.increments import format_commit_label
from starloom.sources.changelog import ChangeLogTable

VERSION_COLUMNS = ("version_no", "end_date", "is_current")


@dataclass(frozen=True)
class History:
    """An SCD Type 2 dimension that versions a ``member`` whenever a ``tracked`` attribute changes.

    ``states`` reduces daily source rows to one row per member and ``effective_date``. Untracked
    columns keep their values from the first day with the same tracked values. A member that is
    absent on a day keeps its version.
    """

    member: tuple[str, ...]
    tracked: tuple[str, ...]
    states: Callable[[DataFrame], DataFrame]

    def build(self, df: DataFrame) -> DataFrame:
        """Build the version history from ``df`` alone, ignoring any stored versions."""
        return build_scd2_versions(
            with_content_hash(self.states(df), self.tracked), self.member
        )

    def extend(
        self,
        table: ChangeLogTable,
        df: DataFrame,
        progress: Mapping[str, int],
        add_audit_columns: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge the days in ``progress``, inserting, expiring, re-dating or deleting versions.

        New days extend the stored versions. Late-arriving data also needs the later days on which
        a member was observed unchanged, so only then is the ledger of daily hashes queried.
        """
        batch = table.meet(
            with_content_hash(self.states(df), self.tracked), self.member
        )
        ledger_keys = [*self.member, "effective_date"]
        hashes_df = batch.rows.select(*ledger_keys, "content_hash")
        ledger_path = files.join(table.root, "ledger")
        schema = hashes_df.schema.toDDL()
        ledger = ChangeLogTable(
            table.spark, ledger_path, ledger_keys, schema, index=self.member
        )
        stored_df = batch.stored.select(*batch.rows.columns, *VERSION_COLUMNS)
        history_df = stored_df.select(*hashes_df.columns)
        if min(progress) <= max(table.head.progress, default=""):
            history_df = ledger.current(matching=hashes_df.select(*self.member))
        versions_df = build_scd2_versions(
            priority_union([hashes_df, history_df], ledger_keys, []), self.member
        )
        changes_df = reconcile_scd2_versions(
            versions_df, batch.rows, stored_df, self.member
        )
        table.commit(
            format_commit_label(progress),
            add_audit_columns(changes_df),
            progress=progress,
        )
        ledger.commit(
            format_commit_label(progress), hashes_df, expected_rows=batch.size
        )

    def with_version(self, fact_df: DataFrame, versions_df: DataFrame) -> DataFrame:
        """Add the ``version_no`` effective on each fact's ``date_key`` with a point-in-time join."""
        intervals_df = versions_df.select(
            *(F.col(name).alias(f"_{name}") for name in self.member),
            date_key("effective_date").alias("_from"),
            date_key("end_date").alias("_until"),
            "version_no",
        )
        keys_match = " AND ".join(f"{name} = _{name}" for name in self.member)
        join_condition = F.expr(
            f"{keys_match} AND date_key >= _from AND (date_key < _until) IS NOT FALSE"
        )
        return fact_df.join(intervals_df, join_condition, "left").select(
            *fact_df.columns, "version_no"
        )
