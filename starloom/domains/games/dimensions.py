"""Slowly changing dimensions for games (SCD Type 2) and developers (SCD Type 1)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import files
from starloom.domains.games.listings import SNAPSHOT_ORDER, get_latest_snapshots
from starloom.functions.expressions import literal, alias_columns, sql_in
from starloom.functions.keys import surrogate_key
from starloom.functions.parsing import to_release_date
from starloom.operators import history
from starloom.operators.dimensional import explode_list
from starloom.operators.joins import lookup
from starloom.operators.selection import last_per_key, union_by_name
from starloom.plans.increments import DailyFeed, format_commit_label
from starloom.session import scratch_scope, stage
from starloom.sources.changelog import ChangeLogTable

# A change in any of these columns creates a new version of the game.
TRACKED_COLUMNS = {
    "game_name": "string",
    "app_type": "string",
    "short_description": "string",
    "is_free": "boolean",
    "developers": "string",
    "publishers": "string",
    "release_date": "string",
    "coming_soon": "boolean",
    "critic_score": "int",
    "achievements_total": "int",
}
HISTORY_SCHEMA = f"""
    appid bigint, version_no int, effective_date date, end_date date, is_current boolean,
    {", ".join(map(" ".join, TRACKED_COLUMNS.items()))}, content_hash binary"""
# Each game also has a marker row with a null developer_key that records when it was last seen.
CREDIT_KEYS = ("appid", "developer_key")
CREDIT_SCHEMA = """
    appid bigint, developer_key string, name string, released date,
    seen struct<extracted_at timestamp_ntz, snap_seq bigint>"""
DEVELOPER_SCHEMA = """
    developer_key string, developer_name string, game_count bigint, first_game_date date,
    latest_game_date date, content_hash binary"""
FEED = DailyFeed(key="appid", moment="extracted_at", position="snap_seq")


def _filter_by_extract_dates(snapshots: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter to the given days. The range predicate on the raw column enables Parquet skipping."""
    start = literal(datetime.combine(min(days), time.min))
    end = literal(datetime.combine(max(days), time.max))
    in_range = snapshots.where(f"extracted_at BETWEEN {start} AND {end}")
    return in_range.where(sql_in("date(extracted_at)", days))


def game_history(spark: SparkSession, folder: str) -> ChangeLogTable:
    """Open the stored SCD Type 2 game dimension."""
    return ChangeLogTable(
        spark, folder, ["appid", "version_no"], HISTORY_SCHEMA, index=["appid"]
    )


def merge_game_day(table: ChangeLogTable, snapshots: DataFrame, day: date) -> None:
    """Apply the SCD Type 2 changes for ``day``, skipping rows that were already merged.

    A late-arriving row keeps its original date, and later versions of its game are revised.
    """
    _merge_pending_deliveries(table, _filter_by_extract_dates(snapshots, [day]))


def load_game_history(snapshots: DataFrame, output: str) -> ChangeLogTable:
    """Merge all unprocessed snapshots into the game dimension, oldest day first."""
    table = game_history(snapshots.sparkSession, output)
    _merge_pending_deliveries(table, snapshots)
    return table


def _merge_pending_deliveries(table: ChangeLogTable, snapshots: DataFrame) -> None:
    game_attributes = snapshots.select("appid", *SNAPSHOT_ORDER, *TRACKED_COLUMNS)
    with scratch_scope(table.spark):
        for batch in FEED.deliveries(table, game_attributes, list(TRACKED_COLUMNS)):
            incoming = get_latest_snapshots(batch.rows).drop(*SNAPSHOT_ORDER)
            existing = table.current(matching=batch.rows.select("appid"))
            if batch.replayed is None:
                changes = history.scd2_changes(incoming, existing, ["appid"], batch.day)
            else:
                changes = history.reconcile_scd2_versions(
                    batch.replayed, incoming, existing, ["appid"]
                )
            label = format_commit_label(batch.progress)
            table.commit(
                label, changes, progress=batch.progress, expected_rows=batch.size
            )


def explode_developer_credits(games: DataFrame) -> DataFrame:
    """Return one row per game and developer, deduplicating names case-insensitively."""
    games_with_release_date = games.withColumn(
        "released", to_release_date("release_date")
    )
    return (
        explode_list(games_with_release_date, "developers", "name")
        .groupBy("appid", surrogate_key("name").alias("developer_key"))
        .agg(*alias_columns(name="min(name)", released="min(released)"))
    )


def aggregate_developers(credits: DataFrame) -> DataFrame:
    """Return each developer's name (lexicographic minimum), game count and release date range."""
    return credits.groupBy("developer_key").agg(
        *alias_columns(
            developer_name="min(name)",
            game_count="count(appid)",
            first_game_date="min(released)",
            latest_game_date="max(released)",
        )
    )


class DeveloperDimension:
    """Stored SCD Type 1 developer dimension, derived from the current credits of all games.

    An update recomputes only the developers with added, removed or changed credits. Credits are
    stored twice for lookups: indexed by game in ``credits`` and by developer in ``portfolios``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def open_table(
            name: str, keys: Sequence[str], schema: str, index_column: str
        ) -> ChangeLogTable:
            return ChangeLogTable(
                spark, files.join(folder, name), keys, schema, index=[index_column]
            )

        self.credits = open_table("credits", CREDIT_KEYS, CREDIT_SCHEMA, "appid")
        self.portfolios = open_table(
            "portfolios", CREDIT_KEYS, CREDIT_SCHEMA, "developer_key"
        )
        self.members = open_table(
            "members", ["developer_key"], DEVELOPER_SCHEMA, "developer_key"
        )

    def current(self) -> DataFrame:
        """Return one row per developer with at least one game."""
        return self.members.current().drop("content_hash")

    def apply(self, snapshots: DataFrame, days: Sequence[date]) -> None:
        """Upsert and delete developers based on the snapshots for the given days.

        Late-arriving and duplicate rows are safe, as an older snapshot never replaces a newer one.
        """
        pending = FEED.due(
            _filter_by_extract_dates(snapshots, days), self.members.head.progress
        )
        if progress := FEED.last_positions(pending):
            with scratch_scope(snapshots.sparkSession):
                self.credits.commit(
                    format_commit_label(progress), self._credit_changes(pending)
                )
                self._follow_credits(progress)

    def _credit_changes(self, snapshots: DataFrame) -> DataFrame:
        incoming = get_latest_snapshots(snapshots).select(
            "appid",
            "developers",
            "release_date",
            F.struct(*SNAPSHOT_ORDER).alias("seen"),
        )
        last_seen = self.credits.current(matching=snapshots.select("appid"))
        last_seen = last_seen.where("developer_key IS NULL").selectExpr(
            "appid", "seen AS known"
        )
        newer = stage(
            incoming.join(last_seen, "appid", "left").where(
                "known IS NULL OR seen > known"
            )
        )
        desired = union_by_name(
            [explode_developer_credits(newer), newer.select("appid", "seen")]
        )
        existing = self.credits.current(matching=newer.select("appid"))
        deletes = lookup(
            existing, desired.select(*CREDIT_KEYS), CREDIT_KEYS, "left_anti"
        )
        upserts = desired.subtract(existing).withColumn("is_removed", F.lit(False))
        return upserts.unionByName(deletes.withColumn("is_removed", F.lit(True)))

    def _follow_credits(self, progress: Mapping[str, int]) -> None:
        """Propagate pending credit changes, including any left by an interrupted update."""

        def get_pending_changes(table: ChangeLogTable) -> DataFrame:
            credit_changes = self.credits.changes_since(
                table.head.counts.get("credit_commits", 0)
            )
            return credit_changes.where("developer_key IS NOT NULL")

        def get_checkpoint() -> dict[str, int]:
            return {"credit_commits": self.credits.head.version}

        portfolio_changes = last_per_key(
            get_pending_changes(self.portfolios), CREDIT_KEYS, ["_version"]
        )
        version = self.credits.head.version
        row_count = self.credits.head.rows
        self.portfolios.commit(
            str(version), portfolio_changes, get_checkpoint, expected_rows=row_count
        )
        affected = self.members.meet(
            get_pending_changes(self.members).select("developer_key").distinct()
        )
        developers = aggregate_developers(
            self.portfolios.current(matching=affected.rows)
        )
        desired = history.with_content_hash(developers, developers.columns)
        changes = history.scd1_changes(desired, affected.stored, ["developer_key"])
        self.members.commit(
            format_commit_label(progress),
            changes,
            get_checkpoint,
            progress,
            affected.size,
        )


def load_developers(snapshots: DataFrame, output: str) -> DeveloperDimension:
    """Apply unprocessed snapshots: any backlog in one batch, then the latest day."""
    dimension = DeveloperDimension(snapshots.sparkSession, output)
    pending = FEED.due(snapshots, dimension.members.head.progress)
    days = list(map(date.fromisoformat, FEED.last_positions(pending)))
    for batch_days in (days[:-1], days[-1:]):
        if batch_days:
            dimension.apply(snapshots, batch_days)
    return dimension
