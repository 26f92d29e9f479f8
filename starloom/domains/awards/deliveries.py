"""Daily incremental load that upserts awards into a table with one current row per award."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns
from starloom.operators.selection import union_by_name
from starloom.plans.increments import DailyFeed, Delivery, format_commit_label
from starloom.session import scratch_scope, stage
from starloom.sources.changelog import ChangeLogTable, Commit
from starloom.sources.extracts import SCHEMAS

STORED_SCHEMA = f"""{SCHEMAS["awards"]},
    content_hash binary, first_loaded_on date, last_changed_on date, versions bigint"""
# Ingestion metadata, not award attributes, so excluded from change detection.
DELIVERY_COLUMNS = ("row_seq", "fetched_on")
FEED = DailyFeed(key="award_id", moment="fetched_on", position="row_seq")
IS_CHANGE = "award_id IS NOT NULL AND change != 'unchanged'"
MERGE_METRICS = {
    "inserted": "count_if(change = 'inserted' AND award_id IS NOT NULL)",
    "updated": "count_if(change = 'updated')",
    "unchanged": "count_if(change = 'unchanged')",
    "rejected": "coalesce(sum(if(award_id IS NULL, delivered, 0)), 0)",
}


def current_awards(spark: SparkSession, path: str) -> ChangeLogTable:
    """Open the current awards table. Its commits record each day's merge metrics."""
    return ChangeLogTable(spark, path, ["award_id"], STORED_SCHEMA, index=["award_id"])


def merge_delivery(table: ChangeLogTable, awards: DataFrame, day: date) -> None:
    """Upsert the rows fetched on ``day``, writing only new and changed awards.

    The day's latest row per award is used, and rows with a null id are rejected. The merge is
    idempotent, and late-arriving rows produce the same result as if they had arrived on time.
    """
    _merge_pending_deliveries(table, awards.where(f"fetched_on = {literal(day)}"))


def load_deliveries(awards: DataFrame, output: str) -> ChangeLogTable:
    """Upsert all unprocessed rows into the awards table, one day at a time in date order."""
    table = current_awards(awards.sparkSession, output)
    _merge_pending_deliveries(table, awards)
    return table


def _merge_pending_deliveries(table: ChangeLogTable, awards: DataFrame) -> None:
    tracked_cols = [
        name for name in awards.columns if name not in ("award_id", *DELIVERY_COLUMNS)
    ]
    with scratch_scope(table.spark):
        new_deliveries = []
        for delivery in FEED.deliveries(table, awards, tracked_cols):
            if delivery.replayed is None:
                new_deliveries.append(delivery)
            else:
                _merge_late_delivery(table, delivery, tracked_cols)
        if new_deliveries:
            _merge_new_days(table, new_deliveries)


def _merge_new_days(table: ChangeLogTable, deliveries: list[Delivery]) -> None:
    """Merge deliveries newer than the last merged day, with one commit per day.

    Change detection covers all days at once and compares only content hashes, so a backlog needs
    just one lookup of the stored awards.
    """
    incoming_df = union_by_name(delivery.rows for delivery in deliveries)
    stored_df = table.current(matching=incoming_df.select("award_id"))
    classified_df = stage(
        _detect_daily_changes(incoming_df, stored_df), partition_by="last_changed_on"
    )
    metrics_df = classified_df.groupBy("last_changed_on").agg(
        F.struct(*alias_columns(**MERGE_METRICS))
    )
    metrics_by_day = {day: metrics.asDict() for day, metrics in metrics_df.collect()}
    changes_df = classified_df.where(IS_CHANGE).drop("award_id")
    pending_commits = []
    for delivery in deliveries:
        metrics, day_filter = (
            metrics_by_day[delivery.day],
            f"last_changed_on = {literal(delivery.day)}",
        )
        row_count = metrics["inserted"] + metrics["updated"]
        progress = delivery.progress
        commit = Commit(
            label=format_commit_label(progress),
            rows=row_count,
            counts=metrics,
            progress=progress,
        )
        pending_commits.append(
            (commit, delivery.rows.join(changes_df.where(day_filter), "row_seq"))
        )
    table.commit_series(pending_commits)


def _detect_daily_changes(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare each award's latest row per day with its previous daily row or the stored row."""
    daily_df = incoming_df.groupBy(
        "award_id", *alias_columns(last_changed_on="fetched_on")
    ).agg(
        *alias_columns(
            row_seq="max(row_seq)",
            hash="max_by(content_hash, row_seq)",
            delivered="count(*)",
        )
    )
    stored_state_df = stored_df.select(
        "award_id", "content_hash", "first_loaded_on", "versions"
    )
    window_clause = "OVER (PARTITION BY award_id ORDER BY last_changed_on)"
    prev_hash = f"ifnull(lag(hash) {window_clause}, content_hash)"
    change_type = (
        "if(before IS NULL, 'inserted', if(before = hash, 'unchanged', 'updated'))"
    )
    return (
        daily_df.join(stored_state_df.hint("merge"), "award_id", "left")
        .select("*", *alias_columns(before=prev_hash))
        .select(
            "award_id",
            "row_seq",
            "delivered",
            "last_changed_on",
            *alias_columns(
                change=change_type,
                first_loaded_on=f"ifnull(first_loaded_on, min(last_changed_on) {window_clause})",
                versions=f"ifnull(versions, 0) + count_if(NOT before <=> hash) {window_clause}",
            ),
        )
    )


def _merge_late_delivery(
    table: ChangeLogTable, delivery: Delivery, tracked_cols: list[str]
) -> None:
    struct_fields = ", ".join([*tracked_cols, *DELIVERY_COLUMNS, "content_hash"])
    incoming_df = (
        delivery.rows.groupBy("award_id")
        .agg(
            *alias_columns(
                last=f"max_by(struct({struct_fields}), row_seq)", delivered="count(*)"
            )
        )
        .select("award_id", "last.*", "delivered")
    )
    stored_df = table.current(matching=delivery.rows.select("award_id"))
    observation = Observation()
    classified_df = _detect_late_changes(
        incoming_df, stored_df, delivery.replayed, tracked_cols
    )
    changes_df = classified_df.observe(
        observation, *alias_columns(**MERGE_METRICS)
    ).where(IS_CHANGE)
    table.commit(
        format_commit_label(delivery.progress),
        changes_df,
        lambda: observation.get,
        delivery.progress,
    )


def _detect_late_changes(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    versions_df: DataFrame,
    tracked_cols: list[str],
) -> DataFrame:
    """Detect changes from late-arriving rows using each award's full version history.

    The latest version is either the late-arriving row or the row already stored.
    """
    metadata_exprs = {
        "content_hash": "max_by(content_hash, version_no)",
        "row_seq": "max_by(row_seq, version_no)",
        "fetched_on": "max(effective_date)",
        "first_loaded_on": "min(effective_date)",
        "last_changed_on": "max(effective_date)",
        "versions": "count(*)",
    }
    is_unchanged = " AND ".join(f"{name} = stored.{name}" for name in metadata_exprs)
    change_type = (
        f"if(stored IS NULL, 'inserted', if({is_unchanged}, 'unchanged', 'updated'))"
    )
    value_template = "if(content_hash = late.content_hash, late.{0}, stored.{0})"
    return (
        incoming_df.select(
            "award_id",
            "delivered",
            F.struct("content_hash", *tracked_cols).alias("late"),
        )
        .join(
            stored_df.select("award_id", F.struct("*").alias("stored")),
            "award_id",
            "left",
        )
        .join(
            versions_df.groupBy("award_id").agg(*alias_columns(**metadata_exprs)),
            "award_id",
            "left",
        )
        .select(
            "*",
            *alias_columns(
                change=change_type,
                **{name: value_template.format(name) for name in tracked_cols},
            ),
        )
    )
