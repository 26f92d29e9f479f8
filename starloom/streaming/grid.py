"""Streaming upserts of grid readings into current-state tables. Revisions replace older values."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom import files
from starloom.domains.energy.readings import (
    READING_KEY,
    get_latest_values,
    parse_readings,
)
from starloom.domains.energy.upkeep import GridAggregates
from starloom.operators.joins import lookup
from starloom.sources.changelog import ChangeLogTable
from starloom.streaming.sinks import start_update_stream, upsert_batch

STORED_SCHEMA = """
    ba_code string, data_type string, fueltype string, period_start timestamp_ntz, value_mw double,
    fetched_at timestamp_ntz, first_fetched_at timestamp_ntz"""


def current_readings(spark: SparkSession, output: str) -> ChangeLogTable:
    """Open the readings table. Each commit records its batch's rejected row count."""
    path = files.join(output, "readings")
    return ChangeLogTable(spark, path, READING_KEY, STORED_SCHEMA, "date(period_start)")


def merge_readings(table: ChangeLogTable, readings: DataFrame, batch_id: int) -> None:
    """Upsert a batch into the table, writing only new or changed readings.

    The table is partitioned by day, and only the partitions present in the batch are read.
    """
    parsed = parse_readings(readings)
    batch_stats = parsed.selectExpr(
        "collect_set(string(date(period_start))) AS days",
        "count_if(period_start IS NULL OR value IS NULL) AS rejected",
    ).first()
    incoming = get_latest_values(parsed).withColumnRenamed("value", "value_mw")
    revision = "struct(fetched_at, value_mw)"
    stored = table.current(batch_stats.days).selectExpr(
        *READING_KEY, f"{revision} AS stored", "first_fetched_at AS stored_first"
    )
    changes = (
        lookup(incoming, stored, READING_KEY)
        .where(
            f"stored IS NULL OR {revision} > stored OR first_fetched_at < stored_first"
        )
        .selectExpr(
            *READING_KEY,
            f"greatest({revision}, stored).value_mw AS value_mw",
            f"greatest({revision}, stored).fetched_at AS fetched_at",
            "least(first_fetched_at, stored_first) AS first_fetched_at",
        )
    )
    upsert_batch(table, changes, batch_id, lambda: {"rejected": batch_stats.rejected})


def start_grid_upsert(
    readings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start the upsert stream. The table is its only state, so late revisions are never dropped."""
    table = current_readings(readings.sparkSession, output)
    return start_update_stream(
        readings, partial(merge_readings, table), output, interval
    )


def start_grid_aggregates(
    readings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily generation and hourly demand aggregates, retracting superseded values."""
    aggregates = GridAggregates(readings.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        aggregates.merge(str(batch_id), batch)

    return start_update_stream(readings, process_batch, output, interval)
