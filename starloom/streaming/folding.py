"""Exactly-once incremental aggregation of event streams, without Spark's state store.

Processed event IDs are stored in a key-indexed table partitioned by event hour. A batch reads only
the partitions its events fall in, so its cost does not grow with the age of the stream, and events
are deduplicated however late they arrive. With a lateness limit, only the partitions within that
limit are retained, so the table size stays bounded for as long as the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom import files
from starloom.functions.dates import epoch_micros, from_epoch_micros
from starloom.functions.expressions import literal, alias_columns
from starloom.session import scratch_scope, stage
from starloom.sources.changelog import ChangeLogTable, StagedBatch
from starloom.streaming.sinks import start_update_stream

EVENT_KEY = ("event_time", "event_id")
EVENT_HOUR = "concat(date(event_time), '-', hour(event_time))"


def event_hour(moment: datetime) -> str:
    """Return the ``EVENT_HOUR`` partition value for a timestamp."""
    return f"{moment.date()}-{moment.hour}"


def open_processed_events(spark: SparkSession, output: str) -> ChangeLogTable:
    """Open the table of event IDs already processed by the stream in ``output``."""
    path = files.join(output, "counted")
    schema = "event_time timestamp_ntz, event_id bigint"
    return ChangeLogTable(spark, path, EVENT_KEY, schema, EVENT_HOUR, EVENT_KEY)


def start_incremental_aggregation(
    events: DataFrame,
    merge_batch: Callable[[DataFrame, str], None],
    output: str,
    interval: str | None,
    max_lateness: str | None,
) -> StreamingQuery:
    """Start a stream that calls ``merge_batch`` with each batch's unprocessed events and a label.

    ``merge_batch`` must commit under that label. The event IDs are committed afterwards, so a batch
    replayed after a restart gets the same events and skips completed commits. With
    ``max_lateness``, such as "6 hours", events older than the watermark (the latest event time in
    earlier batches minus that limit) are dropped. Their IDs are evicted, so the watermark never
    moves back, even after a restart with a different limit.
    """
    processed = open_processed_events(events.sparkSession, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = str(batch_id)
        progress = dict(processed.head.progress)
        if label == processed.head.label:
            return
        if "horizon" in progress:
            batch = _filter_events_since(batch, progress["horizon"])
        with scratch_scope(processed.spark):
            staged = processed.meet(batch.distinct())
            if not staged.size:
                return
            new_events = staged.rows
            if processed.head.live:
                new_events = stage(
                    new_events.join(staged.stored, list(EVENT_KEY), "left_anti")
                )
            merge_batch(new_events, label)
            if max_lateness:
                cutoff = alias_columns(
                    horizon=f"max(event_time) - INTERVAL {literal(max_lateness)}"
                )
                watermark = (
                    staged.rows.select(*cutoff)
                    .select(epoch_micros("horizon"))
                    .first()[0]
                )
                watermark = progress["horizon"] = max(
                    watermark, progress.get("horizon", watermark)
                )
                new_events = _filter_events_since(new_events, watermark)
                processed.forget(
                    lambda hour: _parse_hour_end(hour) <= from_epoch_micros(watermark)
                )
            processed.commit(
                label, new_events, progress=progress, expected_rows=staged.size
            )

    return start_update_stream(events, process_batch, output, interval)


def merge_partial_aggregates(
    table: ChangeLogTable, partials: StagedBatch, **merge_exprs: str
) -> DataFrame:
    """Merge a batch's partial aggregates with the stored aggregates for the same keys."""
    combined = partials.rows.unionByName(partials.stored.select(*partials.rows.columns))
    return combined.groupBy(*table.keys).agg(*alias_columns(**merge_exprs))


def _filter_events_since(events: DataFrame, cutoff_micros: int) -> DataFrame:
    return events.where(f"event_time >= {literal(from_epoch_micros(cutoff_micros))}")


def _parse_hour_end(hour: str) -> datetime:
    return datetime.strptime(hour, "%Y-%m-%d-%H") + timedelta(hours=1)
