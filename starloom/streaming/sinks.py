"""Helpers for starting streams and upserting their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom import files
from starloom.sources.changelog import ChangeLogTable

STATE_STORE = "spark.sql.streaming.stateStore"
# RocksDB keeps state on disk instead of the heap, and changelog checkpointing uploads only each
# batch's changes.
STATE_DEFAULTS = {
    f"{STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a stream triggered every ``interval``, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=files.join(output, "checkpoint")
    )


def start_update_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch's new and updated rows to ``handler``.

    Applies ``STATE_DEFAULTS`` to the session without overriding its existing settings.
    """
    conf = stream.sparkSession.conf
    for name, value in STATE_DEFAULTS.items():
        conf.set(name, conf.get(name, value))
    return start(
        stream.writeStream.outputMode("update").foreachBatch(handler), output, interval
    )


def upsert_batch(
    table: ChangeLogTable,
    changes: DataFrame,
    batch_id: int,
    get_counts: Callable[[], Mapping[str, int]] = dict,
) -> None:
    """Commit a micro-batch under its batch ID, so that a replay after a restart is idempotent."""
    if str(batch_id) == table.head.label:
        # The stream's state advances only if the replayed batch is fully evaluated.
        changes.write.save(format="noop", mode="append")
    else:
        table.commit(str(batch_id), changes, get_counts)
