"""Event-time timers that detect idle keys. State is kept only for running keys.

Spark builds several pandas objects for each group it passes to Python, which costs far more than
the timer itself. Keys are therefore grouped into shards, each with one state row for its timers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starloom.functions.dates import epoch_micros
from starloom.functions.expressions import alias_columns
from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# High enough to balance shards across tasks and keep each shard a small share of its task's keys.
SHARDS_PER_PARTITION = 32
LAST_EVENT = ("micros", "event_id", "is_running")
# Sentinel for a null event ID, which would make pandas cast all IDs in the shard to float.
MIN_EVENT_ID = -(1 << 63)


def detect_timed_out_keys(
    events: DataFrame, keys: Sequence[str], is_running: str, idle_timeout: timedelta
) -> DataFrame:
    """Emit the keys whose latest event satisfies ``is_running`` and is older than ``idle_timeout``.

    The clock is the maximum ``event_time``, including rows with null key columns. An event that has
    already timed out on arrival sets no timer, so the consumer must check it immediately. False
    positives are possible if a key's events arrive out of order or the stream is restarted with a
    different number of shuffle partitions.
    """
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    event_cols = alias_columns(
        micros=epoch_micros("event_time"),
        event_id=f"ifnull(event_id, {MIN_EVENT_ID})",
        is_running=is_running,
    )
    timer_events = events.where("event_time IS NOT NULL").select(*keys, *event_cols)
    # Spark drops events at the watermark, but an event exactly at its timeout still needs a timer.
    watermark_delay = f"{idle_timeout // timedelta(milliseconds=1) + 1} milliseconds"
    # Referencing the event-time column prevents predicate pushdown, so the watermark sees all rows.
    has_key = f"instant IS NULL OR {' AND '.join(f'{key} IS NOT NULL' for key in keys)}"
    return (
        timer_events.withColumn("instant", F.timestamp_micros("micros"))
        .withWatermark("instant", watermark_delay)
        .where(has_key)
        .withColumn(
            "shard", F.pmod(F.xxhash64(*keys), num_partitions * SHARDS_PER_PARTITION)
        )
        .groupBy("shard")
        .applyInPandasWithState(
            partial(_update_timers, list(keys)),
            events.select(*keys).schema,
            f"timers array<{timer_events.schema.simpleString()}>",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def _update_timers(
    names: list[str], _shard: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a shard's events into its timers and yield the keys that have timed out."""
    (stored_timers,) = state.get if state.exists else ([],)
    latest = {timer[: len(names)]: timer[len(names) :] for timer in stored_timers}
    for events in batches:
        for key, event in zip(
            _rows(events, names), _rows(events, LAST_EVENT), strict=True
        ):
            latest[key] = max(event, latest.get(key, event))

    timeouts = {
        key: micros // 1000 - 1
        for key, (micros, _, running) in latest.items()
        if running
    }
    watermark = max(state.getCurrentWatermarkMs(), 1)
    pending = {
        key: timeout for key, timeout in timeouts.items() if timeout >= watermark
    }
    if pending:
        state.update(([key + latest[key] for key in pending],))
        state.setTimeoutTimestamp(min(pending.values()))
    else:
        state.remove()
    if expired_keys := [key for key in timeouts if key not in pending]:
        yield pd.DataFrame(expired_keys, columns=names)


def _rows(events: pd.DataFrame, columns: Sequence[str]) -> Iterator[tuple]:
    return zip(*(events[name].tolist() for name in columns), strict=True)
