"""Two-level shuffle that routes packed rows to a large number of buckets via relay partitions.

Each text block emits one packed row per bucket. As the bucket count approaches the block's word
count, rows shrink to a single item and every task writes tiny shuffle blocks. To avoid this, rows
for a contiguous bucket range are bundled and sent to a relay partition for that range. The relay
receives bundles from many blocks and merges them back into one row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import MIB, text_blocks
from starloom.llm.distribution import Buckets
from starloom.llm.segments import (
    as_binaries,
    as_lists,
    sizes_to_bounds,
    flat_bytes,
    list_bounds,
    pack,
    run_bounds,
    unpack,
)

# Up to this bucket count, a block's rows hold about ten items or more and skip the relay stage.
DIRECT_BUCKETS = 1 << 16
# Bytes that a relay merges per batch, measured on the last column.
RELAY_BYTES = 8 * MIB
BYTE = np.dtype(np.uint8)

# Item dtype per column: a structured dtype for ``pack`` output, ``BYTE``, or a list's numeric type.
ColumnDtypes = Mapping[str, np.dtype]


def route_to_buckets(
    rows: DataFrame,
    assign_buckets: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    columns: str,
    dtypes: ColumnDtypes,
    buckets: Buckets,
) -> DataFrame:
    """Apply ``assign_buckets`` to ``rows``, returning an int ``bucket`` column plus ``columns``.

    Each batch from ``assign_buckets`` must be sorted by bucket. Above ``DIRECT_BUCKETS``, rows in the
    same bucket may be concatenated. A task sends all its bundles for a bucket range to one relay, so
    a retried relay emits the same items, and no relay receives a range from every task.
    """
    schema = f"bucket int, {columns}"
    if buckets.count <= DIRECT_BUCKETS:
        return rows.mapInArrow(assign_buckets, schema)
    width = isqrt(buckets.count - 1) + 1
    relays_per_range = max(2, ceil(buckets.tasks / width))

    def bundle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_relay = width * (TaskContext.get().partitionId() % relays_per_range)
        return (
            _bundle_rows(batch, dtypes, width, first_relay)
            for batch in filter(len, assign_buckets(batches))
        )

    def merge_bundles(bundles: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _unbundle_rows(block, dtypes)
            for block in text_blocks(bundles, RELAY_BYTES, [*dtypes][-1])
        )

    bundled = rows.mapInArrow(bundle_batches, f"relay int, contents binary, {columns}")
    return bundled.repartitionById(width * relays_per_range, F.col("relay")).mapInArrow(
        merge_bundles, schema
    )


class _FlatColumn(NamedTuple):
    """A column's flattened values and row bounds."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, item: np.dtype) -> _FlatColumn:
        """Flatten an Arrow column, given its item dtype from ``ColumnDtypes``."""
        if item.names:
            return cls(unpack(column, item), flat_bytes(column)[1] // item.itemsize)
        if item == BYTE:
            return cls(*flat_bytes(column))
        return cls(column.flatten().to_numpy(), list_bounds(column))

    def take(self, rows: np.ndarray) -> _FlatColumn:
        """Select rows by index, in the given order."""
        item_size = self.values.itemsize
        row_bytes = as_binaries(self.values.view(BYTE), self.bounds * item_size)
        data, bounds = flat_bytes(row_bytes.take(rows))
        return _FlatColumn(data.view(self.values.dtype), bounds // item_size)

    def joined(self, runs: np.ndarray) -> pa.Array:
        """Concatenate each run of rows into a single Arrow value."""
        dtype = self.values.dtype
        to_arrow = pack if dtype.names else as_binaries if dtype == BYTE else as_lists
        return to_arrow(self.values, self.bounds[runs])


def _entry_dtype(dtypes: ColumnDtypes) -> np.dtype:
    """Return the metadata dtype of a bundled row: bucket delta (``gap``) and item count per column."""
    return np.dtype([(name, "<u4") for name in ("gap", *dtypes)])


def _bundle_rows(
    rows: pa.RecordBatch, dtypes: ColumnDtypes, width: int, first_relay: int
) -> pa.RecordBatch:
    """Return one bundle per range of ``width`` buckets, with row metadata in ``contents``."""
    buckets = rows["bucket"].to_numpy()
    range_bounds = run_bounds(buckets // width)
    range_starts = range_bounds[:-1]
    entries = np.empty(len(buckets), _entry_dtype(dtypes))
    columns = {}
    entries["gap"] = np.diff(buckets, prepend=0)
    entries["gap"][range_starts] = buckets[range_starts]
    for name, dtype in dtypes.items():
        flat_column = _FlatColumn.of(rows[name], dtype)
        entries[name], columns[name] = np.diff(flat_column.bounds), flat_column.joined(
            range_bounds
        )
    relay_ids = first_relay + buckets[range_starts] // width
    return pa.record_batch(
        {"relay": relay_ids, "contents": pack(entries, range_bounds), **columns}
    )


def _unbundle_rows(bundles: pa.RecordBatch, dtypes: ColumnDtypes) -> pa.RecordBatch:
    """Unpack bundles and merge their items into one row per bucket."""
    entries, bounds = _FlatColumn.of(bundles["contents"], _entry_dtype(dtypes))
    cumulative_gaps = sizes_to_bounds(entries["gap"])
    buckets = cumulative_gaps[1:] - np.repeat(
        cumulative_gaps[bounds[:-1]], np.diff(bounds)
    )
    order = np.argsort(buckets, kind="stable")
    runs = run_bounds(buckets[order])
    columns = {"bucket": buckets[order[runs[:-1]]].astype(np.int32)}
    for name, dtype in dtypes.items():
        flat_column = _FlatColumn(
            _FlatColumn.of(bundles[name], dtype).values, sizes_to_bounds(entries[name])
        )
        columns[name] = flat_column.take(order).joined(runs)
    return pa.record_batch(columns)
