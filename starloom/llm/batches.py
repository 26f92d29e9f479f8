"""Helpers for running vectorized Python over text columns in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MIB = 1 << 20
CHUNK_BYTES = 2 * MIB
# Added to each row's text size so that chunks of empty strings are also bounded.
ROW_OVERHEAD_BYTES = 64
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 12 * MIB


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the session already sets it.

    A task holds several off-heap copies of each batch, so Spark's default is costly for text.
    """
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    )


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices of total size at most ``limit`` plus their last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = np.flatnonzero(np.diff(chunk_ids)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *bounds.tolist(), len(sizes)])
    )


def iter_text_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split a text column into slices of about ``chunk_bytes``, on row boundaries."""
    return slices(_estimate_row_bytes(texts), chunk_bytes)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as an Arrow UDF. Its first argument must be the text column.

    ``func`` receives about ``chunk_bytes`` of text per call.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    limit_arrow_batches(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about ``block_bytes``, measured on a text or binary column."""
    buffer, remaining_bytes = [], block_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(_estimate_row_bytes(batch[column]))
            end = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffer.append(batch[:end])
            batch = batch[end:]
            remaining_bytes = remaining_bytes - cumulative_bytes[end - 1]
            if remaining_bytes <= 0:
                yield _drain_batches(buffer)
                remaining_bytes = block_bytes
    if buffer:
        yield _drain_batches(buffer)


def as_struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def parse_arrow_struct(ddl: str) -> pa.StructType:
    """Convert a Spark DDL schema, such as ``"a int, b string"``, to an Arrow struct type."""
    return to_arrow_type(StructType.fromDDL(ddl))


def _drain_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches, clear the buffer and release unused Arrow memory to the OS."""
    block = pa.concat_batches(buffer)
    buffer.clear()
    pa.default_memory_pool().release_unused()
    return block


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
