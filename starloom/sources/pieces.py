"""Stream files as small byte segments from any file system that Spark can read.

Spark's text reader splits a file on a delimiter and preserves all other bytes. Each task therefore
receives its byte range in order and holds only one batch in memory at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A range size large enough that no file is split.
WHOLE_FILE_BYTES = 1 << 43
FILE_ID = "xxhash64(_metadata.file_path)"


class FileRange(NamedTuple):
    """A file's ``FILE_ID`` and size, and the start offset of a byte range within it."""

    file: int
    size: int
    start: int


class Chunk(NamedTuple):
    """Consecutive segments as a single byte array, with the end offset of each segment."""

    data: np.ndarray
    ends: np.ndarray


def map_ranges(
    spark: SparkSession,
    path: str,
    delimiter: str,
    range_bytes: int,
    process_range: Callable[[FileRange, Iterator[Chunk]], Iterable[pa.RecordBatch]],
    schema: str,
    **options: str,
) -> DataFrame:
    """Apply ``process_range`` to the chunks of each byte range of the files at ``path``.

    Each segment ends with ``delimiter`` and belongs to exactly one range. The delimiter is appended
    to a file's last segment if missing. Ranges are deterministic regardless of cluster size. They
    are configured in a cloned session, so stage the result into ``spark`` before combining it with
    other DataFrames.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        cloned_session.conf.set(f"spark.sql.files.{setting}", str(range_bytes))
    segments_df = cloned_session.read.load(
        str(path), "text", lineSep=delimiter, **options
    ).selectExpr(
        f"{FILE_ID} AS file",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS start",
        f"concat(binary(value), X'{delimiter.encode().hex()}') AS piece",
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_range, chunks in groupby(_iter_chunks(batches), itemgetter(0)):
            yield from process_range(file_range, map(itemgetter(1), chunks))

    return segments_df.mapInArrow(process_partition, schema)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[FileRange, Chunk]]:
    for batch in filter(len, batches):
        ranges = np.stack(
            [batch[name].to_numpy() for name in FileRange._fields], axis=1
        )
        range_boundaries = np.flatnonzero((ranges[1:] != ranges[:-1]).any(axis=1)) + 1
        segments = batch["piece"].cast(pa.large_binary())
        _, offsets_buffer, data_buffer = segments.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[segments.offset :]
        for start, end in pairwise([0, *range_boundaries, len(batch)]):
            chunk_data = np.frombuffer(data_buffer, np.uint8)[
                offsets[start] : offsets[end]
            ]
            chunk = Chunk(chunk_data, offsets[start + 1 : end + 1] - offsets[start])
            yield FileRange(*ranges[start].tolist()), chunk
