"""Helpers for flat arrays split into consecutive segments, such as the words of a batch of texts.

``bounds`` holds the start offset of each segment, followed by the total array length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    return np.diff(sizes_to_bounds(values)[bounds])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range ids and values."""
    bounds = sizes_to_bounds(ends - starts)
    range_ids = bounds_to_segment_ids(bounds)
    return range_ids, np.arange(bounds[-1]) + (starts - bounds[:-1])[range_ids]


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    sorted_keys = np.sort(keys)
    duplicates = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    return pc.is_in(pa.array(keys), duplicates).to_numpy(zero_copy_only=False)


def as_lists(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Return one Arrow list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_bounds(lists: pa.Array) -> np.ndarray:
    """Return the bounds of Arrow lists within their flattened values, treating nulls as empty."""
    return sizes_to_bounds(pc.list_value_length(lists).fill_null(0).to_numpy())


def as_binaries(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Return one Arrow binary value per segment of bytes."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def as_strings(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Return one Arrow string per segment of UTF-8 bytes."""
    return as_binaries(data, bounds).view(pa.string())


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each segment as a binary value of byte planes: byte 0 of all records, then byte 1, ...

    Small or slowly increasing numbers become long runs of equal bytes, which Spark compresses well.
    """
    width = records.itemsize
    planes = records.view(np.uint8).reshape(-1, width).T
    packed = np.empty(records.nbytes, np.uint8)
    for plane, offsets in zip(
        planes, _iter_byte_plane_offsets(bounds, width), strict=True
    ):
        packed[offsets] = plane
    return as_binaries(packed, np.multiply(bounds, width))


def unpack(values: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Decode binary values produced by ``pack`` into a flat array of records."""
    packed, byte_bounds = flat_bytes(values)
    width = np.dtype(dtype).itemsize
    planes = [
        packed[offsets]
        for offsets in _iter_byte_plane_offsets(byte_bounds // width, width)
    ]
    return np.stack(planes, axis=1).view(dtype).ravel()


def _iter_byte_plane_offsets(bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each byte plane, yield the offset of every record's byte in the packed buffer."""
    sizes = np.diff(bounds)
    strides = np.repeat(sizes, sizes)
    offsets = np.arange(bounds[-1]) + np.repeat(bounds[:-1], sizes) * (width - 1)
    for _ in range(width):
        yield offsets
        offsets += strides
