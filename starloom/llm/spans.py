"""Word spans within a text, represented as zero-based, half-open intervals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.batches import as_struct
from starloom.llm.segments import as_lists, list_bounds, bounds_to_segment_ids

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_texts: int
) -> pa.Array:
    """Merge overlapping or adjacent spans, returning a sorted list of spans for each text."""
    # Put the text id in the upper 32 bits so that a single sweep handles all texts.
    text_prefix = text_ids.astype(np.int64) << 32
    start_keys = np.sort(text_prefix + starts)
    end_keys = np.sort(text_prefix + ends)
    is_boundary = np.ones(len(start_keys) + 1, bool)
    is_boundary[1:-1] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_boundary[:-1]]
    end_keys = end_keys[is_boundary[1:]]
    spans = as_struct(start=start_keys.astype(np.int32), end=end_keys.astype(np.int32))
    return as_lists(spans, np.searchsorted(start_keys >> 32, np.arange(n_texts + 1)))


def flatten_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of text ids, starts and ends."""
    starts, ends = span_lists.flatten().flatten()
    return (
        bounds_to_segment_ids(list_bounds(span_lists)),
        starts.to_numpy(),
        ends.to_numpy(),
    )


def union_spans(spans: str) -> Column:
    """Aggregate a group's span lists into a single list of merged spans."""

    def merge(span_lists: pa.Array) -> pa.Array:
        return merge_spans(*flatten_spans(span_lists), len(span_lists))

    return F.arrow_udf(merge, SPANS_TYPE)(F.flatten(F.collect_list(spans)))


def count_covered_words(spans: str) -> Column:
    """Return the number of words covered by a list of non-overlapping spans."""
    return F.expr(
        f"aggregate({spans}, 0L, (words, span) -> words + span.end - span.start)"
    )
