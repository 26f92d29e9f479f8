"""Deduplicate substrings across a corpus using Rabin-Karp hashes of word windows.

Each fixed-length window of words gets two rolling hashes: one assigns it to a bucket, and the other
is its deduplication key within that bucket. Every occurrence after the first is a duplicate.
Duplicate windows are merged into maximal spans per document, which are removed from the text.

The bucket count scales with the corpus to keep about a million windows per bucket, so the hash
collision probability per window stays near 2^-44 regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.llm.batches import (
    MIB,
    as_struct,
    limit_arrow_batches,
    text_blocks,
    make_text_udf,
)
from starloom.llm.distribution import Buckets, broadcast_if_small, releasing_shuffles
from starloom.llm.routing import route_to_buckets
from starloom.llm.segments import (
    as_lists,
    as_strings,
    sizes_to_bounds,
    flat_bytes,
    is_duplicated,
    list_bounds,
    bounds_to_segment_ids,
    pack,
    run_bounds,
    segment_sums,
    unpack,
)
from starloom.llm.spans import SPANS_TYPE, flatten_spans, merge_spans
from starloom.llm.words import dictionary_encode_words, split_words
from starloom.session import stage

WINDOW_WORDS = 20
# Polynomial hashes modulo 2^64 collide on a long two-word Thue-Morse sequence and its complement.
# Up to this length, 29 bits still distinguish them; from 1,024 words on, none do.
MAX_WINDOW_WORDS = 255
BLOCK_BYTES = 4 * MIB
BUCKET_BYTES = 8 * MIB
# Batch size for processing a bucket, as a multiple of the block size. Most buckets need one batch.
BLOCKS_PER_COUNT_BATCH = 6
# Rolling hash base. It must be odd to be invertible modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15
# A window's location. ``settled`` is the number of consecutive windows, starting at this one,
# already identified as duplicates within their own block.
LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("settled", "u1")])
MAX_SETTLED = np.iinfo(LOCATION_DTYPE["settled"]).max
REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, text string"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate texts and return ``(doc_id, n_words, n_removed, removed_spans, text)`` per row.

    Words are delimited by ASCII whitespace. A word and its trailing whitespace are removed if the
    word is in a window that also occurs earlier, either under a smaller ``doc_id`` or earlier in
    the same text. Duplicates are detected on the original input. All other text is unchanged.

    Null, empty and short texts have no windows and pass through unchanged. Rows with a null ID are
    excluded from matching and also pass through. Rows that share an ID are treated as versions of
    one document: windows at the same position are not duplicates of each other, and the same
    positions are removed from every version. Texts are hashed in full, other columns are ignored,
    and empty input produces empty output.
    """
    return _deduplicate_texts(docs.select("doc_id", "text"), window).select(
        "row.doc_id",
        "cut.n_words",
        "cut.n_removed",
        *alias_columns(removed_spans="spans"),
        "cut.text",
    )


def drop_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, min_words: int = 1
) -> DataFrame:
    """Return ``docs`` with the texts that ``remove_repeats`` leaves, and with all other columns.

    A column ``n_chars`` follows a changed text. A document that is cut to below ``min_words`` goes.
    """
    is_modified = F.col("cut.n_removed") > 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("cut.text")
    }
    if "n_chars" in columns:
        length = F.length("cut.text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, length).otherwise(columns["n_chars"])
    is_long_enough = F.expr("cut.n_words - cut.n_removed") >= min_words
    filtered_df = _deduplicate_texts(docs, window).where(~is_modified | is_long_enough)
    return filtered_df.select(*alias_columns(**columns))


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(doc_id, spans)`` with the maximal spans to remove, for documents that have any."""
    if not 1 <= window <= MAX_WINDOW_WORDS:
        raise ValueError(f"window must be from 1 to {MAX_WINDOW_WORDS}.")
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text").dropna()
    limit_arrow_batches(docs.sparkSession)
    buckets = Buckets.for_texts(texts_df, BUCKET_BYTES)
    # Sort so that a retried task produces the same blocks.
    windows_df = route_to_buckets(
        texts_df.sortWithinPartitions("doc_id", "text"),
        partial(_partition_windows, window, buckets.count, block_bytes),
        "hashes array<bigint>, places binary",
        {"hashes": np.dtype(np.int64), "places": LOCATION_DTYPE},
        buckets,
    )
    rebatch = partial(
        text_blocks, block_bytes=BLOCKS_PER_COUNT_BATCH * block_bytes, column="places"
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(rebatch(batches), buckets.count)

    def merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_duplicate_windows(rebatch(batches), window)

    duplicates_df = buckets.group(windows_df).applyInArrow(
        find_duplicates, "bucket int, places binary"
    )
    return buckets.group(duplicates_df).applyInArrow(
        merge_duplicates, f"doc_id bigint, spans {SPANS_TYPE}"
    )


def rolling_hashes(values: np.ndarray, window: int) -> np.ndarray:
    """Return the polynomial hash, modulo 2^64, of each sliding window of unsigned values."""
    powers = np.cumprod(np.full(len(values), HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(values), pow(HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(values * inverse_powers))
    return (prefix_sums[window:] - prefix_sums[:-window]) * powers[window - 1 :]


def _deduplicate_texts(docs: DataFrame, window: int) -> DataFrame:
    """Return each input ``row`` with its duplicate ``spans`` and the result struct ``cut``."""
    with releasing_shuffles(docs.sparkSession):
        spans_df = stage(find_duplicate_spans(docs, window))
    spans_df = broadcast_if_small(spans_df, "96 + 32 * size(spans)")
    joined_df = docs.selectExpr("struct(*) AS row").join(
        spans_df, F.expr("row.doc_id = doc_id"), "left"
    )
    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for a later filter.
    result = make_text_udf(_remove_spans, REMOVAL_SCHEMA).asNondeterministic()(
        "row.text", "spans"
    )
    return joined_df.select(
        "row",
        *alias_columns(
            spans=f"ifnull(spans, CAST(array() AS {SPANS_TYPE}))", cut=result
        ),
    )


def _partition_windows(
    window: int, buckets: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition windows, yielding one row per document block and bucket."""
    for block in text_blocks(batches, block_bytes):
        hashes, bucket_hashes, locations = _hash_windows(block, window)
        # Only the first window per hash in a block needs a global check. The rest are run-length
        # encoded and partitioned by document, so very common passages do not skew one bucket.
        is_duplicate = _is_duplicate_window(hashes, locations)
        continues_run = (
            is_duplicate
            & np.roll(is_duplicate, 1)
            & (locations["start"] % MAX_SETTLED > 0)
        )
        output_indices = np.flatnonzero(~continues_run)
        run_starts = output_indices[is_duplicate[output_indices]]
        locations["settled"][run_starts] = np.diff(
            output_indices, append=len(locations)
        )[is_duplicate[output_indices]]
        hashes[run_starts], bucket_hashes[run_starts] = 0, _hash_doc_ids(
            locations[run_starts]
        )
        bucket_ids, order, bounds = _assign_buckets(
            bucket_hashes[output_indices], buckets
        )
        order = output_indices[order]
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "hashes": as_lists(hashes[order], bounds),
                "places": pack(locations.take(order), bounds),
            }
        )


def _assign_buckets(
    hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct bucket IDs, the indices that sort by bucket, and each bucket's bounds."""
    bucket_ids = ((hashes >> 24) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    return bucket_ids[order[bounds[:-1]]].astype(np.int32), order, bounds


def _hash_doc_ids(locations: np.ndarray) -> np.ndarray:
    return locations["doc_id"].astype(np.uint64) * np.uint64(HASH_BASE)


def _hash_windows(
    block: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return two independent hashes and the location of every window."""
    words = split_words(block["text"])
    vocabulary, codes, bounds = dictionary_encode_words(words)
    digests = b"".join(
        map(xxhash.xxh3_128_digest, vocabulary.view(pa.binary()).to_pylist())
    )
    doc_indices, starts = words.windows(window)
    hashes, bucket_hashes = (
        rolling_hashes(word_hashes[codes], window)[starts]
        for word_hashes in np.frombuffer(digests, "<u8").reshape(-1, 2).T
    )
    locations = np.zeros(len(starts), LOCATION_DTYPE)
    locations["doc_id"], locations["start"] = (
        block["doc_id"].to_numpy()[doc_indices],
        starts - bounds[doc_indices],
    )
    return hashes.view(np.int64), bucket_hashes, locations


def _is_duplicate_window(hashes: np.ndarray, locations: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs at an earlier location."""
    candidates = np.flatnonzero(is_duplicated(hashes))
    candidates = candidates[
        np.lexsort(
            [
                locations["start"][candidates],
                locations["doc_id"][candidates],
                hashes[candidates],
            ]
        )
    ]
    bounds = run_bounds(hashes[candidates])
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[candidates] = (
        locations[candidates]
        != locations[candidates[bounds[bounds_to_segment_ids(bounds)]]]
    )
    return is_duplicate


def _find_bucket_duplicates(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Find the duplicate windows in one bucket and repartition them by document.

    Only the earliest window seen per hash stays in memory, however many blocks contain that hash.
    """
    hashes = np.empty(0, np.int64)
    locations = np.empty(0, LOCATION_DTYPE)
    for batch in batches:
        hashes = np.append(hashes, batch["hashes"].flatten())
        locations = np.append(locations, unpack(batch["places"], LOCATION_DTYPE))
        is_duplicate = (locations["settled"] > 0) | _is_duplicate_window(
            hashes, locations
        )
        duplicates = locations.compress(is_duplicate)
        hashes = hashes.compress(~is_duplicate)
        locations = locations.compress(~is_duplicate)
        bucket_ids, order, bounds = _assign_buckets(_hash_doc_ids(duplicates), buckets)
        yield pa.record_batch(
            {"bucket": bucket_ids, "places": pack(duplicates.take(order), bounds)}
        )


def _merge_duplicate_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> pa.RecordBatch:
    """Merge duplicate windows into maximal spans for each document.

    Only the merged spans stay in memory between batches, however many rows share an ID.
    """
    doc_ids = np.empty(0, np.int64)
    spans = merge_spans(*np.empty((3, 0), np.int64), 0)
    for batch in batches:
        duplicates = unpack(batch["places"], LOCATION_DTYPE)
        last_starts = duplicates["start"] + np.maximum(duplicates["settled"], 1) - 1
        doc_indices, starts, ends = flatten_spans(spans)
        span_doc_ids = np.append(doc_ids[doc_indices], duplicates["doc_id"])
        doc_ids, doc_indices = np.unique(span_doc_ids, return_inverse=True)
        starts = np.append(starts, duplicates["start"])
        ends = np.append(ends, last_starts + window)
        spans = merge_spans(doc_indices, starts, ends, len(doc_ids))
    return pa.record_batch({"doc_id": doc_ids, "spans": spans})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's spans and return it with its original and removed word counts."""
    words = split_words(texts)
    data, text_bounds = flat_bytes(texts)
    doc_indices, starts, ends = flatten_spans(spans)
    starts, ends = (
        np.minimum(offsets, words.counts[doc_indices]) for offsets in (starts, ends)
    )
    byte_starts = np.append(words.byte_starts, len(data))
    span_byte_starts, span_byte_ends = (
        np.minimum(
            byte_starts[words.bounds[doc_indices] + offsets],
            text_bounds[doc_indices + 1],
        )
        for offsets in (starts, ends)
    )
    retained_ranges = zip(
        [0, *span_byte_ends.tolist()],
        [*span_byte_starts.tolist(), len(data)],
        strict=True,
    )
    retained_bytes = np.concatenate([data[start:end] for start, end in retained_ranges])
    cleaned_texts = as_strings(
        retained_bytes,
        text_bounds
        - sizes_to_bounds(span_byte_ends - span_byte_starts)[list_bounds(spans)],
    )
    return as_struct(
        n_words=words.counts,
        n_removed=segment_sums(ends - starts, list_bounds(spans)),
        text=pc.if_else(texts.is_valid(), cleaned_texts, None),
    )
