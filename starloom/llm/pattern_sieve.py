"""Single-pass Wu-Manber search for pattern sets too large to fit in one task's memory.

Spark aggregates all patterns into two tables of bounded size: a shift table and a Bloom filter of
the suffix buckets. Each task uses them to skip through its texts and keep the few candidate windows
that may match a pattern. The patterns stay distributed. Only the candidates are shuffled to them
and compared word for word, so the result is exact however saturated the two tables are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.llm.batches import MIB, as_struct, text_blocks, make_text_udf
from starloom.llm.distribution import salted_join
from starloom.llm.segments import as_lists, expand_ranges
from starloom.llm.spans import union_spans
from starloom.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    dictionary_encode_words,
    split_words,
)
from starloom.session import stage

MAX_BLOCK_WORDS = 3
# Words scanned per cursor. All cursors in a chunk advance in one vectorized step.
LANE_WORDS = 256
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The filter is sized to match the item text, up to this limit. A quarter of it is the shift table.
SIEVE_BYTES = 64 * MIB
# A block's shift entry is a one-byte bitmask, with one bit per distance from the end of a pattern.
DISTANCES = 8
LEAST_DISTANCE = np.array(
    [DISTANCES] + [(n & -n).bit_length() - 1 for n in range(1, 256)]
)
BUCKET_PROBES = 3
ITEM_CHUNK_BYTES = MIB // 2
SUSPECTS = "n_words bigint, windows array<struct<start: int, phrase: string>>"


def split_search_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split the texts on non-alphanumeric ASCII characters."""
    return split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def patterns_by_length(
    words: TokenizedTexts, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each pattern length with the item indexes and start positions of its patterns."""
    lengths = np.clip(words.counts, 1, window)
    item_indexes, starts = expand_ranges(
        words.bounds[:-1], words.bounds[1:] - lengths + 1
    )
    lengths = lengths[item_indexes]
    for length in np.unique(lengths).tolist():
        yield length, item_indexes[lengths == length], starts[lengths == length]


def get_block_size(length: int) -> int:
    """Return the block size, in words, for patterns of ``length`` words."""
    return min(MAX_BLOCK_WORDS, (length + 1) // 2)


def hash_ngrams(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word n-gram at each start position. The high bits are the best mixed."""
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(width):
        hashes = (hashes + codes[starts + offset].astype(np.uint64)) * HASH_MULTIPLIER
    return hashes


def find_zero_shift_windows(
    windows: int, get_shifts: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Scan ``windows`` positions, skipping ahead by their shifts, and return those with shift 0."""
    cursors = np.arange(0, windows, LANE_WORDS)
    limits = np.minimum(cursors + LANE_WORDS, windows)
    zero_shift_positions = [cursors[:0]]
    while len(cursors):
        shifts = get_shifts(cursors)
        zero_shift_positions.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < limits
        cursors = cursors[is_active]
        limits = limits[is_active]
    return np.concatenate(zero_shift_positions)


def search_distributed(
    docs: DataFrame, kept: str, items: DataFrame, window: int, item_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Search column ``text`` for the patterns in ``items``, whose size is about ``item_bytes``.

    Returns two staged DataFrames. The first has ``(row_no, row, n_words, windows)`` for every row,
    where ``row`` is the value of the SQL expression ``kept``, and ``windows`` are the candidates
    that passed the filter. The second has ``(row_no, hit_spans, item_ids)`` for rows with a match.
    """
    n_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism, item_bytes // (8 * MIB)
    )
    items = stage(items.repartition(n_partitions, "item_id", "text").distinct())
    candidates_col = make_text_udf(
        PatternFilter.build(items, window, item_bytes).suspects, SUSPECTS
    )("text")
    rows = docs.select(
        *alias_columns(
            row_no="monotonically_increasing_id()", row=kept, found=candidates_col
        )
    )
    rows = stage(rows.select("row_no", "row", "found.*"), compression="zstd")

    candidates = rows.selectExpr("row_no", "inline(windows)")
    phrase_counts = candidates.groupBy(*alias_columns(key="phrase")).agg(
        *alias_columns(key_rows="count(*)")
    )
    item_ids_agg = alias_columns(
        item_ids="sort_array(array_distinct(flatten(collect_list(item_ids))))"
    )
    matched_patterns = (
        _extract_patterns(items, window)
        .join(phrase_counts, "key")
        .groupBy("key", "key_rows")
        .agg(*item_ids_agg)
    )
    hits = salted_join(
        candidates,
        candidates["phrase"],
        candidates["row_no"],
        stage(matched_patterns),
        "inner",
    )
    hit_aggs = alias_columns(
        hit_spans=union_spans("spans"),
        item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
    )
    spans = F.expr("array(struct(start, start + size(split(phrase, ' ')) AS end))")
    return rows, stage(hits.withColumn("spans", spans).groupBy("row_no").agg(*hit_aggs))


@dataclass(frozen=True)
class PatternFilter:
    """A shift table and Bloom filter shared by all pattern lengths.

    The shift table takes ``entries`` bytes, and the Bloom filter three times as many.
    """

    entries: int
    lengths: tuple[int, ...] = ()
    table: np.ndarray | None = None

    @classmethod
    def build(cls, items: DataFrame, window: int, item_bytes: int) -> PatternFilter:
        """Build a filter from all item patterns, collecting only the final table to the driver."""
        empty_filter = cls(8 * max(1, min(item_bytes, SIEVE_BYTES) // 32))

        def build_partition_bitmap(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells = np.zeros(empty_filter.entries // 2, "<i8")
            lengths = set()
            for chunk in text_blocks(batches, ITEM_CHUNK_BYTES):
                words = split_search_words(chunk["text"])
                codes = _hash_words(words)
                for length, _, starts in patterns_by_length(words, window):
                    lengths.add(length)
                    for bits in empty_filter._pattern_bits(codes, starts, length):
                        np.bitwise_or.at(cells, bits >> 6, 1 << (bits & 63))
            # Encode the pattern lengths as negative cell indexes in the same output.
            nonzero_indexes = np.flatnonzero(cells)
            cell_indexes = np.append(
                nonzero_indexes, -np.array(list(lengths), np.int64)
            )
            values = np.append(cells[nonzero_indexes], np.zeros(len(lengths), np.int64))
            yield pa.record_batch({"cell": cell_indexes, "bits": values})

        partition_bitmaps = items.mapInArrow(
            build_partition_bitmap, "cell bigint, bits bigint"
        )
        merged_bitmap = (
            partition_bitmaps.groupBy("cell").agg(F.bit_or("bits")).toArrow()
        )
        cell_indexes, values = (column.to_numpy() for column in merged_bitmap.columns)
        cells = np.zeros(empty_filter.entries // 2, "<i8")
        cells[cell_indexes[cell_indexes >= 0]] = values[cell_indexes >= 0]
        lengths = tuple(sorted((-cell_indexes[cell_indexes < 0]).tolist()))
        return replace(empty_filter, lengths=lengths, table=cells.view(np.uint8))

    def suspects(self, texts: pa.Array) -> pa.Array:
        """Return each text's candidate matches as a ``SUSPECTS`` struct, with no false negatives."""
        words = split_search_words(texts)
        codes = _hash_words(words)
        starts_per_length = [np.empty(0, np.int64)]
        phrases = [words.values[:0]]
        for length in self.lengths:
            starts = self._possible_starts(codes, length)
            text_ends = words.bounds[
                np.searchsorted(words.bounds, starts, side="right")
            ]
            starts_per_length.append(starts[starts + length <= text_ends])
            phrases.append(_join_words(words, starts_per_length[-1], length))
        starts = np.concatenate(starts_per_length)
        order = np.argsort(starts, kind="stable")
        text_indexes = np.searchsorted(words.bounds, starts[order], side="right") - 1
        windows = as_struct(
            start=(starts[order] - words.bounds[text_indexes]).astype(np.int32),
            phrase=pa.concat_arrays(phrases).take(order),
        )
        bounds = np.searchsorted(text_indexes, np.arange(len(texts) + 1))
        return as_struct(n_words=words.counts, windows=as_lists(windows, bounds))

    def _possible_starts(self, codes: np.ndarray, length: int) -> np.ndarray:
        last_block_offset = length - get_block_size(length)

        def get_shifts(cursors: np.ndarray) -> np.ndarray:
            distance_masks = self.table[
                self._shift_entries(codes, cursors + last_block_offset, length)
            ]
            # A block found in no pattern allows the maximum shift, even beyond the bitmask's range.
            min_distances = np.minimum(
                LEAST_DISTANCE[distance_masks], last_block_offset + 1
            )
            return np.where(distance_masks == 0, last_block_offset + 1, min_distances)

        starts = find_zero_shift_windows(len(codes) - length + 1, get_shifts)
        probes = self._bucket_bits(codes, starts, length)
        return starts[
            np.logical_and.reduce(
                [self.table[bits >> 3] >> (bits & 7) & 1 for bits in probes]
            )
        ]

    def _pattern_bits(
        self, codes: np.ndarray, starts: np.ndarray, length: int
    ) -> Iterator[np.ndarray]:
        """Yield the bit positions to set in the table for the given patterns."""
        last_block_offset = length - get_block_size(length)
        for offset in range(last_block_offset + 1):
            entries = self._shift_entries(codes, starts + offset, length)
            yield 8 * entries + min(last_block_offset - offset, DISTANCES - 1)
        yield from self._bucket_bits(codes, starts, length)

    def _shift_entries(
        self, codes: np.ndarray, block_starts: np.ndarray, length: int
    ) -> np.ndarray:
        return _hash_to_slots(
            hash_ngrams(codes, block_starts, get_block_size(length)),
            length,
            self.entries,
        )

    def _bucket_bits(
        self, codes: np.ndarray, starts: np.ndarray, length: int
    ) -> list[np.ndarray]:
        hashes = hash_ngrams(codes, starts, length)
        bloom_offset = 8 * self.entries
        return [
            bloom_offset + _hash_to_slots(hashes, probe, 3 * bloom_offset)
            for probe in range(BUCKET_PROBES)
        ]


def _extract_patterns(items: DataFrame, window: int) -> DataFrame:
    """Return each pattern as a ``key`` with its ``item_ids``, deduplicated per chunk of items."""

    def extract_partition_patterns(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_blocks(batches, ITEM_CHUNK_BYTES):
            words = split_search_words(chunk["text"])
            for length, item_indexes, starts in patterns_by_length(words, window):
                columns = {
                    "key": _join_words(words, starts, length),
                    "id": chunk["item_id"].take(item_indexes),
                }
                grouped = (
                    pa.table(columns)
                    .group_by("key", False)
                    .aggregate([("id", "distinct")])
                )
                yield from grouped.rename_columns(
                    {"id_distinct": "item_ids"}
                ).to_batches()

    return items.mapInArrow(
        extract_partition_patterns, "key string, item_ids array<string>"
    )


def _hash_words(words: TokenizedTexts) -> np.ndarray:
    """Encode words as hashes, which are consistent across tasks without a shared vocabulary."""
    vocabulary, codes, _ = dictionary_encode_words(words)
    word_bytes = vocabulary.view(pa.binary()).to_pylist()
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[codes]


def _hash_to_slots(hashes: np.ndarray, seed: int, slots: int) -> np.ndarray:
    """Map hashes to slot indexes, differently for each seed. ``slots`` must be less than 2^32."""
    mixed = (hashes + np.uint64(seed)) * HASH_MULTIPLIER
    mixed = (mixed ^ mixed >> 32) * HASH_MULTIPLIER
    return ((mixed >> 32) * np.uint64(slots) >> 32).astype(np.int64)


def _join_words(words: TokenizedTexts, starts: np.ndarray, length: int) -> pa.Array:
    window_words = words.values.take((starts[:, None] + np.arange(length)).ravel())
    return pc.binary_join(
        as_lists(window_words, np.arange(len(starts) + 1) * length), " "
    )
