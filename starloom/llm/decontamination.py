"""Benchmark contamination detection using word-level Wu-Manber search.

The algorithm is from Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), applied
to words instead of characters. Words are delimited by non-alphanumeric ASCII characters, and A to Z
are lowercased. The patterns are all sliding windows of words (n-grams) in the benchmark items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.llm.batches import (
    MIB,
    ROW_OVERHEAD_BYTES,
    as_struct,
    limit_arrow_batches,
    make_text_udf,
)
from starloom.llm.distribution import broadcast_if_small
from starloom.llm.pattern_sieve import (
    get_block_size,
    patterns_by_length,
    hash_ngrams,
    search_distributed,
    split_search_words,
    find_zero_shift_windows,
)
from starloom.llm.segments import as_lists, expand_ranges, run_bounds
from starloom.llm.spans import SPANS_TYPE, count_covered_words, merge_spans
from starloom.llm.words import dictionary_encode_words, lookup_vocabulary_indexes

WINDOW_WORDS = 10
# Maximum benchmark text size for which the patterns are sent to every task.
PART_BYTES = 16 * MIB
MATCH_SCHEMA = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_words, hit_spans, item_ids, n_hit, contaminated)`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns; an item shorter than ``window`` forms
    a single pattern. ``hit_spans`` holds the merged word spans covered by pattern matches, and
    ``item_ids`` holds the distinct ids of all items with a matching pattern, sorted as strings.

    Null and empty texts have no words in either table. An item with a null id still matches but is
    omitted from ``item_ids``. Duplicate documents and those with a null id are preserved. Text is
    never truncated, other columns are ignored, and an empty benchmark produces no matches.

    The texts are scanned once. For a benchmark of up to ``part_bytes``, the patterns are sent to
    every task, which avoids a shuffle. For a larger one, the patterns stay distributed, and the
    windows that pass a size-bounded prefilter are shuffled to them.
    """
    items_df, size_bytes = _prepare_benchmark(benchmark)
    if size_bytes <= part_bytes:
        matches_df = docs.select(
            "doc_id", *alias_columns(matches=_search(items_df, window))
        )
        matches_df = matches_df.select("doc_id", "matches.*")
    else:
        rows_df, hits_df = search_distributed(
            docs, "doc_id", items_df, window, size_bytes
        )
        array_exprs = {
            name: f"ifnull({name}, array())" for name in ("hit_spans", "item_ids")
        }
        matches_df = rows_df.join(hits_df, "row_no", "left").select(
            "n_words", *alias_columns(doc_id="row", **array_exprs)
        )
    return matches_df.select(
        "doc_id",
        "n_words",
        "hit_spans",
        "item_ids",
        *alias_columns(
            n_hit=count_covered_words("hit_spans"), contaminated="size(hit_spans) > 0"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    items_df, size_bytes = _prepare_benchmark(benchmark)
    if size_bytes <= part_bytes:
        return docs.where(F.size(_search(items_df, window)["hit_spans"]) == 0)
    null_id_items_df = items_df.withColumn("item_id", F.expr("string(NULL)"))
    rows_df, hits_df = search_distributed(
        docs, "struct(*)", null_id_items_df, window, size_bytes
    )
    contaminated_df = broadcast_if_small(hits_df.select("row_no"), "32")
    # Rows with no candidate windows after prefiltering are clean and can skip the anti join.
    verified_df = rows_df.where("size(windows) > 0").join(
        contaminated_df, "row_no", "left_anti"
    )
    return rows_df.where("size(windows) = 0").unionByName(verified_df).select("row.*")


def _prepare_benchmark(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """Return the items with non-null text and their estimated total size in bytes."""
    limit_arrow_batches(benchmark.sparkSession)
    items_df = benchmark.where("text IS NOT NULL").selectExpr(
        "string(item_id) AS item_id", "text"
    )
    size_sql = f"zeroifnull(sum(bigint(octet_length(text)) + {ROW_OVERHEAD_BYTES}))"
    return items_df, items_df.selectExpr(size_sql).first()[0]


def _search(items_df: DataFrame, window: int) -> Column:
    """Build an expression that searches the ``text`` column for benchmark patterns.

    ``items_df`` is collected to the driver, so the caller must check that it is small.
    """
    return make_text_udf(
        BenchmarkIndex(items_df.collect(), window).search, MATCH_SCHEMA
    )("text")


class BenchmarkIndex:
    """A Wu-Manber search index over benchmark items.

    Each pattern length has its own tables, so that one short item does not limit all shifts.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = split_search_words(pa.array([text for _, text in items], pa.string()))
        self.item_ids = ids.drop_null().unique().sort()
        self.vocabulary, codes, _ = dictionary_encode_words(words)
        item_indices = lookup_vocabulary_indexes(ids, self.item_ids)
        self.tables = [
            PatternTable(codes, starts, item_indices[row_indices], length)
            for length, row_indices, starts in patterns_by_length(words, window)
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a ``MATCH_SCHEMA`` struct for each text."""
        words = split_search_words(texts)
        codes = lookup_vocabulary_indexes(words.values, self.vocabulary)
        spans = [np.empty((3, 0), np.int64)]
        text_item_pairs = [np.empty(0, np.int64)]
        for table in self.tables:
            starts, patterns = table.occurrences(codes)
            text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            in_bounds = starts + table.length <= words.bounds[text_indices + 1]
            text_indices = text_indices[in_bounds]
            patterns = patterns[in_bounds]
            local_starts = starts[in_bounds] - words.bounds[text_indices]
            spans.append(
                np.stack([text_indices, local_starts, local_starts + table.length])
            )
            text_item_pairs.append(table.items_by_text(text_indices, patterns))
        unique_pairs = np.unique(np.concatenate(text_item_pairs))
        item_bounds = np.searchsorted(unique_pairs >> 32, np.arange(len(texts) + 1))
        return as_struct(
            n_words=words.counts,
            hit_spans=merge_spans(*np.hstack(spans), len(texts)),
            item_ids=as_lists(
                self.item_ids.take(unique_pairs.astype(np.int32)), item_bounds
            ),
        )


class PatternTable:
    """The shift table and suffix buckets for patterns of a single length.

    Each pattern is represented by its start offset in ``codes``.
    """

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        self.codes, self.length = codes, length
        self.block = get_block_size(length)
        self.hash_bits = max(12, len(starts).bit_length() + 3)

        # A block's shift is capped by its minimum distance from the end of any pattern.
        last_offset = length - self.block
        self.shifts = np.full(
            1 << self.hash_bits, last_offset + 1, np.min_scalar_type(length)
        )
        for offset in range(last_offset + 1):
            self.shifts[self._block_hashes(codes, starts + offset)] = (
                last_offset - offset
            )

        # Deduplicate patterns, keeping track of all the items that contain each one.
        sort_keys = [
            *(codes[starts + offset] for offset in range(length)),
            self._keys(codes, starts),
        ]
        order = np.lexsort(sort_keys)
        self.items = items[order]
        self.item_bounds = run_bounds(*(key[order] for key in sort_keys))
        self.firsts = starts[order[self.item_bounds[:-1]]]
        self.keys = self._keys(codes, self.firsts)

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of each match in a word sequence."""
        starts = self._possible_starts(codes)
        keys = self._keys(codes, starts)
        candidate_indices, patterns = expand_ranges(
            np.searchsorted(self.keys, keys),
            np.searchsorted(self.keys, keys, side="right"),
        )
        starts = starts[candidate_indices]
        for offset in range(self.length):
            is_match = (
                codes[starts + offset] == self.codes[self.firsts[patterns] + offset]
            )
            starts = starts[is_match]
            patterns = patterns[is_match]
        return starts, patterns

    def items_by_text(
        self, text_indices: np.ndarray, patterns: np.ndarray
    ) -> np.ndarray:
        """Return matches as packed ``text << 32 | item`` indices, skipping items with a null id."""
        pairs = np.unique(text_indices << 32 | patterns)
        patterns = pairs.astype(np.int32)
        pair_indices, offsets = expand_ranges(
            self.item_bounds[patterns], self.item_bounds[patterns + 1]
        )
        items = self.items[offsets]
        return (pairs[pair_indices] >> 32 << 32 | items)[items >= 0]

    def _possible_starts(self, codes: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows, whose last block has a shift of zero."""

        def get_shifts(cursors: np.ndarray) -> np.ndarray:
            return self.shifts[
                self._block_hashes(codes, cursors + self.length - self.block)
            ]

        return find_zero_shift_windows(len(codes) - self.length + 1, get_shifts)

    def _keys(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build sort keys that bucket windows by suffix hash, then order them by prefix hash."""
        suffix_hashes = self._block_hashes(codes, starts + self.length - self.block)
        return suffix_hashes << self.hash_bits | self._block_hashes(codes, starts)

    def _block_hashes(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (hash_ngrams(codes, starts, self.block) >> (64 - self.hash_bits)).astype(
            np.int64
        )
