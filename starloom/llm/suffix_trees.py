"""Compute exact counts of frequent phrases from independently built suffix subtrees.

Based on Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (2011), with words as symbols and one tree per language. The tree is partitioned
vertically: a prefix whose suffixes exceed the memory budget is extended by one word, and the
subtrees under the other prefixes are bin-packed into groups that fit. Each group builds its
subtrees to the maximum phrase length. A phrase's count is the sum of the leaf counts under its node.

Only the nodes of extended prefixes span multiple groups, and their partial counts are summed.
Hashing and sampling only affect partitioning. Counts use all suffixes and their actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.llm.batches import MIB, limit_arrow_batches, text_blocks
from starloom.llm.distribution import MAX_TASKS, Buckets, releasing_shuffles
from starloom.llm.routing import BYTE, route_to_buckets
from starloom.llm.segments import (
    as_binaries,
    sizes_to_bounds,
    flat_bytes,
    pack,
    run_bounds,
    unpack,
)
from starloom.llm.words import dictionary_encode_words, ascii_char_mask, split_words
from starloom.operators.selection import union_by_name
from starloom.session import stage

# Phrases never span these delimiters.
PIECE_ENDS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"
MAX_PHRASE_WORDS = 100
BLOCK_BYTES = 8 * MIB
# Memory budget per group, in suffixes. Building subtrees takes about 200 bytes per suffix.
GROUP_SUFFIXES = 1 << 20
GROUPS_PER_TASK = 4
# Expected number of sampled suffixes per full group, enough to estimate its size within about 6%.
GROUP_SAMPLES = 256
# Prefixes with fewer sampled suffixes are too rare to need bin packing and are hash-partitioned.
HEAVY_SAMPLES = 16
# Maximum number of heavy prefixes sent to tasks at once. Larger sets are split across passes.
PASS_PREFIXES = 4_000_000
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
EXTENDED = ENDED = -1
# A prefix-compressed suffix of ``length`` symbols that occurs ``count`` times. Its first ``kept``
# symbols match the previous leaf, and its first ``shared`` nodes also appear in other groups.
LEAF = np.dtype([("length", "u1"), ("kept", "u1"), ("shared", "u1"), ("count", "<u4")])


def count_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Return ``(lang, phrase, n_words, count)`` for phrases occurring at least ``min_count`` times.

    ASCII letters are lowercased. Texts are split into segments at ``PIECE_ENDS``, then into words
    at spaces and tabs. Overlapping occurrences are counted. Each language with at least one word
    also gets a row for the empty phrase, holding its total word count.

    A null language defaults to ``und``. Null and empty texts have no words, and duplicate rows are
    counted separately. Texts are not truncated, other columns are ignored, and empty input
    produces empty output.
    """
    if not 1 <= max_words <= MAX_PHRASE_WORDS:
        raise ValueError(f"max_words must be from 1 to {MAX_PHRASE_WORDS}.")
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    # The language is the first symbol of every suffix, so hex-encode it as a single word.
    texts_df = docs.select(
        "text", *alias_columns(root="'x' || hex(ifnull(string(lang), 'und'))")
    )

    def build_group_subtrees(group: pa.Table) -> pa.Table:
        return _build_subtrees(group, max_words, min_count)

    pass_dfs = []
    for plan in plan_vertical_partitions(texts_df, max_words, group_suffixes):
        n_tasks = max(
            spark.sparkContext.defaultParallelism, plan.n_groups // GROUPS_PER_TASK
        )
        buckets = Buckets(plan.n_groups, min(n_tasks, MAX_TASKS))
        partition_fn = partial(_partition_suffixes, plan, max_words)
        dtypes = {"leaves": LEAF, "symbols": BYTE}
        leaves_df = route_to_buckets(
            texts_df, partition_fn, "leaves binary, symbols binary", dtypes, buckets
        )
        groups = buckets.group(leaves_df)
        with releasing_shuffles(spark):
            pass_dfs.append(
                stage(
                    groups.applyInArrow(
                        build_group_subtrees, "path string, depth int, total bigint"
                    )
                )
            )
    nodes_df = (
        union_by_name(pass_dfs)
        .groupBy("path", "depth")
        .agg(*alias_columns(count="sum(total)"))
    )
    return nodes_df.where(f"depth = 0 OR count >= {min_count}").selectExpr(
        "string(unhex(substr(substring_index(path, ' ', 1), 2))) AS lang",
        "substring_index(path, ' ', -depth) AS phrase",
        "depth AS n_words",
        "count",
    )


@dataclass(frozen=True)
class VerticalPartition:
    """The assignment of subtrees to groups for one of ``n_passes`` passes over the corpus.

    ``prefixes`` holds the sorted hashes of the heavy prefixes, and ``targets`` holds their group
    IDs or ``EXTENDED``. All other prefixes are hash-partitioned into the first ``n_light`` groups.
    """

    prefixes: np.ndarray
    targets: np.ndarray
    n_light: int
    n_groups: int
    pass_number: int
    n_passes: int

    def groups_of(self, prefixes: np.ndarray) -> np.ndarray:
        """Return the group ID for each prefix hash, or ``EXTENDED``."""
        groups = (prefixes >> 24) % self.n_light
        if len(self.prefixes):
            indices = np.searchsorted(self.prefixes, prefixes) % len(self.prefixes)
            groups = np.where(
                self.prefixes[indices] == prefixes, self.targets[indices], groups
            )
        return groups


def plan_vertical_partitions(
    texts_df: DataFrame, max_words: int, group_suffixes: int
) -> Iterator[VerticalPartition]:
    """Yield one plan per pass, grouping the prefixes of ``(root, text)`` rows to fit the budget.

    Each prefix is assigned to a pass by the hash of its root and first word.
    """
    rate = min(1, GROUP_SAMPLES / group_suffixes)
    budget = max(rate * group_suffixes, HEAVY_SAMPLES)
    sample_df = texts_df.mapInArrow(
        partial(_sample_prefixes, max_words, rate),
        "first bigint, parent bigint, prefix bigint",
    )
    prefix_counts_df = stage(sample_df.groupBy(*sample_df.columns).count())
    is_heavy = F.col("count") >= HEAVY_SAMPLES
    is_first = F.expr("prefix = first")
    n_passes = prefix_counts_df.where(is_heavy).count() // PASS_PREFIXES + 1
    for pass_number in range(n_passes):
        pass_df = prefix_counts_df.where(f"pmod(first, {n_passes}) = {pass_number}")
        n_samples = pass_df.where(is_first).agg(F.sum("count")).first()[0] or 0
        heavy_prefixes = pass_df.where(is_heavy).toArrow().sort_by("prefix")
        first, parent, prefix, weight = (
            column.to_numpy() for column in heavy_prefixes.columns
        )
        is_extended = weight > budget
        is_packed = ~is_extended & (
            (prefix == first) | np.isin(parent, prefix[is_extended])
        )
        n_light = ceil((n_samples - weight[is_packed].sum()) / budget)
        n_light = max(n_light, texts_df.sparkSession.sparkContext.defaultParallelism)
        targets = np.full(len(prefix), EXTENDED, np.int32)
        targets[is_packed] = n_light + pack_bins(weight[is_packed], budget)
        n_groups = max(n_light, int(targets.max(initial=0)) + 1)
        is_in_plan = is_extended | is_packed
        yield VerticalPartition(
            prefix[is_in_plan],
            targets[is_in_plan],
            n_light,
            n_groups,
            pass_number,
            n_passes,
        )


def pack_bins(weights: np.ndarray, capacity: float) -> np.ndarray:
    """Assign items to bins, each taking the heaviest remaining item, then the lightest that fit."""
    order = np.argsort(weights, kind="stable")
    prefix_sums = sizes_to_bounds(weights[order])
    bins = np.empty(len(weights), np.int32)
    left = 0
    right = len(weights) - 1
    while left <= right:
        free_capacity = capacity - weights[order[right]]
        end = min(
            np.searchsorted(
                prefix_sums, prefix_sums[left] + int(free_capacity), "right"
            )
            - 1,
            right,
        )
        bins[order[left:end]] = bins[order[right]] = len(weights) - 1 - right
        left, right = end, right - 1
    return bins


class _Suffixes:
    """The suffixes of a block of texts, one per word, each truncated at the end of its segment."""

    def __init__(self, block: pa.RecordBatch, max_words: int):
        texts = pc.ascii_lower(block["text"])
        words = split_words(texts, BLANKS + PIECE_ENDS)
        vocabulary, self._codes, bounds = dictionary_encode_words(words)
        roots = block["root"].dictionary_encode()
        self.symbols = pa.concat_arrays(
            [vocabulary, roots.dictionary.cast(pa.string())]
        )
        self._roots = np.repeat(
            roots.indices.to_numpy() + len(vocabulary), words.counts
        )
        digests = map(
            xxhash.xxh3_64_intdigest, self.symbols.view(pa.binary()).to_pylist()
        )
        self._hashes = np.fromiter(digests, np.uint64, len(self.symbols))

        delimiter_offsets = np.flatnonzero(
            ascii_char_mask(flat_bytes(texts)[0], PIECE_ENDS)
        )
        is_boundary = np.zeros(len(self) + 1, bool)
        is_boundary[bounds] = is_boundary[
            np.searchsorted(words.byte_starts, delimiter_offsets)
        ] = True
        segment_bounds = np.flatnonzero(is_boundary)
        remaining_words = np.repeat(
            segment_bounds[1:], np.diff(segment_bounds)
        ) - np.arange(len(self))
        self.n_words = np.minimum(remaining_words, max_words).astype(np.uint8)

    def __len__(self) -> int:
        return len(self._codes)

    def symbols_at(self, starts: np.ndarray, depth: int) -> np.ndarray:
        """Return each suffix's symbol code at ``depth`` (0 is the root), or ``ENDED``."""
        if depth == 0:
            return self._roots[starts]
        codes = self._codes.take(starts + (depth - 1), mode="clip")
        return np.where(self.n_words[starts] >= depth, codes, ENDED)

    def extend(
        self, prefixes: np.ndarray, starts: np.ndarray, depth: int
    ) -> np.ndarray:
        """Extend each prefix hash with the symbol at ``depth``."""
        hashes = self._hashes[self.symbols_at(starts, depth)]
        return (prefixes.view(np.uint64) * HASH_BASE + hashes).view(np.int64)

    def first_prefixes(self, starts: np.ndarray) -> np.ndarray:
        """Return the combined hash of the root and first word of each given suffix."""
        return self.extend(self._hashes[self._roots[starts]], starts, 1)


def _sample_prefixes(
    max_words: int, rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample suffixes at ``rate`` and yield the hashes of all their prefixes."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for block in text_blocks(batches, BLOCK_BYTES):
        suffixes = _Suffixes(block, max_words)
        starts = np.flatnonzero(rng.random(len(suffixes)) < rate)
        first = parent = prefix = suffixes.first_prefixes(starts)
        for depth in range(1, max_words + 1):
            batch = pa.record_batch(
                {"first": first, "parent": parent, "prefix": prefix}
            )
            yield batch.filter(suffixes.n_words[starts] >= depth)
            parent = prefix
            prefix = suffixes.extend(prefix, starts, depth + 1)


def _partition_suffixes(
    cut: VerticalPartition, max_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition suffixes into groups, yielding one row per text block and group."""
    for block in text_blocks(batches, BLOCK_BYTES):
        suffixes = _Suffixes(block, max_words)
        yield _encode_leaves(
            suffixes, *_route_suffixes(suffixes, cut, max_words), max_words
        )


def _route_suffixes(
    suffixes: _Suffixes, cut: VerticalPartition, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, group ID and shared node count of each suffix in this pass."""
    prefixes = suffixes.first_prefixes(np.arange(len(suffixes)))
    starts = np.flatnonzero(prefixes % cut.n_passes == cut.pass_number)
    prefixes = prefixes[starts]
    pending = np.arange(len(starts))
    groups = np.empty(len(starts), np.int32)
    n_shared = np.ones(len(starts), np.uint8)
    for depth in range(1, max_words + 1):
        groups[pending] = targets = cut.groups_of(prefixes)
        n_shared[pending[targets == EXTENDED]] += 1
        should_extend = (targets == EXTENDED) & (
            suffixes.n_words[starts[pending]] > depth
        )
        pending = pending[should_extend]
        prefixes = suffixes.extend(prefixes[should_extend], starts[pending], depth + 1)
    # Suffixes with only shared nodes can use any group. Spread them to avoid skew on hot phrases.
    groups[groups == EXTENDED] = TaskContext.get().partitionId() % cut.n_groups
    return starts, groups, n_shared


def _encode_leaves(
    suffixes: _Suffixes,
    starts: np.ndarray,
    groups: np.ndarray,
    n_shared: np.ndarray,
    max_words: int,
) -> pa.RecordBatch:
    """Sort suffixes by group, run-length encode duplicates and apply prefix compression."""
    # Sort by group ID, then a few bits of each leading word, so most similar suffixes are adjacent.
    sort_keys = groups.astype(np.int64)
    for depth, bits in zip(range(1, max_words + 1), (14, 10, 5, 4, 3)):
        sort_keys = (
            sort_keys << bits | suffixes.symbols_at(starts, depth) & (1 << bits) - 1
        )
    order = np.argsort(sort_keys)
    starts, groups = starts[order], groups[order]
    leaves = np.zeros(len(starts), LEAF)
    leaves["length"], leaves["shared"] = suffixes.n_words[starts] + 1, n_shared[order]
    paths = np.stack(
        [suffixes.symbols_at(starts, depth) for depth in range(max_words + 1)]
    )

    matches_previous = np.diff(groups, prepend=-1) == 0
    is_new = np.empty(paths.shape, bool)
    for depth, symbols in enumerate(paths):
        matches_previous[1:] &= symbols[1:] == symbols[:-1]
        is_new[depth] = ~matches_previous & (symbols != ENDED)
    leaves["kept"] = leaves["length"] - is_new.sum(axis=0, dtype=np.uint8)
    run_starts = np.flatnonzero(~matches_previous)
    leaves = leaves.take(run_starts)
    groups = groups[run_starts]
    leaves["count"] = np.diff(run_starts, append=len(starts))

    delimited_symbols = pc.binary_join_element_wise(suffixes.symbols, "", " ")
    data, symbol_bounds = flat_bytes(delimited_symbols.take(paths.T[is_new.T]))
    bounds = run_bounds(groups)
    text_bounds = symbol_bounds[
        sizes_to_bounds(leaves["length"] - leaves["kept"])[bounds]
    ]
    return pa.record_batch(
        {
            "bucket": groups[bounds[:-1]],
            "leaves": pack(leaves, bounds),
            "symbols": as_binaries(data, text_bounds),
        }
    )


def _build_subtrees(group: pa.Table, max_words: int, min_count: int) -> pa.Table:
    """Build a group's subtrees breadth-first and return the nodes that may be frequent.

    Nodes with a count below ``min_count`` are pruned unless they are shared with other groups.
    """
    leaves = unpack(group["leaves"].combine_chunks(), LEAF)
    symbols = split_words(group["symbols"].combine_chunks(), b" ").values
    length, prefix_length, n_shared, count = (
        np.ascontiguousarray(leaves[name]) for name in LEAF.names
    )
    base_offsets = sizes_to_bounds(length - prefix_length)[:-1] - prefix_length
    active = np.arange(len(leaves))
    nodes = np.zeros(len(leaves), np.int64)
    paths, levels = pa.array([""]), []
    for depth in range(max_words + 1):
        is_stored = (prefix_length <= depth) & (depth < length)
        symbol_indices = np.maximum.accumulate(
            np.where(is_stored, base_offsets + depth, 0)
        )
        edges = symbols.take(symbol_indices[active]).dictionary_encode()
        children = pa.array(nodes << 32 | edges.indices.to_numpy()).dictionary_encode()
        nodes = children.indices.to_numpy()
        totals = np.bincount(nodes, count[active]).astype(np.int64)
        is_candidate = totals >= min_count
        is_candidate[nodes[n_shared[active] > depth]] = True

        parents, labels = np.divmod(
            children.dictionary.to_numpy()[is_candidate], 1 << 32
        )
        path_parts = paths.take(parents), edges.dictionary.take(labels)
        paths = pc.binary_join_element_wise(*path_parts, " " if depth else "")
        depths = np.full(len(paths), depth, np.int32)
        levels.append(
            pa.table({"path": paths, "depth": depths, "total": totals[is_candidate]})
        )

        should_extend = is_candidate[nodes] & (length[active] > depth + 1)
        active = active[should_extend]
        nodes = sizes_to_bounds(is_candidate)[nodes[should_extend]]
    return pa.concat_tables(levels)
