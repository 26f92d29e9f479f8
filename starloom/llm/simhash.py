"""SimHash near-duplicate detection using a byte-position index with count filtering.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight
bytes. An inverted index from (position, byte) to fingerprints counts the matching bytes of each
pair, and only pairs that reach this threshold have their exact distance checked.

A single global index would have only 2,048 posting lists, so candidate pairs would grow
quadratically with corpus size. The index is therefore sharded by byte combinations, chosen so that
every qualifying pair shares a shard. Oversized shards are split recursively in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns
from starloom.llm.batches import slices, make_text_udf
from starloom.llm.distribution import broadcast_if_small, salted_join
from starloom.llm.segments import (
    expand_ranges,
    flat_bytes,
    list_bounds,
    bounds_to_segment_ids,
    run_bounds,
)
from starloom.llm.words import split_words
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.operators.selection import union_by_name
from starloom.session import stage

SEED = 42
POSITIONS = 8
# Budget for the worst-case number of candidate pairs in one batch of shards.
BATCH_PAIRS = 1 << 20
SHARD_KEY_COLUMNS = ["shard_bytes", "mask", "bits"]


@dataclass(frozen=True)
class SimHashConfig:
    """Words per shingle, maximum Hamming distance between near-duplicates, and maximum
    fingerprints per index shard. ``shard_size`` does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= POSITIONS - 2:
            raise ValueError(f"max_distance must be from 0 to {POSITIONS - 2}.")
        if self.shard_size < 1 << self.max_distance:
            raise ValueError("shard_size must be at least 2 ** max_distance.")


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, component_size)`` for each row.

    ``component_id`` is the minimum ``doc_id`` in the connected component. Null and empty texts have
    fingerprint 0, which is matched like any other. Duplicate rows are preserved and each counts
    toward the size. Rows with a null id still form edges, but a component with only such rows has
    a null id. Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", *alias_columns(fingerprint=fingerprint("text", config.shingle_words))
    )
    return _with_components(stage(fingerprints), config).drop("root")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each component, preserving all columns.

    Null ids sort last and ties are broken by row hash, so one copy of duplicate rows is kept.
    """
    text_hash = F.xxhash64(docs["text"])
    hash_columns = alias_columns(
        fingerprint=fingerprint("text", config.shingle_words), text_hash=text_hash
    )
    members = _with_components(stage(docs.select("doc_id", *hash_columns)), config)
    join_keys = ["doc_id", "text_hash"]
    candidates = stage(
        members.where("component_size > 1").groupBy("root", *join_keys).count()
    )
    first_row = alias_columns(
        first="min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash, count))"
    )
    canonical = stage(candidates.groupBy("root").agg(*first_row).select("first.*"))

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(stage(keys.select(*join_keys)), "96")
        condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
            text_hash == keys["text_hash"]
        )
        return docs.join(keys, condition, how)

    # Anti-join on just the keys to drop, which avoids shuffling texts if the keys can be broadcast.
    retained = join_docs(
        lookup(candidates, canonical.where("count = 1"), join_keys, "left_anti"),
        "left_anti",
    )
    duplicate_keys = canonical.where("count > 1")
    if duplicate_keys.isEmpty():
        return retained
    duplicate_rows = join_docs(duplicate_keys, "left_semi").selectExpr(
        "struct(*) AS row"
    )
    deduplicated = duplicate_rows.groupBy("row.doc_id", F.xxhash64("row.text")).agg(
        *alias_columns(row="min_by(row, xxhash64(to_json(row)))")
    )
    return retained.union(deduplicated.select("row.*"))


def fingerprint(
    text: Column | str, shingle_words: int = SimHashConfig.shingle_words
) -> Column:
    """Return a text's SimHash as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. A text shorter than ``shingle_words`` forms one shingle.
    """
    return make_text_udf(partial(_compute_fingerprints, width=shingle_words), "bigint")(
        text
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(first, second)`` edges connecting distinct near-duplicate fingerprints.

    They form the same components as all matching pairs would, with at most one edge per index entry.
    """
    entries = fingerprints.select(
        "fingerprint",
        F.explode(F.lit(_shard_masks(config.max_distance))).alias("shard_bytes"),
    ).withColumn("mask", F.col("shard_bytes"))
    shards = []
    while True:
        entries = entries.withColumn("bits", F.expr("fingerprint & mask"))
        oversized = stage(
            entries.groupBy(*SHARD_KEY_COLUMNS)
            .count()
            .where(f"count > {config.shard_size}")
        )
        if oversized.isEmpty():
            break
        shards.append(lookup(entries, oversized, SHARD_KEY_COLUMNS, "left_anti"))
        overflow = stage(lookup(entries, oversized, SHARD_KEY_COLUMNS, "left_semi"))
        entries = overflow.withColumn(
            "mask", _refine_masks(overflow, config.max_distance)
        )
    return (
        union_by_name([*shards, entries])
        .repartition(*SHARD_KEY_COLUMNS)
        .groupBy(*SHARD_KEY_COLUMNS)
        .agg(*alias_columns(members="collect_list(fingerprint)"))
        .where("size(members) > 1")
        .mapInArrow(
            partial(_link_shards, config.max_distance), "first bigint, second bigint"
        )
    )


def _with_components(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Add ``root``, ``component_id`` and ``component_size`` to staged fingerprints."""
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            *alias_columns(first_id="min(doc_id)", copies="count(*)")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, config), "first", "second"
    )
    with_roots = stage(
        distinct.join(roots, F.expr("fingerprint = node"), "left").select(
            *distinct.columns, *alias_columns(root="coalesce(root, fingerprint)")
        )
    )
    components = with_roots.groupBy(F.col("root").alias("key")).agg(
        *alias_columns(
            key_rows="count(*)", least_id="min(first_id)", members="sum(copies)"
        )
    )
    # Most documents are singletons, which can be left out of the lookup table.
    non_singletons = stage(components.where("members > 1"))
    labels = salted_join(
        with_roots,
        with_roots["root"],
        with_roots["fingerprint"],
        non_singletons,
        "inner",
    ).select(
        *alias_columns(key="fingerprint", key_rows="copies"),
        "root",
        "least_id",
        "members",
    )
    return salted_join(
        fingerprints, fingerprints["fingerprint"], fingerprints["doc_id"], stage(labels)
    ).select(
        *fingerprints.columns,
        *alias_columns(
            root="coalesce(root, fingerprint)",
            component_id="coalesce(least_id, doc_id)",
            component_size="coalesce(members, 1L)",
        ),
    )


def _shard_masks(max_distance: int) -> np.ndarray:
    """Return byte masks such that fingerprints within ``max_distance`` match under at least one.

    By the pigeonhole principle, one half of a fingerprint has at most half of the differing bytes.
    """
    half = POSITIONS // 2
    masks = [
        sum(0xFF << 8 * position for position in positions)
        for start in (0, half)
        for positions in combinations(
            range(start, start + half), half - max_distance // 2
        )
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _refine_masks(entries: DataFrame, max_distance: int) -> Column:
    """Extend each mask in ``max_distance + 1`` disjoint ways, so one avoids all differing bits."""

    def extend_mask(mask: int) -> list[int]:
        unset_bits = [
            bit for bit in (np.int64(1) << np.arange(64)).tolist() if not bit & mask
        ]
        return [
            mask | sum(unset_bits[offset :: max_distance + 1])
            for offset in range(max_distance + 1)
        ]

    # The number of masks collected depends on the split depth, not on the number of fingerprints.
    masks = {
        mask: extend_mask(mask)
        for (mask,) in entries.select("mask").distinct().collect()
    }
    refined_masks = F.expr(literal(masks)).cast("map<bigint, array<bigint>>")
    return F.explode(F.element_at(refined_masks, F.col("mask")))


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    text_ids, first_words = expand_ranges(
        words.bounds[:-1], words.bounds[1:] - widths + 1
    )
    data, offsets = flat_bytes(pc.binary_join_element_wise(words.values, "", " "))
    text_bytes = data.tobytes()
    digest = xxhash.xxh64_intdigest
    shingles = zip(
        offsets[first_words].tolist(),
        (offsets[first_words + widths[text_ids]] - 1).tolist(),
    )
    hashes = np.array(
        [digest(text_bytes[start:end], SEED) for start, end in shingles], "<u8"
    )

    # Count set bits eight at a time, using a per-text histogram of byte values.
    byte_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(text_ids * 256 + column, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_bits
        for column in hashes.view(np.uint8).reshape(-1, POSITIONS).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(text_ids, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _link_shards(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(np.diff(list_bounds(batch["members"])) ** 2, BATCH_PAIRS):
            members = batch["members"][rows]
            fingerprints = members.flatten().to_numpy()
            shard_ids = bounds_to_segment_ids(list_bounds(members))
            shard_masks = (
                batch["shard_bytes"][rows].to_numpy().view(np.uint64)[shard_ids]
            )
            first, second = _find_close_pairs(
                fingerprints.view(np.uint64), shard_ids, shard_masks, max_distance
            )
            roots = _find_component_roots(first, second, len(fingerprints))
            non_root = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {
                    "first": fingerprints[non_root],
                    "second": fingerprints[roots[non_root]],
                }
            )


def _find_close_pairs(
    fingerprints: np.ndarray,
    shard_ids: np.ndarray,
    shard_masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate pairs in each shard by count filtering, then verify their Hamming distance.

    ``shard_masks`` marks the bytes that all members of a shard already share.
    """
    byte_matches = []
    for shift in range(0, 8 * POSITIONS, 8):
        entries = np.flatnonzero(shard_masks >> shift & 0xFF == 0)
        posting_keys = shard_ids[entries] << 8 | (
            fingerprints[entries] >> shift & 0xFF
        ).astype(np.int64)
        order = np.argsort(posting_keys, kind="stable")
        entries = entries[order]
        bounds = run_bounds(posting_keys[order])
        left, right = expand_ranges(
            np.arange(len(entries)) + 1, bounds[bounds_to_segment_ids(bounds) + 1]
        )
        byte_matches.append(entries[left] << 32 | entries[right])
    pairs, match_counts = np.unique(np.concatenate(byte_matches), return_counts=True)
    n_shared_bytes = match_counts + np.bitwise_count(shard_masks[pairs >> 32]) // 8
    pairs = pairs[n_shared_bytes >= POSITIONS - max_distance]
    first, second = pairs >> 32, pairs & 0xFFFFFFFF
    within_distance = (
        np.bitwise_count(fingerprints[first] ^ fingerprints[second]) <= max_distance
    )
    return first[within_distance], second[within_distance]


def _find_component_roots(
    first: np.ndarray, second: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node of a small graph with the minimum node id in its connected component."""
    roots = np.arange(n_nodes)
    while not np.array_equal(left := roots[first], right := roots[second]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
