"""Tests for SimHash fingerprints and connected components against an all-pairs reference."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from starloom.llm import queries
from starloom.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    random_text,
    split_on_whitespace,
)


def fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def near_duplicate_groups(fingerprints, max_distance=3):
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return components(fingerprints, pairs)


def reference_simhash_clusters(rows):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    groups = near_duplicate_groups(set(fingerprints.values()))
    for doc_id, value in sorted(fingerprints.items()):
        members = [
            other_id
            for other_id in fingerprints
            if fingerprints[other_id] in groups[value]
        ]
        yield doc_id, f"{value:016x}", min(members), len(members)


def test_query_matches_all_pairs_reference(spark, data_dir, stored):
    expected = list(reference_simhash_clusters(stored("documents", "doc_id", "text")))
    assert collect_sorted_rows(queries.simhash_components(spark, data_dir)) == expected


def test_near_duplicates_are_clustered_transitively(texts):
    words = random_text(1, 1400).split()
    rows = [((n * 37) % 101, " ".join(words[4 * n : 4 * n + 1000])) for n in range(100)]
    expected = list(reference_simhash_clusters(rows))
    fingerprints = [(component, int(value, 16)) for _, value, component, _ in expected]
    assert any(
        a == b and (x ^ y).bit_count() > 6
        for a, x in fingerprints
        for b, y in fingerprints
    )
    actual = collect_sorted_rows(
        find_near_duplicates(texts(rows)), "doc_id", "component_id", "component_size"
    )
    assert actual == [(doc_id, *group) for doc_id, _, *group in expected]


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(3, 1024), (3, 48), (1, 1024), (6, 1024)]
)
def test_index_preserves_connectivity_with_skewed_shards(table, distance, shard_size):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(300):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randrange(distance + 5))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = table("fingerprint bigint", [(value,) for value in fingerprints])
    edges = find_near_duplicate_edges(
        fingerprints_df, SimHashConfig(3, distance, shard_size)
    ).collect()
    assert components(fingerprints, edges) == near_duplicate_groups(
        fingerprints, distance
    )


def test_handles_edge_case_rows_and_large_duplicate_group(texts, no_broadcasts):
    long_text = random_text(1, 500_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, long_text.upper() + " more"),
    ]
    rows += [(None, "x"), (3, "one")]
    rows += [(n, "The same words") for n in range(100, 400)] + [
        (None, "the same  words")
    ]
    actual = find_near_duplicates(texts(rows)).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64) for r in actual) == Counter(
        (doc_id, fingerprint(text)) for doc_id, text in rows
    )
    expected_sizes = {0: 3, 3: 2, 4: 1, 5: 1, 10: 2, None: 1, 100: 301}
    assert Counter(row.component_id for row in actual) == expected_sizes
    assert all(row.component_size == expected_sizes[row.component_id] for row in actual)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(table):
    text_a = random_text(1, 3000)
    text_b = random_text(2, 40)
    text_c = random_text(3, 40)
    rows = [(5, text_a, 1, "a"), (None, text_a, 2, "b"), (7, text_a + " end", 3, "c")]
    rows += [(8, text_b, 4, None)] * 3 + [
        (None, text_c, 5, "d"),
        (5, None, 6, "e"),
        (9, "", 7, "f"),
    ]
    docs_df = table("doc_id bigint, text string, fingerprint int, row string", rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        [rows[0], rows[3], rows[6], rows[7]]
    )


def test_empty_input_returns_no_rows(texts):
    assert find_near_duplicates(texts([])).count() == 0


def test_rejects_unsupported_max_distance():
    with pytest.raises(ValueError, match="max_distance"):
        SimHashConfig(max_distance=7)
