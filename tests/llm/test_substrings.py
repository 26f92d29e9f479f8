"""Tests for substring deduplication against a reference that tracks every word window."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from starloom.llm import distribution, queries, routing
from starloom.llm.substrings import (
    HASH_BASE,
    drop_duplicate_substrings,
    remove_duplicate_substrings,
    find_duplicate_spans,
    rolling_hashes,
)
from tests.compare import collect_by_key, collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, split_on_whitespace


def reference_removed_positions(rows, window_size):
    seen, removed = set(), {}
    for doc_id, text in sorted(rows):
        words = split_on_whitespace(text)
        for start in range(len(words) - window_size + 1):
            passage = tuple(words[start : start + window_size])
            if passage in seen:
                removed.setdefault(doc_id, set()).update(
                    range(start, start + window_size)
                )
            seen.add(passage)
    return removed


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(2**64, size=30, dtype=np.uint64)
    expected = [
        sum(
            int(value) * HASH_BASE ** (4 - k)
            for k, value in enumerate(values[i : i + 5])
        )
        % 2**64
        for i in range(26)
    ]
    assert rolling_hashes(values, 5).tolist() == expected
    assert len(rolling_hashes(values[:4], 5)) == 0


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 1], ids=["one block", "a block per document"]
)
def test_spans_are_maximal_and_match_duplicate_positions(texts, block_bytes):
    rows = [((n * 7919) % 101 - 50, random_text(n, n, 3)) for n in range(80)]
    rows.append((2**62, random_text(70, 70, 3)))
    spans = collect_by_key(
        find_duplicate_spans(texts(rows).repartition(3), 8, block_bytes),
        "doc_id",
        "spans",
    )
    covered = {
        doc_id: {pos for span in doc_spans for pos in range(*span)}
        for doc_id, doc_spans in spans.items()
    }
    assert covered == reference_removed_positions(rows, 8)
    assert all(
        a.end < b.start
        for doc_spans in spans.values()
        for a, b in zip(doc_spans, doc_spans[1:])
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 8000], ids=["one block", "several blocks"]
)
def test_long_duplicate_spans_end_at_passage_or_document_boundary(texts, block_bytes):
    passage = split_on_whitespace(random_text(0, 800))
    rows = [
        (n, " ".join(passage[:length]))
        for n, length in enumerate([800, 800, 262, 263, 8])
    ]
    rows += [
        (n, f"{random_text(n, n)} {' '.join(passage[:600])} {random_text(-n, 3)}")
        for n in (254, 255)
    ]
    spans = collect_by_key(
        find_duplicate_spans(texts(rows).coalesce(1), 8, block_bytes), "doc_id", "spans"
    )
    covered = {
        doc_id: {pos for span in doc_spans for pos in range(*span)}
        for doc_id, doc_spans in spans.items()
    }
    assert covered == reference_removed_positions(rows, 8)


def test_relay_routing_produces_same_spans(texts, monkeypatch):
    monkeypatch.setattr(routing, "DIRECT_BUCKETS", 1)
    rows = [(n, random_text(n, n, 3)) for n in range(80)]
    spans = collect_by_key(
        find_duplicate_spans(texts(rows).repartition(3), 8, 300), "doc_id", "spans"
    )
    covered = {
        doc_id: {pos for span in doc_spans for pos in range(*span)}
        for doc_id, doc_spans in spans.items()
    }
    assert covered and covered == reference_removed_positions(rows, 8)


def test_spans_for_duplicate_doc_id_are_merged_incrementally(texts):
    rows = [(1, "a b c"), *((2, f"{random_text(n, 3 * n)} a b c") for n in range(40))]
    spans = collect_by_key(
        find_duplicate_spans(texts(rows), 3, block_bytes=1), "doc_id", "spans"
    )
    assert spans == {2: [(0, 120)]}


def test_preserves_remaining_text_in_edge_case_and_long_documents(texts, no_broadcasts):
    passage = random_text(1, 20)
    long_text = random_text(2, 900_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (10, passage), (10, passage), (None, passage)]
    rows += [
        (11, f" é\n{passage}\t\nend\n"),
        (12, f"{long_text} {passage}"),
        (13, "x " * 25),
    ]
    expected = [
        (doc_id, len(split_on_whitespace(text)), 0, text) for doc_id, text in rows[:9]
    ]
    expected += [
        (11, 22, 20, " é\nend\n"),
        (12, 900_020, 20, f"{long_text} "),
        (13, 25, 24, "x "),
    ]
    actual = collect_sorted_rows(
        remove_duplicate_substrings(texts(rows)),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert Counter(actual) == Counter(expected)


def test_removes_same_positions_from_rows_sharing_doc_id(texts):
    rows = [(1, "a b c"), (2, "x a b c y"), (2, "p q")]
    actual = collect_sorted_rows(
        remove_duplicate_substrings(texts(rows), 3), "doc_id", "n_removed", "text"
    )
    assert actual == [(1, 0, "a b c"), (2, 1, "p "), (2, 3, "x y")]


def test_drop_updates_n_chars_and_preserves_columns_with_colliding_names(table):
    rows = [
        (1, "a b c", 99, "p", 1),
        (2, "a b c", 5, "q", 2),
        (3, "a b c d", 7, None, 3),
    ]
    rows.append((None, None, None, "s", 4))
    docs_df = table(
        "doc_id bigint, text string, n_chars bigint, spans string, row int", rows
    )
    cleaned_df = drop_duplicate_substrings(docs_df, 3)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(cleaned_df) == [rows[3], rows[0], (3, "d", 1, None, 3)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_input_without_windows_is_unchanged(texts, rows):
    assert (
        collect_sorted_rows(remove_duplicate_substrings(texts(rows)), "doc_id", "text")
        == rows
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(128, True), (127, False)])
def test_spans_are_broadcast_up_to_size_limit(
    texts, settings, monkeypatch, limit, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(distribution, "BROADCAST_BYTES", limit)
    cleaned_df = remove_duplicate_substrings(texts([(1, "a b c"), (2, "a b c d")]), 3)
    assert (
        "Broadcast" in cleaned_df._jdf.queryExecution().sparkPlan().toString()
    ) is is_broadcast
    assert collect_sorted_rows(cleaned_df, "text") == [("a b c",), ("d",)]


def test_thue_morse_complements_do_not_collide_and_invalid_windows_are_rejected(texts):
    parities = [pos.bit_count() % 2 for pos in range(128)]
    docs_df = texts(
        (n, " ".join("ab"[parity ^ n] for parity in parities)) for n in (0, 1)
    )
    assert find_duplicate_spans(docs_df, 128).isEmpty()
    for window_size in (0, 1024):
        with pytest.raises(ValueError, match="window"):
            find_duplicate_spans(docs_df, window_size)


def test_query_matches_reference_on_sample_documents(spark, data_dir, stored):
    docs = stored("documents", "doc_id", "text")
    removed_by_doc = reference_removed_positions(docs, 20)
    expected = []
    for doc_id, text in docs:
        words, removed = split_on_whitespace(text), removed_by_doc.get(doc_id, ())
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                hashlib.sha256(cleaned_text.encode()).hexdigest(),
            )
        )
    assert removed_by_doc
    assert collect_sorted_rows(
        queries.repeated_passage_removal(spark, data_dir)
    ) == sorted(expected)
