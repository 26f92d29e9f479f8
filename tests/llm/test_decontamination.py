"""Test benchmark contamination detection against brute-force sliding-window matching."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import pattern_sieve, queries
from starloom.llm.decontamination import (
    PatternTable,
    drop_contaminated,
    find_contamination,
)
from starloom.llm.pattern_sieve import PatternFilter
from starloom.llm.tables import read_table
from tests.compare import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, ascii_lower, random_text

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(text, items, window_size):
    patterns = {}
    for item_id, item_text in items:
        words = split(item_text)
        width = min(window_size, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            patterns.setdefault(tuple(words[start : start + width]), set()).add(item_id)
    words = split(text)
    hit_positions = set()
    ids = set()
    for width in set(map(len, patterns)):
        for start in range(len(words) - width + 1):
            if matched_ids := patterns.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                ids |= matched_ids - {None}
    return (
        len(words),
        frozenset(hit_positions),
        tuple(sorted(map(str, ids))),
        len(hit_positions),
        bool(hit_positions),
    )


def findings(result):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            frozenset(pos for start, end in row.hit_spans for pos in range(start, end)),
            tuple(row.item_ids),
            row.n_hit,
            row.contaminated,
        )
        for row in result.collect()
    )


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 900], ids=["sent to the tasks", "distributed"]
)
def test_handles_dense_matches_and_edge_cases(table, texts, part_bytes):
    items = [(n, random_text(n, 3 + n % 9, 4)) for n in range(14)]
    items += [(2, random_text(99, 8, 4)), items[5], (100, items[6][1])]
    items += [(None, "ONE"), (7, None), (8, "?!")]
    rows = [
        (n, random_text(1000 + n, n, 4).replace(" w002", ", W002")) for n in range(60)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        rows[40],
        (None, rows[50][1]),
        (41, rows[42][1]),
    ]
    actual = find_contamination(texts(rows), table(ITEMS_SCHEMA, items), 5, part_bytes)
    assert findings(actual) == Counter(
        (key, *reference_contamination(text, items, 5)) for key, text in rows
    )


def test_matches_at_end_of_long_document_but_not_across_documents(table, texts):
    item = random_text(1, 10).split()
    rows = [(1, " ".join(item[:5])), (2, " ".join(item[5:])), (3, " ".join(item[:9]))]
    rows.append((4, f"{random_text(2, 500_000)} {'-'.join(item).upper()}"))
    actual = find_contamination(
        texts(rows).coalesce(1), table(ITEMS_SCHEMA, [(9, " ".join(item))])
    )
    hits = collect_sorted_rows(actual.where("contaminated"), "doc_id", "hit_spans")
    assert hits == [(4, [(500_000, 500_010)])]


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    patterns = PatternTable(
        rng.integers(5000, size=2000), np.arange(1991), np.zeros(1991), 10
    )
    assert patterns.shifts.max() == 8
    assert patterns.shifts.mean() > 6


@pytest.mark.parametrize("part_bytes", [1 << 20, 1])
def test_drop_contaminated_preserves_columns_with_conflicting_names(table, part_bytes):
    rows = [
        (1, "a leaked answer", 7, "x"),
        (None, None, None, None),
        (3, "other one", 9, "z"),
    ]
    rows.append((4, "clean", 1, "y"))
    docs = table("doc_id bigint, text string, hit_spans int, matches string", rows)
    items = table(ITEMS_SCHEMA, [(1, "Leaked answer."), (2, "other one")])
    assert collect_sorted_rows(
        drop_contaminated(docs, items, part_bytes=part_bytes)
    ) == [rows[1], rows[3]]


def test_empty_tables(table, texts):
    assert find_contamination(texts([]), table(ITEMS_SCHEMA, [(1, "a")])).count() == 0
    clean = find_contamination(texts([(1, "a b")]), table(ITEMS_SCHEMA, []))
    assert collect_sorted_rows(clean) == [(1, 2, [], [], 0, False)]


def test_distributed_search_handles_empty_tables_and_items_without_words(table, texts):
    assert (
        find_contamination(
            texts([]), table(ITEMS_SCHEMA, [(1, "a")]), part_bytes=1
        ).count()
        == 0
    )
    clean = find_contamination(
        texts([(1, "a b")]), table(ITEMS_SCHEMA, [(1, "?!")]), part_bytes=1
    )
    assert collect_sorted_rows(clean) == [(1, 2, [], [], 0, False)]


def test_pattern_filter_has_no_false_negatives_and_few_false_positives(table):
    items = [(str(n), random_text(n, 50, 30)) for n in range(400)]
    total_bytes = sum(len(text) for _, text in items)
    prefilter = PatternFilter.build(
        table("item_id string, text string", items), 20, total_bytes
    )
    clean, contaminated = prefilter.suspects(
        pa.array([random_text(-999, 200_000, 30), f"so {items[7][1]}"])
    )
    assert (prefilter.lengths, prefilter.table.nbytes <= total_bytes) == ((20,), True)
    assert {window["start"] for window in contaminated["windows"].as_py()} >= set(
        range(1, 32)
    )
    assert len(clean["windows"]) < 200


def test_search_with_saturated_filter_is_exact_and_scans_input_once(
    spark, table, texts, monkeypatch
):
    monkeypatch.setattr(pattern_sieve, "SIEVE_BYTES", 32)
    items = [(n, random_text(n, 14, 3)) for n in range(40)] + [
        (n, random_text(0, 12, 3)) for n in (50, 51)
    ]
    rows = [
        (n, random_text(500 + n, 80, 3) if n % 3 else f"so {items[0][1]}")
        for n in range(90)
    ]
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(lambda text: read_count.add(1) or text).asNondeterministic()
    docs = texts(rows).withColumn("text", count_reads("text"))
    actual = findings(
        find_contamination(docs, table(ITEMS_SCHEMA, items), 6, part_bytes=100)
    )
    assert actual == Counter(
        (key, *reference_contamination(text, items, 6)) for key, text in rows
    )
    assert read_count.value == len(rows)


def test_distributed_search_matches_default_on_sample_data(
    spark, data_dir, no_broadcasts
):
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    expected = find_contamination(docs, items)
    assert findings(find_contamination(docs, items, part_bytes=1)) == findings(expected)
    clean_docs = drop_contaminated(docs, items, part_bytes=1)
    assert clean_docs.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_docs, "doc_id") == collect_sorted_rows(
        expected.where("NOT contaminated"), "doc_id"
    )


def test_contamination_query_matches_reference(spark, data_root, stored):
    items = stored("benchmark", "item_id", "text", size="sf0.001")
    expected = []
    for doc_id, text in stored("documents", "doc_id", "text", size="sf0.001"):
        n_words, _, ids, n_hit, contaminated = reference_contamination(text, items, 10)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(ids), digest, contaminated))
    actual = collect_sorted_rows(
        queries.benchmark_contamination(spark, str(data_root / "sf0.001"))
    )
    assert actual == sorted(expected) and any(row[-1] for row in actual)
