"""Tests for BM25 search against a brute-force reference implementation."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import postings
from starloom.llm.maxscore import TopK, search_shard
from starloom.llm.postings import Bm25, CorpusSize, Shard, build_shard
from starloom.llm.search import SearchIndex, build_index, search
from starloom.sources.store import TableStore
from tests.compare import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, ascii_lower, random_text

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_bm25_scores(docs, items, top_k, saturation=12, length_pct=25):
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None
    ]
    doc_terms = [(doc_id, tf, tf.total()) for doc_id, tf in doc_terms if tf]
    n_docs = len(doc_terms)
    total_length = sum(n for _, _, n in doc_terms)
    doc_freq = Counter(term for _, tf, _ in doc_terms for term in tf)
    result = []
    for item_id, text in set(items):
        query_terms, scores = extract_terms(text), []
        weights = [
            int(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
            for t in query_terms
        ]
        for doc_id, tf, n in doc_terms:
            norm = 100 - length_pct + length_pct * n * n_docs // total_length
            impacts = (
                10**9 * tf[term] // (1000 * tf[term] + saturation * norm)
                for term in query_terms
            )
            scores.append(
                (-sum(w * impact for w, impact in zip(weights, impacts)), doc_id)
            )
        ranked = enumerate(sorted(scores)[:top_k], 1)
        result += [
            (item_id, rank, doc_id, -score) for rank, (score, doc_id) in ranked if score
        ]
    return Counter(result)


def zipf_text(rng, length):
    return " ".join(f"T{int(2000 ** rng.random())}" for _ in range(length))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    ids = rng.sample(range(-1000, 10**6), 1500)
    docs = [(doc_id, zipf_text(rng, rng.choice([3, 30, 120]))) for doc_id in ids]
    docs += [(2 * 10**6 - i, "tied copy t1") for i in range(40)]
    return docs + [
        (None, "t7"),
        docs[0],
        docs[0],
        *enumerate(EDGE_CASE_TEXTS, 3 * 10**6),
    ]


@pytest.fixture(scope="module")
def items(corpus):
    rng = random.Random(4)
    rows = [(item_id, zipf_text(rng, rng.choice([1, 4, 30]))) for item_id in range(25)]
    rows += [
        (25, "Copy, tied; tied!"),
        (25, "t2"),
        (None, corpus[0][1]),
        (26, "unseen"),
        rows[0],
    ]
    return rows + list(enumerate(EDGE_CASE_TEXTS, 30))


@pytest.mark.parametrize(
    ("shard_bytes", "part_bytes"), [(10**7, 10**7), (20_000, 40_000)]
)
def test_search_matches_brute_force_scoring(
    table, corpus, items, no_broadcasts, shard_bytes, part_bytes
):
    docs_df = table(
        "doc_id bigint, text string, score int, n int", [(*row, 0, 0) for row in corpus]
    )
    index = build_index(docs_df.repartition(2), shard_bytes=shard_bytes)
    queries_df = table(
        f"{ITEMS_SCHEMA}, query int, term int, rank int",
        [(*row, 0, 0, 0) for row in items],
    )
    result_df = search(index, queries_df, part_bytes=part_bytes)
    assert Counter(collect_sorted_rows(result_df)) == reference_bm25_scores(
        corpus, items, 20
    )


def test_ties_at_score_threshold_are_broken_by_doc_id(table, texts):
    docs = [(n, "tied copy") for n in range(8)] + [
        (n, "tied other other") for n in range(8, 12)
    ]
    docs += [(12, "rare"), (-1, "rare other")]
    index = build_index(texts(docs).coalesce(1), shard_bytes=1)
    high_ids_first_df = index.shards.withColumn("lot", F.expr("int(doc_ids[0] < 4)"))
    items = [(1, "copy"), (None, "tied other"), (3, "rare")]
    result_df = search(
        replace(index, shards=high_ids_first_df), table(ITEMS_SCHEMA, items), top=3
    )
    assert Counter(collect_sorted_rows(result_df)) == reference_bm25_scores(
        docs, items, 3
    )


def test_score_threshold_applies_when_heap_is_not_full():
    docs = pa.record_batch({"doc_id": [1, 2, 3], "text": ["a a a", "a a b", "a b b"]})
    shard = Shard(build_shard(docs, Bm25()), CorpusSize(3, 9), Bm25())

    def get_hits(min_score):
        top_k = TopK(3, min_score)
        search_shard(shard, np.array([0]), np.array([100]), top_k)
        return top_k.hits()

    ranked = get_hits(None)
    assert (
        len(ranked) == 3
        and get_hits(ranked[1][1]) == ranked[:2]
        and get_hits(ranked[0][1] + 1) == []
    )


def test_saved_index_preserves_bm25_parameters(
    spark, table, texts, corpus, items, tmp_path
):
    build_index(texts(corpus), Bm25(20, 75)).save(TableStore(spark, tmp_path), "index")
    index = SearchIndex.load(TableStore(spark, tmp_path), "index")
    result_df = search(index, table(ITEMS_SCHEMA, items), top=3)
    assert Counter(collect_sorted_rows(result_df)) == reference_bm25_scores(
        corpus, items, 3, 20, 75
    )


def test_union_of_indexes_ranks_like_single_index(
    spark, table, texts, corpus, items, tmp_path
):
    by_length = sorted(corpus, key=lambda row: len(row[1] or ""))
    subsets = {"none": [], "short": by_length[:900], "long": by_length[900:]}
    store = TableStore(spark, tmp_path)
    for name, rows in subsets.items():
        build_index(texts(rows), Bm25(20, 75)).save(store, name)
    index = SearchIndex.load(store, *subsets)
    result_df = search(index, table(ITEMS_SCHEMA, items), top=3)
    assert Counter(collect_sorted_rows(result_df)) == reference_bm25_scores(
        corpus, items, 3, 20, 75
    )
    with pytest.raises(ValueError, match="scoring"):
        index.union(SearchIndex(index.shards, index.corpus, Bm25()))


@settings(deadline=None)
@given(
    st.lists(st.text("ab ", max_size=60), max_size=9),
    st.builds(CorpusSize, st.integers(1, 1000), st.integers(1, 10**5)),
    st.builds(Bm25, st.integers(0, 30), st.integers(0, 100)),
)
def test_block_maxima_are_upper_bounds_on_impacts(doc_texts, corpus_size, scoring):
    docs = pa.record_batch(
        {"doc_id": np.arange(len(doc_texts) + 1), "text": [*doc_texts, "a a b"]}
    )
    shard = Shard(build_shard(docs, scoring), corpus_size, scoring)
    blocks, _, impacts = shard.decode(np.arange(len(shard.block_maxima)))
    assert (impacts <= shard.block_maxima[blocks]).all()


def test_long_documents_and_queries_are_not_truncated(table, texts):
    docs = [
        (1, random_text(1, 1_000_000) + " needle"),
        (2, "hay"),
        (3, random_text(3, 50)),
    ]
    items = [(1, "needle"), (2, random_text(2, 20_000) + " hay")]
    result_df = search(build_index(texts(docs)), table(ITEMS_SCHEMA, items))
    assert Counter(collect_sorted_rows(result_df)) == reference_bm25_scores(
        docs, items, 20
    )


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [(1, "a")]), ([(1, None), (2, "!")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_queries_return_no_rows(table, texts, docs, queries):
    assert search(build_index(texts(docs)), table(ITEMS_SCHEMA, queries)).count() == 0


@given(st.lists(st.integers(0, 2**31 - 1)))
def test_varints_round_trip(values):
    data, offsets = postings.encode_varints(np.array(values, np.int32))
    decoded, last_byte_offsets = postings.decode_varints(data)
    assert (
        decoded.tolist() == values
        and (last_byte_offsets + 1).tolist() == offsets[1:].tolist()
    )


def test_list_bounds_and_block_maxima_each_reduce_decoded_blocks():
    # Only the first documents repeat the common term, so its later blocks have low maxima.
    texts = ["rare" + " common" * 9] * 5
    texts += [("x" if i % 50 else "rare") + " common" + " x" * 8 for i in range(9000)]
    docs = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    shard_row = build_shard(docs, Bm25())
    corpus_size = CorpusSize(len(texts), 10 * len(texts))

    def count_decoded_blocks(with_block_maxima):
        shard = Shard(shard_row, corpus_size, Bm25())
        top_k = TopK(5)
        decoded = []
        if not with_block_maxima:
            shard.block_maxima = np.repeat(
                shard.list_maxima, np.diff(shard.list_blocks)
            )
        original_decode = shard.decode
        shard.decode = lambda blocks: decoded.extend(blocks) or original_decode(blocks)
        search_shard(shard, np.array([0, 1]), np.array([4000, 500]), top_k)
        assert [doc_id for doc_id, _ in top_k.hits()] == [0, 1, 2, 3, 4]
        return len(decoded)

    assert count_decoded_blocks(True) < 12 and count_decoded_blocks(False) > 120
