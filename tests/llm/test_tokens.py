"""Tests for pre-tokenization, BPE encoding and token length statistics against tiktoken."""

import hashlib
import math
import struct
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import bpe, queries, token_counts
from starloom.llm.segments import as_lists
from starloom.llm.tokenizer import SPLIT_PATTERN
from tests.compare import collect_by_key, collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"'' \n\t\u00a0stmdS1²é漢!.😀\x1c\u0301", "re", "ve", "ll", "  "]
)


@pytest.fixture(scope="module")
def encode(tokenizer):
    reference_encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.lists(EDGE_CASE_FRAGMENTS).map("".join), max_size=4))
def test_pre_tokens_match_split_pattern(tokenizer, cases):
    words = tokenizer.split(pa.array(cases, pa.string()))
    actual = as_lists(words.values, words.bounds).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in cases]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text())
def test_token_ids_match_tiktoken(tokenizer, encode, text):
    words = tokenizer.split(pa.array([text]))
    assert tokenizer.encode_words(words.values).flatten().to_pylist() == encode(text)


@pytest.mark.parametrize(
    "block_bytes", [1 << 24, 100], ids=["large blocks", "small blocks"]
)
def test_edge_case_and_long_documents_round_trip(table, tokenizer, encode, block_bytes):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "it's <|endoftext|>"),
        (3, "one"),
        (3, "another"),
    ]
    rows += [(9, random_text(1, 300_000)), (10, "z" * 200_000)]
    docs_df = table(
        "doc_id bigint, text string, block int, token_ids int",
        [(*r, 0, 0) for r in rows],
    )
    encoded_df = bpe.encode_documents(docs_df, tokenizer, block_bytes)
    actual = encoded_df.select("*", bpe.decode("token_ids", tokenizer)).collect()
    assert Counter(
        (doc_id, tuple(ids), bytes(data)) for doc_id, ids, data in actual
    ) == Counter(
        (doc_id, tuple(encode(text)), (text or "").encode()) for doc_id, text in rows
    )


def test_positions_are_never_shuffled(texts, tokenizer):
    encoded_df = bpe.encode_documents(texts([(1, "a b")]), tokenizer)
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2


def test_round_trip_query_matches_reference(spark, data_dir, stored, encode):
    expected = []
    for doc_id, text in stored("documents", "doc_id", "text"):
        ids = encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == sorted(
        expected
    )


def test_unknown_ids_decode_to_null(table, tokenizer, encode):
    rows = [
        (1, None),
        (2, []),
        (3, [10**6]),
        (4, [5, None]),
        (5, [-1]),
        (6, encode("fine")),
    ]
    decoded_df = table("n int, ids array<int>", rows).select(
        "n", bpe.decode("ids", tokenizer)
    )
    assert [data for _, data in collect_sorted_rows(decoded_df)] == [
        b"",
        b"",
        None,
        None,
        None,
        b"fine",
    ]


def test_length_profile_matches_per_document_truncation(
    spark, data_dir, stored, encode
):
    lengths = sorted(len(encode(text)) for (text,) in stored("documents", "text"))
    profile = collect_by_key(queries.token_length_profile(spark, data_dir), "n_tokens")
    assert profile.keys() == {*lengths, *token_counts.CONTEXT_LIMITS}
    for limit, row in profile.items():
        assert row.n_docs == lengths.count(limit)
        assert row.docs_longer == sum(length > limit for length in lengths)
        assert row.truncated_tokens == sum(min(length, limit) for length in lengths)
        assert (row.total_docs, row.total_tokens) == (len(lengths), sum(lengths))
    assert {
        quantile: limit for limit, row in profile.items() for quantile in row.quantiles
    } == {
        quantile: lengths[math.ceil(Fraction(str(quantile)) * len(lengths)) - 1]
        for quantile in token_counts.QUANTILES
    }


def test_histogram_counts_edge_case_rows(table, tokenizer, encode):
    cases = [*EDGE_CASE_TEXTS, "one", random_text(1, 200_000)]
    docs_df = table(
        "doc_id bigint, text string, n_tokens int", [(None, text, 1) for text in cases]
    )
    histogram = collect_by_key(
        token_counts.length_histogram(docs_df, tokenizer), "n_tokens", "n_docs"
    )
    assert histogram == Counter(len(encode(text)) for text in cases)


def test_quantile_ties_resolve_to_lower_length(table):
    histogram_df = table("n_tokens long, n_docs long", [(2, 1), (2, 1), (10, 2)])
    profile_df = token_counts.length_profile(
        histogram_df, limits=[4], quantiles=[0.0, 0.5, 0.51, 1.0]
    )
    assert collect_sorted_rows(
        profile_df, "n_tokens", "truncated_tokens", "quantiles"
    ) == [
        (2, 8, [0.0, 0.5]),
        (4, 12, []),
        (10, 24, [0.51, 1.0]),
    ]


def test_handles_empty_input(texts, tokenizer):
    assert bpe.round_trip_documents(texts([]), tokenizer).count() == 0
    profile_df = token_counts.length_profile(
        token_counts.length_histogram(texts([]), tokenizer), [8]
    )
    assert collect_sorted_rows(profile_df) == [(8, 0, 0, 0, 0, 0, 0, None, [])]
