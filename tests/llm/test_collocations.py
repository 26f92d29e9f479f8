"""Test phrase counts and collocations against a brute-force reference implementation."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from starloom.llm import routing, suffix_trees
from starloom.llm.collocations import mine_collocations, score_phrases
from starloom.llm.segments import unpack
from starloom.llm.suffix_trees import count_phrases, pack_bins
from starloom.session import stage
from tests.compare import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, ascii_lower, random_text

DOCS_SCHEMA = "lang string, text string"


def reference_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang, tuple(words[start:end])] += 1
    return counts


def reference_collocations(rows, min_count, absorbing_pct, limit):
    counts = reference_counts(rows, 5)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), parent_count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * parent_count >= absorbing_pct * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * count * total // (split[0] * split[1])
        )
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                left,
                right,
                total,
                1000 * count * total // (left * right),
            )
        )
    ranks, result = Counter(), []
    for lang, *row in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= limit:
            result.append((lang, ranks[lang], *row))
    return sorted(result)


@pytest.fixture(scope="module")
def skewed():
    """Return texts heavily skewed toward one word, one bigram and one longer phrase."""
    rng = random.Random(1)
    phrases = [
        "the",
        "The",
        "of the",
        "all rights are reserved here too",
        "é😀",
        "\uffff x",
        "Ä ä",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r", "?!", "\u00a0"]

    def generate_text():
        words = (
            rng.choice([*phrases, *random_text(rng.random(), 5, 12).split()])
            for _ in range(60)
        )
        return "".join(word + rng.choice(separators) for word in words)

    rows = [
        (rng.choice(["en", "en", "d e", "", None, "und"]), generate_text())
        for _ in range(150)
    ]
    return rows + rows[:5] + [("odd", text) for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("group_suffixes", "pass_prefixes"), [(1 << 20, 10**6), (60, 150)]
)
def test_counts_are_independent_of_partitioning(
    table, skewed, monkeypatch, group_suffixes, pass_prefixes
):
    monkeypatch.setattr(suffix_trees, "PASS_PREFIXES", pass_prefixes)
    monkeypatch.setattr(suffix_trees, "BLOCK_BYTES", 5000)
    actual = count_phrases(
        table(DOCS_SCHEMA, skewed).repartition(3), 5, 4, group_suffixes
    )
    assert collect_sorted_rows(actual) == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in reference_counts(skewed, 5).items()
        if count >= 4 or not words
    )


def test_partition_sizes_stay_bounded_under_word_skew(table):
    rows = [("x", " the ".join(random_text(seed, 100).split())) for seed in range(300)]
    rows += [("x", "the same five words again. " * 20)] * 200
    docs = table("root string, text string", rows)
    budget = 2000
    (plan,) = suffix_trees.plan_vertical_partitions(docs, 5, budget)
    partitioned = docs.mapInArrow(
        lambda batches: suffix_trees._partition_suffixes(plan, 5, batches),
        "bucket int, leaves binary, symbols binary",
    ).toArrow()
    leaf_counts = Counter()
    for row in partitioned.to_batches(1):
        leaf_counts[row["bucket"][0].as_py()] += len(
            unpack(row["leaves"], suffix_trees.LEAF)
        )
    assert suffix_trees.EXTENDED in plan.targets
    assert (
        sum(leaf_counts.values()) > 25 * budget
        and max(leaf_counts.values()) < 1.3 * budget
    )


def test_pack_bins_respects_capacity():
    weights = np.random.default_rng(0).integers(1, 101, 500)
    loads = np.bincount(pack_bins(weights, 100), weights)
    assert (
        loads.max() <= 100
        and loads.min() > 0
        and len(loads) < 1.2 * weights.sum() / 100
    )


@pytest.mark.parametrize(("absorbing_pct", "limit"), [(100, 2000), (60, 7)])
def test_collocations_match_reference(
    table, skewed, no_broadcasts, absorbing_pct, limit
):
    extra_columns = ", phrase int, root int, count int, a int"
    docs = table(DOCS_SCHEMA + extra_columns, [(*row, 0, 0, 0, 0) for row in skewed])
    actual = mine_collocations(docs, 5, 5, absorbing_pct, limit, group_suffixes=500)
    assert collect_sorted_rows(actual) == reference_collocations(
        skewed, 5, absorbing_pct, limit
    )


def test_counts_overlapping_phrases_and_breaks_ties_by_first_split(table):
    rows = [("en", "a a a a"), ("de", "x y z. x y z. x. y z. y z. x y. x y. z. z")]
    actual = collect_sorted_rows(
        mine_collocations(table(DOCS_SCHEMA, rows), min_count=2),
        "phrase",
        "a",
        "l",
        "r",
    )
    assert ("a a", 3, 4, 4) in actual and ("a a a", 2, 4, 3) in actual
    assert ("x y z", 2, 4, 6) in actual


def test_scores_are_exact_beyond_64_bits(table):
    total = 9 * 10**15 + 1
    count = 10**12 + 7
    left = 3 * 10**14 + 1
    right = 10**13 + 3
    rows = [
        ("en", "", 0, total),
        ("en", "p q", 2, count),
        ("en", "p", 1, left),
        ("en", "q", 1, right),
    ]
    counts = stage(table("lang string, phrase string, n_words int, count bigint", rows))
    scored = score_phrases(counts.where("n_words = 2"), counts)
    assert collect_sorted_rows(scored, "score") == [
        (1000 * count * total // (left * right),)
    ]


def test_counts_phrases_at_end_of_very_long_text(table):
    docs = table(
        DOCS_SCHEMA, [("en", random_text(1, 1_200_000, 10**5) + " last words" * 100)]
    )
    assert ("last words", 100) in collect_sorted_rows(
        count_phrases(docs, 2, 100), "phrase", "count"
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", "...")]])
def test_input_without_words_returns_no_rows(table, rows):
    assert mine_collocations(table(DOCS_SCHEMA, rows)).count() == 0


def test_counts_match_reference_with_relay_routing(table, skewed, monkeypatch):
    monkeypatch.setattr(routing, "DIRECT_BUCKETS", 1)
    actual = count_phrases(table(DOCS_SCHEMA, skewed).repartition(6), 5, 3)
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in reference_counts(skewed, 5).items()
        if count >= 3 or not words
    ]
    assert collect_sorted_rows(actual, "lang", "phrase", "count") == sorted(expected)
