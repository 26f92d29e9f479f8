"""Test quality metrics against a brute-force reference, and host filtering on synthetic data."""

import random
from collections import Counter

import pytest

from starloom.llm import host_rules, queries
from tests.compare import collect_by_key, collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, split_on_whitespace

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
DOCS_SCHEMA = "doc_id bigint, text string, source string"


def signals(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_document_metrics_handle_edge_cases_and_very_long_texts(table):
    passage = random_text(1, 25)
    cases = [
        *EDGE_CASE_TEXTS,
        "x y z",
        "x y z",
        "# a*$ %&|<>",
        f"{passage} {random_text(2, 50)} {passage}",
    ]
    cases += [
        random_text(3, 49),
        random_text(3, 50),
        random_text(4, 600_000, 200),
        random_text(5, 70, 3),
    ]
    docs = table(
        DOCS_SCHEMA, [(doc_id, text, "s") for doc_id, text in enumerate(cases)]
    )
    actual = collect_sorted_rows(
        host_rules.compute_document_metrics(docs), "doc_id", *SIGNALS
    )
    assert actual == [(doc_id, *signals(text)) for doc_id, text in enumerate(cases)]


def test_quality_query_evaluates_all_documents_and_keeps_passing_ones(
    spark, data_dir, stored
):
    actual = collect_sorted_rows(
        queries.host_quality_verdicts(spark, data_dir), "doc_id", *SIGNALS, "kept"
    )
    expected = [
        (doc_id, *signals(text))
        for doc_id, text in stored("documents", "doc_id", "text")
    ]
    assert actual == sorted((*row, not row[-1]) for row in expected)


@pytest.fixture(scope="module")
def hosts():
    """Return rows for a spam host, a tiny host with the same failure rate, and good hosts."""
    host_counts = {"spam": (80, 120), "tiny": (2, 3), None: (9, 10)}
    host_counts |= {f"sound{n}": (n % 4, 20) for n in range(40)}
    rows = [
        ("too short" if i < n_failed else random_text(i, 60), host)
        for host, (n_failed, n_docs) in host_counts.items()
        for i in range(n_docs)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return [*rows, rows[-1], (None, random_text(7, 60), "sound0"), (None, None, None)]


def test_rejects_only_hosts_with_sufficient_evidence(table, hosts, no_broadcasts):
    results = host_rules.evaluate_documents(table(DOCS_SCHEMA, hosts)).collect()
    assert len(results) == len(hosts)
    assert {row.host for row in results if not row.base_failed and not row.kept} == {
        "spam"
    }
    assert not any(row.kept for row in results if row.base_failed or row.host == "spam")
    rates = {row.host: row.host_failure_rate for row in results}
    assert rates["sound0"] < rates["tiny"] < 0.5 < rates["spam"] < 80 / 120
    assert rates[None] is None


def test_drop_rejected_preserves_columns_with_conflicting_names(
    table, hosts, no_broadcasts
):
    rows = [(*row, "k", 1, False) for row in hosts]
    docs = table(f"{DOCS_SCHEMA}, key string, n_words int, kept boolean", rows)
    filtered_docs = host_rules.drop_rejected(docs)
    assert filtered_docs.schema == docs.schema
    expected = [row for row in rows if row[2] != "spam" and not signals(row[1])[-1]]
    assert Counter(map(tuple, filtered_docs.collect())) == Counter(expected)


def test_fit_prior_recovers_beta_distribution_parameters(table):
    rng = random.Random(0)
    sizes = [rng.choice([2, 10, 200]) for _ in range(4000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes
    ]
    prior = host_rules.fit_prior(table("n_docs long, n_failed long", host_counts))
    assert prior == (pytest.approx(0.2, abs=0.01), pytest.approx(10, rel=0.2))


def test_low_quality_host_is_not_rejected_when_it_is_the_only_host(table):
    rows = [(1, random_text(1, 60), "s"), (2, "short", "s"), (3, "short", "s")]
    kept_by_id = collect_by_key(
        host_rules.evaluate_documents(table(DOCS_SCHEMA, rows)), "doc_id", "kept"
    )
    assert kept_by_id == {1: True, 2: False, 3: False}


def test_empty_input_returns_no_rows(table):
    assert host_rules.evaluate_documents(table(DOCS_SCHEMA, [])).count() == 0


def test_host_exactly_at_threshold_is_not_rejected(table):
    failures = {"good": 0, "even": 5, "bad": 10}
    rows = [
        (host, i < n_failed) for host, n_failed in failures.items() for i in range(10)
    ]
    hosts = collect_by_key(
        host_rules.evaluate_hosts(table("host string, rule_failed boolean", rows)),
        "host",
    )
    assert hosts["even"].shrunk_rate == 0.5
    assert [host for host, row in hosts.items() if row.rejected] == ["bad"]
