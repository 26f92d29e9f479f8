"""Document quality rules and host-level filtering.

Quality signals are computed for each document and checked against the rules. Failures are counted
per host, and each host's failure rate is shrunk towards a beta prior fitted to all hosts, so that a
host with three documents is not rejected for two bad ones. The host results are then joined back
to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.llm.batches import as_struct, make_text_udf
from starloom.llm.distribution import salted_join
from starloom.llm.segments import (
    flat_bytes,
    is_duplicated,
    list_bounds,
    bounds_to_segment_ids,
    segment_sums,
)
from starloom.llm.words import (
    TokenizedTexts,
    dictionary_encode_words,
    ascii_char_mask,
    split_words,
)
from starloom.session import stage

SYMBOL_CHARS = b"#*$%&|<>"
REPEAT_WINDOW = 3
SIGNALS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint"""
# Limits on the prior's pseudo-count, in documents, regardless of the variance between hosts.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the failure rate above which a whole host is rejected.

    The first two thresholds are the base rules, which reject a document outright. The others are
    weaker indicators of low quality and only count towards the host's failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.05
    mean_word_length: tuple[float, float] = (3, 10)
    max_host_failure_rate: float = 0.5

    def fails_base(self, signals: Column) -> Column:
        """Return whether a document is too short or too repetitive."""
        n_words = signals["n_words"]
        is_repetitive = (
            100 * signals["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def fails_any(self, signals: Column) -> Column:
        """Return whether a document fails any rule."""
        n_words = signals["n_words"]
        return (
            self.fails_base(signals)
            | (signals["n_symbols"] > self.max_symbols_per_word * n_words)
            | (signals["n_dup_lines"] > self.max_dup_lines_per_word * n_words)
            | ~signals["word_chars"].between(
                *(length * n_words for length in self.mean_word_length)
            )
        )


class BetaPrior(NamedTuple):
    """A beta prior on failure rates, parameterized by mean and strength (document pseudo-count)."""

    mean: float
    strength: float


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return each document's ``doc_id``, signals, host statistics and ``kept`` flag.

    A document is kept unless it fails a base rule or its host, read from ``host_col``, is rejected.
    Null or empty text has no words and fails. A null host has no statistics and is never rejected.
    Duplicate rows and rows with a null id are each counted and returned. Texts are not truncated,
    other columns are ignored, and empty input produces empty output.
    """
    doc_metrics = stage(compute_document_metrics(docs, rules, host_col))
    host_stats = stage(_rename_for_salted_join(evaluate_hosts(doc_metrics, rules)))
    return salted_join(
        doc_metrics, doc_metrics["host"], doc_metrics["doc_id"], host_stats
    ).select(
        *doc_metrics.drop("rule_failed", "host").columns,
        *alias_columns(kept="NOT base_failed AND rejected IS NOT TRUE"),
        "rule_failed",
        "host",
        *alias_columns(host_docs="key_rows", host_failure_rate="shrunk_rate"),
    )


def drop_rejected(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_documents`` keeps, with all their columns.

    The base rules are evaluated a second time, which is cheaper than shuffling the texts by id.
    """
    host_stats = evaluate_hosts(compute_document_metrics(docs, rules, host_col), rules)
    rejected_hosts = stage(_rename_for_salted_join(host_stats.where("rejected")))
    valid_docs = docs.where(~rules.fails_base(text_signals(docs["text"])))
    return salted_join(
        valid_docs, docs[host_col], docs["doc_id"], rejected_hosts, "left_anti"
    )


def compute_document_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, the quality signals, ``base_failed``, ``rule_failed`` and ``host``."""
    signals = F.col("signals")
    return docs.select(
        "doc_id", *alias_columns(host=docs[host_col], signals=text_signals("text"))
    ).select(
        "doc_id",
        "signals.*",
        *alias_columns(
            base_failed=rules.fails_base(signals), rule_failed=rules.fails_any(signals)
        ),
        "host",
    )


def evaluate_hosts(
    doc_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate document metrics into ``(host, n_docs, n_failed, shrunk_rate, rejected)``.

    A host is rejected if its shrunk rate exceeds both the threshold and the mean host rate. A host
    exactly at the threshold is kept, and none is rejected solely because of other hosts' failures.
    """
    host_counts = stage(
        doc_metrics.where("host IS NOT NULL")
        .groupBy("host")
        .agg(*alias_columns(n_docs="count(*)", n_failed="count_if(rule_failed)"))
    )
    prior = fit_prior(host_counts)
    shrunk_rate = (F.col("n_failed") + prior.mean * prior.strength) / (
        F.col("n_docs") + prior.strength
    )
    threshold = max(rules.max_host_failure_rate, prior.mean)
    return host_counts.select(
        "*",
        *alias_columns(
            shrunk_rate=shrunk_rate, rejected=F.round(shrunk_rate - threshold, 9) > 0
        ),
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the per-host rates ``n_failed / n_docs`` by the method of moments.

    Hosts are weighted equally regardless of size. Variance due to sampling alone is subtracted.
    """
    mean, variance, mean_inverse_size = host_counts.selectExpr(
        "avg(n_failed / n_docs)", "var_pop(n_failed / n_docs)", "avg(1 / n_docs)"
    ).first()
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, MAX_PRIOR_STRENGTH)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_STRENGTH
    return BetaPrior(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))


def text_signals(text: Column | str) -> Column:
    """Return a struct of the counts used by the rules. Words are split on ASCII whitespace.

    The fields count words, code points in words, ``SYMBOL_CHARS`` characters, non-blank lines that
    duplicate an earlier line, and words covered by a word trigram that repeats within the text.
    """
    return make_text_udf(_compute_signals, SIGNALS_SCHEMA)(text)


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    data, text_bounds = flat_bytes(texts)
    return as_struct(
        n_words=words.counts,
        word_chars=segment_sums(pc.utf8_length(words.values).to_numpy(), words.bounds),
        n_symbols=np.diff(
            np.searchsorted(
                np.flatnonzero(ascii_char_mask(data, SYMBOL_CHARS)), text_bounds
            )
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = (
        bounds_to_segment_ids(list_bounds(line_lists)) << 32
    ) + lines.dictionary_encode().indices.to_numpy()
    keys = np.sort(keys[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    vocabulary, codes, _ = dictionary_encode_words(words)
    # Pack each window's text index and word codes into one collision-free integer key.
    keys, window_starts = words.windows(REPEAT_WINDOW)
    for offset in range(REPEAT_WINDOW):
        if (int(keys.max(initial=0)) + 1) * len(vocabulary) >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(vocabulary) + codes[window_starts + offset]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[window_starts[is_duplicated(keys), None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return segment_sums(is_repeated, words.bounds)


def _rename_for_salted_join(host_stats: DataFrame) -> DataFrame:
    return host_stats.withColumnsRenamed({"host": "key", "n_docs": "key_rows"})
