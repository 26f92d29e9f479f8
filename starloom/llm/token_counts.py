"""Compute corpus token statistics from an exact histogram of document lengths in tokens.

The corpus is scanned once and aggregated to one row per length. Suffix sums over those rows give
totals, quantiles and the tokens retained under any context limit, without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns
from starloom.llm.batches import MIB, make_text_udf
from starloom.llm.segments import list_bounds, segment_sums
from starloom.llm.tokenizer import Tokenizer
from starloom.operators.ordering import with_running_aggregates
from starloom.operators.reshape import constant_table
from starloom.session import stage

CONTEXT_LIMITS = tuple(1 << power for power in range(7, 18))
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999)
# Each distinct pre-token is encoded once per chunk of this size.
CHUNK_BYTES = 12 * MIB


def token_count(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null or empty."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        vocabulary, codes, bounds = tokenizer.coded_words(texts)
        lengths = np.diff(list_bounds(tokenizer.encode_words(vocabulary)))
        return pa.array(segment_sums(lengths[codes], bounds))

    return make_text_udf(count_tokens, "bigint", CHUNK_BYTES)(text)


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``(n_tokens, n_docs)`` for each distinct document length in tokens.

    All rows are counted, including duplicates, and null and empty texts have length 0. Only the
    ``text`` column is read. Empty input produces empty output. Multiple histograms can be unioned
    and profiled together.
    """
    lengths_df = docs.select(*alias_columns(n_tokens=token_count("text", tokenizer)))
    return lengths_df.groupBy("n_tokens").agg(*alias_columns(n_docs="count(*)"))


def length_profile(
    histogram: DataFrame,
    limits: Sequence[int] = CONTEXT_LIMITS,
    quantiles: Sequence[float] = QUANTILES,
) -> DataFrame:
    """Return one row per observed length or value in ``limits``, treating each as a context limit.

    ``docs_longer`` and ``tokens_in_longer`` are suffix sums over all greater lengths.
    ``truncated_tokens`` is the number of tokens remaining if every document is truncated to this
    length; up to the next row, it grows by ``docs_longer`` per extra token of context.
    ``quantiles`` lists the levels whose nearest-rank quantile is this length, i.e. the smallest
    length that covers at least that fraction of documents.
    An empty histogram produces only the ``limits`` rows, with zero counts and no quantiles.
    """
    spark = histogram.sparkSession
    limits_df = constant_table(
        spark,
        ({"n_tokens": limit, "n_docs": 0} for limit in limits),
        "n_tokens long, n_docs long",
    )
    lengths_df = stage(
        histogram.select("n_tokens", "n_docs")
        .union(limits_df)
        .groupBy("n_tokens")
        .agg(*alias_columns(n_docs="sum(n_docs)", tokens="sum(n_docs * n_tokens)"))
    )
    total_docs, total_tokens = lengths_df.agg(
        F.zeroifnull(F.sum("n_docs")), F.zeroifnull(F.sum("tokens"))
    ).first()
    suffix_sums_df = with_running_aggregates(
        lengths_df,
        [],
        [F.desc("n_tokens")],
        {"docs_longer": "n_docs", "tokens_in_longer": "tokens"},
    )
    rank_sql = f"greatest(1, ceil(CAST(level AS decimal(10, 9)) * {total_docs}))"
    return suffix_sums_df.drop("tokens").select(
        "*",
        *alias_columns(
            truncated_tokens=f"{total_tokens} - tokens_in_longer + n_tokens * docs_longer",
            total_docs=f"{total_docs}L",
            total_tokens=f"{total_tokens}L",
            share_within=f"try_divide({total_docs} - docs_longer, {total_docs})",
            quantiles=f"""filter(CAST({literal(quantiles)} AS array<double>),
                level -> {total_docs} - docs_longer - {rank_sql} BETWEEN 0 AND n_docs - 1)""",
        ),
    )
