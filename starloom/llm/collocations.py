"""Collocation mining: frequent phrases whose words co-occur far more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.llm.distribution import salted_join
from starloom.llm.suffix_trees import GROUP_SUFFIXES, count_phrases
from starloom.operators.selection import top_n_per_group
from starloom.session import stage

SCORE_SCALE = 1000
# The product of two such counts and SCORE_SCALE fits within Spark's 38-digit decimal precision.
EXACT_COUNT_TYPE = "decimal(16, 0)"


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumption_pct: int = 100,
    limit: int = 2000,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Return the top ``limit`` phrases per language as ``(lang, rank, phrase, a, l, r, n, score)``.

    Candidates have 2 to ``max_words`` words and occur ``a >= min_count`` times among the ``n``
    words of their language. A split into two subphrases that occur ``l`` and ``r`` times scores
    ``floor(1000 * a * n / (l * r))``. The lowest-scoring split is used, taking the first on ties.
    A candidate is dropped if a longer one that contains it has at least ``subsumption_pct`` percent
    of its count. Ranking ties are broken by ``a`` descending, then by phrase in byte order.

    ``docs`` must have ``lang`` and ``text`` columns. A null language is treated as ``und``, null
    and empty texts have no words, and duplicate rows are counted separately. Text is never
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    counts_df = stage(count_phrases(docs, max_words, min_count, group_suffixes))
    scored_df = score_phrases(
        _drop_subsumed_phrases(counts_df, subsumption_pct), counts_df
    )
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    ranked_df = top_n_per_group(scored_df, ["lang"], order_by, limit, "rank")
    return ranked_df.select(
        "lang",
        *alias_columns(rank="bigint(rank)"),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )


def score_phrases(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return each candidate's lowest-scoring split. Both inputs have the ``count_phrases`` schema.

    Every subphrase of a frequent phrase is also frequent, so it exists in the staged ``counts_df``.
    """
    parts_sql = (
        "substring_index(phrase, ' ', k), substring_index(phrase, ' ', k - n_words)"
    )
    splits_sql = f"transform(sequence(1, n_words - 1), k -> array({parts_sql}))"
    # The empty phrase holds the total word count and is looked up like any other subphrase.
    parts_df = candidates_df.selectExpr(
        "lang",
        "phrase",
        "count AS a",
        f"posexplode(array_prepend(flatten({splits_sql}), ''))",
    )
    lookup_df = counts_df.selectExpr(
        "hex(lang) || ' ' || phrase AS key", "count AS key_rows"
    )
    joined_df = salted_join(
        parts_df, F.expr("hex(lang) || ' ' || col"), parts_df["phrase"], lookup_df
    )
    part_counts_df = joined_df.groupBy("lang", "phrase", "a").agg(
        *alias_columns(f="sort_array(collect_list(struct(pos, key_rows))).key_rows")
    )

    def multiply_sql(left: str, right: str) -> str:
        return f"(CAST({left} AS {EXACT_COUNT_TYPE}) * CAST({right} AS {EXACT_COUNT_TYPE}))"

    left, right = "f[2 * k - 1]", "f[2 * k]"
    score_sql = (
        f"({SCORE_SCALE} * {multiply_sql('a', 'f[0]')}) div {multiply_sql(left, right)}"
    )
    min_split_sql = f"""array_min(transform(sequence(1, int(size(f) / 2)),
        k -> struct({score_sql} AS score, k, {left} AS l, {right} AS r)))"""
    return part_counts_df.select(
        "*", *alias_columns(cut=min_split_sql, n="f[0]")
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _drop_subsumed_phrases(counts_df: DataFrame, subsumption_pct: int) -> DataFrame:
    """Return the candidates that are not subsumed by a longer phrase.

    Extending a phrase never increases its count, so only one-word extensions need to be checked.
    """
    subphrases_sql = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
    extension_counts_df = (
        counts_df.where("n_words > 2")
        .selectExpr("lang", f"explode(array({subphrases_sql})) AS phrase", "count")
        .groupBy("lang", "phrase")
        .agg(*alias_columns(longer="max(count)"))
    )
    candidates_df = counts_df.where("n_words > 1").join(
        extension_counts_df, ["lang", "phrase"], "left"
    )
    return candidates_df.where(
        f"longer IS NULL OR 100 * longer < {subsumption_pct} * count"
    )
