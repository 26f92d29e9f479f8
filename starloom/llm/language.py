"""Language identification by word frequencies, backing off to character n-grams.

The method follows Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A word in any language's vocabulary is scored by its log frequency in each
language. An out-of-vocabulary word gets the mean score of its longest n-grams found in the model.
Each text is assigned the language with the highest mean score over all its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import alias_columns
from starloom.llm.batches import MIB, as_struct, make_text_udf
from starloom.llm.sampling import SampleLimit, draw_training_sample
from starloom.llm.segments import (
    as_lists,
    as_strings,
    expand_ranges,
    flat_bytes,
    list_bounds,
    bounds_to_segment_ids,
    run_bounds,
)
from starloom.llm.words import (
    TokenizedTexts,
    lookup_vocabulary_indexes,
    letter_words,
    split_letter_words,
)
from starloom.session import stage

UNDETERMINED = "und"
LONGEST_NGRAM = 4
# Scoring stores one value per distinct word and language, so more languages need smaller chunks.
CHUNK_BYTES = 4 * MIB
CHUNK_LANGUAGES = 16


@dataclass(frozen=True)
class FrequencyTable:
    """Sparse per-language scores for words, or for n-grams of a single length.

    A score is the log10 relative frequency, offset so that a feature missing from a language
    scores zero. That baseline corresponds to one tenth of the lowest possible feature frequency.
    """

    features: pa.Array
    bounds: np.ndarray
    languages: np.ndarray
    scores: np.ndarray

    @classmethod
    def from_counts(cls, counts: pa.Table, labels: pa.Array) -> FrequencyTable:
        """Build the table from ``(feature, label, count)`` rows."""
        counts = counts.sort_by([("feature", "ascending"), ("label", "ascending")])
        features = counts["feature"].combine_chunks().dictionary_encode()
        language_ids = lookup_vocabulary_indexes(
            counts["label"].combine_chunks(), labels
        )
        occurrences = counts["count"].to_numpy()
        totals = np.bincount(language_ids, occurrences)
        scores = np.log10(
            occurrences / totals[language_ids] * totals.sum() * 10
        ).astype(np.float32)
        return cls(
            features.dictionary,
            run_bounds(features.indices.to_numpy()),
            language_ids,
            scores,
        )

    def mean_scores(
        self, feature_lists: pa.Array, n_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of lists with a known feature, and each list's mean score per language."""
        feature_ids = lookup_vocabulary_indexes(feature_lists.flatten(), self.features)
        list_ids = bounds_to_segment_ids(list_bounds(feature_lists))[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        range_ids, entries = expand_ranges(
            self.bounds[feature_ids], self.bounds[feature_ids + 1]
        )
        flat_indexes = list_ids[range_ids] * n_languages + self.languages[entries]
        sums = np.bincount(
            flat_indexes, self.scores[entries], len(feature_lists) * n_languages
        )
        n_known = np.bincount(list_ids, minlength=len(feature_lists))
        return (
            n_known > 0,
            sums.reshape(-1, n_languages) / np.maximum(n_known, 1)[:, None],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, a word frequency table, and n-gram tables by descending length."""

    languages: pa.Array
    words: FrequencyTable
    ngrams: dict[int, FrequencyTable]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``(lang_pred, score)`` for each text."""
        if not len(self.languages):
            return as_struct(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        vocabulary, codes, bounds = split_letter_words(texts)
        text_indexes = bounds_to_segment_ids(bounds)
        scores_by_language = self.word_scores(vocabulary).T
        sums = np.stack(
            [
                np.bincount(text_indexes, scores[codes], len(texts))
                for scores in scores_by_language
            ]
        )
        means = sums / np.maximum(np.diff(bounds), 1)
        confidences = 1 / np.power(10, means - means.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        predictions = self.languages.take(means.argmax(axis=0))
        return as_struct(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, confidences, 0.0),
        )

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Score each word per language, backing off to ever shorter n-grams for unseen words."""
        singleton_lists = as_lists(words, np.arange(len(words) + 1))
        is_known, scores = self.words.mean_scores(singleton_lists, len(self.languages))
        unseen = np.flatnonzero(~is_known)
        for length, table in self.ngrams.items():
            if len(unseen):
                ngrams = _extract_ngrams(words.take(unseen), length)
                is_known, scores[unseen] = table.mean_scores(
                    ngrams, len(self.languages)
                )
                unseen = unseen[~is_known]
        return scores


def train_language_model(
    docs: DataFrame,
    limit: SampleLimit = SampleLimit(),
    max_ngram_length: int = LONGEST_NGRAM,
) -> LanguageModel:
    """Count words and n-grams per ``lang`` in a sample of ``text`` bounded by ``limit``.

    The model stores every sampled word, so the limit also bounds the data sent to the tasks.
    Rows with a null text or language are ignored, and texts are deduplicated per language.
    """
    sample = draw_training_sample(
        docs.selectExpr("string(lang) AS label", "text"), limit
    )
    word_counts_df = stage(
        sample.rows.select("label", F.explode(letter_words("text")).alias("feature"))
        .groupBy("feature", "label")
        .count()
    )
    lengths = range(max_ngram_length, 0, -1)
    ngram_cols = (
        make_text_udf(partial(_extract_ngrams, length=length), "array<string>")(
            "feature"
        )
        for length in lengths
    )
    ngram_counts = (
        word_counts_df.select(
            "label", "count", F.explode(F.concat(*ngram_cols)).alias("feature")
        )
        .groupBy("feature", "label")
        .agg(*alias_columns(count="sum(count)"))
        .where("feature != ' '")
        .toArrow()
    )
    word_counts = word_counts_df.toArrow()
    labels = word_counts["label"].unique().sort()
    feature_lengths = pc.utf8_length(ngram_counts["feature"])
    return LanguageModel(
        labels,
        FrequencyTable.from_counts(word_counts, labels),
        {
            n: FrequencyTable.from_counts(
                ngram_counts.filter(pc.equal(feature_lengths, n)), labels
            )
            for n in lengths
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each row, based only on its full text.

    ``score`` is the predicted language's per-word likelihood, normalized across languages to
    [0, 1]. Text that is null or has no letters gets ``und`` with score 0, as does all text if the
    model has no languages. Ties go to the label that sorts first. Duplicate rows and rows with a
    null id are preserved, other columns are ignored, and empty input produces empty output.
    No shuffle is required.
    """
    chunk_bytes = CHUNK_BYTES // (len(model.languages) // CHUNK_LANGUAGES + 1)
    predict_udf = make_text_udf(
        model.predict, "lang_pred string, score double", chunk_bytes
    )
    return docs.select("doc_id", predict_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _extract_ngrams(words: pa.Array, length: int) -> pa.Array:
    """Return the character n-grams of each word after padding it with a space on both sides."""
    data, bounds = flat_bytes(pc.binary_join_element_wise("", words, "", " "))
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    chars = as_strings(data, np.append(char_starts, len(data)))
    word_indexes, ngram_starts = TokenizedTexts(
        chars, np.searchsorted(char_starts, bounds), char_starts
    ).windows(length)
    ngrams = pc.binary_join_element_wise(
        *(chars.take(ngram_starts + offset) for offset in range(length)), ""
    )
    return as_lists(ngrams, np.searchsorted(word_indexes, np.arange(len(words) + 1)))
