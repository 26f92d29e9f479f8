"""Toxicity severity scoring using cumulative-link ordinal regression on bag-of-words features.

The model is McCullagh's proportional-odds model (1980). A text's score is the sum of its feature
weights, and ``P(grade > k) = sigmoid(score - threshold[k])``: all grades share the weights and
differ only in their ordered thresholds. The features are words, word stems and text length. Stems
let the model generalise to unseen word forms. Length is included because longer texts are more
likely to contain a suspect word by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.expressions import literal, alias_columns
from starloom.llm.batches import as_struct, make_text_udf
from starloom.llm.sampling import SampleLimit, draw_labelled_sample
from starloom.llm.segments import (
    as_lists,
    sizes_to_bounds,
    list_bounds,
    bounds_to_segment_ids,
    run_bounds,
)
from starloom.llm.words import lookup_vocabulary_indexes, split_letter_words

STEM_LETTERS = 4
# Cap on word and stem counts per text, so that repeating a harmless word cannot mask an insult.
MAX_COUNT = 3
# Counted once per length step that a text reaches. The name cannot collide with a real word.
LENGTH_FEATURE = "#length"
LENGTH_STEPS = (64, 128, 256, 512, 1024, 2048)
PREDICTION = "expected_severity double, grade int, grade_probabilities array<double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a severity model.

    ``sample`` limits the labelled training set. A feature is selected if it occurs in at least
    ``min_docs`` documents and its chi-square statistic against the grade is at least
    ``min_chi_square``. If set, ``max_features`` keeps only the top-ranked features. The ``lasso``
    and ``ridge`` penalties are in log-likelihood units.
    """

    sample: SampleLimit = SampleLimit()
    max_features: int | None = None
    min_docs: int = 3
    min_chi_square: float = 15.0
    lasso: float = 0.1
    ridge: float = 0.02
    learning_rate: float = 0.3
    iterations: int = 300


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: ascending grades, the thresholds between them, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: pa.Array
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a ``PREDICTION`` struct for each text."""
        features = _feature_indexes(texts, self.features)
        weights = self.weights[features.flatten().to_numpy()]
        scores = np.bincount(
            bounds_to_segment_ids(list_bounds(features)), weights, len(texts)
        )
        cdf = _cumulative_probabilities(scores, self.thresholds)
        probabilities = np.diff(cdf)
        offsets = np.arange(len(texts) + 1) * len(self.grades)
        return as_struct(
            expected_severity=probabilities @ self.grades,
            grade=self.grades[(cdf[:, 1:] < 0.5).sum(axis=1)].astype(np.int32),
            grade_probabilities=as_lists(probabilities.ravel(), offsets),
        )


class SparseTrainingData(NamedTuple):
    """Feature occurrences in coordinate (COO) format, with each row's level and sample weight."""

    rows: np.ndarray
    columns: np.ndarray
    levels: np.ndarray
    weights: np.ndarray


def train_severity_model(
    docs: DataFrame, grades: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Train a model on the documents with an integer ``grade`` in ``grades``; 0 is non-toxic.

    The sample is roughly balanced across grades and reweighted to the true class distribution.
    Rows with a null id, text or grade are ignored, and texts are deduplicated within each grade.
    With only one grade the model always predicts it, and with none it predicts 0.
    """
    labels = grades.selectExpr("doc_id", "int(grade) AS label")
    sample, class_counts = draw_labelled_sample(docs, labels, config.sample)
    vocabulary = pa.array([LENGTH_FEATURE, *_select_features(sample, config)])
    features = make_text_udf(
        lambda texts: _feature_indexes(texts, vocabulary), "array<int>"
    )("text")
    table = sample.select(
        "label", *alias_columns(features=features, order="xxhash64(label, text)")
    )
    table = table.toArrow().sort_by("order")

    classes, levels, sample_counts = np.unique(
        table["label"], return_inverse=True, return_counts=True
    )
    if len(classes) < 2:
        return SeverityModel(
            np.array([*classes, 0][:1]), np.empty(0), vocabulary[:0], np.empty(0)
        )
    sample_weights = (
        np.array([class_counts[grade] for grade in classes.tolist()]) / sample_counts
    )[levels]
    feature_lists = table["features"].combine_chunks()
    coords = bounds_to_segment_ids(
        list_bounds(feature_lists)
    ), feature_lists.flatten().to_numpy().astype(np.int64)
    examples = SparseTrainingData(
        *coords, levels, sample_weights / sample_weights.mean()
    )
    weights, thresholds = fit_cumulative_link(examples, len(vocabulary), config)
    return SeverityModel(
        classes, thresholds, vocabulary.filter(weights != 0), weights[weights != 0]
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``(doc_id, toxic, expected_severity, grade, grade_probabilities)`` for each row.

    ``grade`` is the median predicted grade (the lower one on a tie), and ``toxic`` is true when it
    is above 0. Null and empty texts get the model's base rates. Every input row produces one output
    row, including duplicates and rows with a null id. Texts are not truncated, other columns are
    ignored, and empty input produces empty output. No shuffle is required.
    """
    predictions = docs.select(
        "doc_id", make_text_udf(model.predict, PREDICTION)("text").alias("it")
    )
    return predictions.select("doc_id", *alias_columns(toxic="it.grade > 0"), "it.*")


def fit_cumulative_link(
    examples: SparseTrainingData, n_features: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood.

    Uses full-batch proximal Adam with a learning rate that decays linearly to zero. To keep the
    thresholds ordered, they are parameterised as the first threshold and the logs of the gaps.
    """
    cum_counts = np.cumsum(np.bincount(examples.levels, examples.weights))
    init_thresholds = np.log(cum_counts[:-1] / (cum_counts[-1] - cum_counts[:-1]))
    parameters = np.concatenate(
        [np.zeros(n_features), init_thresholds[:1], np.log(np.diff(init_thresholds))]
    )
    weights = parameters[:n_features]
    spacing = parameters[n_features:]
    first_moment = np.zeros(len(parameters))
    second_moment = np.zeros(len(parameters))

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))

    for learning_rate in np.linspace(
        config.learning_rate, 0, config.iterations, endpoint=False
    ):
        weight_grad, threshold_grad = likelihood_gradient(
            examples, weights, compute_thresholds()
        )
        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(spacing[1:])
        )
        gradient = np.concatenate([weight_grad - config.ridge * weights, spacing_grad])
        first_moment += (gradient - first_moment) / 5
        second_moment += (gradient**2 - second_moment) / 10
        step_sizes = learning_rate / np.sqrt(1 + second_moment)
        parameters += step_sizes * first_moment
        shrinkage = config.lasso * step_sizes[:n_features]
        weights -= np.clip(weights, -shrinkage, shrinkage)
    return weights, compute_thresholds()


def likelihood_gradient(
    examples: SparseTrainingData, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the weighted log-likelihood with respect to weights and thresholds."""
    rows, columns, levels, sample_weights = examples
    cdf = _cumulative_probabilities(
        np.bincount(rows, weights[columns], len(levels)), thresholds
    )
    lower_cdf, upper_cdf = (
        cdf[np.arange(len(levels)), levels + offset] for offset in (0, 1)
    )
    scale = sample_weights / np.maximum(upper_cdf - lower_cdf, 1e-12)
    upper_grad = np.bincount(
        levels, scale * upper_cdf * (1 - upper_cdf), len(thresholds) + 1
    )
    lower_grad = np.bincount(
        levels, scale * lower_cdf * (1 - lower_cdf), len(thresholds) + 1
    )
    score_grad = sample_weights * (upper_cdf + lower_cdf - 1)
    return (
        np.bincount(columns, score_grad[rows], len(weights)),
        upper_grad[:-1] - lower_grad[1:],
    )


def _cumulative_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return one row per score: 0 followed by ``P(grade <= k)`` for each grade ``k``."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return (1 + np.tanh((cutpoints - scores[:, None]) / 2)) / 2


def _feature_indexes(
    texts: pa.Array, feature_names: pa.Array, max_count: int = MAX_COUNT
) -> pa.Array:
    """Return each text's features as indexes into ``feature_names``, repeated by feature count."""
    vocabulary, codes, bounds = split_letter_words(texts)
    indexes = lookup_vocabulary_indexes(_with_stems(vocabulary), feature_names).reshape(
        2, -1
    )[:, codes]
    packed_coords = np.sort(
        (bounds_to_segment_ids(bounds) << 32 | indexes)[indexes >= 0]
    )
    runs = run_bounds(packed_coords)
    packed_coords = np.repeat(
        packed_coords[runs[:-1]], np.minimum(np.diff(runs), max_count)
    )
    if (length_index := feature_names.index(LENGTH_FEATURE).as_py()) >= 0:
        length_bins = np.searchsorted(LENGTH_STEPS, np.diff(bounds), "right")
        packed_coords = np.sort(
            np.append(
                packed_coords,
                bounds_to_segment_ids(sizes_to_bounds(length_bins)) << 32
                | length_index,
            )
        )
    return as_lists(
        packed_coords.astype(np.int32),
        np.searchsorted(packed_coords >> 32, np.arange(len(bounds))),
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    """Return the distinct features of each text."""
    feature_names = _with_stems(split_letter_words(texts).vocabulary).unique()
    indexes = _feature_indexes(texts, feature_names, max_count=1)
    return as_lists(feature_names.take(indexes.flatten()), list_bounds(indexes))


def _with_stems(words: pa.Array) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), "", "-"
    )
    return pa.concat_arrays([words, stems])


def _select_features(sample: DataFrame, config: TrainingConfig) -> list[str]:
    """Select the features most associated with the grade, ranked by Pearson's chi-square."""
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return []
    n_docs = sum(class_counts.values())
    sum_squares = f"sum(count * count / element_at({literal(class_counts)}, label))"
    statistic = f"try_divide({n_docs} * {sum_squares} / sum(count) - sum(count), 1 - sum(count) / {n_docs})"
    features = make_text_udf(_extract_features, "array<string>")("text")
    top_features = (
        sample.select("label", F.explode(features).alias("feature"))
        .groupBy("feature", "label")
        .count()
        .groupBy("feature")
        .agg(*alias_columns(chi_square=f"round({statistic}, 6)", holders="sum(count)"))
        .where(
            f"chi_square >= {config.min_chi_square} AND holders >= {config.min_docs}"
        )
        .orderBy(F.desc("chi_square"), "feature")
    )
    if config.max_features is not None:
        top_features = top_features.limit(config.max_features)
    return [row.feature for row in top_features.collect()]
