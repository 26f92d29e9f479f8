"""Gradient-boosted trees over small integer features, with probability calibration.

The trees take Newton steps on the logistic loss, as in Chen and Guestrin, "XGBoost: A Scalable
Tree Boosting System" (2016). Training data is pre-aggregated: each row holds the positive and
total counts of all examples with the same feature vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Features are integers in the range [0, FEATURE_VALUES).
FEATURE_VALUES = 64


class TrainingData(NamedTuple):
    """A feature matrix with positive and total example counts for each row."""

    features: np.ndarray
    positives: np.ndarray
    totals: np.ndarray

    def where(self, mask: np.ndarray) -> TrainingData:
        """Return the rows selected by ``mask``."""
        return TrainingData(*(column[mask] for column in self))


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, stored one tree per array row.

    Node ``i`` has children ``2i`` and ``2i+1``. A sample goes to the right child if its feature
    value exceeds the split threshold in ``cuts``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(features), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(features, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.cuts[trees, nodes])
        return self.leaves[trees, nodes - n_leaves].sum(axis=1)


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: number of trees, tree depth, learning rate and L2 penalty on leaf values."""

    trees: int = 80
    depth: int = 5
    learning_rate: float = 0.25
    penalty: float = 2.0

    def fit(self, data: TrainingData) -> Forest:
        """Fit trees sequentially, each to the residuals of the ensemble so far."""
        scores, trees = np.zeros(len(data.totals)), []
        for _ in range(self.trees):
            probabilities = 1 / (1 + np.exp(-scores))
            residuals = data.positives - data.totals * probabilities
            hessians = data.totals * probabilities * (1 - probabilities)
            *tree, leaf_indices = self._grow(data.features, residuals, hessians)
            scores += tree[-1][leaf_indices]
            trees.append(tree)
        return Forest(*map(np.stack, zip(*trees, strict=True)))

    def _grow(
        self, features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Fit a tree and return its split features, thresholds, leaf values and each row's leaf."""
        n_rows, n_features = features.shape
        feature_bins = np.arange(n_features) * FEATURE_VALUES + features
        split_features, thresholds = np.zeros((2, 1 << self.depth), np.intp)
        nodes = np.zeros(n_rows, np.intp)
        for width in 1 << np.arange(self.depth):
            shape = (width, n_features, FEATURE_VALUES)
            bins = (nodes[:, None] * n_features * FEATURE_VALUES + feature_bins).ravel()
            resid_sum, hess_sum = (
                np.bincount(bins, np.repeat(weights, n_features), np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for weights in (residuals, hessians)
            )
            gains = self._gain(resid_sum, hess_sum)
            gains += self._gain(
                resid_sum[..., -1:] - resid_sum, hess_sum[..., -1:] - hess_sum
            )
            feature, threshold = np.divmod(
                gains.reshape(width, -1).argmax(axis=1), FEATURE_VALUES
            )
            split_features[width : 2 * width], thresholds[width : 2 * width] = (
                feature,
                threshold,
            )
            nodes = 2 * nodes + (
                features[np.arange(n_rows), feature[nodes]] > threshold[nodes]
            )
        resid_sum, hess_sum = (
            np.bincount(nodes, w, len(thresholds)) for w in (residuals, hessians)
        )
        return (
            split_features,
            thresholds,
            self.learning_rate * resid_sum / (hess_sum + self.penalty),
            nodes,
        )

    def _gain(self, resid_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return resid_sum**2 / (hess_sum + self.penalty)


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, data: TrainingData) -> Calibration:
        """Fit isotonic regression with the pool adjacent violators algorithm (PAVA)."""
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        counts = (
            np.bincount(inverse, column) for column in (data.positives, data.totals)
        )
        pools: list[tuple[float, float, int]] = []
        for positives, total in zip(*counts, strict=True):
            size = 1
            while pools and pools[-1][0] * total >= positives * pools[-1][1]:
                positives, total, size = np.add(pools.pop(), (positives, total, size))
            pools.append((positives, total, size))
        positives, totals, sizes = np.transpose(pools)
        return cls(unique_scores, np.repeat(positives / totals, sizes.astype(int)))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each score."""
        return np.interp(scores, self.scores, self.probabilities)


def find_best_threshold(
    probabilities: np.ndarray, data: TrainingData, miss_cost: float
) -> float:
    """Return the decision threshold that minimizes misclassification cost.

    A false negative costs ``miss_cost`` times as much as a false positive. Ties are broken by
    distance to the theoretical optimum for perfectly calibrated probabilities.
    """
    bayes_threshold = 1 / (1 + miss_cost)

    def compute_cost(threshold: float) -> tuple[float, float]:
        predictions = probabilities >= threshold
        false_positives = (data.totals - data.positives)[predictions].sum()
        return false_positives + miss_cost * data.positives[~predictions].sum(), abs(
            threshold - bayes_threshold
        )

    return float(min([bayes_threshold, *np.linspace(0.05, 0.95, 19)], key=compute_cost))
