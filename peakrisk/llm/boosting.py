"""Gradient-boosted trees and isotonic calibration, trained on size-limited labelled samples.

Each model is just a few small arrays, so inference runs in the same task as feature extraction and no feature table
is ever materialized for the corpus.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of the feature matrix."""
        values = samples.astype(np.float32).ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        num_leaves = self.leaves.shape[1]
        margins = np.full(len(samples), self.prior)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (
                    values[row_offsets + features[node]] > thresholds[node]
                )
            margins += leaves[node - num_leaves]
        return margins


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int,
    depth: int,
    learning_rate: float = 0.3,
    feature_share: float = 0.5
) -> BoostedTrees:
    """Fit trees by histogram-based Newton boosting on logistic loss. Single-class or empty data gives a constant model.

    Each tree uses a random fraction (``feature_share``) of the features, so predictions do not rely on a single
    feature. Samples with small gradients are subsampled and upweighted, which makes later trees cheap to fit.
    """
    samples, rng = samples.astype(np.float32), np.random.default_rng(0)
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        np.uint8,
    )
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
    model = BoostedTrees(
        prior,
        *(
            np.zeros((trees, 2**depth), dtype)
            for dtype in (np.int64, np.float32, np.float64)
        )
    )

    margins = np.full(len(samples), prior)
    all_rows = np.arange(len(samples))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        predicted_prob = sigmoid(margins)
        gradient = labels - predicted_prob
        hessian = predicted_prob * (1 - predicted_prob)
        sampling_prob = np.clip(10 * np.abs(gradient), 0.1, 1)
        sampled_rows = np.flatnonzero(rng.random(len(samples)) < sampling_prob)
        sampled_features = rng.permutation(len(bins))[
            : max(1, round(feature_share * len(bins)))
        ]
        sampled_bins = bins[sampled_features][:, sampled_rows]
        weighted_grad_hess = (np.array([gradient, hessian]) / sampling_prob)[
            :, sampled_rows
        ]

        node = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(depth):
            best_feature, split_bin = _find_best_splits(
                sampled_bins, node[sampled_rows], num_nodes, weighted_grad_hess
            )
            features[num_nodes : 2 * num_nodes] = sampled_features[best_feature]
            thresholds[num_nodes : 2 * num_nodes] = bin_edges[
                sampled_features[best_feature], split_bin
            ]
            node = 2 * node + (
                bins[sampled_features[best_feature][node], all_rows] > split_bin[node]
            )
        leaves[:] = (
            learning_rate
            * np.bincount(node, gradient, 2**depth)
            / (np.bincount(node, hessian, 2**depth) + _L2_REGULARIZATION)
        )
        margins += leaves[node]
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between feature values. The last is infinite, so a split there is a no-op."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= _NUM_BINS:
        # To handle sparse features, take half the edges from quantiles of all values and half from distinct values.
        quantile_levels = np.linspace(0, 1, _NUM_BINS // 2 - 1)
        quantiles = np.quantile(values, quantile_levels, method="lower"), np.quantile(
            distinct, quantile_levels, method="lower"
        )
        midpoints = midpoints[np.unique(np.searchsorted(distinct, quantiles))[:-1]]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray, node: np.ndarray, num_nodes: int, weighted_grad_hess: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level: the feature and the last bin of the left child."""
    histogram_indices = [node * _NUM_BINS + column for column in bins]
    histograms = np.array(
        [
            [
                np.bincount(indices, values, num_nodes * _NUM_BINS)
                for indices in histogram_indices
            ]
            for values in weighted_grad_hess
        ]
    )
    left_sums = histograms.reshape(2, len(bins), num_nodes, _NUM_BINS).cumsum(axis=3)
    gain = sum(
        gradient**2 / (hessian + _L2_REGULARIZATION)
        for gradient, hessian in (left_sums, left_sums[..., -1:] - left_sums)
    )
    return np.divmod(
        gain.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from margins to positive-class probabilities."""

    margins: np.ndarray
    shares: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return (
            np.interp(margins, self.margins, self.shares)
            if len(self.margins)
            else np.zeros(len(margins))
        )


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit a least-squares isotonic regression using the pool adjacent violators algorithm (PAVA)."""
    unique_margins, group_ids, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    blocks: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        unique_margins.tolist(),
        np.bincount(group_ids, labels).tolist(),
        counts.tolist(),
    ):
        low = high
        while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
            low, _, prev_positives, prev_count = blocks.pop()
            positives, count = positives + prev_positives, count + prev_count
        blocks.append((low, high, positives, count))
    knots = {
        margin: positives / count
        for low, high, positives, count in blocks
        for margin in (low, high)
    }
    return Calibration(np.array(list(knots)), np.array(list(knots.values())))
