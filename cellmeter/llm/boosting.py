"""Gradient-boosted trees with isotonic calibration, fitted on a bounded sample of dense rows."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 128
# Added to each leaf's Hessian sum, so that a few samples cannot produce an extreme leaf value.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Trees:
    """An ensemble of complete binary trees, one per array row, with nodes in level order from 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int,
        depth: int,
        learning_rate: float,
    ) -> "Trees":
        """Minimise the logistic loss using Newton boosting and histogram-based splits."""
        edges = np.array([_compute_bin_edges(column) for column in samples.T])
        bins = np.array(
            [np.searchsorted(edge, column) for edge, column in zip(edges, samples.T)]
        )
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins = np.full(len(samples), bias)
        sample_indices = np.arange(len(samples))
        features, split_bins = np.zeros((2, num_trees, 1 << depth), np.intp)
        leaves = np.zeros((num_trees, 1 << depth))
        for tree in range(num_trees):
            prob = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - prob, prob * (1 - prob)
            node = np.zeros(len(samples), np.intp)
            for width in 1 << np.arange(depth):
                feature, split_bin = _find_best_splits(
                    node * _NUM_BINS + bins, residuals, hessians, width
                )
                (
                    features[tree, width : 2 * width],
                    split_bins[tree, width : 2 * width],
                ) = (feature, split_bin)
                node = 2 * node + (
                    bins[feature[node], sample_indices] > split_bin[node]
                )
            residual_sums, hessian_sums = (
                np.bincount(node, w, 1 << depth) for w in (residuals, hessians)
            )
            leaves[tree] = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
            margins += leaves[tree, node]
        return cls(features, edges[features, split_bins], leaves, bias)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        num_trees, num_leaves = self.leaves.shape
        tree = np.arange(num_trees)
        node = np.ones((len(samples), num_trees), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + (values > self.thresholds[tree, node])
        return self.bias + self.leaves[tree, node - num_leaves].sum(axis=1)


@dataclass(frozen=True)
class CalibratedTrees:
    """One ensemble per held-out fold, with an isotonic mapping from margins to probabilities."""

    ensembles: list[Trees]
    knots: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        num_trees: int = 50,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> "CalibratedTrees":
        """Fit and calibrate on out-of-fold margins only. With no samples, the model predicts 0."""
        ensembles, margins = [], np.zeros(len(samples))
        for fold in np.unique(folds):
            held_out = folds == fold
            ensembles.append(
                Trees.fit(
                    samples[~held_out],
                    labels[~held_out],
                    num_trees,
                    depth,
                    learning_rate,
                )
            )
            margins[held_out] = ensembles[-1].margins(samples[held_out])
        return cls(ensembles, *fit_isotonic(margins, labels))

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each sample."""
        if not self.ensembles:
            return np.zeros(len(samples))
        margins = np.mean(
            [ensemble.margins(samples) for ensemble in self.ensembles], axis=0
        )
        return np.interp(margins, self.knots, self.chances)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their isotonic regression fit (pool adjacent violators)."""
    knots, knot_indices, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, int, int]] = []
    for total, count in zip(
        np.bincount(knot_indices, labels).tolist(), counts.tolist()
    ):
        span = 1
        while pools and pools[-1][0] * count >= total * pools[-1][1]:
            prev_total, prev_count, prev_span = pools.pop()
            total, count, span = (
                total + prev_total,
                count + prev_count,
                span + prev_span,
            )
        pools.append((total, count, span))
    return knots, np.array(
        [total / count for total, count, span in pools for _ in range(span)]
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints that divide the distinct values evenly among bins."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    node_bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as (feature, last left bin)."""

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(bins, weights, num_nodes * _NUM_BINS).reshape(
                num_nodes, _NUM_BINS
            )
            for bins in node_bins
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)

    left_residuals = cumulative_histogram(residuals)
    left_hessians = cumulative_histogram(hessians)
    gain = left_residuals**2 / (left_hessians + _L2_PENALTY)
    gain += (left_residuals[..., -1:] - left_residuals) ** 2 / (
        left_hessians[..., -1:] - left_hessians + _L2_PENALTY
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
