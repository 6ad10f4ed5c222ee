"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_L2 = 2.0
# Rows with an absolute gradient below this are sampled with probability proportional to it.
_SMALL_GRADIENT = 0.2


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap order: node ``i`` has children ``2i`` and ``2i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row."""
        total = np.zeros(len(rows))
        for tree in zip(self.features, self.thresholds, self.leaves):
            total += _predict_tree(rows, *tree)
        return total


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 6,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> Forest:
    """Minimize log loss with Newton boosting. Each tree uses a random half of the features."""
    rng = np.random.default_rng(seed)
    edges = np.array([_bin_edges(column) for column in rows.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, rows.T)], np.uint8)
    logits, trees = np.zeros(len(rows)), []
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-logits))
        gradients, hessians = probs - labels, probs * (1 - probs)
        sample_probs = np.clip(np.abs(gradients) / _SMALL_GRADIENT, 0.02, 1)
        row_ids = np.flatnonzero(rng.random(len(rows)) < sample_probs)
        feature_ids = rng.permutation(rows.shape[1])[: -(-rows.shape[1] // 2)]
        weighted = (
            values[row_ids] / sample_probs[row_ids] for values in (gradients, hessians)
        )
        selected, split_bins, leaves = _grow_tree(
            bins[feature_ids][:, row_ids], *weighted, depth
        )
        trees.append(
            (
                feature_ids[selected],
                edges[feature_ids[selected], split_bins],
                learning_rate * leaves,
            )
        )
        logits += _predict_tree(rows, *trees[-1])
    return Forest(*map(np.array, zip(*trees)))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins; the last bin is unbounded."""
    quantiles = np.quantile(column, np.linspace(0, 1, _N_BINS)[:-1], method="lower")
    return np.append(quantiles, np.inf)


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, split_bins = np.zeros((2, 1 << depth), np.int64)
    node_ids, row_ids = np.zeros(len(gradients), np.int64), np.arange(len(gradients))
    for level in range(depth):
        width = 1 << level
        hist_indices = node_ids * _N_BINS + bins
        grad_sum, hess_sum = (
            np.array(
                [
                    np.bincount(indices, values, width * _N_BINS)
                    for indices in hist_indices
                ]
            )
            .reshape(len(bins), width, _N_BINS)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        )
        right_grad = grad_sum[..., -1:] - grad_sum
        right_hess = hess_sum[..., -1:] - hess_sum
        gains = grad_sum**2 / (hess_sum + _L2) + right_grad**2 / (right_hess + _L2)
        best_feature, best_bin = np.divmod(
            gains.transpose(1, 0, 2).reshape(width, -1).argmax(1), _N_BINS
        )
        features[width : 2 * width], split_bins[width : 2 * width] = (
            best_feature,
            best_bin,
        )
        node_ids = 2 * node_ids + (
            bins[best_feature[node_ids], row_ids] > best_bin[node_ids]
        )
    grad_sum, hess_sum = (
        np.bincount(node_ids, values, 1 << depth) for values in (gradients, hessians)
    )
    return features, split_bins, -grad_sum / (hess_sum + _L2)


def _predict_tree(
    rows: np.ndarray, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    values = rows.ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    nodes = np.ones(len(rows), np.int64)
    for _ in range(len(leaves).bit_length() - 1):
        nodes = 2 * nodes + (values[row_offsets + features[nodes]] > thresholds[nodes])
    return leaves[nodes - len(leaves)]
