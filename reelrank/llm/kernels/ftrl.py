"""Sparse multinomial logistic regression and probability calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A training example: distinct feature indices, feature values and class label.
Example = tuple[np.ndarray, np.ndarray, int]

_TEMPERATURES = np.geomspace(1 / 32, 32, 121)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader with an elastic-net penalty (McMahan et al., 2013)."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Fit a weight per feature and class. L1 regularization sets weak ones to exactly zero."""
        z = np.zeros((n_features, n_classes), np.float32)
        grad_sq_sum = np.zeros_like(z)
        for _ in range(self.epochs):
            for features, values, label in examples:
                active_z = z.take(features, axis=0)
                old_sq_sum = grad_sq_sum.take(features, axis=0)
                weights = self._leader(active_z, old_sq_sum)
                errors = np.exp(log_softmax(values @ weights))
                errors[label] -= 1
                gradient = values[:, None] * errors
                new_sq_sum = old_sq_sum + gradient * gradient
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha
                z[features] = active_z + gradient - sigma * weights
                grad_sq_sum[features] = new_sq_sum
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Find the softmax temperature that minimizes log loss on held-out examples.

    Labels are smoothed with one pseudo-count, as in Platt scaling, so that a small, perfectly
    classified set does not make the model overconfident.
    """
    n_examples, n_classes = logits.shape
    smoothing = 1 / (n_examples + 1)
    targets = (1 - smoothing) * np.eye(n_classes)[list(labels)] + smoothing / n_classes
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
