"""Online logistic regression with per-coordinate learning rates and L1 sparsity.

The method is FTRL-Proximal, from McMahan et al., "Ad Click Prediction: a View from the Trenches"
(2013). Each coordinate accumulates its adjusted gradients in ``z`` and squared gradients in ``n``.
"""

from typing import NamedTuple

import numpy as np


class Ftrl(NamedTuple):
    """Optimizer with learning rate ``alpha / (beta + sqrt(n))``. A weight is zero if |z| <= l1."""

    alpha: float = 10.0
    beta: float = 0.05
    l1: float = 0.25
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the model weights from the accumulators."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: bool,
    ) -> None:
        """Update the accumulators in place for one sparse example. ``indices`` must be distinct."""
        z_before, n_before = z[indices], n[indices]
        weights = self.weights(z_before, n_before)
        gradient = (sigmoid(weights @ values) - label) * values
        n[indices] = n_after = n_before + gradient * gradient
        sigma = (np.sqrt(n_after) - np.sqrt(n_before)) / self.alpha
        z[indices] = z_before + gradient - sigma * weights


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(margin / 2)) / 2
