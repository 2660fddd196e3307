"""Multinomial logistic regression on sparse rows: FTRL-proximal fitting and temperature scaling."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# A row's distinct feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]

_TEMPERATURE_BOUNDS = 0.01, 100.0


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularized-leader optimizer (McMahan et al., 2013) with elastic-net penalties.

    Training stops after the first epoch that improves the mean log loss by less than ``tolerance``.
    """

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    tolerance: float = 0.005

    def fit(
        self, rows: Iterable[SparseRow], labels: np.ndarray, shape: tuple
    ) -> np.ndarray:
        """Return weights by feature and class, exactly zero where the L1 penalty dominates.

        ``rows`` is iterated in order once per epoch, so it must be re-iterable and should
        interleave the classes.
        """
        linear = np.zeros(shape, np.float32)
        grad_squares = np.zeros(shape, np.float32)
        loss, improvement = np.inf, np.inf
        while improvement >= self.tolerance:
            total_loss = 0.0
            for (indices, values), label in zip(rows, labels, strict=True):
                row_linear = linear[indices]
                old_squares = grad_squares[indices]
                weights = self._weights(row_linear, old_squares)
                error = softmax(values @ weights)
                total_loss -= np.log(max(error[label], 1e-12))
                error[label] -= 1
                gradient = np.outer(values, error)
                grad_squares[indices] = new_squares = old_squares + gradient**2
                sigma = (np.sqrt(new_squares) - np.sqrt(old_squares)) / self.rate
                linear[indices] = row_linear + gradient - sigma * weights
            improvement = loss - total_loss / len(labels)
            loss = total_loss / len(labels)
        return self._weights(linear, grad_squares)

    def _weights(self, linear: np.ndarray, grad_squares: np.ndarray) -> np.ndarray:
        thresholded = linear.clip(-self.l1, self.l1) - linear
        return thresholded / (
            (self.smoothing + np.sqrt(grad_squares)) / self.rate + self.l2
        )


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out rows (Guo et al., 2017).

    As in Platt scaling, labels are smoothed by about one pseudo-count; otherwise a model with no
    errors would become overconfident. Returns 1 if there are no rows.
    """
    num_rows, num_classes = logits.shape
    if not num_rows:
        return 1.0
    targets = (num_rows * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_rows + 1
    )
    low, high = _TEMPERATURE_BOUNDS
    while high > 1.0001 * low:
        mid = np.sqrt(low * high)
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return float(high)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
