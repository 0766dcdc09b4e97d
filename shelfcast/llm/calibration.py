"""Calibrate raw classifier scores into probabilities with Platt scaling (Platt, 1999)."""

import math
from typing import NamedTuple

import numpy as np


class LogisticCurve(NamedTuple):
    """A logistic curve that maps scores to probabilities."""

    slope: float
    intercept: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each score."""
        return (1 + np.tanh((self.slope * scores + self.intercept) / 2)) / 2


def fit_logistic_curve(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> LogisticCurve:
    """Fit a logistic curve to the class counts at each score. With no positives, it predicts 0.

    Label smoothing keeps the slope finite even if the classes are perfectly separable.
    """
    if not positives.sum():
        return LogisticCurve(0.0, -math.inf)
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    counts, weights = positives + negatives, np.zeros(2)

    def compute_loss(candidate: np.ndarray) -> float:
        logits = design_matrix @ candidate
        return counts @ np.logaddexp(0, logits) - targets @ logits

    for _ in range(50):
        fitted = LogisticCurve(*weights).probabilities(scores)
        hessian = design_matrix.T * (counts * fitted * (1 - fitted)) @ design_matrix
        newton_step = (
            np.linalg.pinv(hessian) @ design_matrix.T @ (targets - counts * fitted)
        )
        weights = min(
            (weights + newton_step / 2**halvings for halvings in range(12)),
            key=compute_loss,
        )
    return LogisticCurve(*weights.tolist())
