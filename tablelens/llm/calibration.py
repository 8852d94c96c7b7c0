"""Calibration of raw classifier scores to log-odds."""

import numpy as np

NEWTON_STEPS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def platt_scaling(
    features: np.ndarray, is_positive: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights for the columns of ``features``, using ``counts`` as sample weights.

    Following Platt, the 0/1 targets are smoothed with one pseudo-count per class,
    which keeps the weights finite when the classes are perfectly separable.
    """
    n_positive = counts[is_positive].sum()
    n_negative = counts[~is_positive].sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss(weights: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.lstsq(hessian, features.T @ (counts * (targets - probs)))[0]
        weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=loss
        )
    return weights
