"""In-memory logistic regression for datasets that are small by construction."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    pull: float,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) weights under a Gaussian prior with mean ``prior`` and precision ``pull``.

    ``targets`` may be probabilities, and ``counts`` is the number of examples each row represents.
    With no rows, the result equals ``prior``.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = np.sum(counts * (np.logaddexp(0, log_odds) - targets * log_odds))
        return log_loss + pull / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + pull * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + pull * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while np.abs(step).max() > 1e-9 and loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights
