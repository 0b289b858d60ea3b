"""Estimate labeler reliability from votes alone, without ground truth (Ratner et al., 2016).

A vote is 1 (positive), -1 (negative) or 0 (abstain). The model assumes a uniform class prior
and conditionally independent labelers, each with its own probability of being correct.
"""

import numpy as np

from bidlens.llm.logistic import sigmoid

# Prior on each labeler's reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.7, 10

# Labelers are assumed to be better than chance. Otherwise the positive and negative classes could be swapped.
LEAST_RELIABILITY = 0.55
GREATEST_RELIABILITY = 0.99


def vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    """Return the log-odds contributed by a positive vote from each labeler."""
    return np.log(reliabilities / (1 - reliabilities))


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the positive class for each row of votes."""
    return sigmoid(votes @ vote_weights(reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 1000
) -> np.ndarray:
    """Estimate reliabilities by expectation-maximisation over distinct rows of votes, weighted by ``counts``."""
    # Rows with a single vote carry no information about reliability and would only slow convergence.
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(max_iter):
        p_positive = posterior(votes, reliabilities)
        expected_correct = (counts * p_positive) @ (votes > 0) + (
            counts * (1 - p_positive)
        ) @ (votes < 0)
        estimate = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimate.clip(LEAST_RELIABILITY, GREATEST_RELIABILITY)
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities
