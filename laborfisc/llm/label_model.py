"""Weak supervision from labeling function votes (Ratner et al., "Data Programming", 2016).

Both models are fitted without ground truth, from sufficient statistics alone: each distinct
combination of votes and features, and the number of candidates in the corpus that have it.
"""

import numpy as np

# The prior treats each labeling function as correct in 15 of 20 votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.75, 20
# Assume that every labeling function is better than chance but not perfect.
ACCURACY_BOUNDS = (0.55, 0.98)

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 2000


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, by expectation-maximisation.

    `votes` has one column per labeling function: 1 is positive, -1 negative and 0 abstain. Each
    iteration increases the likelihood, so a function that the others contradict is downweighted.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    positives = counts * (votes > 0).T
    negatives = counts * (votes < 0).T
    n_votes = (positives + negatives).sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        posteriors = compute_posteriors(votes, accuracies)
        n_correct = (
            positives @ posteriors
            + negatives @ (1 - posteriors)
            + PRIOR_ACCURACY * PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(n_correct / (n_votes + PRIOR_VOTES), *ACCURACY_BOUNDS)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return each candidate's posterior probability of being positive, under a uniform prior."""
    return _logistic(votes @ np.log(accuracies / (1 - accuracies)))


def fit_classifier(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    ridge: float = 0.05,
) -> np.ndarray:
    """Fit logistic regression weights to probabilistic labels using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _logistic(features @ weights)
        gradient = features.T @ (counts * (soft_labels - predicted)) - ridge * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
