"""Labeller accuracy estimation from agreement alone, using expectation-maximisation (EM).

See Dawid and Skene, "Maximum likelihood estimation of observer error-rates using the EM algorithm" (1979).
"""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior pseudo-counts for each labeller, as (correct, incorrect). They assume that a heuristic rarely rejects a good
# item and misses many bad ones, which prevents a corpus with no bad items from being split into two classes.
_PRIOR_ON_GOOD = (19.8, 0.2)
_PRIOR_ON_BAD = (1.0, 1.0)
_CLASS_PRIOR = (3.0, 1.0)
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """The proportion of good items, and each labeller's accuracy on good and bad items, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds that an item is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that an item is good for each row of votes. Abstentions are ignored."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        return sigmoid(
            self.prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to the distinct rows of ``votes``, where ``counts`` holds each row's frequency."""

    def estimate_accuracy(
        weights: np.ndarray, true_label: int, prior: tuple[float, float]
    ) -> np.ndarray:
        return (weights @ (votes == true_label) + prior[0]) / (
            weights @ (votes != ABSTAIN) + sum(prior)
        )

    # Initialise items as good unless they have at least two BAD votes.
    p_good = ((votes == BAD).sum(axis=1) < 2).astype(float)
    for _ in range(_MAX_ITERATIONS):
        n_good = counts * p_good
        n_bad = counts * (1 - p_good)
        good_share = (n_good.sum() + _CLASS_PRIOR[0]) / (
            counts.sum() + sum(_CLASS_PRIOR)
        )
        model = LabelModel(
            good_share,
            estimate_accuracy(n_good, GOOD, _PRIOR_ON_GOOD),
            estimate_accuracy(n_bad, BAD, _PRIOR_ON_BAD),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=_TOLERANCE):
            break
    return model
