"""Weak supervision from noisy votes, without ground truth (Ratner et al., "Data Programming", 2016).

Both the label model and the classifier train on distinct evidence rows and their counts. This
aggregation is lossless, and its size depends on the number of labelers, not on the corpus size.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NUM_ITERATIONS = 200


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds):
    return 0.5 * (1 + np.tanh(log_odds / 2))


@dataclass(frozen=True)
class LabelPriors:
    """Priors for the label model.

    ``base_rate`` is the prior probability that a candidate is positive, and ``reliability`` is a
    labeler's prior accuracy when it does not abstain. Each counts as ``weight`` pseudo-observations.
    With the defaults, a positive label requires two votes from labelers with no history. Estimated
    reliabilities are clipped to ``limits``, and the base rate is capped at ``most_base_rate`` so
    that a candidate with no votes is never labeled positive.
    """

    base_rate: float = 0.04
    reliability: float = 0.9
    weight: float = 50.0
    limits: tuple[float, float] = (0.7, 0.99)
    most_base_rate: float = 0.3


@dataclass(frozen=True)
class LabelModel:
    """Estimates of the positive base rate and each labeler's accuracy when it does not abstain."""

    base_rate: float
    reliabilities: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, priors: LabelPriors = LabelPriors()
    ) -> Self:
        """Fit the base rate and reliabilities to labeler agreement by expectation-maximization."""

        def smooth_rate(successes, trials, prior_rate: float):
            return (successes + priors.weight * prior_rate) / (trials + priors.weight)

        model = cls(priors.base_rate, np.full(votes.shape[1], priors.reliability))
        for _ in range(_NUM_ITERATIONS):
            positives = counts * model.posterior(votes)
            correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
            base_rate = smooth_rate(positives.sum(), counts.sum(), priors.base_rate)
            reliabilities = smooth_rate(
                correct_votes, counts @ (votes != 0), priors.reliability
            )
            model = cls(
                min(base_rate, priors.most_base_rate),
                reliabilities.clip(*priors.limits),
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        return _sigmoid(_logit(self.base_rate) + votes @ _logit(self.reliabilities))


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression on votes and other features, with the label model used to train it."""

    teacher: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        evidence: np.ndarray,
        counts: np.ndarray,
        n_labelers: int,
        priors: LabelPriors = LabelPriors(),
    ) -> Self:
        """Train on pseudo-labels inferred from the votes in the first ``n_labelers`` columns.

        Labels are weighted by confidence, so the other features resolve ambiguous cases by their
        similarity to confident ones. The weights are regularized towards those of the label model,
        so evidence not seen in the corpus still gets a reasonable prediction.
        """
        votes = evidence[:, :n_labelers]
        teacher = LabelModel.fit(votes, counts, priors)
        posterior = teacher.posterior(votes)
        targets = posterior > 0.5
        sample_weights = counts * np.abs(2 * posterior - 1)

        features = np.column_stack([evidence, np.ones(len(evidence))])
        prior_mean = np.zeros(features.shape[1])
        prior_mean[:n_labelers], prior_mean[-1] = _logit(teacher.reliabilities), _logit(
            teacher.base_rate
        )
        # Use an upper bound on the Hessian of the loss so that updates cannot overshoot.
        hessian_bound = (
            features.T * sample_weights
        ) @ features / 4 + priors.weight * np.eye(len(prior_mean))
        weights = prior_mean
        for _ in range(_NUM_ITERATIONS):
            errors = sample_weights * (_sigmoid(features @ weights) - targets)
            gradient = features.T @ errors + priors.weight * (weights - prior_mean)
            weights = weights - np.linalg.solve(hessian_bound, gradient)
        return cls(teacher, weights[:-1], float(weights[-1]))

    def probability(self, evidence) -> float:
        """Return the probability that a candidate with this evidence is positive."""
        return float(_sigmoid(self.bias + np.dot(evidence, self.weights)))
