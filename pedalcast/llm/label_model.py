"""Estimate labelling function accuracies from agreement alone, following Dawid and Skene (1979)."""

from dataclasses import dataclass

import numpy as np

from pedalcast.llm.heuristics import GOOD, JUNK

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-9
# Pseudo-count of documents used to smooth each estimate towards the priors below.
_PRIOR_DOCUMENTS = 20
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
# Each labelling function detects one defect and misclassifies junk with other defects as good.
_PRIOR_ACCURACY_ON_JUNK = 0.3


@dataclass(frozen=True)
class LabelModel:
    """The proportion of good documents and the per-class accuracy of each labelling function.

    Votes are assumed conditionally independent given the class. Abstentions carry no information.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(cls, vote_patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct vote patterns and their counts."""
        model = cls._maximise(vote_patterns, 0 * counts, 0 * counts)
        p_good = model.posterior(vote_patterns)
        for _ in range(_MAX_ITERATIONS):
            model = cls._maximise(vote_patterns, counts * p_good, counts * (1 - p_good))
            p_good, previous_p_good = model.posterior(vote_patterns), p_good
            if np.allclose(
                p_good, previous_p_good, rtol=0, atol=_CONVERGENCE_TOLERANCE
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its row of votes."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD)
            @ np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
            + (votes == JUNK)
            @ np.log((1 - self.accuracy_on_good) / self.accuracy_on_junk)
        )
        return 1 / (1 + np.exp(-log_odds))

    @classmethod
    def _maximise(
        cls, vote_patterns: np.ndarray, good_counts: np.ndarray, junk_counts: np.ndarray
    ) -> "LabelModel":
        def smooth_rate(successes, trials, prior: float):
            return (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)

        voted_good = vote_patterns == GOOD
        voted_junk = vote_patterns == JUNK
        voted = voted_good | voted_junk
        return cls(
            smooth_rate(
                good_counts.sum(),
                good_counts.sum() + junk_counts.sum(),
                _PRIOR_GOOD_SHARE,
            ),
            smooth_rate(
                good_counts @ voted_good, good_counts @ voted, _PRIOR_ACCURACY_ON_GOOD
            ),
            smooth_rate(
                junk_counts @ voted_junk, junk_counts @ voted, _PRIOR_ACCURACY_ON_JUNK
            ),
        )
