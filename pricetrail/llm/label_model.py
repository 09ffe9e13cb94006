"""Weak supervision: learn weights for labelling rules without ground-truth labels.

Implements the data programming model (Ratner et al., 2016). Each rule votes 1 (good), -1 (bad) or
0 (abstain). A rule that votes is correct with its own probability, its accuracy, independently of
the other rules. Accuracies can therefore be estimated from how often the rules agree.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.fitting import sigmoid

# Prior accuracy of each rule and its weight as a pseudo-count. The prior dominates on tiny
# tables, and breaks the symmetry between the good and bad classes.
PRIOR_ACCURACY = 0.8
PRIOR_ROWS = 10

# Clip accuracies so that no rule gets a negative or infinite weight.
ACCURACY_RANGE = (0.5, 0.99)

# At most 3 ** MAX_RULES vote patterns are collected to the driver.
MAX_RULES = 12

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1_000


def _log_odds(probability):
    return np.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def from_patterns(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct vote patterns and their counts."""
        good_share = 0.5
        accuracies = np.full(patterns.shape[1], PRIOR_ACCURACY)
        for _ in range(_MAX_ITERATIONS):
            good_counts = counts * sigmoid(
                _log_odds(good_share) + patterns @ _log_odds(accuracies)
            )
            correct_counts = good_counts @ (patterns > 0) + (counts - good_counts) @ (
                patterns < 0
            )
            estimate = (correct_counts + PRIOR_ROWS * PRIOR_ACCURACY) / (
                counts @ abs(patterns) + PRIOR_ROWS
            )
            prev_accuracies = accuracies
            accuracies = np.clip(estimate, *ACCURACY_RANGE)
            good_share = (good_counts.sum() + PRIOR_ROWS / 2) / (
                counts.sum() + PRIOR_ROWS
            )
            if np.allclose(prev_accuracies, accuracies, 0, _TOLERANCE):
                break
        return cls(float(good_share), tuple(accuracies.tolist()))

    @classmethod
    def fit(cls, df: DataFrame, votes: list[Column]) -> "LabelModel":
        """Fit on all rows. Only the aggregated vote pattern counts are collected to the driver."""
        if len(votes) > MAX_RULES:
            raise ValueError(f"A label model takes at most {MAX_RULES} rules.")
        pattern_counts = sorted(
            df.groupBy(F.array(*votes).alias("votes")).count().collect()
        )
        patterns = np.array([row.votes for row in pattern_counts], float).reshape(
            -1, len(votes)
        )
        return cls.from_patterns(
            patterns, np.array([row["count"] for row in pattern_counts], float)
        )

    def probability(self, votes: list[Column]) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        weights = _log_odds(np.array(self.accuracies)).tolist()
        evidence = sum(
            vote * weight for vote, weight in zip(votes, weights, strict=True)
        )
        return 1 / (1 + F.exp(-(evidence + F.lit(float(_log_odds(self.good_share))))))
