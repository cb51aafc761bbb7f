"""Estimate Chosen Path recall for pairs whose similarity equals the threshold.

The number of matching MinHash samples between two sets is binomial. Conditional on that number,
their shared paths form a branching process: each node has `1 / threshold` children on average, and
the pair follows a child if it matches on that child's sample. More similar pairs have higher recall.
"""

import math
from itertools import count

import numpy as np

from riskspark.llm.shingles import N_SAMPLES

# Probability that the sketch filter rejects a similar pair.
SCREENING_FALSE_NEGATIVE_RATE = 1e-6


def min_agreements(threshold: float) -> int:
    """Return the minimum number of matching samples for a pair to proceed to verification."""
    return int(
        np.cumsum(_agreement_probabilities(threshold)).searchsorted(
            SCREENING_FALSE_NEGATIVE_RATE, side="right"
        )
    )


def runs_needed(threshold: float, recall: float, depth: int) -> int:
    """Return the minimum number of runs to reach `recall` when buckets are split `depth` times."""
    if (
        not 0 < threshold <= 1
        or not 0 < recall <= 1 - 10 * SCREENING_FALSE_NEGATIVE_RATE
    ):
        raise ValueError(
            "the threshold must be in (0, 1] and the recall in (0, 0.99999]"
        )
    agreement_rate = np.arange(N_SAMPLES + 1) / N_SAMPLES
    p_extra_child, n_children = math.modf(1 / threshold)
    p_survival = np.ones_like(agreement_rate)
    for _ in range(depth):
        p_child_failure = 1 - agreement_rate * p_survival
        p_survival = 1 - p_child_failure**n_children * (
            1 - p_extra_child + p_extra_child * p_child_failure
        )
    p_survival[: min_agreements(threshold)] = 0

    pmf = _agreement_probabilities(threshold)
    return next(
        runs for runs in count(1) if pmf @ (1 - (1 - p_survival) ** runs) >= recall
    )


def _agreement_probabilities(similarity: float) -> np.ndarray:
    return np.array(
        [
            math.comb(N_SAMPLES, k)
            * similarity**k
            * (1 - similarity) ** (N_SAMPLES - k)
            for k in range(N_SAMPLES + 1)
        ],
        float,
    )
