"""Lending policy: map a probability of default to a credit score, grade and recommendation."""

import math

from pyspark.sql import Column

from riskspark.functions.numbers import assign_band

# Credit score range, from certain default to certain repayment.
MIN_CREDIT_SCORE = 300
MAX_CREDIT_SCORE = 850

# Risk grades as (exclusive upper bound on probability, grade, recommendation).
GRADES = (
    (0.2, "A", "Approve"),
    (0.4, "B", "Approve"),
    (0.6, "C", "Review"),
    (0.8, "D", "Review"),
    (math.inf, "E", "Decline"),
)


def is_probability(value: Column) -> Column:
    """Return whether the value is in [0, 1]; false for NaN and null for null."""
    return value.between(0.0, 1.0)


def raw_score(probability: Column) -> Column:
    """Map the probability linearly onto the credit score range, without rounding."""
    return MAX_CREDIT_SCORE - probability * (MAX_CREDIT_SCORE - MIN_CREDIT_SCORE)


def credit_score(probability: Column) -> Column:
    """Return the credit score as an integer: 0.115 maps to 786.75, which is truncated to 786."""
    return raw_score(probability).cast("int")


def risk_grade(probability: Column) -> Column:
    """Return the risk grade, A to E, or null for a null probability."""
    return assign_band(probability, [(limit, grade) for limit, grade, _ in GRADES])


def recommendation(probability: Column) -> Column:
    """Return Approve, Review or Decline, or null for a null probability."""
    return assign_band(probability, [(limit, action) for limit, _, action in GRADES])
