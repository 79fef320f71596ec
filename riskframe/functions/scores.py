"""Probabilities, log-odds and decisions. A higher score always means a riskier borrower."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_EPSILON = 1e-15


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1], which excludes NaN and error codes."""
    return score.between(0.0, 1.0)


def clip_probability(score: Column) -> Column:
    """Clip a probability away from 0 and 1 so that its log-odds are finite. Invalid probabilities become null."""
    clipped = F.least(
        F.greatest(score, F.lit(PROBABILITY_EPSILON)), F.lit(1 - PROBABILITY_EPSILON)
    )
    return F.when(is_probability(score), clipped)


def log_odds(probability: Column) -> Column:
    """Convert a probability to log-odds: ln(p / (1 - p))."""
    return F.ln(probability / (1.0 - probability))


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def is_rejected(score: Column, threshold: Column | float | None) -> Column:
    """Check whether the score is at or above the threshold. Returns false if either is null."""
    return F.coalesce(score >= F.lit(threshold), F.lit(False))
