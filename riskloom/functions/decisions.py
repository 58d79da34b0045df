"""Expressions that map a probability of default and a decision threshold to a risk band."""

from pyspark.sql import Column
from pyspark.sql.functions import when

RISK_BANDS = ("Low", "Medium", "High")

# Decision thresholds: the valid range, the default, and the cutoffs for the two lending policies.
MIN_THRESHOLD = 0.1
MAX_THRESHOLD = 0.9
DEFAULT_THRESHOLD = 0.5
CONSERVATIVE_BELOW = 0.4
AGGRESSIVE_ABOVE = 0.6


def is_invalid_threshold(threshold: Column) -> Column:
    return ~threshold.between(MIN_THRESHOLD, MAX_THRESHOLD)


def risk_band(probability: Column, threshold: Column) -> Column:
    """Return High at or above the threshold, Medium (manual review) at or above half of it, and Low otherwise.

    The result is null if either input is null.
    """
    return (
        when(probability >= threshold, "High")
        .when(probability >= threshold / 2, "Medium")
        .when(probability < threshold / 2, "Low")
    )


def lending_policy(threshold: Column) -> Column:
    """Return the lending policy name for a threshold, or null if it lies between the two policy cutoffs."""
    return when(threshold < CONSERVATIVE_BELOW, "Conservative").when(
        threshold > AGGRESSIVE_ABOVE, "Aggressive"
    )


def predicted_class(probability: Column) -> Column:
    """Return the predicted class, which is 1 when the probability of default exceeds 0.5."""
    return (probability > 0.5).cast("int")
