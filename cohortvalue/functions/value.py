"""Business rules for customer lifetime value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortvalue.functions.numeric import clip

# Positive labels up to this amount are billing noise rather than revenue.
NEAR_ZERO_LABEL_THRESHOLD = 0.001
# Added to revenue totals and means to avoid division by zero.
EPSILON = 1e-9


def is_usable_label(label: Column) -> Column:
    """Return true if the label is 0 or above the noise threshold, otherwise false (never null)."""
    return (
        label.isNotNull()
        & ((label == 0) | (label > NEAR_ZERO_LABEL_THRESHOLD))
        & ~F.isnan(label)
    )


def is_payer(label: Column) -> Column:
    """Return true if the user has positive revenue."""
    return label > 0


def conditional_revenue(prediction: Column, log_target: bool = False) -> Column:
    """Convert a regressor's prediction to non-negative revenue in dollars, conditional on the user paying.

    Set ``log_target`` if the regressor predicts ln(1 + dollars).
    """
    return clip(F.expm1(prediction) if log_target else prediction, 0.0)


def expected_value(
    probability: Column, revenue: Column, threshold: Column | float | None
) -> Column:
    """Return payer probability times conditional revenue, or 0 if the probability is strictly below ``threshold``.

    A null threshold disables the cutoff.
    """
    return F.when(probability < F.lit(threshold), 0.0).otherwise(probability * revenue)


def top_percent_count(user_count: Column, percent: Column | int) -> Column:
    """Return the number of users in the top ``percent``, computed as a double and rounded down, with a minimum of 1."""
    return F.greatest(F.floor(user_count * (F.lit(percent) / 100.0)), F.lit(1))
