"""Numeric expressions and aggregates that return null, rather than NaN or an error, when undefined."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Apply this before comparisons, because Spark orders NaN above every number."""
    return F.when(~F.isnan(value), value)


def is_not_missing(value: Column) -> Column:
    """Return true if the value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def clip(value: Column, lower: float, upper: float | None = None) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    clipped = F.when(value < lower, lower)
    if upper is not None:
        clipped = clipped.when(value > upper, upper)
    return clipped.otherwise(value)


def has_multiple_values(value: Column) -> Column:
    """Aggregate: return whether the group has more than one distinct value.

    Compares min and max because the variance of a constant may not be exactly 0 after merging partial aggregates.
    """
    return F.min(value) < F.max(value)


def sample_std(value: Column) -> Column:
    """Aggregate: return the sample standard deviation, exactly 0 for a constant and null for fewer than two values."""
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def pearson_corr(left: Column, right: Column) -> Column:
    """Aggregate: return the Pearson correlation over rows where both columns are non-null.

    Returns null if either column is constant, where ``corr`` would fail.
    """
    left, right = F.when(right.isNotNull(), left), F.when(left.isNotNull(), right)
    correlation = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    return F.when(
        has_multiple_values(left) & has_multiple_values(right),
        clip(correlation, -1.0, 1.0),
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
