"""Exact, linearly interpolated quantiles that scale to any number of rows.

Unlike Spark's ``percentile``, these operators do not collect every distinct value of a group in a single task.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortvalue.functions.numeric import (
    array_literal,
    is_not_missing,
    has_multiple_values,
)
from cohortvalue.operators.ordering import with_running_totals
from cohortvalue.sources.workspace import materialize

VALUE = "value"
COUNT = "n"
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Number of equal-frequency steps in a quantile sketch; the rank error is at most a fifth of a step.
SKETCH_STEPS = 2000
MAX_SORTED_VALUES = 400_000
# With more quantiles per call, their brackets would cover too many values to narrow the search.
MAX_QUANTILES = 101

_SKETCH_ACCURACY = 5 * SKETCH_STEPS
_MAX_BRACKET_STEPS = 4


class _CountBucket(NamedTuple):
    region: int
    value: float | None
    rows: int


def exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Sequence[float],
    max_sorted: int = MAX_SORTED_VALUES,
) -> list[float | None]:
    """Return exact quantiles of a column, ignoring null and NaN. Each is ``None`` if there are no values.

    A quantile sketch brackets each target rank, and only the values inside the brackets are shuffled and sorted. If
    there may be more than ``max_sorted`` of them, they are sketched again recursively. For a single quantile, two
    scans of the column handle 100 million rows, and two more handle 250 times as many.
    """
    if len(quantiles) > MAX_QUANTILES or not all(
        0 <= quantile <= 1 for quantile in quantiles
    ):
        raise ValueError(
            f"Expected at most {MAX_QUANTILES} quantiles between 0 and 1, got {list(quantiles)}"
        )
    values_df = df.select(F.col(column).cast("double").alias(VALUE)).filter(
        is_not_missing(F.col(VALUE))
    )
    row_count, sketch = _compute_quantile_sketch(values_df)
    if not row_count or not quantiles:
        return [None] * len(quantiles)
    positions = [quantile * (row_count - 1) for quantile in quantiles]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    value_by_rank = _get_values_at_ranks(
        values_df, ranks, row_count, sketch, max_sorted
    )
    intervals = [
        (
            value_by_rank[math.floor(position)],
            value_by_rank[math.ceil(position)],
            position % 1,
        )
        for position in positions
    ]
    return [
        low if low == high else low + (high - low) * fraction
        for low, high, fraction in intervals
    ]


def _compute_quantile_sketch(values_df: DataFrame) -> Row:
    """Return the row count and evenly spaced approximate quantiles from the minimum to the maximum."""
    probabilities = array_literal(
        [step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1)], "double"
    )
    return values_df.agg(
        F.count("*"), F.percentile_approx(VALUE, probabilities, _SKETCH_ACCURACY)
    ).first()


def _get_values_at_ranks(
    values_df: DataFrame,
    ranks: Collection[int],
    row_count: int,
    sketch: Sequence[float],
    max_sorted: int,
) -> dict[int, float]:
    """Return the value at each of the given 0-based ranks in ascending order."""
    steps = {rank * SKETCH_STEPS // row_count for rank in ranks}
    brackets = {
        (sketch[max(step - 1, 0)], sketch[min(step + 2, SKETCH_STEPS)])
        for step in steps
    }
    max_bracketed_rows = row_count * min(
        1, len(brackets) * _MAX_BRACKET_STEPS / SKETCH_STEPS
    )
    region = _region_index({edge for bracket in brackets for edge in bracket})
    buckets = _collect_bucket_counts(
        values_df, region, listed=brackets if max_bracketed_rows <= max_sorted else ()
    )
    offsets = list(accumulate((bucket.rows for bucket in buckets), initial=0))
    bucket_index_by_rank = {rank: bisect_right(offsets, rank) - 1 for rank in ranks}
    value_by_rank = {
        rank: buckets[index].value for rank, index in bucket_index_by_rank.items()
    }

    # Some ranks fall in regions that have only a total count. Recurse on just those regions to resolve them.
    unresolved = sorted(
        {
            index
            for index in bucket_index_by_rank.values()
            if buckets[index].value is None
        }
    )
    if unresolved:
        subset_df = values_df.filter(
            region.isin([buckets[index].region for index in unresolved])
        )
        subset_offsets = dict(
            zip(
                unresolved,
                accumulate((buckets[index].rows for index in unresolved), initial=0),
            )
        )
        subset_ranks = {
            rank: rank - offsets[index] + subset_offsets[index]
            for rank, index in bucket_index_by_rank.items()
            if index in unresolved
        }
        subset_values = _get_values_at_ranks(
            subset_df,
            subset_ranks.values(),
            *_compute_quantile_sketch(subset_df),
            max_sorted,
        )
        value_by_rank |= {
            rank: subset_values[subset_rank]
            for rank, subset_rank in subset_ranks.items()
        }
    return value_by_rank


def _region_index(edges: Collection[float]) -> Column:
    """Return each value's region: 1, 3, 5, ... on an edge and 0, 2, 4, ... before, between or after the edges."""
    value = F.col(VALUE)
    return sum(
        (value > edge).cast("int") + (value >= edge).cast("int") for edge in edges
    )


def _collect_bucket_counts(
    values_df: DataFrame, region: Column, listed: Collection[tuple[float, float]]
) -> list[_CountBucket]:
    """Collect counts in ascending order: per value on edges and inside the ``listed`` brackets, else per region."""
    value = F.col(VALUE)
    count_per_value = region % 2 == 1
    for low, high in listed:
        count_per_value |= value.between(low, high)
    counts_table = (
        values_df.groupBy(
            region.alias("region"), F.when(count_per_value, value).alias(VALUE)
        )
        .count()
        .toArrow()
    )
    return list(
        map(
            _CountBucket,
            *counts_table.sort_by([("region", "ascending"), (VALUE, "ascending")])
            .to_pydict()
            .values(),
        )
    )


def value_counts(
    df: DataFrame, column: str, group_by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Materialize the count ``n`` of each non-missing ``value`` per group. Ties are aggregated before the shuffle."""
    non_missing_df = df.filter(is_not_missing(F.col(column)))
    by_value = non_missing_df.groupBy(
        *group_by, F.col(column).cast("double").alias(VALUE)
    )
    return materialize(
        by_value.agg((F.sum(weight) if weight else F.count("*")).alias(COUNT))
    )


def describe_groups(
    counts_df: DataFrame, group_by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and named quantiles per group of ``value_counts``."""
    value = F.col(VALUE)
    count = F.col(COUNT)
    group_size = F.col("total_rows")
    cumulative_df = with_running_totals(
        counts_df, [value], {"rows": count, "mass": value * count}, group_by
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("cum_rows") > rank, value))

    def interpolate_quantile(quantile: float) -> Column:
        position = (group_size - 1) * F.lit(float(quantile))
        low = value_at_rank(F.floor(position))
        high = value_at_rank(F.ceil(position))
        return F.when(low == high, low).otherwise(
            low + (high - low) * F.max(position - F.floor(position))
        )

    sum_of_squares = F.sum(count * F.pow(value - F.col("total_mass") / group_size, 2))
    return cumulative_df.groupBy(*group_by).agg(
        F.sum(count).alias(COUNT),
        (F.sum(value * count) / F.sum(count)).alias("mean"),
        F.when(has_multiple_values(value), F.sqrt(sum_of_squares / (F.sum(count) - 1)))
        .when(F.sum(count) > 1, 0.0)
        .alias("std"),
        F.min(value).alias("min_value"),
        *(
            interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
        F.max(value).alias("max_value"),
    )
