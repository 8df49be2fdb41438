"""Running totals over a global sort order, without shuffling the dataset or any whole group to a single task.

Rows are range-partitioned into slices at sampled boundary keys. Each slice is summed in its own window partition,
then offset by the totals of the preceding slices, taken from a small lookup array. A row's slice depends only on its
key, so recomputing a lost partition is deterministic.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortvalue.functions.numeric import array_literal

ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 50

_SLICE_COL = "_slice"
_PART_COL = "_part"
_ROW_COUNT_COL = "_rows"


def with_range_index(
    rows: DataFrame,
    keys: Sequence[Column],
    bounds: Sequence[Column],
    num_bounds: int,
    output_col: str,
) -> DataFrame:
    """Add the number of sorted range bounds at or below each row's keys, using a binary search in generated code.

    ``bounds`` contains one literal array per key.
    """
    index = F.col(output_col)
    rows = rows.withColumn(output_col, F.lit(0))
    for step in (2**power for power in reversed(range(num_bounds.bit_length()))):
        at_or_above = F.lit(True)
        for key, values in zip(reversed(keys), reversed(bounds), strict=True):
            bound = F.get(values, index + (step - 1))
            at_or_above = F.when(key.eqNullSafe(bound), at_or_above).otherwise(
                bound.isNull() | (key > bound)
            )
        rows = rows.withColumn(
            output_col,
            index
            + F.when((index + step <= num_bounds) & at_or_above, step).otherwise(0),
        )
    # The explode stops Catalyst from pushing a downstream filter into every step of the search.
    return rows.withColumn(output_col, F.explode(F.array(index)))


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
    top_fraction: float = 1.0,
) -> DataFrame:
    """Add ``cum_<name>`` (inclusive running sum) and ``total_<name>`` (group total) for each measure.

    ``order_by`` is ascending (negate a numeric column for descending order) and should be unique within a group,
    because equal keys land in the same slice. If only the first ``top_fraction`` of each group is needed, slices
    beyond it are pruned before sorting; totals still include them. ``rows`` is scanned four times, so it should be
    read from storage or materialized.
    """
    keys = [*map(F.col, group_by), *order_by]
    keys_df = rows.select(*(key.alias(f"key_{i}") for i, key in enumerate(keys)))
    bounds = _sample_range_bounds(keys_df)
    bound_arrays = [
        array_literal([bound[name] for bound in bounds], dtype)
        for name, dtype in keys_df.dtypes
    ]
    sliced_df = with_range_index(
        rows, keys, bound_arrays, len(bounds), _SLICE_COL
    ).withColumn(_PART_COL, _part(group_by, bound_arrays))

    part_sums_df = sliced_df.groupBy(_PART_COL).agg(
        F.count("*").alias(_ROW_COUNT_COL),
        *(F.sum(m).alias(name) for name, m in measures.items()),
    )
    groups = _group_parts(
        part_sums_df.collect(), [bound[: len(group_by)] for bound in bounds]
    )
    if top_fraction < 1:
        sliced_df = sliced_df.filter(
            ~F.col(_PART_COL).isin(_find_parts_beyond_share(groups, top_fraction))
        )

    slice_window = Window.partitionBy(_SLICE_COL, *group_by).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_cols = {}
    for name, measure in measures.items():
        preceding_sum, following_sum = (
            _slice_offset(groups, name, dict(part_sums_df.dtypes)[name], direction)
            for direction in (1, -1)
        )
        total_cols[f"cum_{name}"] = preceding_sum + F.sum(measure).over(running_window)
        total_cols[f"total_{name}"] = (
            preceding_sum + F.sum(measure).over(full_window) + following_sum
        )
    return (
        sliced_df.repartitionById(len(bounds) + 1, F.col(_SLICE_COL))
        .withColumns(total_cols)
        .drop(_SLICE_COL, _PART_COL)
    )


def _sample_range_bounds(keys_df: DataFrame) -> list[Row]:
    """Return boundary keys that split the rows into roughly equal slices, estimated from a bounded sample."""
    row_count = keys_df.count()
    target_slices = max(
        keys_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_SLICE),
    )
    num_slices = min(max(target_slices, 2), MAX_SLICES)
    sample_size = num_slices * SAMPLES_PER_SLICE
    sample_df = keys_df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
    sample = sample_df.orderBy(*keys_df.columns).take(2 * sample_size)
    return list(
        dict.fromkeys(
            sample[len(sample) * i // num_slices]
            for i in range(1, num_slices)
            if sample
        )
    )


def _part(group_by: Sequence[str], bounds: Sequence[Column]) -> Column:
    """Return a part ID for rows whose group may span multiple slices, or -1 for all other rows.

    A group can only extend into another slice if it contains one of the current slice's two bounds. Its rows in the
    slice just before bound ``i`` are part ``2i``, and those in the slice starting at that bound are part ``2i + 1``.
    """

    def group_contains_bound(bound_index: Column) -> Column:
        same_group = bound_index >= 0
        for name, values in zip(group_by, bounds):
            same_group &= F.col(name).eqNullSafe(F.get(values, bound_index))
        return same_group & (bound_index < F.size(bounds[0]))

    index = F.col(_SLICE_COL)
    return (
        F.when(group_contains_bound(index - 1), 2 * index - 1)
        .when(group_contains_bound(index), 2 * index)
        .otherwise(-1)
    )


def _group_parts(
    part_sums: Sequence[Row], bound_group_keys: Sequence[tuple]
) -> list[list[Row]]:
    groups = defaultdict(list)
    for part in sorted(part for part in part_sums if part[_PART_COL] >= 0):
        groups[bound_group_keys[part[_PART_COL] // 2]].append(part)
    return list(groups.values())


def _find_parts_beyond_share(
    groups: Sequence[Sequence[Row]], share: float
) -> list[int]:
    part_ids = []
    for parts in groups:
        *starts, group_size = accumulate(
            (part[_ROW_COUNT_COL] for part in parts), initial=0
        )
        part_ids += [
            part[_PART_COL]
            for part, start in zip(parts, starts)
            if start > share * group_size
        ]
    return part_ids


def _slice_offset(
    groups: Sequence[Sequence[Row]], name: str, kind: str, direction: int
) -> Column:
    """Return a measure's sum over the row's group in the preceding (``direction`` 1) or following (-1) slices."""
    offsets = {}
    for parts in groups:
        ordered_parts = parts[::direction]
        offsets.update(
            zip(
                (part[_PART_COL] for part in ordered_parts),
                accumulate((part[name] or 0 for part in ordered_parts), initial=0),
            )
        )
    offset_array = array_literal(
        [offsets.get(part_id) for part_id in range(max(offsets, default=0) + 1)], kind
    )
    return F.zeroifnull(F.get(offset_array, _PART_COL))


def first_rows(
    rows: DataFrame, order_by: Sequence[Column], count: int, rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows in ascending ``order_by`` order, with a 1-based rank in ``rank_col``."""
    keyed_row = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*rows.columns).alias("row")
    )
    top_rows_df = (
        rows.orderBy(*order_by)
        .limit(count)
        .agg(F.sort_array(F.collect_list(keyed_row)).alias("leaders"))
    )
    ranked_df = top_rows_df.select(F.posexplode("leaders").alias("place", "leader"))
    return ranked_df.select(
        (F.col("place") + 1).cast("long").alias(rank_col), "leader.row.*"
    )
