"""Pearson correlations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.functions.numeric import clip, pearson_corr

_SUM_NAMES = ("n", "a", "b", "aa", "bb", "ab")
# A variance this small relative to its sum of squares is treated as floating-point error.
_NOISE_TOLERANCE = 1e-14


def compute_pair_correlation(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return a single row with the user count and the Pearson correlation of two columns."""
    return df.agg(
        F.count("*").alias("users"),
        pearson_corr(F.col(left_col), F.col(right_col)).alias("pearson_r"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the lower triangle of the correlation matrix, one row per pair; null if either column is constant.

    Each pair uses the rows where both values are present. Every task computes six partial sums per pair with a few
    matrix products, where SQL would need thousands of aggregates; Spark then merges the partial sums.
    """
    values_df = df.select(*(F.col(name).cast("double") for name in columns))
    reference = _pick_reference_values(values_df)
    row_idx, col_idx = np.tril_indices(len(columns), -1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sums, squares, products = np.zeros((4, len(reference), len(reference)))
        for batch in batches:
            shifted = (
                np.array(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                )
                - reference[:, None]
            )
            missing = np.isnan(shifted)
            shifted[missing] = 0.0
            present = 1.0 - missing
            counts += present @ present.T
            sums += shifted @ present.T
            squares += shifted**2 @ present.T
            products += shifted @ shifted.T
        pair_sums = [
            matrix[row_idx, col_idx]
            for matrix in (counts, sums, sums.T, squares, squares.T, products)
        ]
        yield pa.record_batch(
            [row_idx, col_idx, *pair_sums], names=["later", "earlier", *_SUM_NAMES]
        )

    schema = ", ".join(
        ["later long", "earlier long", *(f"{name} double" for name in _SUM_NAMES)]
    )
    by_pair = values_df.mapInArrow(compute_partial_sums, schema).groupBy(
        "later", "earlier"
    )
    totals_df = by_pair.agg(*(F.sum(name).alias(name) for name in _SUM_NAMES))

    def comoment(left: str, right: str) -> Column:
        return F.col(left + right) - F.try_divide(F.col(left) * F.col(right), "n")

    has_variance = (comoment("a", "a") > _NOISE_TOLERANCE * F.col("aa")) & (
        comoment("b", "b") > _NOISE_TOLERANCE * F.col("bb")
    )
    correlation = F.try_divide(
        comoment("a", "b"), F.sqrt(comoment("a", "a") * comoment("b", "b"))
    )
    column_names = F.lit(list(columns))
    return totals_df.select(
        column_names[F.col("later")].alias("column_a"),
        column_names[F.col("earlier")].alias("column_b"),
        F.when(has_variance, clip(correlation, -1.0, 1.0)).alias("pearson_r"),
    )


def _pick_reference_values(values_df: DataFrame) -> np.ndarray:
    """Pick one observed value per column. Subtracting it avoids cancellation and makes constant columns exactly 0."""
    reference = np.array(values_df.first(), dtype=float)
    if np.isnan(reference).any():
        reference = np.array(
            values_df.agg(*map(F.min, values_df.columns)).first(), dtype=float
        )
    return np.nan_to_num(reference)
