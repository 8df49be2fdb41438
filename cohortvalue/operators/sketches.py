"""Approximate metrics with known error bounds, for tables too large to count or sort exactly on every run.

Each task reduces its rows to fixed-size sketches, so shuffle size does not grow with the number of users.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import (
    DAYS_SINCE_SIGNUP,
    EVENT_NAME,
    PREDICTION,
    SIGNUP_DATE,
    USER_ID,
)
from cohortvalue.functions.numeric import array_literal, nan_to_null
from cohortvalue.functions.value import EPSILON, is_payer
from cohortvalue.operators.cohorts import (
    ACTIVE_BY_DAY,
    COHORT_SIZE,
    build_retention_grid,
)
from cohortvalue.operators.ordering import with_range_index
from cohortvalue.operators.ranking import compute_ranking_metrics, count_by_score
from cohortvalue.settings import DEFAULT_SPEC, TOP_PERCENTS, FeatureSpec

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Distinct-count sketches use 2**14 buckets, for a standard error of 0.8%.
SKETCH_BITS = 14
PAYER_SCORE_BINS = 2000


def approx_percentiles(
    df: DataFrame, column: str, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of a column and the exact count of its non-missing values in one scan."""
    value = nan_to_null(F.col(column).cast("double"))
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    summary_df = df.agg(F.count(value).alias("users"), estimates.alias("estimates"))
    exploded_df = summary_df.select(
        F.posexplode(F.lit(list(percents))).alias("place", "pct"), "users", "estimates"
    )
    return exploded_df.select(
        "pct", "users", F.get("estimates", "place").alias("estimate")
    )


def approx_event_users(events_df: DataFrame) -> DataFrame:
    """Estimate distinct users per event name. The theta sketch depends only on the set of users, not on row order."""
    distinct_users = F.theta_sketch_estimate(F.theta_sketch_agg(USER_ID, SKETCH_BITS))
    return (
        events_df.filter(F.col(EVENT_NAME).isNotNull())
        .groupBy(EVENT_NAME)
        .agg(distinct_users.alias("approx_users"))
    )


def approx_retention(
    window_events_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate the retention grid from one HLL sketch per cohort and day; their union gives the cohort size."""
    by_cohort_day = window_events_df.groupBy(
        F.col(SIGNUP_DATE).cast("date").alias(SIGNUP_DATE), DAYS_SINCE_SIGNUP
    )
    sketches_df = by_cohort_day.agg(
        F.hll_sketch_agg(USER_ID, SKETCH_BITS).alias("sketch")
    )
    cohort_size = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    estimates_df = sketches_df.withColumn("active", F.hll_sketch_estimate("sketch"))
    active_by_day = [
        F.least(
            F.zeroifnull(
                F.max(F.when(F.col(DAYS_SINCE_SIGNUP) == day, F.col("active")))
            ),
            cohort_size,
        )
        for day in range(spec.window_days)
    ]
    return build_retention_grid(
        estimates_df.groupBy(SIGNUP_DATE).agg(
            cohort_size.alias(COHORT_SIZE), F.array(*active_by_day).alias(ACTIVE_BY_DAY)
        )
    )


def approx_payer_ranking(
    df: DataFrame, score: str, actual: str, num_bins: int = PAYER_SCORE_BINS
) -> DataFrame:
    """Estimate ROC AUC and average precision from binned scores in two scans.

    Bin edges are quantiles of the payers' scores, and a score equal to an edge gets its own bin. For any score
    distribution, a bin therefore loses the relative order of at most about ``1 / num_bins`` of the payers.
    """
    value = F.col(score)
    probabilities = array_literal(
        [step / num_bins for step in range(num_bins + 1)], "double"
    )
    payers_df = df.filter(is_payer(F.col(actual)))
    edges = sorted(
        set(
            payers_df.agg(
                F.percentile_approx(value, probabilities, QUANTILE_ACCURACY)
            ).first()[0]
            or []
        )
    )
    edge_array = F.lit(np.array(edges, dtype=float))
    range_index = F.col("edges_passed")
    binned_df = with_range_index(
        df.select(score, actual), [value], [edge_array], len(edges), "edges_passed"
    )
    bin_index = 2 * range_index - value.eqNullSafe(
        F.get(edge_array, range_index - 1)
    ).cast("int")
    return compute_ranking_metrics(count_by_score(binned_df, bin_index, actual))


def approx_value_cutoffs(
    df: DataFrame, actual: str, percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Estimate each top percent's prediction cutoff, with the exact user count and revenue share at or above it."""
    prediction = F.col(PREDICTION)
    quantiles = [1 - percent / 100 for percent in percents]
    cutoffs = df.agg(
        F.percentile_approx(prediction, quantiles, QUANTILE_ACCURACY)
    ).first()[0]
    cutoff_stats = [
        F.struct(
            F.lit(percent).alias("top_pct"),
            F.lit(cutoff).cast("double").alias("cutoff"),
            F.count_if(prediction >= cutoff).alias("top_users"),
            F.try_divide(
                F.sum(F.when(prediction >= cutoff, F.col(actual))),
                F.sum(actual) + EPSILON,
            ).alias("capture"),
        )
        for percent, cutoff in zip(percents, cutoffs or [None] * len(percents))
    ]
    return (
        df.agg(F.array(*cutoff_stats).alias("tops"))
        .select(F.inline("tops"))
        .filter(F.col("cutoff").isNotNull())
    )
