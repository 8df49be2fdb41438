"""Signup cohort analysis: retention, early behaviour and predicted value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import (
    COHORT_PREDICTION,
    DAYS_SINCE_SIGNUP,
    EARLY_REVENUE,
    LABEL,
    PREDICTION,
    REVENUE,
    SIGNUP_DATE,
    USER_ID,
)
from cohortvalue.functions.activity import is_active_on, day_bitmask
from cohortvalue.functions.value import is_payer
from cohortvalue.settings import DEFAULT_SPEC, FeatureSpec

COHORT_SIZE = "cohort_size"
ACTIVE_BY_DAY = "active_by_day"


def retention(events_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute the share of each cohort with any event on each observation day. Duplicate rows have no effect.

    Aggregating each user to a bitmask of active days replaces a distinct count per day with one per cohort.
    """
    by_user = events_df.groupBy(
        F.col(SIGNUP_DATE).cast("date").alias(SIGNUP_DATE), USER_ID
    )
    masks_df = by_user.agg(
        F.bit_or(day_bitmask(F.col(DAYS_SINCE_SIGNUP))).alias("mask")
    )
    active_counts = F.array(
        *(F.sum(is_active_on(F.col("mask"), day)) for day in range(spec.window_days))
    )
    return build_retention_grid(
        masks_df.groupBy(SIGNUP_DATE).agg(
            F.count("*").alias(COHORT_SIZE), active_counts.alias(ACTIVE_BY_DAY)
        )
    )


def build_retention_grid(cohorts_df: DataFrame) -> DataFrame:
    """Explode each cohort's array of daily active users into one row per cohort and day, with the retention rate."""
    daily_df = cohorts_df.select(
        SIGNUP_DATE,
        COHORT_SIZE,
        F.posexplode(ACTIVE_BY_DAY).alias(DAYS_SINCE_SIGNUP, "active_users"),
    )
    rate = F.col("active_users") / F.col(COHORT_SIZE)
    return daily_df.select(
        SIGNUP_DATE,
        DAYS_SINCE_SIGNUP,
        COHORT_SIZE,
        "active_users",
        rate.alias("retention_rate"),
    )


def retention_curve(grid_df: DataFrame) -> DataFrame:
    """Compute mean retention per day, weighting cohorts equally regardless of size."""
    return grid_df.groupBy(DAYS_SINCE_SIGNUP).agg(
        F.count("*").alias("cohorts"), F.avg("retention_rate").alias("avg_retention")
    )


def compute_revenue_curves(
    events_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute each cohort's cumulative revenue, in total and per user, through each observation day."""
    by_user = events_df.groupBy(
        F.col(SIGNUP_DATE).cast("date").alias(SIGNUP_DATE), USER_ID
    )
    revenue_to_date = {
        f"by_day_{day}": F.when(F.col(DAYS_SINCE_SIGNUP) <= day, F.col(REVENUE))
        for day in range(spec.window_days)
    }
    user_revenue_df = by_user.agg(
        *(F.sum(revenue).alias(name) for name, revenue in revenue_to_date.items())
    )
    totals = F.array(*(F.zeroifnull(F.sum(name)) for name in revenue_to_date))
    cohorts_df = user_revenue_df.groupBy(SIGNUP_DATE).agg(
        F.count("*").alias(COHORT_SIZE), totals.alias("totals")
    )
    daily_df = cohorts_df.select(
        SIGNUP_DATE,
        F.posexplode("totals").alias(DAYS_SINCE_SIGNUP, "cum_revenue"),
        COHORT_SIZE,
    )
    return daily_df.withColumn(
        "cum_revenue_per_user", F.col("cum_revenue") / F.col(COHORT_SIZE)
    )


def summarize_cohorts(
    users_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Aggregate user count, payer count, engagement and revenue per cohort from a labelled feature table."""
    return users_df.groupBy(SIGNUP_DATE).agg(
        F.count("*").alias("users"),
        F.count_if(is_payer(F.col(LABEL))).alias("payers"),
        F.avg(spec.total_days).alias("avg_active_days"),
        F.sum(EARLY_REVENUE).alias(EARLY_REVENUE),
        F.avg(LABEL).alias(f"avg_{LABEL}"),
    )


def cohort_forecast(predictions_df: DataFrame) -> DataFrame:
    """Compute the user count and mean prediction per non-null signup date. Supports streaming DataFrames."""
    by_cohort = predictions_df.filter(F.col(SIGNUP_DATE).isNotNull()).groupBy(
        SIGNUP_DATE
    )
    return by_cohort.agg(
        F.count("*").alias("users"), F.avg(PREDICTION).alias(COHORT_PREDICTION)
    )
