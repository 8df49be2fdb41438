"""Low-cost approximations of metrics that other queries compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.columns import LABEL
from cohortvalue.operators import sketches
from cohortvalue.operators.cleaning import clean_events_without_dedup
from cohortvalue.operators.distributions import UPPER_PERCENTS
from cohortvalue.operators.window import filter_observation_window
from cohortvalue.queries.inputs import (
    PAYER_SCORE,
    app_events,
    load_labelled_predictions,
    labelled_users,
)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 93rd to 99th percentiles of first-year revenue, with a rank error of at most 0.01%."""
    return sketches.approx_percentiles(
        labelled_users(spark, data_dir), LABEL, UPPER_PERCENTS
    )


def approx_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per event."""
    return sketches.approx_event_users(
        clean_events_without_dedup(app_events(spark, data_dir), labelled=True)
    )


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily cohort retention from approximate distinct user counts."""
    events = clean_events_without_dedup(app_events(spark, data_dir), labelled=True)
    return sketches.approx_retention(filter_observation_window(events))


def approx_payer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC to within 0.002 and average precision to within 0.005, for routine monitoring."""
    return sketches.approx_payer_ranking(
        load_labelled_predictions(spark, data_dir), PAYER_SCORE, LABEL
    )


def approx_value_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prediction cutoffs for the top 1, 5, 10 and 20 percent, with the exact revenue capture at each."""
    return sketches.approx_value_cutoffs(
        load_labelled_predictions(spark, data_dir), LABEL
    )
