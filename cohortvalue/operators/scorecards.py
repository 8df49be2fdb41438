"""Scorecards that combine error, ranking and revenue capture metrics: overall, per cohort, per country or per model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import COUNTRY, PAYER_PROBABILITY, PREDICTION, SIGNUP_DATE
from cohortvalue.operators.errors import ERROR_METRICS, REPORT_METRICS, error_aggregates
from cohortvalue.operators.ranking import (
    RANKING_METRICS,
    payer_ranking,
    revenue_capture,
)
from cohortvalue.session import run_concurrently
from cohortvalue.settings import TOP_PERCENTS


def overall_metrics(
    scored: DataFrame, actual: str, percents: Sequence[int] = TOP_PERCENTS
) -> dict[str, float | None]:
    """Compute error and payer ranking metrics, plus capture and lift at each of ``percents``, from stored scores."""

    def collect_error_metrics() -> dict:
        aggregates = error_aggregates(
            F.col(actual), F.col(PREDICTION), ERROR_METRICS, strict=False
        )
        return scored.agg(*aggregates).first().asDict()

    def collect_ranking_metrics() -> dict:
        return (
            payer_ranking(scored, PAYER_PROBABILITY, actual)
            .select(*RANKING_METRICS)
            .first()
            .asDict()
        )

    def collect_capture_metrics() -> dict:
        capture_rows = (
            sorted(revenue_capture(scored, actual, percents).collect())
            if percents
            else []
        )
        return {
            f"{name}_top_{row.top_pct}pct": row[name]
            for row in capture_rows
            for name in ("capture", "lift")
        }

    results = run_concurrently(
        scored.sparkSession,
        [collect_error_metrics, collect_ranking_metrics, collect_capture_metrics],
    )
    return {name: value for metrics in results for name, value in metrics.items()}


def backtest_cohorts(scored: DataFrame, actual: str) -> DataFrame:
    """Compare predicted and actual revenue for each non-null signup date."""
    metric_names = (
        "users",
        "payers",
        "true_total_revenue",
        "pred_total_revenue",
        "mae",
        "revenue_ratio",
    )
    by_cohort = scored.filter(F.col(SIGNUP_DATE).isNotNull()).groupBy(SIGNUP_DATE)
    return by_cohort.agg(
        *error_aggregates(F.col(actual), F.col(PREDICTION), metric_names)
    )


def build_country_scorecard(
    scored: DataFrame, actual: str, percent: int = 10
) -> DataFrame:
    """Compute error, revenue calibration, ROC AUC and revenue capture per non-null country from stored scores."""
    scored = scored.filter(F.col(COUNTRY).isNotNull())
    metric_names = ("users", "payers", "mae", "revenue_ratio")
    errors_df = scored.groupBy(COUNTRY).agg(
        *error_aggregates(F.col(actual), F.col(PREDICTION), metric_names)
    )
    ranking_df, capture_df = run_concurrently(
        scored.sparkSession,
        [
            partial(payer_ranking, scored, PAYER_PROBABILITY, actual, [COUNTRY]),
            partial(revenue_capture, scored, actual, [percent], [COUNTRY]),
        ],
    )
    capture_df = capture_df.select(
        COUNTRY, F.col("capture").alias(f"capture_top_{percent}pct")
    )
    return errors_df.join(ranking_df.select(COUNTRY, "clf_auc"), COUNTRY).join(
        capture_df, COUNTRY
    )


def model_scorecard(
    scored: DataFrame, actual: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute user count, mean probability, error and ranking metrics per group of stored scores; null if undefined."""
    errors_df = scored.groupBy(*group_by).agg(
        F.count("*").alias("users"),
        F.avg(PAYER_PROBABILITY).alias("mean_probability"),
        *error_aggregates(F.col(actual), F.col(PREDICTION), REPORT_METRICS),
    )
    ranking_df = payer_ranking(scored, PAYER_PROBABILITY, actual, group_by)
    return errors_df.join(
        ranking_df.select(*group_by, *RANKING_METRICS), list(group_by)
    )
