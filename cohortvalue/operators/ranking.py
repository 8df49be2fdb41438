"""Ranking evaluation: payer classification metrics, revenue capture and value segments. All results are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import PREDICTION, USER_ID
from cohortvalue.functions.value import EPSILON, is_payer, top_percent_count
from cohortvalue.operators.ordering import with_running_totals
from cohortvalue.settings import TOP_PERCENTS
from cohortvalue.sources.workspace import materialize

SCORE = "score"
RANKING_METRICS = ("clf_auc", "clf_prauc")


def count_by_score(
    rows: DataFrame, score: Column, actual: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count ``users`` and ``payers`` per distinct ``score``. Ties are aggregated before the shuffle."""
    by_score = rows.groupBy(*group_by, score.alias(SCORE))
    return by_score.agg(
        F.count("*").alias("users"), F.count_if(is_payer(F.col(actual))).alias("payers")
    )


def compute_ranking_metrics(
    score_counts_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC (ties count as half) and average precision. Both are null unless both classes are present."""
    users, payers = F.col("users"), F.col("payers")
    cumulative_df = with_running_totals(
        materialize(score_counts_df),
        [-F.col(SCORE)],
        {"users": users, "payers": payers},
        group_by,
    )
    concordant_pairs = F.sum((users - payers) * (F.col("cum_payers") - payers / 2))
    precision_sum = F.sum(payers * (F.col("cum_payers") / F.col("cum_users")))
    total_pairs = F.sum(payers).cast("double") * F.sum(users - payers)
    return cumulative_df.groupBy(*group_by).agg(
        F.zeroifnull(F.sum(users)).alias("users"),
        F.zeroifnull(F.sum(payers)).alias("payers"),
        F.try_divide(concordant_pairs, total_pairs).alias("clf_auc"),
        F.when(total_pairs > 0, precision_sum / F.sum(payers)).alias("clf_prauc"),
    )


def payer_ranking(
    rows: DataFrame, score: str, actual: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Measure how well ``score`` separates payers (positive ``actual`` revenue) from non-payers."""
    return compute_ranking_metrics(
        count_by_score(rows, F.col(score), actual, group_by), group_by
    )


def _prediction_sort_keys() -> list[Column]:
    """Order by descending prediction. User ID breaks ties, which also avoids skew from the many gated zeros."""
    return [-F.col(PREDICTION), F.col(USER_ID)]


def _with_cumulative_revenue(
    rows: DataFrame,
    actual: str,
    group_by: Sequence[str] = (),
    top_fraction: float = 1.0,
) -> DataFrame:
    """Add running totals of users and actual revenue in descending order of prediction."""
    projected_df = rows.select(*group_by, USER_ID, PREDICTION, actual)
    return with_running_totals(
        projected_df,
        _prediction_sort_keys(),
        {"users": F.lit(1), "revenue": F.col(actual)},
        group_by,
        top_fraction,
    )


def cumulative_gain(rows: DataFrame, actual: str) -> DataFrame:
    """Return the cumulative gain curve: share of actual revenue against share of users, ranked by prediction."""
    return _with_cumulative_revenue(rows, actual).select(
        F.col("cum_users").alias("user_rank"),
        USER_ID,
        PREDICTION,
        (F.col("cum_users") / F.col("total_users")).alias("cum_users"),
        F.try_divide("cum_revenue", "total_revenue").alias("cum_revenue"),
    )


def revenue_capture(
    rows: DataFrame,
    actual: str,
    percents: Sequence[float] = TOP_PERCENTS,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the share of actual revenue in each top percent of predictions, and its lift over random selection."""
    ranked_df = _with_cumulative_revenue(rows, actual, group_by, max(percents) / 100)
    percent = F.col("top_pct")
    exploded_df = ranked_df.withColumn("top_pct", F.explode(F.lit(list(percents))))
    capture = F.try_divide("cum_revenue", F.col("total_revenue") + EPSILON)
    return exploded_df.filter(
        F.col("cum_users") == top_percent_count(F.col("total_users"), percent)
    ).select(
        *group_by,
        percent,
        F.col("cum_users").alias("top_users"),
        capture.alias("capture"),
        (capture / (percent / 100.0)).alias("lift"),
    )


def assign_value_segments(
    rows: DataFrame, percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Rank users by prediction and assign each to the smallest top-percent segment that contains them, or ``rest``."""
    ranked_df = with_running_totals(
        rows.select(USER_ID, PREDICTION), _prediction_sort_keys(), {"users": F.lit(1)}
    )
    rank = F.col("cum_users")
    total_users = F.col("total_users")
    segments = [
        F.when(rank <= top_percent_count(total_users, percent), f"top_{percent}")
        for percent in sorted(percents)
    ]
    segment = F.coalesce(*segments, F.lit("rest"))
    return ranked_df.select(
        USER_ID, PREDICTION, rank.alias("user_rank"), segment.alias("segment")
    )


def summarize_value_bands(
    rows: DataFrame, actual: str, num_bands: int = 10
) -> DataFrame:
    """Compare predicted and actual value in equal-frequency bands of users. Band 1 has the highest predictions."""
    ranked_df = with_running_totals(
        rows.select(USER_ID, PREDICTION, actual),
        _prediction_sort_keys(),
        {"users": F.lit(1)},
    )
    band = F.expr(f"int((cum_users - 1) * {num_bands:d} DIV total_users + 1)")
    return ranked_df.groupBy(band.alias("band")).agg(
        F.count("*").alias("users"),
        F.avg(is_payer(F.col(actual)).cast("double")).alias("payer_rate"),
        F.avg(PREDICTION).alias("avg_predicted"),
        F.avg(actual).alias("avg_actual"),
    )


def compute_reliability_curve(
    rows: DataFrame, score: str, actual: str, num_bins: int = 10
) -> DataFrame:
    """Return the mean predicted probability and observed payer rate for each non-empty, equal-width bin in [0, 1]."""
    bin_index = F.least(F.floor(F.col(score) * num_bins) + 1, F.lit(num_bins)).cast(
        "int"
    )
    return rows.groupBy(bin_index.alias("bin")).agg(
        F.count("*").alias("users"),
        F.avg(score).alias("mean_probability"),
        F.avg(is_payer(F.col(actual)).cast("double")).alias("payer_rate"),
    )
