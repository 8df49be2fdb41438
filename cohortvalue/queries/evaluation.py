"""Queries that publish, calibrate and evaluate stored classifier and regressor scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.columns import LABEL, PREDICTION, USER_ID
from cohortvalue.models import calibration
from cohortvalue.operators import bootstrap, errors, gates, ranking, scorecards
from cohortvalue.plans.scoring import write_cohort_predictions, write_user_predictions
from cohortvalue.queries.common_sql import PREDICTIONS_CTE
from cohortvalue.queries.inputs import (
    PAYER_SCORE,
    as_predictions,
    load_labelled_predictions,
    model_scores,
    output_path,
    filter_known_labels,
)
from cohortvalue.settings import DEFAULT_GATE


def user_predictions(
    spark: SparkSession,
    data_dir: str,
    gate: float | None = DEFAULT_GATE,
    extra_columns: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Combine the stage scores into an expected value per user and write the user predictions table.

    Users whose payer probability is below the ``gate`` threshold get a prediction of zero.
    """
    output = output or output_path(spark, data_dir, "user_predictions")
    predictions = as_predictions(model_scores(spark, data_dir), gate=gate)
    return write_user_predictions(predictions, output, extra_columns)


USER_PREDICTIONS_SQL = f"WITH {PREDICTIONS_CTE} SELECT user_id, country, first_event_date, predicted_ltv FROM predictions"


def cohort_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mean predicted LTV of each signup cohort."""
    output = output or output_path(spark, data_dir, "cohort_predictions")
    predictions = as_predictions(model_scores(spark, data_dir))
    return write_cohort_predictions(predictions, output)


COHORT_PREDICTIONS_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT first_event_date, avg(predicted_ltv) AS avg_cohort_predicted_ltv
FROM predictions WHERE first_event_date IS NOT NULL GROUP BY 1
"""


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate all payer scores with an isotonic regression fitted on the labelled users."""
    scores = model_scores(spark, data_dir)
    payer_scores = scores.select(USER_ID, PAYER_SCORE)
    return calibration.with_isotonic_probability(
        payer_scores, filter_known_labels(scores), PAYER_SCORE, LABEL
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate all payer scores with a logistic curve fitted on the labelled users."""
    scores = model_scores(spark, data_dir)
    payer_scores = scores.select(USER_ID, PAYER_SCORE)
    return calibration.with_sigmoid_probability(
        payer_scores, filter_known_labels(scores), PAYER_SCORE, LABEL
    )


def payer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin reliability curve of payer score against observed payer rate, to check calibration."""
    return ranking.compute_reliability_curve(
        load_labelled_predictions(spark, data_dir), PAYER_SCORE, LABEL
    )


PAYER_RELIABILITY_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT if(payer_score = 1, 10, floor(payer_score * 10) + 1)::INT AS bin, count(*) AS users,
       avg(payer_score) AS mean_probability, avg((y > 0)::INT) AS payer_rate
FROM labelled GROUP BY bin
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare error, total predicted revenue and revenue predicted for non-payers across probability thresholds."""
    return gates.sweep_gates(load_labelled_predictions(spark, data_dir), LABEL)


THRESHOLD_SWEEP_SQL = f"""
WITH {PREDICTIONS_CTE},
tried AS (
    SELECT *, coalesce(payer_score < try_cast(gate AS DOUBLE), false) AS gated, if(gated, 0, ungated) AS p
    FROM (SELECT *, unnest(['none', '0', '0.001', '0.003', '0.005', '0.01', '0.02']) AS gate FROM labelled)
)
SELECT gate, count(*) FILTER (gated) AS gated_users, avg(abs(p - y)) AS mae, sqrt(avg((p - y) ** 2)) AS rmse,
       sum(p) AS pred_total_revenue, if(sum(y) > 0, sum(p) / (sum(y) + 1e-9), NULL) AS revenue_ratio,
       sum(p) FILTER (y <= 0) AS total_pred_on_true_zeros
FROM tried GROUP BY gate
"""


def revenue_matching_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the probability threshold at which total predicted revenue is closest to total actual revenue."""
    return gates.find_revenue_matching_gate(
        load_labelled_predictions(spark, data_dir), LABEL
    )


REVENUE_MATCHING_GATE_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT *, pred_total_revenue / (true_total_revenue + 1e-9) AS revenue_ratio
FROM (SELECT payer_score AS gate, rank() OVER (ORDER BY payer_score) - 1 AS gated_users,
             (sum(ungated::DECIMAL(38, 12)) OVER (ORDER BY payer_score DESC))::DOUBLE AS pred_total_revenue,
             sum(y) OVER () AS true_total_revenue
      FROM labelled)
ORDER BY abs(pred_total_revenue - true_total_revenue), gate LIMIT 1
"""


def value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by predicted LTV and assign top 1, 5, 10 and 20 percent segments for targeting."""
    return ranking.assign_value_segments(as_predictions(model_scores(spark, data_dir)))


VALUE_SEGMENTS_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT user_id, predicted_ltv, user_rank,
       CASE {" ".join(f"WHEN user_rank <= greatest(1, floor(n * ({k} / 100))) THEN 'top_{k}'" for k in (1, 5, 10, 20))}
            ELSE 'rest' END AS segment
FROM (SELECT *, row_number() OVER (ORDER BY predicted_ltv DESC, user_id) AS user_rank, count(*) OVER () AS n
      FROM predictions)
"""


def value_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error and revenue calibration metrics for all users, payers and non-payers."""
    return errors.error_metrics(
        load_labelled_predictions(spark, data_dir), LABEL, PREDICTION
    )


VALUE_ERROR_METRICS_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT avg(abs(p - y)) AS mae, sqrt(avg((p - y) ** 2)) AS rmse, mae / (avg(y) + 1e-9) AS nmae,
       rmse / (avg(y) + 1e-9) AS nrmse, sum(y) AS true_total_revenue, sum(p) AS pred_total_revenue,
       sum(p) - sum(y) AS revenue_diff, sum(p) / (sum(y) + 1e-9) AS revenue_ratio, avg((y > 0)::INT) AS payer_rate,
       avg(abs(p - y)) FILTER (y > 0) AS mae_payers, sqrt(avg((p - y) ** 2) FILTER (y > 0)) AS rmse_payers,
       sum(if(y > 0, 0, p)) AS total_pred_on_true_zeros, coalesce(avg(p) FILTER (y <= 0), 0) AS mean_pred_on_true_zeros
FROM (SELECT y, predicted_ltv AS p FROM labelled)
"""


def log_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics in dollars for the log-target model, which tends to underestimate total revenue."""
    return errors.value_report(
        load_labelled_predictions(spark, data_dir, log=True), LABEL, PREDICTION
    )


LOG_MODEL_REPORT_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT avg(abs(p - y)) AS mae, sqrt(avg((p - y) ** 2)) AS rmse, if(sum(y) > 0, mae / (avg(y) + 1e-9), NULL) AS nmae,
       sum(y) AS true_total_revenue, sum(p) AS pred_total_revenue, sum(p) - sum(y) AS revenue_diff,
       if(sum(y) > 0, sum(p) / (sum(y) + 1e-9), NULL) AS revenue_ratio, avg((y > 0)::INT) AS payer_rate,
       avg(abs(p - y)) FILTER (y > 0) AS mae_payers, sqrt(avg((p - y) ** 2) FILTER (y > 0)) AS rmse_payers,
       sum(p) FILTER (y <= 0) AS total_pred_on_true_zeros, avg(p) FILTER (y <= 0) AS mean_pred_on_true_zeros
FROM (SELECT y, if(payer_score < 0.007, 0, payer_score * greatest(exp(log_revenue_score) - 1, 0)) AS p FROM labelled)
"""


def payer_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of the payer score."""
    return ranking.payer_ranking(
        load_labelled_predictions(spark, data_dir), PAYER_SCORE, LABEL
    )


PAYER_RANKING_METRICS_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT count(*) AS users, count(*) FILTER (y > 0) AS payers,
       (avg(mid_rank) FILTER (y > 0) - (payers + 1) / 2) / nullif(users - payers, 0) AS clf_auc,
       if(users > payers, avg(payer_share) FILTER (y > 0), NULL) AS clf_prauc
FROM (SELECT y, (rank() OVER (ORDER BY payer_score) + count(*) OVER (ORDER BY payer_score)) / 2 AS mid_rank,
             avg((y > 0)::INT) OVER (ORDER BY payer_score DESC) AS payer_share
      FROM labelled)
"""


def cumulative_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of actual revenue, with users ranked by descending predicted LTV."""
    return ranking.cumulative_gain(load_labelled_predictions(spark, data_dir), LABEL)


CUMULATIVE_GAIN_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT row_number() OVER so_far AS user_rank, user_id, predicted_ltv,
       row_number() OVER so_far / count(*) OVER () AS cum_users,
       sum(y) OVER so_far / nullif(sum(y) OVER (), 0) AS cum_revenue
FROM labelled WINDOW so_far AS (ORDER BY predicted_ltv DESC, user_id)
"""


def capture_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue capture and lift over random targeting for the top 1, 5, 10 and 20 percent of predictions."""
    return ranking.revenue_capture(load_labelled_predictions(spark, data_dir), LABEL)


CAPTURE_LIFT_SQL = f"""
WITH {PREDICTIONS_CTE},
ranked AS (
    SELECT y, row_number() OVER (ORDER BY predicted_ltv DESC, user_id) AS place, count(*) OVER () AS n FROM labelled
),
cuts AS (
    SELECT *, greatest(1, floor(n * (top_pct / 100)))::BIGINT AS top_users
    FROM (SELECT *, unnest([1, 5, 10, 20]) AS top_pct FROM ranked)
)
SELECT top_pct, top_users, sum(y) FILTER (place <= top_users) / (sum(y) + 1e-9) AS capture,
       capture / (top_pct / 100) AS lift
FROM cuts GROUP BY top_pct, top_users
"""


def value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual LTV by prediction decile, to expose errors that cancel out in the total."""
    return ranking.summarize_value_bands(
        load_labelled_predictions(spark, data_dir), LABEL
    )


VALUE_DECILES_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT (place * 10 // n + 1)::INT AS band, count(*) AS users, avg((y > 0)::INT) AS payer_rate,
       avg(predicted_ltv) AS avg_predicted, avg(y) AS avg_actual
FROM (SELECT *, row_number() OVER (ORDER BY predicted_ltv DESC, user_id) - 1 AS place, count(*) OVER () AS n
      FROM labelled)
GROUP BY band
"""


def cohort_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual revenue per signup cohort to detect forecast drift."""
    return scorecards.backtest_cohorts(
        load_labelled_predictions(spark, data_dir), LABEL
    )


COHORT_BACKTEST_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT first_event_date, count(*) AS users, count(*) FILTER (y > 0) AS payers, sum(y) AS true_total_revenue,
       sum(predicted_ltv) AS pred_total_revenue, avg(abs(predicted_ltv - y)) AS mae,
       if(sum(y) > 0, sum(predicted_ltv) / (sum(y) + 1e-9), NULL) AS revenue_ratio
FROM labelled WHERE first_event_date IS NOT NULL GROUP BY 1
"""


def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, revenue ratio, payer ROC AUC and revenue capture per country."""
    return scorecards.build_country_scorecard(
        load_labelled_predictions(spark, data_dir), LABEL
    )


COUNTRY_SCORECARD_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT country, count(*) AS users, count(*) FILTER (y > 0) AS payers, avg(abs(predicted_ltv - y)) AS mae,
       if(sum(y) > 0, sum(predicted_ltv) / (sum(y) + 1e-9), NULL) AS revenue_ratio,
       (avg(mid_rank) FILTER (y > 0) - (payers + 1) / 2) / nullif(users - payers, 0) AS clf_auc,
       sum(y) FILTER (place <= greatest(1, floor(n * 0.1::DOUBLE))) / (sum(y) + 1e-9) AS capture_top_10pct
FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank,
             row_number() OVER (PARTITION BY country ORDER BY predicted_ltv DESC, user_id) AS place,
             count(*) OVER (PARTITION BY country) AS n
      FROM labelled WHERE country IS NOT NULL WINDOW by_score AS (PARTITION BY country ORDER BY payer_score))
GROUP BY country
"""


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error, revenue ratio, ROC AUC and top revenue capture with 95% bootstrap confidence intervals.

    The intervals matter because a few high spenders can shift all of these metrics.
    """
    return bootstrap.bootstrap_metric_intervals(
        load_labelled_predictions(spark, data_dir), LABEL
    )
