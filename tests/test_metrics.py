"""Test evaluation metrics on a hand-computed five-user example and on edge cases where they are undefined."""

import math

import pytest
from pyspark.sql import functions as F

from cohortvalue.models.hurdle import with_prediction
from cohortvalue.operators import errors, gates, ranking
from cohortvalue.operators.scorecards import overall_metrics
from cohortvalue.sources.tables import InputError, create_local_df
from tests.compare import assert_same_rows

FIVE_USERS = [
    (0.0, 0.005, 20.0),
    (0.0, 0.4, 10.0),
    (10.0, 0.35, 20.0),
    (30.0, 0.8, 40.0),
    (0.0, 0.1, 0.0),
]


def make_scored_df(spark, users):
    columns = ("user_id", "y", "payer_probability", "conditional_revenue")
    rows = (dict(zip(columns, (user_id, *user))) for user_id, user in enumerate(users))
    schema = (
        "user_id long, y double, payer_probability double, conditional_revenue double"
    )
    return with_prediction(create_local_df(spark, rows, schema), 0.007)


def test_overall_metrics_match_hand_computed_values(spark):
    expected = {
        "mae": 1.8,
        "rmse": math.sqrt(5.8),
        "nmae": 0.225,
        "nrmse": math.sqrt(5.8) / 8,
    }
    expected |= {
        "true_total_revenue": 40,
        "pred_total_revenue": 43,
        "revenue_diff": 3,
        "revenue_ratio": 1.075,
    }
    expected |= {"payer_rate": 0.4, "mae_payers": 2.5, "rmse_payers": math.sqrt(6.5)}
    expected |= {
        "total_pred_on_true_zeros": 4,
        "mean_pred_on_true_zeros": 4 / 3,
        "clf_auc": 5 / 6,
        "clf_prauc": 5 / 6,
    }
    for percent in (1, 5, 10, 20):
        expected |= {
            f"capture_top_{percent}pct": 0.75,
            f"lift_top_{percent}pct": 75 / percent,
        }
    actual = overall_metrics(make_scored_df(spark, FIVE_USERS), "y")
    assert actual == pytest.approx(expected) and list(actual) == list(expected)


def test_zero_revenue_gives_null_in_report_and_epsilon_denominator_in_metrics(spark):
    df = make_scored_df(spark, [(0.0, 0.5, 2.0)])
    metrics, report = (
        func(df, "y", "predicted_ltv").first()
        for func in (errors.error_metrics, errors.value_report)
    )
    assert metrics.revenue_ratio == pytest.approx(1e9) and metrics.mae_payers is None
    assert (report.revenue_ratio, report.nmae) == (None, None)


def test_all_payers_gives_null_in_report_and_zero_in_metrics(spark):
    df = make_scored_df(spark, [(4.0, 0.5, 2.0)])
    metrics, report = (
        func(df, "y", "predicted_ltv").first()
        for func in (errors.error_metrics, errors.value_report)
    )
    assert (metrics.total_pred_on_true_zeros, metrics.mean_pred_on_true_zeros) == (
        0.0,
        0.0,
    )
    assert (report.total_pred_on_true_zeros, report.mean_pred_on_true_zeros) == (
        None,
        None,
    )


def test_report_inverts_log_transform_and_floors_predictions_at_zero(spark):
    df = spark.range(1).select(
        F.lit(math.log(10)).alias("y"), F.lit(math.log(0.5)).alias("p")
    )
    assert errors.value_report(df, "y", "p", logged=True).first().mae == pytest.approx(
        9
    )
    assert errors.value_report(
        df, "y", "p", logged=True, floor_at_zero=False
    ).first().mae == pytest.approx(9.5)


@pytest.mark.parametrize("label, payers", [(0.0, 0), (5.0, 2)])
def test_ranking_metrics_are_null_with_single_class(spark, label, payers):
    df = make_scored_df(spark, [(label, 0.1, 1.0), (label, 0.2, 1.0)])
    assert_same_rows(
        ranking.payer_ranking(df, "payer_probability", "y"), [(2, payers, None, None)]
    )


def test_empty_input_raises_in_error_metrics_and_gives_empty_results_elsewhere(spark):
    empty_df = make_scored_df(spark, [])
    with pytest.raises(InputError, match="is empty"):
        errors.error_metrics(empty_df, "y", "predicted_ltv")
    assert (
        gates.sweep_gates(empty_df, "y").isEmpty()
        and gates.find_revenue_matching_gate(empty_df, "y").isEmpty()
    )
    assert ranking.revenue_capture(empty_df, "y").isEmpty()
    assert_same_rows(
        ranking.payer_ranking(empty_df, "payer_probability", "y"), [(0, 0, None, None)]
    )


def test_revenue_matching_gate_breaks_ties_by_lowest_threshold(spark):
    zero_revenue_users = [(0.0, percent / 100, 0.0) for percent in range(20, 80)]
    df = make_scored_df(
        spark,
        [(0.0, 0.1, 50.0), *zero_revenue_users, (1.0, 0.9, 0.7), (0.0, 0.95, 0.3)],
    )
    assert gates.find_revenue_matching_gate(df, "y").first()[:2] == (0.2, 1)
