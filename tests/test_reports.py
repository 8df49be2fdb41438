"""Test reports against hand-computed values and verify the output tables that queries write."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from cohortvalue.operators.bootstrap import bootstrap_metric_intervals
from cohortvalue.queries import (
    cohorts,
    evaluation,
    event_log,
    exploration,
    feature_tables,
    inputs,
)
from cohortvalue.sources import schemas
from tests.compare import assert_same_rows
from tests.samples import NAN, make_event, write_rows

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
# User ID, country, signup date, payer score, revenue score and label. The predictions are 20, 5, 5, 0 (gated) and 9.
SCORES = [
    (1, "US", MONDAY, 1.0, 20.0, 30.0),
    (2, "US", MONDAY, 0.5, 10.0, 0.0),
    (3, "US", TUESDAY, 0.5, 10.0, 10.0),
    (4, "DE", None, 0.005, 100.0, 0.0),
    (5, "DE", TUESDAY, 0.9, 10.0, NAN),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("by-hand")
    columns = [
        "user_id",
        "country",
        "first_event_date",
        "payer_score",
        "revenue_score",
        "first_year_revenue",
    ]
    write_rows(
        base_dir / "model_scores.parquet",
        (dict(zip(columns, row)) for row in SCORES),
        schemas.STAGE_SCORES_SCHEMA,
    )
    for table, values in (
        ("labelled_users", [0.0, 2.0, 4.0]),
        ("ready_users", [4.0, 6.0, NAN, None]),
    ):
        rows = (
            {"user_id": user_id, "day_1": 1, "two_week_revenue": value}
            for user_id, value in enumerate(values)
        )
        write_rows(
            base_dir / f"{table}.parquet",
            rows,
            schemas.build_user_schema(labelled=True),
        )
    payment = make_event(1, "01-01", "01-03", "subscribe", revenue=10.0, label=6.0)
    events = [
        payment,
        payment,
        make_event(1, "01-01", "01-06", "refund", revenue=-4.0, label=6.0),
        make_event(2, "01-01", "01-01"),
    ]
    write_rows(
        base_dir / "app_events.parquet",
        [*events, make_event(2, "01-01", "01-16", revenue=99.0)],
        schemas.LABELLED_EVENTS_SCHEMA,
    )
    return str(base_dir)


def test_revenue_curves_accumulate_daily_revenue(spark, data_dir):
    totals = [0.0] * 2 + [10.0] * 3 + [6.0] * 10
    expected = [(MONDAY, day, total, 2, total / 2) for day, total in enumerate(totals)]
    assert_same_rows(cohorts.cohort_revenue_curves(spark, data_dir), expected)


def test_reliability_bins_include_score_of_one(spark, data_dir):
    expected = [(1, 1, 0.005, 0.0), (6, 2, 0.5, 0.5), (10, 1, 1.0, 1.0)]
    assert_same_rows(evaluation.payer_reliability(spark, data_dir), expected)


def test_deciles_break_ties_by_user_id(spark, data_dir):
    expected = [
        (1, 1, 1.0, 20.0, 30.0),
        (3, 1, 0.0, 5.0, 0.0),
        (6, 1, 1.0, 5.0, 10.0),
        (8, 1, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(evaluation.value_deciles(spark, data_dir), expected)


def test_segments_include_unlabelled_users_and_top_segment_is_non_empty(
    spark, data_dir
):
    rest = [
        (5, 9.0, 2, "rest"),
        (2, 5.0, 3, "rest"),
        (3, 5.0, 4, "rest"),
        (4, 0.0, 5, "rest"),
    ]
    assert_same_rows(
        evaluation.value_segments(spark, data_dir), [(1, 20.0, 1, "top_1"), *rest]
    )


def test_cohort_backtest_excludes_missing_dates_and_labels(spark, data_dir):
    expected = [
        (MONDAY, 2, 1, 30.0, 25.0, 7.5, 25 / 30),
        (TUESDAY, 1, 1, 10.0, 5.0, 5.0, 0.5),
    ]
    assert_same_rows(evaluation.cohort_backtest(spark, data_dir), expected)


def test_country_scorecard_auc_gives_ties_half_credit(spark, data_dir):
    expected = [
        ("US", 3, 2, 20 / 3, 0.75, 0.75, 0.75),
        ("DE", 1, 0, 0.0, None, None, 0.0),
    ]
    assert_same_rows(evaluation.country_scorecard(spark, data_dir), expected)


def test_drift_is_standardized_by_labelled_user_stddev(spark, data_dir):
    drift = feature_tables.feature_drift(spark, data_dir).where(
        "feature IN ('day_1', 'two_week_revenue')"
    )
    expected = [
        ("day_1", 1.0, 0.0, 0, 1.0, 0.0, None),
        ("two_week_revenue", 2.0, 2.0, 2, 5.0, math.sqrt(2), 1.5),
    ]
    assert_same_rows(drift, expected)


def test_side_outputs_are_written_to_requested_paths(spark, data_dir, tmp_path):
    evaluation.user_predictions(
        spark, data_dir, extra_columns=["payer_score"], output=f"{tmp_path}/users"
    )
    users = spark.read.parquet(f"{tmp_path}/users")
    assert users.columns[-2:] == ["payer_score", "predicted_ltv"]
    assert_same_rows(users.where("user_id = 2"), [(2, "US", MONDAY, 0.5, 5.0)])

    exploration.early_revenue_correlation(spark, data_dir, f"{tmp_path}/pairs")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/pairs"), [(1, 6.0, 6.0), (2, 0.0, 0.0)]
    )
    event_log.cleaning_funnel(spark, data_dir, f"{tmp_path}/removed")
    assert sorted(pd.read_parquet(tmp_path / "removed").revenue) == [10.0, 99.0]


def test_usable_settled_labels_are_written_as_training_table(
    spark, awkward_dir, tmp_path
):
    result = feature_tables.attach_settled_labels(
        spark, awkward_dir, f"{tmp_path}/labelled_users.parquet"
    )
    usable = result.where("usable").drop("usable")
    written = inputs.labelled_users(spark, str(tmp_path))
    assert (
        written.schema == schemas.build_user_schema(labelled=True)
        and 0 < usable.count() < result.count()
    )
    assert_same_rows(written.select(usable.columns), usable)


def reference_metrics(users):
    label = users.first_year_revenue
    error = users.predicted_ltv - users.first_year_revenue
    is_payer = label > 0
    return {
        "mae": error.abs().mean(),
        "rmse": np.sqrt((error**2).mean()),
        "revenue_ratio": users.predicted_ltv.sum() / label.sum(),
        "clf_auc": (
            users.payer_score.rank()[is_payer].mean() - (is_payer.sum() + 1) / 2
        )
        / (~is_payer).sum(),
        "capture_top_10pct": label[: len(users) // 10].sum() / label.sum(),
    }


def test_confidence_intervals_match_reference_bootstrap_and_ignore_row_order(
    spark, medium_dir
):
    scored = inputs.load_labelled_predictions(spark, medium_dir)
    users = (
        scored.toArrow()
        .to_pandas()
        .sort_values(["predicted_ltv", "user_id"], ascending=[False, True])
    )
    resample_indices = np.sort(
        np.random.default_rng(0).integers(len(users), size=(600, len(users)))
    )
    resampled = pd.DataFrame(
        reference_metrics(users.iloc[indices].reset_index(drop=True))
        for indices in resample_indices
    )

    actual = evaluation.metric_confidence_intervals(spark, medium_dir).collect()
    assert {row.metric: row.estimate for row in actual} == pytest.approx(
        reference_metrics(users)
    )
    for row in actual:
        std_error = resampled[row.metric].std()
        bounds = resampled[row.metric].quantile([0.025, 0.975]).tolist()
        assert row.users == len(users) and row.std_error == pytest.approx(
            std_error, rel=0.15
        )
        assert [row.ci_low, row.ci_high] == pytest.approx(bounds, abs=0.6 * std_error)
    assert_same_rows(
        bootstrap_metric_intervals(
            scored.repartition(5, "country"), "first_year_revenue"
        ),
        actual,
    )


def test_confidence_intervals_are_null_for_undefined_metric_and_empty_for_empty_input(
    spark, data_dir
):
    scored = inputs.load_labelled_predictions(spark, data_dir)
    non_payer_intervals = bootstrap_metric_intervals(
        scored.where("first_year_revenue = 0"), "first_year_revenue"
    )
    assert_same_rows(
        non_payer_intervals.where("metric = 'clf_auc'"),
        [("clf_auc", 2, None, None, None, None)],
    )
    assert bootstrap_metric_intervals(
        scored.where("user_id < 0"), "first_year_revenue"
    ).isEmpty()
