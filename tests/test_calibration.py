"""Test isotonic and sigmoid calibration against independent reference implementations."""

import numpy as np
import pandas as pd
import pytest

from cohortvalue.models import calibration
from cohortvalue.queries import evaluation
from cohortvalue.sources.tables import create_local_df
from tests.compare import assert_same_rows


def scores(spark, pairs):
    return create_local_df(
        spark,
        ({"s": score, "y": label} for score, label in pairs),
        "s double, y double",
    )


@pytest.fixture(scope="module")
def labelled(awkward_dir):
    users = pd.read_parquet(f"{awkward_dir}/model_scores.parquet").dropna(
        subset="first_year_revenue"
    )
    return users.assign(pays=users.first_year_revenue > 0)


def test_isotonic_pools_ties_interpolates_and_clips_out_of_range_scores(spark):
    train_df = scores(
        spark, [(0.1, 0.0), (0.2, 1.0), (0.2, 0.0), (0.3, 0.0), (0.5, 1.0)]
    )
    test_df = scores(spark, [(score, None) for score in (0.0, 0.15, 0.4, 0.9)]).drop(
        "y"
    )
    actual = calibration.with_isotonic_probability(test_df, train_df, "s", "y")
    assert_same_rows(actual, [(0.0, 0.0), (0.15, 1 / 6), (0.4, 2 / 3), (0.9, 1.0)])


def test_isotonic_matches_max_min_formula(spark, awkward_dir, labelled):
    groups = labelled.groupby("payer_score").pays.agg(["sum", "count"])
    cum_payers, cum_users = (
        np.r_[0, groups[name].cumsum()] for name in ("sum", "count")
    )
    reference_fit = [
        max(
            (
                (cum_payers[i + 1 :] - cum_payers[start])
                / (cum_users[i + 1 :] - cum_users[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(groups))
    ]
    actual = evaluation.isotonic_calibration(spark, awkward_dir).toArrow().to_pandas()
    assert len(actual) == 590
    expected = np.interp(actual.payer_score, groups.index, reference_fit)
    np.testing.assert_allclose(actual.calibrated_probability, expected, atol=1e-12)


def test_sigmoid_matches_newtons_method_on_smoothed_labels(
    spark, awkward_dir, labelled
):
    num_payers = labelled.pays.sum()
    target = np.where(
        labelled.pays,
        (num_payers + 1) / (num_payers + 2),
        1 / (len(labelled) - num_payers + 2),
    )
    design = np.c_[labelled.payer_score, np.ones(len(labelled))]
    coef = np.zeros(2)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ coef))
        coef += np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design, design.T @ (target - probs)
        )
    actual = evaluation.sigmoid_calibration(spark, awkward_dir).toArrow().to_pandas()
    np.testing.assert_allclose(
        actual[["slope", "intercept"]], np.tile(coef, (590, 1)), atol=1e-7
    )
    expected = 1 / (1 + np.exp(-coef[0] * actual.payer_score - coef[1]))
    np.testing.assert_allclose(actual.calibrated_probability, expected, atol=1e-7)


def test_sigmoid_is_flat_when_all_scores_are_equal(spark):
    curve = calibration.fit_sigmoid(
        scores(spark, [(0.3, 5.0), (0.3, 0.0), (0.3, 0.0)]), "s", "y"
    )
    assert curve.slope == 0 and 1 / (1 + np.exp(-curve.intercept)) == pytest.approx(
        (2 / 3 + 2 / 4) / 3
    )


def test_probabilities_are_null_without_labels(spark):
    test_df = scores(spark, [(0.3, None)]).drop("y")
    empty_df = scores(spark, [])
    assert_same_rows(
        calibration.with_isotonic_probability(test_df, empty_df, "s", "y"),
        [(0.3, None)],
    )
    assert_same_rows(
        calibration.with_sigmoid_probability(test_df, empty_df, "s", "y"),
        [(0.3, None, None, None)],
    )
