"""Test experiments and model comparisons on tiny ensembles against metrics recomputed from their predictions."""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from cohortvalue.plans.experiments import run_experiment
from cohortvalue.plans.retraining import run_walk_forward_validation
from cohortvalue.plans.study import run_study
from cohortvalue.queries import inputs, modelling
from cohortvalue.session import run_concurrently
from cohortvalue.settings import EXPERIMENT_SETTINGS, PRODUCTION_SETTINGS, TreeSettings
from tests.compare import reference_roc_auc

TREE_SETTINGS = TreeSettings(trees=2, max_depth=4, patience=50)
TINY_SETTINGS = replace(
    EXPERIMENT_SETTINGS, classifier=TREE_SETTINGS, regressor=TREE_SETTINGS
)
QUERIES = {
    modelling.scenario_comparison: TINY_SETTINGS,
    modelling.target_comparison: TINY_SETTINGS,
    modelling.tune_tree_settings: TINY_SETTINGS,
    modelling.calibration_comparison: TINY_SETTINGS,
    modelling.feature_importance: TINY_SETTINGS,
    modelling.feature_effects: TINY_SETTINGS,
    modelling.fitted_threshold_sweep: TINY_SETTINGS,
    modelling.classifier_attributions: TINY_SETTINGS,
    modelling.regressor_attributions: TINY_SETTINGS,
    modelling.classifier_early_stopping: TINY_SETTINGS,
    modelling.regressor_early_stopping: TINY_SETTINGS,
    modelling.payer_classifier: PRODUCTION_SETTINGS.with_tree_limit(2),
    modelling.revenue_regressor: PRODUCTION_SETTINGS.with_tree_limit(2),
}


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    def run_query(query, settings):
        return query(spark, medium_dir, settings).toArrow().to_pandas()

    return dict(
        zip(
            QUERIES,
            run_concurrently(
                spark, [partial(run_query, *job) for job in QUERIES.items()]
            ),
        )
    )


@pytest.fixture(scope="module")
def reports(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("experiment")
    run_experiment(
        spark, f"{medium_dir}/labelled_users.parquet", str(output_dir), TINY_SETTINGS
    )
    return {path.name: pd.read_parquet(path) for path in output_dir.iterdir()}


def expected_errors_at_threshold(users, threshold):
    predicted = (users.payer_probability * users.conditional_revenue).where(
        users.payer_probability >= threshold, 0.0
    )
    return pytest.approx([(predicted - users.target).abs().mean(), predicted.sum()])


def get_reported_errors(report, key_col, key):
    return list(report.set_index(key_col).loc[key, ["mae", "pred_total_revenue"]])


def test_experiment_reports_are_consistent_with_predictions(reports):
    users = reports["predictions"].sort_values(
        ["predicted_ltv", "user_id"], ascending=[False, True]
    )
    assert get_reported_errors(
        reports["metrics"], "split", "test"
    ) == expected_errors_at_threshold(users, 0.007)
    assert reports["metrics"].clf_auc[0] == pytest.approx(
        reference_roc_auc(users.payer_probability, users.target > 0)
    )
    assert reports["metrics"].rmse[0] < 0.9 * users.target.std()
    gain = (users.target.cumsum() / users.target.sum()).to_numpy()
    np.testing.assert_allclose(
        reports["cumulative_gain"].sort_values("user_rank").cum_revenue, gain
    )
    np.testing.assert_allclose(
        reports["capture"].capture, gain[reports["capture"].top_users - 1]
    )


def test_threshold_sweep_reuses_experiment_scores(results, reports):
    sweep = results[modelling.fitted_threshold_sweep]
    assert len(sweep) == 12
    for gate in sweep.gate:
        threshold = 0 if gate == "none" else float(gate)
        assert get_reported_errors(sweep, "gate", gate) == expected_errors_at_threshold(
            reports["predictions"], threshold
        )


def test_scenarios_incrementally_build_final_feature_set(results, reports):
    scenarios = results[modelling.scenario_comparison]
    assert list(scenarios.sort_values("scenario").feature_count) == [27, 28, 29]
    assert scenarios.mae.is_monotonic_increasing
    assert get_reported_errors(
        scenarios, "scenario", "C_with_country_prior"
    ) == expected_errors_at_threshold(reports["predictions"], 0.05)


def test_each_target_variant_is_evaluated_against_its_own_labels_in_dollars(
    results, reports
):
    comparison = results[modelling.target_comparison]
    assert get_reported_errors(
        comparison, "target", "capped_99"
    ) == expected_errors_at_threshold(reports["predictions"], 0.007)
    capped, logged, raw = comparison.sort_values("target").itertuples()
    assert (
        raw.true_total_revenue
        > capped.true_total_revenue
        == pytest.approx(logged.true_total_revenue)
    )
    assert 0.5 < logged.revenue_ratio < capped.revenue_ratio


def test_calibration_moves_mean_probability_toward_payer_rate(results, reports):
    comparison = results[modelling.calibration_comparison]
    assert get_reported_errors(
        comparison, "method", "isotonic"
    ) == expected_errors_at_threshold(reports["predictions"], 0.007)
    methods = comparison.set_index("method")
    abs_bias = (methods.mean_probability - methods.payer_rate).abs()
    assert max(abs_bias["isotonic"], abs_bias["sigmoid"]) < abs_bias["none"] / 3
    assert methods.clf_auc["sigmoid"] == pytest.approx(methods.clf_auc["none"])


@pytest.mark.parametrize(
    "stage, curve_query, pick",
    [
        ("classifier", modelling.classifier_early_stopping, max),
        ("regressor", modelling.regressor_early_stopping, min),
    ],
)
def test_tuning_selects_depth_by_best_iteration_metric(
    results, stage, curve_query, pick
):
    tuning = results[modelling.tune_tree_settings]
    curve = results[curve_query]
    trials = tuning[tuning.stage == stage].set_index("max_depth")
    assert list(trials.index) == [4, 5, 6] and list(
        trials.val_metric[trials.is_best]
    ) == [pick(trials.val_metric)]
    assert list(curve.boost_round) == [1, 2] and set(curve.max_rounds) == {2}
    assert list(curve[curve.is_best].iloc[:, 1]) == pytest.approx(
        [trials.val_metric[4]]
    )


@pytest.mark.parametrize(
    "stage, query",
    [
        ("classifier", modelling.classifier_attributions),
        ("regressor", modelling.regressor_attributions),
    ],
)
def test_feature_importance_is_mean_absolute_attribution(results, stage, query):
    attributions = results[query]
    importance = results[modelling.feature_importance]
    expected = (
        attributions.contribution.abs()
        .groupby(attributions.feature)
        .mean()
        .sort_values(ascending=False, kind="stable")[:20]
    )
    ranked = importance[importance.stage == stage].sort_values("feature_rank")
    assert list(ranked.feature) == list(expected.index)
    np.testing.assert_allclose(ranked.mean_abs_contribution, expected)

    top_feature = attributions[attributions.feature == expected.index[0]]
    effect = (
        results[modelling.feature_effects]
        .set_index(["stage", "feature"])
        .loc[stage, expected.index[0]]
    )
    expected_stats = [
        top_feature.contribution.min(),
        top_feature.contribution.max(),
        top_feature.contribution.corr(top_feature.feature_value),
    ]
    assert list(effect) == pytest.approx([expected.iloc[0], *expected_stats])


def test_standalone_classifier_is_calibrated_on_validation_split(results):
    users = results[modelling.payer_classifier].sort_values("raw_score")
    val, test = (users[users.split == name] for name in ("val", "test"))
    assert users.payer_probability.is_monotonic_increasing
    assert val.payer_probability.mean() == pytest.approx(val.is_payer.mean())
    assert reference_roc_auc(test.raw_score, test.is_payer > 0) > 0.85


def test_standalone_regressor_beats_mean_baseline_on_holdout_payers(results):
    payers = results[modelling.revenue_regressor].query("target > 0")
    train = payers[payers.split == "train"]
    holdout = payers[payers.split != "train"]
    assert ((holdout.conditional_revenue - holdout.target) ** 2).mean() < (
        (train.target.mean() - holdout.target) ** 2
    ).mean()


@pytest.mark.parametrize(
    "query, output, kind",
    [
        (
            modelling.classifier_early_stopping,
            "best_classifier",
            GBTClassificationModel,
        ),
        (modelling.regressor_early_stopping, "best_regressor", GBTRegressionModel),
    ],
)
def test_early_stopping_saves_model_at_best_iteration(
    spark, medium_dir, results, query, output, kind
):
    (model_path,) = Path(inputs.output_path(spark, medium_dir, output)).iterdir()
    assert (
        kind.load(str(model_path)).getNumTrees
        == results[query].query("is_best").boost_round.item()
    )


def test_walk_forward_validation_does_not_leak_test_quarter(spark, small_dir):
    users = pd.read_parquet(f"{small_dir}/labelled_users.parquet")
    month = pd.to_datetime(users.first_event_date).dt.month
    label = users.first_year_revenue
    folds = modelling.walk_forward_validation(spark, small_dir, TINY_SETTINGS).collect()
    assert [fold.quarter_start.month for fold in folds] == [4, 7, 10]
    for fold in folds:
        start_month = fold.quarter_start.month
        train = month < start_month - 1
        val = month == start_month - 1
        test = month.between(start_month, start_month + 2)
        assert fold[1:4] == (train.sum(), val.sum(), test.sum())
        assert fold.cap == pytest.approx(label[train].quantile(0.99))
        assert fold.true_total_revenue == pytest.approx(
            label[test].clip(upper=fold.cap).sum()
        )

    # With labels zeroed from April onward, only the Q2 fold can be fitted, and its predictions must not change.
    zeroed_label = F.expr("if(month(first_event_date) < 4, first_year_revenue, 0)")
    (fold,) = run_walk_forward_validation(
        inputs.labelled_users(spark, small_dir).withColumn(label.name, zeroed_label),
        TINY_SETTINGS,
    ).collect()
    assert (fold.true_total_revenue, fold.pred_total_revenue) == (
        0,
        pytest.approx(folds[0].pred_total_revenue),
    )


def test_study_applies_selection_criteria_and_reports_selected_settings(
    spark, medium_dir, tmp_path
):
    result = run_study(
        spark,
        f"{medium_dir}/labelled_users.parquet",
        str(tmp_path),
        TINY_SETTINGS.with_tree_limit(1),
    )
    findings = result.findings.toArrow().to_pandas()

    def get_findings(step, metric):
        return findings[
            (findings.step == step) & (findings.metric == metric)
        ].set_index("candidate")

    scenarios = get_findings("features", "rmse")
    gates = get_findings("gate", "revenue_ratio")
    assert (
        scenarios.chosen.sum()
        == gates.chosen.sum()
        == get_findings("target", "nmae").chosen.sum()
        == 1
    )
    assert (
        scenarios.value[scenarios.chosen.astype(bool)].item() == scenarios.value.min()
    )
    gate = "none" if result.settings.gate is None else str(result.settings.gate)
    assert (
        gates.chosen[gate]
        and abs(gates.value[gate] - 1) == (gates.value - 1).abs().min()
    )
    assert get_findings("final_capture", "capture").value["20"] > 0.7
    assert len(get_findings("regressor_features", "mean_abs_contribution")) == 20
    assert (
        PRODUCTION_SETTINGS.updated(
            json.loads(pd.read_parquet(tmp_path / "settings").json.item())
        )
        == result.settings
    )
