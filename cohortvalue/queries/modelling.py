"""Queries that fit, explain and compare models on the stored feature table.

Each query accepts optional ``settings``. By default, ensembles train to their full tree count unless they stop early.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.columns import (
    CONDITIONAL_REVENUE,
    IS_PAYER,
    PAYER_PROBABILITY,
    RAW_SCORE,
    SPLIT,
    TARGET,
    USER_ID,
)
from cohortvalue.models import hurdle
from cohortvalue.models.attribution import attributions, top_features
from cohortvalue.models.boosting import fit_classifier, fit_regressor
from cohortvalue.operators.gates import (
    COARSE_GATES,
    FINE_GATES,
    SWEEP_METRICS,
    sweep_gates,
)
from cohortvalue.operators.matrix import prepare_training
from cohortvalue.operators.splits import SPLITS, TEST, VAL
from cohortvalue.plans import experiments
from cohortvalue.plans.experiments import Experiment
from cohortvalue.plans.retraining import run_walk_forward_validation
from cohortvalue.plans.study import run_study
from cohortvalue.queries.inputs import (
    labelled_users,
    output_path,
    table_path,
    apply_tree_limit,
)
from cohortvalue.settings import EXPERIMENT_SETTINGS, PRODUCTION_SETTINGS, ModelSettings
from cohortvalue.sources.files import new_version_path


def payer_classifier(
    spark: SparkSession, data_dir: str, settings: ModelSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Fit only the production classifier and return each user's raw and calibrated payer probability."""
    data = prepare_training(labelled_users(spark, data_dir), settings)
    data.require(users=SPLITS)
    classifier = fit_classifier(data, apply_tree_limit(settings)).model
    calibrator = hurdle.calibrate(data, classifier, settings)
    scored_df = calibrator.transform(
        hurdle.with_raw_score(data.rows, classifier, settings)
    )
    return scored_df.select(USER_ID, SPLIT, IS_PAYER, RAW_SCORE, PAYER_PROBABILITY)


def revenue_regressor(
    spark: SparkSession, data_dir: str, settings: ModelSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Fit only the production regressor, on payers, and predict each user's revenue conditional on paying."""
    data = prepare_training(labelled_users(spark, data_dir), settings)
    regressor = fit_regressor(data, apply_tree_limit(settings)).model
    scored_df = hurdle.with_conditional_revenue(data.rows, regressor, settings)
    return scored_df.select(USER_ID, SPLIT, TARGET, CONDITIONAL_REVENUE)


def hurdle_experiment(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = EXPERIMENT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Fit the final experiment model, write its metrics, revenue capture and gain curve, and return test predictions."""
    users_path = table_path(data_dir, "labelled_users")
    output = output or output_path(spark, data_dir, "experiment")
    return experiments.run_experiment(
        spark, users_path, output, apply_tree_limit(settings)
    )


def classifier_early_stopping(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = EXPERIMENT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Return the classifier's validation ROC AUC per boosting iteration and save the best model as a new version."""
    settings = apply_tree_limit(settings)
    fit_result = fit_classifier(
        prepare_training(labelled_users(spark, data_dir), settings), settings
    )
    fit_result.model.save(
        new_version_path(output or output_path(spark, data_dir, "best_classifier"))
    )
    return experiments.build_learning_curve(
        spark, fit_result, "val_auc", settings.classifier.trees
    )


def regressor_early_stopping(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = EXPERIMENT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Return the regressor's RMSE on validation payers per boosting iteration and save the best model as a new version."""
    settings = apply_tree_limit(settings)
    fit_result = fit_regressor(
        prepare_training(labelled_users(spark, data_dir), settings), settings
    )
    fit_result.model.save(
        new_version_path(output or output_path(spark, data_dir, "best_regressor"))
    )
    return experiments.build_learning_curve(
        spark, fit_result, "val_rmse", settings.regressor.trees
    )


def classifier_attributions(
    spark: SparkSession, data_dir: str, settings: ModelSettings = EXPERIMENT_SETTINGS
) -> DataFrame:
    """Return each feature's contribution to the log-odds of paying for every validation user."""
    data = prepare_training(labelled_users(spark, data_dir), settings)
    return attributions(
        fit_classifier(data, apply_tree_limit(settings)).model,
        data.split(VAL),
        settings.inputs,
    )


def regressor_attributions(
    spark: SparkSession, data_dir: str, settings: ModelSettings = EXPERIMENT_SETTINGS
) -> DataFrame:
    """Return each feature's contribution to predicted revenue, in dollars, for every validation payer."""
    data = prepare_training(labelled_users(spark, data_dir), settings)
    return attributions(
        fit_regressor(data, apply_tree_limit(settings)).model,
        data.payers(VAL),
        settings.inputs,
    )


def _compute_attribution_summaries(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> dict[str, DataFrame]:
    uncalibrated_settings = replace(apply_tree_limit(settings), calibration="none")
    return Experiment.fit(
        labelled_users(spark, data_dir), uncalibrated_settings
    ).attribution_summaries()


def feature_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = EXPERIMENT_SETTINGS
) -> DataFrame:
    """Return the 20 most important features for each stage: the payer classifier and the revenue regressor."""
    summaries = _compute_attribution_summaries(spark, data_dir, settings)
    return experiments.union_with_source_column(
        {stage: top_features(summary) for stage, summary in summaries.items()}, "stage"
    )


def feature_effects(
    spark: SparkSession, data_dir: str, settings: ModelSettings = EXPERIMENT_SETTINGS
) -> DataFrame:
    """Return the attribution range and direction of effect of every feature in both stages."""
    return experiments.union_with_source_column(
        _compute_attribution_summaries(spark, data_dir, settings), "stage"
    )


def tune_tree_settings(
    spark: SparkSession, data_dir: str, settings: ModelSettings = EXPERIMENT_SETTINGS
) -> DataFrame:
    """Evaluate both stages on the validation split at maximum tree depths 4, 5 and 6."""
    return experiments.tune_trees(
        labelled_users(spark, data_dir), apply_tree_limit(settings)
    )


def scenario_comparison(
    spark: SparkSession, data_dir: str, settings: ModelSettings = EXPERIMENT_SETTINGS
) -> DataFrame:
    """Compare test metrics on three nested feature sets to measure the gain from early revenue and the country prior."""
    scenarios = experiments.build_feature_scenarios(apply_tree_limit(settings))
    return experiments.compare_scenarios(labelled_users(spark, data_dir), scenarios)


def target_comparison(
    spark: SparkSession, data_dir: str, settings: ModelSettings = EXPERIMENT_SETTINGS
) -> DataFrame:
    """Compare test metrics, in dollars, for models trained on raw, capped and log-transformed capped revenue."""
    variants = experiments.build_target_variants(apply_tree_limit(settings))
    return experiments.compare_targets(labelled_users(spark, data_dir), variants)


def calibration_comparison(
    spark: SparkSession, data_dir: str, settings: ModelSettings = EXPERIMENT_SETTINGS
) -> DataFrame:
    """Compare test metrics for one fitted model with no calibration, isotonic calibration and sigmoid calibration."""
    return experiments.compare_calibrations(
        labelled_users(spark, data_dir), apply_tree_limit(settings)
    )


def fitted_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: ModelSettings = EXPERIMENT_SETTINGS
) -> DataFrame:
    """Fit one model and evaluate its test scores over the coarse and fine grids of payer probability thresholds."""
    scores = Experiment.fit(
        labelled_users(spark, data_dir), apply_tree_limit(settings)
    ).scores(TEST)
    sweep_df = sweep_gates(
        scores,
        TARGET,
        (*COARSE_GATES, *FINE_GATES),
        ("users", "true_total_revenue", *SWEEP_METRICS),
    )
    renamed_df = sweep_df.withColumnRenamed("users", "test_users")
    return renamed_df.select(
        "gate", "test_users", "true_total_revenue", "gated_users", *SWEEP_METRICS
    )


def model_selection_study(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = EXPERIMENT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Select features, threshold and target, explain both stages and evaluate the final model. Results are in long format."""
    users_path = table_path(data_dir, "labelled_users")
    output = output or output_path(spark, data_dir, "study")
    return run_study(spark, users_path, output, apply_tree_limit(settings)).findings


def walk_forward_validation(
    spark: SparkSession, data_dir: str, settings: ModelSettings = EXPERIMENT_SETTINGS
) -> DataFrame:
    """Evaluate each quarter with a model fitted only on earlier signups, to check performance over time."""
    return run_walk_forward_validation(
        labelled_users(spark, data_dir), apply_tree_limit(settings)
    )
