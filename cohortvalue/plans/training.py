"""Training pipeline that fits and saves a model from a raw, labelled event log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.columns import PAYER_PROBABILITY, PREDICTION, TARGET, USER_ID
from cohortvalue.models.boosting import (
    CLASSIFIER,
    REGRESSOR,
    classifier_curve,
    regressor_curve,
)
from cohortvalue.models.bundle import ModelBundle, ValidationCurve
from cohortvalue.models.gaps import missing_feature_impact
from cohortvalue.models.hurdle import ValueEstimator, ValueModel
from cohortvalue.operators.features import user_features
from cohortvalue.operators.matrix import TrainingData, prepare_training
from cohortvalue.operators.scorecards import overall_metrics
from cohortvalue.operators.splits import SPLITS, TEST, VAL
from cohortvalue.session import run_concurrently
from cohortvalue.settings import PRODUCTION_SETTINGS, ModelSettings
from cohortvalue.sources.tables import read_event_log, create_local_df
from cohortvalue.sources.workspace import materialize, stage_table

logger = logging.getLogger(__name__)


def train(
    spark: SparkSession,
    log_path: str,
    model_path: str,
    settings: ModelSettings = PRODUCTION_SETTINGS,
) -> ModelBundle:
    """Build features, train and evaluate on a chronological split, and save the model with its metrics."""
    bundle = fit_bundle(_load_training_data(spark, log_path, settings), settings)
    bundle.save(spark, model_path)
    logger.info("Saved the model to %s with %s", model_path, bundle.metrics)
    return bundle


def fit_bundle(data: TrainingData, settings: ModelSettings) -> ModelBundle:
    """Fit a model and bundle it with its test metrics and per-iteration validation curves for both stages."""
    logger.info("Fitting on %s", data.sizes)
    model = ValueEstimator(settings).fit_prepared(data)
    val_size = data.sizes[VAL]

    def compute_stage_curve(
        stage: str, num_users: int, curve_fn: Callable
    ) -> tuple[str, ValidationCurve]:
        return stage, ValidationCurve(
            num_users, list(curve_fn(data, settings, getattr(model, stage)))
        )

    data = replace(data, rows=model.fills.completed(data.rows))
    metrics, *curves = run_concurrently(
        data.rows.sparkSession,
        [
            partial(held_out_metrics, model, data),
            partial(compute_stage_curve, CLASSIFIER, val_size.users, classifier_curve),
            partial(compute_stage_curve, REGRESSOR, val_size.payers, regressor_curve),
        ],
    )
    return ModelBundle(model, metrics, dict(curves))


def held_out_metrics(model: ValueModel, data: TrainingData) -> dict[str, float | None]:
    """Return the user count of each split and the test metrics, computed with the model's own country prior."""
    scored_df = materialize(
        model.transform(data.split(TEST)).select(
            USER_ID, TARGET, PAYER_PROBABILITY, PREDICTION
        )
    )
    return {
        f"{split}_users": data.sizes[split].users for split in SPLITS
    } | overall_metrics(scored_df, TARGET)


def measure_missing_features(
    spark: SparkSession, model_path: str, log_path: str
) -> DataFrame:
    """Measure the impact of each missing feature on a saved model, using the test split of its training log."""
    model = ModelBundle.load(spark, model_path).model
    data = _load_training_data(
        spark, log_path, replace(model.settings, country_prior=None)
    )
    return missing_feature_impact(model, data.split(TEST))


def _load_training_data(
    spark: SparkSession, log_path: str, settings: ModelSettings
) -> TrainingData:
    raw_df = read_event_log(spark, log_path, labelled=True)
    return prepare_training(
        stage_table(user_features(raw_df, labelled=True, spec=settings.spec), "users"),
        settings,
    )


def build_curves_table(
    spark: SparkSession, curves: Mapping[str, ValidationCurve]
) -> DataFrame:
    """Return the validation curves as a DataFrame with one row per stage and boosting round."""
    rows = (
        {
            "stage": stage,
            "boost_round": boost_round,
            "trees": len(curve.metrics),
            "val_users": curve.users,
            "val_metric": metric,
        }
        for stage, curve in curves.items()
        for boost_round, metric in enumerate(curve.metrics, start=1)
    )
    return create_local_df(
        spark,
        rows,
        "stage string, boost_round int, trees int, val_users long, val_metric double",
    )


def build_metrics_table(
    spark: SparkSession, metrics: Mapping[str, float | None]
) -> DataFrame:
    """Return the metrics as a single-row DataFrame, with counts as bigint and all other values as double."""
    schema = ", ".join(
        f"{name} {'long' if isinstance(value, int) else 'double'}"
        for name, value in metrics.items()
    )
    return create_local_df(spark, [metrics], schema)
