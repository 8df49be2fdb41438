"""Queries that train the production model and use the saved model bundle.

``model_path`` is the bundle location. It defaults to the data directory's bundle, which persists across Spark
applications and is trained on first use if missing. An explicitly specified bundle must already exist to be loaded.
"""

import logging
import threading

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.models.bundle import ModelBundle, get_latest_version
from cohortvalue.operators.cohorts import cohort_forecast
from cohortvalue.plans import retraining, scoring, training
from cohortvalue.queries.inputs import output_path, table_path, apply_tree_limit
from cohortvalue.settings import PRODUCTION_SETTINGS, ModelSettings
from cohortvalue.sources import files

BACKTEST_METRICS = (
    "scored_users",
    "evaluated_users",
    "payer_rate",
    "true_total_revenue",
    "pred_total_revenue",
    "revenue_ratio",
    "mae",
    "rmse",
    "clf_auc",
    "clf_prauc",
)

logger = logging.getLogger(__name__)
_initial_training_lock = threading.Lock()


def _default_model_path(spark: SparkSession, data_dir: str) -> str:
    """Return the default model path for a data directory. It changes whenever the training event log is rewritten."""
    return output_path(
        spark,
        data_dir,
        f"models/{files.revision(spark, table_path(data_dir, 'app_events'))}",
    )


def train_value_model(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    model_path: str | None = None,
) -> DataFrame:
    """Train the two-stage model from the raw event log, save it, and return split sizes and test metrics."""
    events_path = table_path(data_dir, "app_events")
    model_path = model_path or _default_model_path(spark, data_dir)
    return training.build_metrics_table(
        spark,
        training.train(
            spark, events_path, model_path, apply_tree_limit(settings)
        ).metrics,
    )


def resolve_model_path(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> str:
    """Return ``model_path`` if given; otherwise return the default path, training a model first if none exists."""
    path = model_path or _default_model_path(spark, data_dir)
    with _initial_training_lock:
        if model_path is None and get_latest_version(spark, path) is None:
            logger.warning(
                "There is no saved model in %s yet, so one is trained first", path
            )
            train_value_model(spark, data_dir)
    return path


def _score(
    spark: SparkSession,
    data_dir: str,
    table: str,
    model_path: str | None,
    output: str,
    *,
    raw_events: bool,
) -> scoring.ScoringResult:
    bundle_path = resolve_model_path(spark, data_dir, model_path)
    input_path = table_path(data_dir, table)
    return scoring.score(spark, bundle_path, input_path, output, raw_events=raw_events)


def score_raw_events(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict first-year LTV for new users from their raw events, and write the user and cohort tables."""
    output = output or output_path(spark, data_dir, "event_scores")
    return _score(
        spark, data_dir, "scoring_events", model_path, output, raw_events=True
    ).scores


def score_ready_features(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Predict first-year LTV for every row of a supplied feature table, and write the user and cohort tables."""
    output = output or output_path(spark, data_dir, "feature_scores")
    return _score(
        spark, data_dir, "ready_users", model_path, output, raw_events=False
    ).scores


def forecast_cohort_value(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score new users and aggregate the written user table into the size and mean predicted LTV of each signup cohort."""
    output = output or output_path(spark, data_dir, "cohort_forecast")
    return cohort_forecast(
        _score(
            spark, data_dir, "scoring_events", model_path, output, raw_events=True
        ).users
    )


def backtest_saved_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute the saved model's error and payer ranking metrics against the actual revenue of newer users."""
    events_path = table_path(data_dir, "scoring_events")
    labels_path = table_path(data_dir, "settled_labels")
    metrics = scoring.run_backtest(
        spark, resolve_model_path(spark, data_dir, model_path), events_path, labels_path
    )
    return training.build_metrics_table(spark, metrics).select(*BACKTEST_METRICS)


def explain_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write feature attributions for both stages for each row of the supplied feature table."""
    bundle_path = resolve_model_path(spark, data_dir, model_path)
    users_path = table_path(data_dir, "ready_users")
    return scoring.explain_predictions(
        spark,
        bundle_path,
        users_path,
        output or output_path(spark, data_dir, "contributions"),
    )


def saved_validation_curves(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Load the bundle's validation curves: classifier ROC AUC and regressor RMSE per boosting iteration."""
    return training.build_curves_table(
        spark,
        ModelBundle.load_curves(spark, resolve_model_path(spark, data_dir, model_path)),
    )


def missing_feature_impact(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Measure how the saved model's test metrics degrade when each feature is missing and when it is zero-filled."""
    bundle_path = resolve_model_path(spark, data_dir, model_path)
    return training.measure_missing_features(
        spark, bundle_path, table_path(data_dir, "app_events")
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train a candidate on newer users' settled labels, compare it with the saved model and publish the better one."""
    events_path = table_path(data_dir, "scoring_events")
    labels_path = table_path(data_dir, "settled_labels")
    bundle_path = resolve_model_path(spark, data_dir, model_path)
    output = output or output_path(spark, data_dir, "retraining")
    return retraining.retrain_and_promote(
        spark, events_path, labels_path, bundle_path, output
    )
