"""Batch scoring job: apply a saved model to new users and write the user and cohort prediction tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortvalue.columns import (
    COHORT_PREDICTION,
    COUNTRY,
    LABEL,
    PAYER_PROBABILITY,
    PREDICTION,
    SCORE_COLUMNS,
    SIGNUP_DATE,
    USER_ID,
)
from cohortvalue.models.attribution import attributions
from cohortvalue.models.boosting import CLASSIFIER, REGRESSOR
from cohortvalue.models.bundle import ModelBundle
from cohortvalue.operators.cohorts import cohort_forecast
from cohortvalue.operators.features import user_features
from cohortvalue.operators.labels import USABLE, attach_labels
from cohortvalue.operators.scorecards import overall_metrics
from cohortvalue.session import run_concurrently
from cohortvalue.sources.schemas import LABEL_REPORTS_SCHEMA
from cohortvalue.sources.tables import (
    read_event_log,
    read_table,
    read_users,
    write_table,
)
from cohortvalue.sources.workspace import materialize

USER_TABLE = "user_predictions"
COHORT_TABLE = "cohort_predictions"


@dataclass(frozen=True)
class ScoringResult:
    """The scores of one run, including both stages' outputs, and the user and cohort tables written from them."""

    scores: DataFrame
    users: DataFrame
    cohorts: DataFrame


def write_user_predictions(
    scored: DataFrame, path: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Write each user's predicted value, preceded by any ``extra_columns``, and return the written table."""
    return write_table(
        scored.select(USER_ID, COUNTRY, SIGNUP_DATE, *extra_columns, PREDICTION), path
    )


def write_cohort_predictions(scored: DataFrame, path: str) -> DataFrame:
    """Write the mean predicted value per signup date and return the written table."""
    return write_table(
        cohort_forecast(scored).select(SIGNUP_DATE, COHORT_PREDICTION), path
    )


def scored_users(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    *,
    raw_events: bool,
    as_of: date | None = None,
) -> DataFrame:
    """Score the users in a raw event log or feature table using the saved model's features and gate threshold."""
    model = ModelBundle.load(spark, model_path).model
    if not raw_events:
        return model.transform(
            read_users(spark, input_path, labelled=False, settings=model.settings)
        )
    raw_df = read_event_log(spark, input_path, labelled=False)
    return model.transform(
        user_features(raw_df, labelled=False, spec=model.settings.spec, as_of=as_of)
    )


def score(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_dir: str,
    *,
    raw_events: bool,
    extra_columns: Sequence[str] = (),
    as_of: date | None = None,
) -> ScoringResult:
    """Score raw events or precomputed features, materializing the scores before overwriting the two output tables."""
    scored = scored_users(
        spark, model_path, input_path, raw_events=raw_events, as_of=as_of
    )
    scores = materialize(
        scored.select(*dict.fromkeys([*SCORE_COLUMNS, *extra_columns]))
    )
    write_jobs = [
        partial(
            write_user_predictions, scores, f"{output_dir}/{USER_TABLE}", extra_columns
        ),
        partial(write_cohort_predictions, scores, f"{output_dir}/{COHORT_TABLE}"),
    ]
    return ScoringResult(scores, *run_concurrently(spark, write_jobs))


def explain_predictions(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Write each input row's SHAP values for both stages of a saved model, and return the written table."""
    model = ModelBundle.load(spark, model_path).model
    users = model.with_inputs(
        read_users(spark, input_path, labelled=False, settings=model.settings)
    )

    def explain_stage(stage: str) -> DataFrame:
        stage_df = users.withColumn("stage", F.lit(stage))
        return attributions(
            getattr(model, stage),
            stage_df,
            model.settings.inputs,
            [USER_ID, COUNTRY, "stage"],
        )

    classifier_shap, regressor_shap = run_concurrently(
        spark, [partial(explain_stage, stage) for stage in (CLASSIFIER, REGRESSOR)]
    )
    return write_table(classifier_shap.union(regressor_shap), output_path)


def run_backtest(
    spark: SparkSession, model_path: str, log_path: str, reports_path: str
) -> dict[str, float | None]:
    """Score a log's users and evaluate the predictions against the settled, uncapped labels from billing reports."""
    scored = scored_users(spark, model_path, log_path, raw_events=True).select(
        USER_ID, PAYER_PROBABILITY, PREDICTION
    )
    labelled_scores = materialize(
        attach_labels(scored, read_table(spark, reports_path, LABEL_REPORTS_SCHEMA))
    )
    counts_df = labelled_scores.agg(
        F.count("*").alias("scored_users"), F.count_if(USABLE).alias("evaluated_users")
    )
    user_counts, metrics = run_concurrently(
        spark,
        [
            counts_df.first,
            partial(overall_metrics, labelled_scores.filter(USABLE), LABEL, ()),
        ],
    )
    return user_counts.asDict() | metrics
