"""Readers for the input tables in a data directory, plus path and settings helpers shared by the queries.

``app_events``      raw, labelled event log
``scoring_events``  raw, unlabelled event log for newer users
``settled_labels``  billing reports that arrive later for those newer users
``labelled_users``  precomputed feature table with labels
``ready_users``     feature table supplied for scoring
``model_scores``    per-stage scores from an external model, with labels where known
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortvalue.columns import CONDITIONAL_REVENUE, LABEL, PAYER_PROBABILITY
from cohortvalue.functions.numeric import is_not_missing
from cohortvalue.functions.value import conditional_revenue
from cohortvalue.models.hurdle import with_prediction
from cohortvalue.settings import DEFAULT_GATE, ModelSettings
from cohortvalue.sources import files, schemas
from cohortvalue.sources.tables import read_table, read_users
from cohortvalue.sources.workspace import get_output_dir

PAYER_SCORE = "payer_score"
MAX_TREES_ENV_VAR = "COHORTVALUE_MAX_TREES"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the persistent path for a data directory's named output. It is stable across Spark applications."""
    qualified_dir = files.qualify_path(spark, data_dir)
    return f"{get_output_dir(spark)}/{hashlib.sha256(qualified_dir.encode()).hexdigest()[:12]}/{name}"


def apply_tree_limit(settings: ModelSettings) -> ModelSettings:
    """Limit the trees per ensemble to ``COHORTVALUE_MAX_TREES`` if it is set. Intended for trial runs."""
    max_trees = os.environ.get(MAX_TREES_ENV_VAR)
    return settings.with_tree_limit(int(max_trees)) if max_trees else settings


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, "app_events"), schemas.LABELLED_EVENTS_SCHEMA
    )


def scoring_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, "scoring_events"), schemas.UNLABELLED_EVENTS_SCHEMA
    )


def settled_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, "settled_labels"), schemas.LABEL_REPORTS_SCHEMA
    )


def labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_users(spark, table_path(data_dir, "labelled_users"), labelled=True)


def ready_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_users(spark, table_path(data_dir, "ready_users"), labelled=False)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, "model_scores"), schemas.STAGE_SCORES_SCHEMA
    )


def as_predictions(
    scores: DataFrame, *, log: bool = False, gate: float | None = DEFAULT_GATE
) -> DataFrame:
    """Combine an external model's stage scores into hurdle predictions. ``log`` selects its log-scale regressor."""
    revenue = conditional_revenue(
        F.col("log_revenue_score" if log else "revenue_score"), log
    )
    stage_scores = scores.withColumns(
        {PAYER_PROBABILITY: F.col(PAYER_SCORE), CONDITIONAL_REVENUE: revenue}
    )
    return with_prediction(stage_scores, gate)


def filter_known_labels(df: DataFrame) -> DataFrame:
    return df.filter(is_not_missing(F.col(LABEL)))


def load_labelled_predictions(
    spark: SparkSession, data_dir: str, *, log: bool = False
) -> DataFrame:
    """Load the external model's predictions for users whose first-year revenue is known."""
    return as_predictions(filter_known_labels(model_scores(spark, data_dir)), log=log)
