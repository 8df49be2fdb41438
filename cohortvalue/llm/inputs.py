"""Read the tables in a corpus directory and train classifiers on its labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortvalue.llm.classifiers import (
    QUALITY_SETTINGS,
    TOXICITY_SETTINGS,
    TextClassifier,
)
from cohortvalue.llm.corpus import in_fold
from cohortvalue.llm.subwords import SubwordSettings

# (fold held out from training, number of folds) for each classifier.
TOXICITY_FOLD = (2, 4)
QUALITY_FOLD = (0, 5)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_toxicity_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    return _fit_classifier(spark, data_dir, "toxic", TOXICITY_FOLD, TOXICITY_SETTINGS)


def quality_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    return _fit_classifier(spark, data_dir, "quality", QUALITY_FOLD, QUALITY_SETTINGS)


def _fit_classifier(
    spark: SparkSession,
    data_dir: str,
    label_col: str,
    holdout_fold: tuple[int, int],
    settings: SubwordSettings,
) -> TextClassifier:
    train_labels = table(spark, data_dir, "labels").filter(~in_fold(*holdout_fold))
    return TextClassifier.fit(
        table(spark, data_dir, "documents"), train_labels, label_col, settings
    )
