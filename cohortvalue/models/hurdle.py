"""Two-stage hurdle model. Most users never pay, so value is payer probability times conditional revenue."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import (
    CONDITIONAL_REVENUE,
    LABEL,
    PAYER_PROBABILITY,
    PREDICTION,
    RAW_SCORE,
)
from cohortvalue.functions.value import conditional_revenue, expected_value
from cohortvalue.models.boosting import fit_classifier, fit_regressor, required_splits
from cohortvalue.models.calibration import fit_calibrator
from cohortvalue.models.fills import ImputationValues
from cohortvalue.models.vectors import FEATURES_COL, INPUTS_COL, feature_vector
from cohortvalue.operators.matrix import TrainingData, prepare_scoring, prepare_training
from cohortvalue.operators.priors import CountryPrior
from cohortvalue.operators.splits import SPLITS, TRAIN, VAL
from cohortvalue.session import run_concurrently
from cohortvalue.settings import PRODUCTION_SETTINGS, ModelSettings


def with_raw_score(
    df: DataFrame, classifier: Model, settings: ModelSettings
) -> DataFrame:
    """Add the classifier's uncalibrated payer probability. ``df`` must contain the model inputs."""
    classified_df = classifier.transform(_with_feature_vector(df, settings))
    return classified_df.select(
        *df.columns, vector_to_array(classifier.getProbabilityCol())[1].alias(RAW_SCORE)
    )


def with_conditional_revenue(
    df: DataFrame, regressor: Model, settings: ModelSettings
) -> DataFrame:
    """Add each user's predicted revenue in dollars, conditional on paying. ``df`` must contain the model inputs."""
    revenue = conditional_revenue(
        F.col(regressor.getPredictionCol()), settings.target.log
    )
    return regressor.transform(_with_feature_vector(df, settings)).select(
        *df.columns, revenue.alias(CONDITIONAL_REVENUE)
    )


def _with_feature_vector(df: DataFrame, settings: ModelSettings) -> DataFrame:
    return (
        df
        if FEATURES_COL in df.columns
        else df.select("*", feature_vector(settings.inputs))
    )


def with_prediction(scores_df: DataFrame, gate: float | None) -> DataFrame:
    """Combine the two stages' outputs into ``predicted_ltv``."""
    return scores_df.withColumn(
        PREDICTION,
        expected_value(F.col(PAYER_PROBABILITY), F.col(CONDITIONAL_REVENUE), gate),
    )


def calibrate(
    data: TrainingData, classifier: Model, settings: ModelSettings
) -> Transformer:
    """Fit the calibrator on the validation split. Class weights inflate the classifier's raw probabilities."""
    scored_df = with_raw_score(data.split(VAL), classifier, settings)
    return fit_calibrator(
        scored_df, RAW_SCORE, LABEL, PAYER_PROBABILITY, settings.calibration
    )


class ValueModel(Model):
    """Adds ``payer_probability``, ``conditional_revenue`` and ``predicted_ltv`` to every row of a feature table.

    Scoring runs in the JVM and needs no shuffle as long as the country prior is small enough to broadcast.
    """

    def __init__(
        self,
        settings: ModelSettings,
        fills: ImputationValues,
        prior: CountryPrior | None,
        classifier: Model,
        calibrator: Transformer,
        regressor: Model,
    ) -> None:
        super().__init__()
        self.settings = settings
        self.fills = fills
        self.prior = prior
        self.classifier = classifier
        self.calibrator = calibrator
        self.regressor = regressor

    def adjusted(
        self, calibrator: Transformer | None = None, **overrides: object
    ) -> ValueModel:
        """Return a copy with a different calibrator or with setting overrides that need no refit, such as ``gate``."""
        settings = replace(self.settings, **overrides)
        calibrator = calibrator or self.calibrator
        return ValueModel(
            settings,
            self.fills,
            self.prior,
            self.classifier,
            calibrator,
            self.regressor,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = dataset.drop(RAW_SCORE, PAYER_PROBABILITY, CONDITIONAL_REVENUE, PREDICTION)
        return self.score_inputs(self.with_inputs(df))

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Validate a feature table, then add the country prior and the imputed model input array."""
        prepared_df = prepare_scoring(df, self.settings.stored_features, self.prior)
        return self.fills.with_inputs(prepared_df, self.settings.inputs)

    def score_prepared(self, df: DataFrame) -> DataFrame:
        """Score rows that already include the country prior, such as those of ``TrainingData``."""
        return self.score_inputs(self.fills.with_inputs(df, self.settings.inputs))

    def score_inputs(self, df: DataFrame) -> DataFrame:
        """Score the output of ``with_inputs``."""
        vectors_df = df.select(
            "*", feature_vector(self.settings.inputs, F.col(INPUTS_COL))
        ).drop(INPUTS_COL)
        raw_scores_df = with_raw_score(vectors_df, self.classifier, self.settings)
        scores_df = with_conditional_revenue(
            self.calibrator.transform(raw_scores_df), self.regressor, self.settings
        )
        return with_prediction(scores_df.drop(FEATURES_COL), self.settings.gate)


class ValueEstimator(Estimator):
    """Fits a ``ValueModel`` on a stored, labelled feature table.

    The trees are fitted on the training split and the calibrator on the validation split. Pass ``classifier`` or
    ``regressor`` to replace the boosted trees with other Spark ML estimators.
    """

    def __init__(
        self,
        settings: ModelSettings = PRODUCTION_SETTINGS,
        classifier: Estimator | None = None,
        regressor: Estimator | None = None,
    ) -> None:
        super().__init__()
        self.settings = settings
        self.classifier = classifier
        self.regressor = regressor

    def _fit(self, dataset: DataFrame) -> ValueModel:
        return self.fit_prepared(prepare_training(dataset, self.settings))

    def fit_prepared(
        self, data: TrainingData, fills: ImputationValues | None = None
    ) -> ValueModel:
        """Fit on data that is already split. The two stages are independent and are trained concurrently.

        Pass ``fills`` to reuse imputation values fitted on the same training users and features.
        """
        settings = self.settings
        classifier_splits = required_splits(settings.classifier, self.classifier)
        regressor_splits = required_splits(settings.regressor, self.regressor)
        data.require(
            users=SPLITS,
            payers=sorted({*classifier_splits, *regressor_splits}),
            others=classifier_splits,
        )
        fills = fills or ImputationValues.fit(data.split(TRAIN), settings)
        data = replace(data, rows=fills.completed(data.rows))

        def fit_calibrated_classifier() -> tuple[Model, Transformer]:
            classifier = fit_classifier(data, settings, self.classifier).model
            return classifier, calibrate(data, classifier, settings)

        (classifier, calibrator), regressor_fit = run_concurrently(
            data.rows.sparkSession,
            [
                fit_calibrated_classifier,
                partial(fit_regressor, data, settings, self.regressor),
            ],
        )
        prior = data.prior if settings.country_prior else None
        return ValueModel(
            settings, fills, prior, classifier, calibrator, regressor_fit.model
        )
