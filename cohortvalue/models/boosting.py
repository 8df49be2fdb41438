"""Train the two boosted-tree stages: a payer classifier and a revenue regressor for payers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortvalue.columns import CLASS_WEIGHT, IS_PAYER, TARGET
from cohortvalue.models.curves import auc_by_round, rmse_by_round
from cohortvalue.models.histograms import fit_boosted
from cohortvalue.models.memory import reserve_training_memory
from cohortvalue.models.trees import BoostedTrees, Booster, truncate_ensemble
from cohortvalue.models.vectors import (
    FEATURES_COL,
    LABEL_COL,
    WEIGHT_COL,
    feature_vector,
    training_set,
)
from cohortvalue.operators.matrix import TrainingData
from cohortvalue.operators.splits import TRAIN, VAL
from cohortvalue.settings import ModelSettings, TreeSettings

CLASSIFIER, REGRESSOR = "classifier", "regressor"
# With early stopping, the first fit trains 2 * patience trees, and each refit multiplies the count by this factor.
GROWTH = 3
# At or above this many training rows, Spark ML's scan cost exceeds the startup overhead of Python tasks.
MIN_ROWS_FOR_BLOCKS = 200_000


@dataclass(frozen=True)
class FittedStage:
    """A fitted stage. With early stopping, it holds the validation curve and the model truncated to the best round."""

    model: Model
    curve: tuple[float, ...] = ()
    best_round: int | None = None

    @property
    def best_metric(self) -> float:
        return self.curve[self.best_round - 1]


def required_splits(trees: TreeSettings, estimator: Estimator | None) -> list[str]:
    """Return the splits needed to fit a stage. Only boosted trees with early stopping use the validation split."""
    return [TRAIN, VAL] if estimator is None and trees.patience else [TRAIN]


def classifier_set(data: TrainingData, settings: ModelSettings) -> DataFrame:
    """Build the classifier's class-weighted training set."""
    num_users = data.sizes[TRAIN].users
    return training_set(
        data.split(TRAIN),
        settings.inputs,
        F.col(IS_PAYER),
        F.col(CLASS_WEIGHT),
        num_users,
    )


def regressor_set(data: TrainingData, settings: ModelSettings) -> DataFrame:
    """Build the regressor's training set from payers and their revenue target."""
    return training_set(
        data.payers(TRAIN),
        settings.inputs,
        _revenue_target(settings),
        F.lit(1.0),
        data.sizes[TRAIN].payers,
    )


def fit_classifier(
    data: TrainingData,
    settings: ModelSettings,
    estimator: Estimator | None = None,
    train: DataFrame | None = None,
) -> FittedStage:
    """Fit the payer classifier on class-weighted training users. Early stopping monitors validation ROC AUC.

    ``estimator`` replaces the boosted trees with any probabilistic Spark ML classifier that supports sample weights.
    ``train`` is a precomputed ``classifier_set`` for the same users and features.
    """
    trees = settings.classifier
    splits = required_splits(trees, estimator)
    data.require(payers=splits, others=splits)
    train = classifier_set(data, settings) if train is None else train
    fit_fn = _fit if estimator else _fit_trees
    estimator = _with_training_columns(
        estimator or GBTClassifier(**_tree_params(trees))
    )
    fit = partial(
        fit_fn, estimator, train, data.sizes[TRAIN].users, len(settings.inputs)
    )
    if VAL not in splits:
        return FittedStage(fit())
    evaluate = partial(classifier_curve, data, settings)
    return _fit_with_early_stopping(
        train.sparkSession, fit, trees, evaluate, higher_is_better=True
    )


def fit_regressor(
    data: TrainingData,
    settings: ModelSettings,
    estimator: Estimator | None = None,
    train: DataFrame | None = None,
) -> FittedStage:
    """Fit the regressor on training payers with squared error loss. Early stopping monitors RMSE on validation payers.

    ``estimator`` replaces the boosted trees with any Spark ML regressor that supports sample weights.
    ``train`` is a precomputed ``regressor_set`` for the same users, features and target.
    """
    trees = settings.regressor
    splits = required_splits(trees, estimator)
    data.require(payers=splits)
    train = regressor_set(data, settings) if train is None else train
    fit_fn = _fit if estimator else _fit_trees
    estimator = _with_training_columns(estimator or GBTRegressor(**_tree_params(trees)))
    fit = partial(
        fit_fn, estimator, train, data.sizes[TRAIN].payers, len(settings.inputs)
    )
    if VAL not in splits:
        return FittedStage(fit())
    evaluate = partial(regressor_curve, data, settings)
    return _fit_with_early_stopping(
        train.sparkSession, fit, trees, evaluate, higher_is_better=False
    )


def classifier_curve(
    data: TrainingData, settings: ModelSettings, model: BoostedTrees, skip: int = 0
) -> Iterable[float | None]:
    """Return the unweighted validation ROC AUC for each boosting round after the first ``skip``."""
    if not data.sizes[VAL].users:
        return [None] * (model.getNumTrees - skip)
    return auc_by_round(model, skip, data.split(VAL), settings.inputs)


def regressor_curve(
    data: TrainingData, settings: ModelSettings, model: BoostedTrees, skip: int = 0
) -> Iterable[float | None]:
    """Return the RMSE on validation payers, on the training label's scale, for each round after the first ``skip``."""
    if not data.sizes[VAL].payers:
        return [None] * (model.getNumTrees - skip)
    payers = data.payers(VAL).select(
        feature_vector(settings.inputs), _revenue_target(settings).alias(LABEL_COL)
    )
    return rmse_by_round(model, skip, payers)


def _revenue_target(settings: ModelSettings) -> Column:
    return F.log1p(TARGET) if settings.target.log else F.col(TARGET)


def _tree_params(trees: TreeSettings) -> dict:
    return {
        "maxIter": trees.trees,
        "maxDepth": trees.max_depth,
        "stepSize": trees.learning_rate,
        "subsamplingRate": trees.row_sample,
        "featureSubsetStrategy": str(float(trees.column_sample)),
        "minInstancesPerNode": trees.min_rows_per_leaf,
        "maxBins": trees.max_bins,
        "seed": trees.seed,
    }


def _with_training_columns(estimator: Estimator) -> Estimator:
    return estimator.copy(
        {
            estimator.featuresCol: FEATURES_COL,
            estimator.labelCol: LABEL_COL,
            estimator.weightCol: WEIGHT_COL,
        }
    )


def _fit(
    estimator: Estimator,
    train: DataFrame,
    rows: int,
    features: int,
    trees: int | None = None,
) -> Model:
    with reserve_training_memory(train.sparkSession, rows, features):
        return estimator.fit(train, {estimator.maxIter: trees} if trees else None)


def _fit_trees(
    booster: Booster,
    train: DataFrame,
    rows: int,
    features: int,
    trees: int | None = None,
) -> BoostedTrees:
    if rows < MIN_ROWS_FOR_BLOCKS:
        return _fit(booster, train, rows, features, trees)
    return fit_boosted(
        booster.copy({booster.maxIter: trees} if trees else None), train, rows
    )


def _fit_with_early_stopping(
    spark: SparkSession,
    fit: Callable[[int], BoostedTrees],
    trees: TreeSettings,
    measure: Callable[[BoostedTrees, int], Iterable[float]],
    *,
    higher_is_better: bool,
) -> FittedStage:
    """Boost until the validation metric has not improved for ``patience`` rounds, then truncate to the best round.

    Spark ML supports neither patience nor warm starts. With a fixed seed, however, a shorter fit is a prefix of a
    longer one, so refitting with more trees finds the same stopping point as monitoring a single fit. Only the new
    trees of each refit are evaluated.
    """
    curve = []
    num_trees = min(2 * trees.patience, trees.trees)
    sign = 1 if higher_is_better else -1
    while True:
        model = fit(num_trees)
        for metric in measure(model, len(curve)):
            curve.append(metric)
            best = best_round([sign * value for value in curve], trees.patience)
            if len(curve) in (best + trees.patience, trees.trees):
                return FittedStage(
                    truncate_ensemble(spark, model, best), tuple(curve), best
                )
        num_trees = min(num_trees * GROWTH, trees.trees)


def best_round(scores: Sequence[float], patience: int) -> int:
    """Return the earliest highest-scoring round (1-based), stopping after ``patience`` rounds without improvement."""
    best_index = 0
    for index, score in enumerate(scores):
        if index - best_index > patience:
            break
        if score > scores[best_index]:
            best_index = index
    return best_index + 1
