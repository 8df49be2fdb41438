"""Experiments on a stored, labelled feature table: fit a single configurable model or compare several variants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortvalue.columns import (
    CONDITIONAL_REVENUE,
    EARLY_REVENUE,
    PAYER_PROBABILITY,
    PREDICTION,
    SPLIT,
    TARGET,
    USER_ID,
)
from cohortvalue.models.attribution import attribution_summary, attributions
from cohortvalue.models.boosting import (
    CLASSIFIER,
    REGRESSOR,
    FittedStage,
    classifier_set,
    fit_classifier,
    fit_regressor,
    regressor_set,
)
from cohortvalue.models.fills import ImputationValues
from cohortvalue.models.hurdle import ValueEstimator, ValueModel, calibrate
from cohortvalue.operators.errors import REPORT_METRICS
from cohortvalue.operators.matrix import TrainingData, prepare_training
from cohortvalue.operators.ranking import (
    RANKING_METRICS,
    cumulative_gain,
    revenue_capture,
)
from cohortvalue.operators.scorecards import model_scorecard
from cohortvalue.operators.splits import TEST, TRAIN, VAL
from cohortvalue.session import run_concurrently
from cohortvalue.settings import (
    CALIBRATION_METHODS,
    EXPERIMENT_SETTINGS,
    ModelSettings,
    TargetSettings,
)
from cohortvalue.sources.tables import (
    read_users,
    create_local_df,
    write_reports,
    write_table,
)
from cohortvalue.sources.workspace import materialize

COMPARISON_METRICS = (*REPORT_METRICS, *RANKING_METRICS)
# Feature sets are compared at a stricter gate threshold than the final model uses.
SCENARIO_GATE = 0.05
TARGET_CHOICES = {
    "raw_revenue": TargetSettings(cap_quantile=None),
    "capped_99": TargetSettings(cap_quantile=0.99),
    "capped_99_log": TargetSettings(cap_quantile=0.99, log=True),
}
DEPTH_CANDIDATES = ({"max_depth": 4}, {"max_depth": 5}, {"max_depth": 6})


@dataclass(frozen=True)
class Experiment:
    """A fitted model and its train, validation and test data."""

    data: TrainingData
    model: ValueModel

    @classmethod
    def fit(
        cls, users: DataFrame, settings: ModelSettings = EXPERIMENT_SETTINGS
    ) -> Experiment:
        """Split a stored, labelled feature table and fit one model on it."""
        data = prepare_training(users, settings)
        return cls(data, ValueEstimator(settings).fit_prepared(data))

    def scores(self, split: str = TEST) -> DataFrame:
        """Return the target in dollars, both stages' outputs and the prediction for each user in a split."""
        scored_df = self.model.score_prepared(self.data.split(split))
        return scored_df.select(
            USER_ID, TARGET, PAYER_PROBABILITY, CONDITIONAL_REVENUE, PREDICTION
        )

    def regated(self, gate: float | None) -> Experiment:
        """Return a copy with a different gate threshold, without refitting."""
        return Experiment(self.data, self.model.adjusted(gate=gate))

    def recalibrated(self, method: str) -> Experiment:
        """Return a copy calibrated with ``method``, without refitting the trees."""
        calibrator = calibrate(
            self.data,
            self.model.classifier,
            replace(self.model.settings, calibration=method),
        )
        return Experiment(
            self.data, self.model.adjusted(calibrator, calibration=method)
        )

    def retargeted(self, users: DataFrame, target: TargetSettings) -> Experiment:
        """Return an experiment on the same ``users`` with a different target, refitting only what depends on it.

        Imputation values never depend on the target. The classifier and calibrator do only through the country prior.
        """
        model = self.model
        settings = replace(self.model.settings, target=target)
        if settings == model.settings:
            return self
        data = prepare_training(users, settings)
        if settings.country_prior:
            return Experiment(
                data, ValueEstimator(settings).fit_prepared(data, model.fills)
            )
        regressor = fit_regressor(
            replace(data, rows=model.fills.completed(data.rows)), settings
        ).model
        return Experiment(
            data,
            ValueModel(
                settings,
                model.fills,
                None,
                model.classifier,
                model.calibrator,
                regressor,
            ),
        )

    def attribution_summaries(self) -> dict[str, DataFrame]:
        """Summarize feature attributions for the classifier (validation users) and regressor (validation payers)."""
        model = self.model
        input_columns = self.model.settings.inputs
        jobs = {
            CLASSIFIER: partial(
                attributions, model.classifier, self.data.split(VAL), input_columns
            ),
            REGRESSOR: partial(
                attributions, model.regressor, self.data.payers(VAL), input_columns
            ),
        }
        attribution_dfs = run_concurrently(self.data.rows.sparkSession, jobs.values())
        return dict(zip(jobs, map(attribution_summary, attribution_dfs)))


def fit_variants(
    users: DataFrame, variants: Mapping[str, ModelSettings]
) -> dict[str, Experiment]:
    """Fit several models concurrently. Variants with the same split, target and prior share their training data, and
    those with the same split and features share their imputation values.
    """
    spark = users.sparkSession

    def get_data_key(settings: ModelSettings) -> tuple:
        return settings.split, settings.target, settings.country_prior

    all_features = tuple(
        dict.fromkeys(
            name for settings in variants.values() for name in settings.stored_features
        )
    )
    settings_by_key = {
        get_data_key(settings): replace(settings, features=all_features)
        for settings in variants.values()
    }
    data_by_key = dict(
        zip(
            settings_by_key,
            run_concurrently(
                spark,
                [partial(prepare_training, users, s) for s in settings_by_key.values()],
            ),
        )
    )

    def get_imputation_key(settings: ModelSettings) -> tuple:
        return settings.split, settings.spec, settings.stored_features

    imputation_jobs = {
        get_imputation_key(s): partial(
            ImputationValues.fit, data_by_key[get_data_key(s)].split(TRAIN), s
        )
        for s in variants.values()
    }
    imputation_values = dict(
        zip(imputation_jobs, run_concurrently(spark, imputation_jobs.values()))
    )

    def fit_variant(settings: ModelSettings) -> Experiment:
        data = data_by_key[get_data_key(settings)]
        return Experiment(
            data,
            ValueEstimator(settings).fit_prepared(
                data, imputation_values[get_imputation_key(settings)]
            ),
        )

    return dict(
        zip(
            variants,
            run_concurrently(
                spark,
                [partial(fit_variant, settings) for settings in variants.values()],
            ),
        )
    )


def union_with_source_column(
    tables: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Union tables that share a schema, adding each table's name as the first column."""
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias(source_column), "*")
            for name, df in tables.items()
        ),
    )


def compare_experiments(
    experiments: Mapping[str, Experiment], name_column: str, split: str = TEST
) -> DataFrame:
    """Return one row of metrics per experiment, each evaluated against its own target in dollars."""
    scores = materialize(
        union_with_source_column(
            {
                name: experiment.scores(split)
                for name, experiment in experiments.items()
            },
            name_column,
        )
    )
    return model_scorecard(scores, TARGET, [name_column]).withColumnRenamed(
        "users", f"{split}_users"
    )


def run_experiment(
    spark: SparkSession,
    users_path: str,
    output_dir: str,
    settings: ModelSettings = EXPERIMENT_SETTINGS,
) -> DataFrame:
    """Fit one model, write its test predictions and reports, and return the written predictions."""
    experiment = Experiment.fit(
        read_users(spark, users_path, labelled=True, settings=settings), settings
    )
    return write_test_reports(experiment.scores(TEST), output_dir)["predictions"]


def write_test_reports(scores: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write test scores with their metrics, revenue capture and gain curve, and return the four written tables."""
    predictions = write_table(scores, f"{output_dir}/predictions")
    reports = {
        "metrics": partial(
            model_scorecard,
            union_with_source_column({TEST: predictions}, SPLIT),
            TARGET,
            [SPLIT],
        ),
        "capture": partial(revenue_capture, predictions, TARGET),
        "cumulative_gain": partial(cumulative_gain, predictions, TARGET),
    }
    return {"predictions": predictions} | write_reports(
        predictions.sparkSession, reports, output_dir
    )


def build_feature_scenarios(
    base_settings: ModelSettings = EXPERIMENT_SETTINGS,
) -> dict[str, ModelSettings]:
    """Return settings for three nested feature sets: behaviour only, plus early revenue, plus the country prior."""
    full_settings = replace(base_settings, gate=SCENARIO_GATE)
    behaviour_features = tuple(
        name for name in base_settings.stored_features if name != EARLY_REVENUE
    )
    return {
        "A_no_early_revenue": replace(
            full_settings, features=behaviour_features, country_prior=None
        ),
        "B_with_two_week_revenue": replace(full_settings, country_prior=None),
        "C_with_country_prior": full_settings,
    }


def build_target_variants(
    base_settings: ModelSettings = EXPERIMENT_SETTINGS,
    targets: Mapping[str, TargetSettings] = TARGET_CHOICES,
) -> dict[str, ModelSettings]:
    """Return a copy of the base settings for each target."""
    return {
        name: replace(base_settings, target=target) for name, target in targets.items()
    }


def compare_scenarios(
    users: DataFrame, scenarios: Mapping[str, ModelSettings]
) -> DataFrame:
    """Fit one model per feature set and return the test metrics, sorted by ascending MAE."""
    feature_counts = F.map_from_arrays(
        F.lit(list(scenarios)),
        F.lit([len(settings.inputs) for settings in scenarios.values()]),
    )
    metrics = compare_experiments(fit_variants(users, scenarios), "scenario")
    feature_count = feature_counts[F.col("scenario")].alias("feature_count")
    return metrics.select(
        "scenario", feature_count, "test_users", *COMPARISON_METRICS
    ).orderBy("mae")


def compare_targets(
    users: DataFrame, variants: Mapping[str, ModelSettings]
) -> DataFrame:
    """Fit one model per target and return the test metrics, sorted by ascending normalised MAE."""
    metrics = compare_experiments(fit_variants(users, variants), "variant")
    return metrics.select(
        F.col("variant").alias(TARGET), "test_users", *COMPARISON_METRICS
    ).orderBy("nmae")


def compare_calibrations(
    users: DataFrame, settings: ModelSettings = EXPERIMENT_SETTINGS
) -> DataFrame:
    """Fit both stages once and return the test metrics for each calibration method."""
    uncalibrated = Experiment.fit(users, replace(settings, calibration="none"))
    variants = run_concurrently(
        users.sparkSession,
        [partial(uncalibrated.recalibrated, method) for method in CALIBRATION_METHODS],
    )
    metrics = compare_experiments(dict(zip(CALIBRATION_METHODS, variants)), "method")
    return metrics.select(
        "method", "test_users", "mean_probability", *COMPARISON_METRICS
    )


def build_learning_curve(
    spark: SparkSession, stage: FittedStage, metric: str, max_rounds: int
) -> DataFrame:
    """Return a stage's validation metric for each completed boosting round, with the best round flagged."""
    rows = (
        {
            "boost_round": boost_round,
            metric: value,
            "is_best": boost_round == stage.best_round,
            "max_rounds": max_rounds,
        }
        for boost_round, value in enumerate(stage.curve, start=1)
    )
    return create_local_df(
        spark,
        rows,
        f"boost_round int, {metric} double, is_best boolean, max_rounds int",
    )


def tune_trees(
    users: DataFrame,
    settings: ModelSettings = EXPERIMENT_SETTINGS,
    candidates: Sequence[Mapping[str, float]] = DEPTH_CANDIDATES,
) -> DataFrame:
    """Evaluate each candidate set of tree hyperparameters for both stages on the validation split.

    Flags the classifier with the highest ROC AUC and the regressor with the lowest error; ties go to the first
    candidate. The test split is not used. All candidates for a stage share one training set.
    """
    if settings.classifier.patience is None or settings.regressor.patience is None:
        raise ValueError(
            "Tuning needs a patience for both stages, so that they are judged on validation users"
        )
    data = prepare_training(users, settings)
    data.require(payers=[TRAIN, VAL], others=[TRAIN, VAL])
    dataset_jobs = {
        CLASSIFIER: partial(classifier_set, data, settings),
        REGRESSOR: partial(regressor_set, data, settings),
    }
    train_sets = dict(
        zip(dataset_jobs, run_concurrently(users.sparkSession, dataset_jobs.values()))
    )
    tuned_params = {
        name: value for candidate in candidates for name, value in candidate.items()
    }

    def run_trial(stage: str, candidate: Mapping[str, float]) -> dict:
        tree_settings = replace(getattr(settings, stage), **candidate)
        fit_stage, count_field = (
            (fit_classifier, "users")
            if stage == CLASSIFIER
            else (fit_regressor, "payers")
        )
        return {
            "stage": stage,
            **{name: getattr(tree_settings, name) for name in tuned_params},
            **{
                f"{split}_users": getattr(data.sizes[split], count_field)
                for split in (TRAIN, VAL)
            },
            "val_metric": fit_stage(
                data,
                replace(settings, **{stage: tree_settings}),
                train=train_sets[stage],
            ).best_metric,
            "is_best": False,
        }

    jobs = [
        partial(run_trial, stage, candidate)
        for stage in (CLASSIFIER, REGRESSOR)
        for candidate in candidates
    ]
    trials = run_concurrently(users.sparkSession, jobs)
    for stage, select_best in ((CLASSIFIER, max), (REGRESSOR, min)):
        select_best(
            (row for row in trials if row["stage"] == stage),
            key=lambda row: row["val_metric"],
        )["is_best"] = True
    param_schema = ", ".join(
        f"{name} {'int' if isinstance(v, int) else 'double'}"
        for name, v in tuned_params.items()
    )
    schema = f"stage string, {param_schema}, train_users long, val_users long, val_metric double, is_best boolean"
    return create_local_df(users.sparkSession, trials, schema)
