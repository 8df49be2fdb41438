"""Model retraining with champion/challenger promotion, and walk-forward validation on historical data."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortvalue.columns import LABEL, SIGNUP_DATE
from cohortvalue.functions.numeric import is_not_missing
from cohortvalue.functions.value import is_payer
from cohortvalue.models.bundle import ModelBundle
from cohortvalue.models.hurdle import ValueEstimator
from cohortvalue.operators.features import user_features
from cohortvalue.operators.labels import USABLE, attach_labels
from cohortvalue.operators.matrix import prepare_training
from cohortvalue.operators.splits import SPLITS, SplitDates
from cohortvalue.plans.training import fit_bundle, held_out_metrics
from cohortvalue.session import run_concurrently
from cohortvalue.settings import EXPERIMENT_SETTINGS, ModelSettings
from cohortvalue.sources.schemas import LABEL_REPORTS_SCHEMA
from cohortvalue.sources.tables import (
    read_event_log,
    read_table,
    create_local_df,
    write_table,
)
from cohortvalue.sources.workspace import stage_table

CURRENT, CANDIDATE = "current", "candidate"
PUBLISHED_DIR = "published"
COMPARISON_TABLE = "comparison"

_SPLIT_SIZES_SCHEMA = ", ".join(f"{split}_users long" for split in SPLITS)
_METRICS_SCHEMA = (
    "true_total_revenue double, pred_total_revenue double, revenue_ratio double, mae double, rmse double, "
    "clf_auc double, clf_prauc double, capture_top_10pct double"
)

logger = logging.getLogger(__name__)


def retrain_and_promote(
    spark: SparkSession,
    log_path: str,
    reports_path: str,
    model_path: str,
    output_dir: str,
) -> DataFrame:
    """Train a candidate on newer users with the current model's settings, and publish the one with lower test RMSE.

    Ties go to the current model, whose bundle is never modified. Writes the ``candidate`` and ``published`` bundles
    and the ``comparison`` table to ``output_dir``, and returns the comparison. Publishing adds a new version and runs
    last, so a failed run leaves the previously published model active.
    """
    current = ModelBundle.load(spark, model_path)
    settings = current.model.settings
    raw_df = read_event_log(spark, log_path, labelled=False)
    users = user_features(raw_df, labelled=False, spec=settings.spec)
    labelled_users = (
        attach_labels(users, read_table(spark, reports_path, LABEL_REPORTS_SCHEMA))
        .filter(USABLE)
        .drop(USABLE)
    )
    data = prepare_training(stage_table(labelled_users, "fresh-users"), settings)

    jobs = [
        partial(held_out_metrics, current.model, data),
        partial(fit_bundle, data, settings),
    ]
    current_metrics, candidate = run_concurrently(spark, jobs)
    bundles = {CURRENT: current, CANDIDATE: candidate}
    metrics = {CURRENT: current_metrics, CANDIDATE: candidate.metrics}
    best_name = min(metrics, key=lambda name: metrics[name]["rmse"])
    rows = [
        {"model": name, PUBLISHED_DIR: name == best_name, **model_metrics}
        for name, model_metrics in metrics.items()
    ]

    candidate.save(spark, f"{output_dir}/{CANDIDATE}")
    comparison = create_local_df(
        spark,
        rows,
        f"model string, {PUBLISHED_DIR} boolean, {_SPLIT_SIZES_SCHEMA}, {_METRICS_SCHEMA}",
    )
    write_table(comparison, f"{output_dir}/{COMPARISON_TABLE}")
    bundles[best_name].save(spark, f"{output_dir}/{PUBLISHED_DIR}")
    logger.info("Published the %s model in %s", best_name, output_dir)
    return comparison


def run_walk_forward_validation(
    users: DataFrame, settings: ModelSettings = EXPERIMENT_SETTINGS
) -> DataFrame:
    """Return test metrics per calendar quarter, calibrating on the preceding month and training on all earlier months.

    Each fold fits its own cap, prior, trees and calibration, and excludes later signups to avoid leakage. A quarter is
    skipped unless its training and validation splits both contain payers and non-payers.
    """
    settings = replace(
        settings, target=replace(settings.target, cap_on_train_only=True)
    )
    valid_users = users.filter(
        is_not_missing(F.col(LABEL)) & F.col(SIGNUP_DATE).isNotNull()
    )
    classes_by_month = dict(
        valid_users.groupBy(F.trunc(SIGNUP_DATE, "month"))
        .agg(F.collect_set(is_payer(F.col(LABEL))))
        .collect()
    )

    def evaluate_fold(dates: SplitDates) -> dict:
        data = prepare_training(
            users.filter(F.col(SIGNUP_DATE) < _add_months(dates.test_start, 3)),
            settings,
            dates,
        )
        metrics = held_out_metrics(ValueEstimator(settings).fit_prepared(data), data)
        return {"quarter_start": dates.test_start, "cap": data.cap, **metrics}

    fold_metrics = run_concurrently(
        users.sparkSession,
        [
            partial(evaluate_fold, dates)
            for dates in _build_quarterly_folds(classes_by_month)
        ],
    )
    return create_local_df(
        users.sparkSession,
        fold_metrics,
        f"quarter_start date, {_SPLIT_SIZES_SCHEMA}, cap double, {_METRICS_SCHEMA}",
    )


def _build_quarterly_folds(
    classes_by_month: Mapping[date, list[bool]],
) -> list[SplitDates]:
    """Return the quarterly folds whose training and validation periods both contain payers and non-payers."""
    folds = []
    for quarter_start in sorted(
        {_add_months(month, -((month.month - 1) % 3)) for month in classes_by_month}
    ):
        val_start = _add_months(quarter_start, -1)
        train_classes = {
            label
            for month, classes in classes_by_month.items()
            if month < val_start
            for label in classes
        }
        if len(train_classes) == len(classes_by_month.get(val_start, ())) == 2:
            folds.append(SplitDates(val_start, quarter_start))
    return folds


def _add_months(month: date, num_months: int) -> date:
    year_offset, month_index = divmod(month.month - 1 + num_months, 12)
    return date(month.year + year_offset, month_index + 1, 1)
