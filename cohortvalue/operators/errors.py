"""Error metrics comparing predicted and actual revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.functions.numeric import clip
from cohortvalue.functions.value import EPSILON, is_payer
from cohortvalue.sources.tables import require_non_empty

ERROR_METRICS = (
    "mae",
    "rmse",
    "nmae",
    "nrmse",
    "true_total_revenue",
    "pred_total_revenue",
    "revenue_diff",
    "revenue_ratio",
    "payer_rate",
    "mae_payers",
    "rmse_payers",
    "total_pred_on_true_zeros",
    "mean_pred_on_true_zeros",
)
REPORT_METRICS = tuple(name for name in ERROR_METRICS if name != "nrmse")


def error_aggregates(
    actual: Column,
    predicted: Column,
    metric_names: Sequence[str],
    *,
    strict: bool = True,
    epsilon: float = EPSILON,
) -> list[Column]:
    """Return aggregate expressions that compute the requested metrics in a single pass under any grouping.

    If ``strict``, ratios are null unless actual revenue is positive, and non-payer metrics are null when there are no
    non-payers. Otherwise only ``epsilon`` guards the denominator, and non-payer metrics default to 0.
    """
    error = predicted - actual
    is_paying = is_payer(actual)
    true_total = F.sum(actual)
    predicted_total = F.sum(predicted)

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        ratio = F.try_divide(numerator, denominator + epsilon)
        return F.when(denominator > 0, ratio) if strict else ratio

    def fill_null_unless_strict(metric: Column) -> Column:
        return metric if strict else F.zeroifnull(metric)

    mae = F.avg(F.abs(error))
    rmse = F.sqrt(F.avg(error * error))
    metrics = {
        "users": F.count("*"),
        "payers": F.count_if(is_paying),
        "mae": mae,
        "rmse": rmse,
        "nmae": safe_ratio(mae, F.avg(actual)),
        "nrmse": safe_ratio(rmse, F.avg(actual)),
        "true_total_revenue": true_total,
        "pred_total_revenue": predicted_total,
        "revenue_diff": predicted_total - true_total,
        "revenue_ratio": safe_ratio(predicted_total, true_total),
        "payer_rate": F.avg(is_paying.cast("double")),
        "mae_payers": F.avg(F.when(is_paying, F.abs(error))),
        "rmse_payers": F.sqrt(F.avg(F.when(is_paying, error * error))),
        "total_pred_on_true_zeros": fill_null_unless_strict(
            F.sum(F.when(~is_paying, predicted))
        ),
        "mean_pred_on_true_zeros": fill_null_unless_strict(
            F.avg(F.when(~is_paying, predicted))
        ),
    }
    return [metrics[name].alias(name) for name in metric_names]


def error_metrics(rows: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return a single row of error and revenue calibration metrics for all users, payers and non-payers."""
    aggregates = error_aggregates(
        F.col(actual), F.col(predicted), ERROR_METRICS, strict=False
    )
    return require_non_empty(rows, "The set of labelled users").agg(*aggregates)


def value_report(
    rows: DataFrame,
    actual: str,
    predicted: str,
    *,
    logged: bool = False,
    floor_at_zero: bool = True,
    epsilon: float = EPSILON,
) -> DataFrame:
    """Compute the error report for experiments, in dollars. Set ``logged`` if both columns are log1p-transformed."""
    y_true, y_pred = (
        F.expm1(name) if logged else F.col(name) for name in (actual, predicted)
    )
    y_pred = clip(y_pred, 0.0) if floor_at_zero else y_pred
    aggregates = error_aggregates(y_true, y_pred, REPORT_METRICS, epsilon=epsilon)
    return require_non_empty(rows, "The set of labelled users").agg(*aggregates)
