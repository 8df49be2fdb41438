"""Poisson bootstrap confidence intervals for evaluation metrics (Chamandy et al. 2012).

A user's draw count is derived from a hash of the user ID and resample index, so resamples are never stored and row
order does not matter. Each resample is aggregated into narrow score bands, so the two rankings are sorted only once.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import PAYER_PROBABILITY, PREDICTION, USER_ID
from cohortvalue.functions.numeric import array_literal
from cohortvalue.functions.value import EPSILON, is_payer
from cohortvalue.operators.ordering import with_running_totals, with_range_index
from cohortvalue.operators.scorecards import overall_metrics
from cohortvalue.session import run_concurrently
from cohortvalue.settings import SEED
from cohortvalue.sources.tables import create_local_df
from cohortvalue.sources.workspace import materialize

DEFAULT_RESAMPLES = 300
NUM_BANDS = 500
TOP_PERCENT = 10

_SCHEMA = "metric string, users long, estimate double, std_error double, ci_low double, ci_high double"
_CAPTURE_METRIC = f"capture_top_{TOP_PERCENT}pct"
# A Poisson(1) sample exceeds this value with probability below 2**-32.
_MAX_DRAWS = 12


def bootstrap_metric_intervals(
    scored_df: DataFrame,
    actual: str,
    confidence: float = 0.95,
    resamples: int = DEFAULT_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute exact MAE, RMSE, revenue ratio, ROC AUC and top capture of stored scores, with bootstrap intervals.

    The standard error and interval are null when the metric is null. Empty input returns an empty DataFrame.
    """
    spark = scored_df.sparkSession
    user_count = scored_df.count()
    if not user_count:
        return create_local_df(spark, [], _SCHEMA)
    rows = scored_df.select(USER_ID, PAYER_PROBABILITY, PREDICTION, actual)
    jobs = [
        partial(metric_fn, rows, actual, resamples, seed)
        for metric_fn in (_bootstrap_revenue_metrics, _bootstrap_ranking_metrics)
    ]
    estimates, *resampled = run_concurrently(
        spark, [partial(overall_metrics, rows, actual, [TOP_PERCENT]), *jobs]
    )

    def build_interval_row(name: str, values: np.ndarray) -> dict:
        row = {"metric": name, "users": user_count, "estimate": estimates[name]}
        replicates = values[1:][np.isfinite(values[1:])]
        if estimates[name] is None or not len(replicates):
            return row
        # Resample 0 is the original sample, used to correct for the small bias introduced by banding.
        low, high = np.quantile(
            replicates - values[0] + estimates[name],
            [(1 - confidence) / 2, (1 + confidence) / 2],
        )
        return row | {"std_error": replicates.std(), "ci_low": low, "ci_high": high}

    return create_local_df(
        spark,
        [
            build_interval_row(*metric)
            for metrics in resampled
            for metric in metrics.items()
        ],
        _SCHEMA,
    )


def _bootstrap_revenue_metrics(
    rows: DataFrame, actual: str, resamples: int, seed: int
) -> dict[str, np.ndarray]:
    error = F.col(PREDICTION) - F.col(actual)
    measures = [F.lit(1), F.col(actual), F.col(PREDICTION), F.abs(error), error * error]
    users, revenue, predicted, abs_error, squared_error = _collect_band_totals(
        _with_score_band(rows, PREDICTION), measures, resamples, seed
    )
    sample_size, total_revenue = np.where(
        users.any(axis=1), [users.sum(axis=1), revenue.sum(axis=1) + EPSILON], np.nan
    )
    top_k = np.maximum(np.floor(sample_size * (TOP_PERCENT / 100)), 1)
    top_k_fraction = np.clip(
        (top_k[:, None] - users.cumsum(axis=1) + users) / np.maximum(users, 1), 0, 1
    )
    return {
        "mae": abs_error.sum(axis=1) / sample_size,
        "rmse": np.sqrt(squared_error.sum(axis=1) / sample_size),
        "revenue_ratio": predicted.sum(axis=1) / total_revenue,
        _CAPTURE_METRIC: (top_k_fraction * revenue).sum(axis=1) / total_revenue,
    }


def _bootstrap_ranking_metrics(
    rows: DataFrame, actual: str, resamples: int, seed: int
) -> dict[str, np.ndarray]:
    """Compute ROC AUC per resample. Band boundaries are score values, so tied users fall in the same band."""
    band_bounds_df = (
        _with_score_band(rows, PAYER_PROBABILITY)
        .groupBy("band")
        .agg(F.min(PAYER_PROBABILITY), F.max(PAYER_PROBABILITY))
    )
    boundaries = sorted(
        {score for _, *scores in band_bounds_df.collect() for score in scores}
    )
    banded_df = with_range_index(
        rows,
        [F.col(PAYER_PROBABILITY)],
        [array_literal(boundaries, "double")],
        len(boundaries),
        "band",
    )
    payer_flag = is_payer(F.col(actual)).cast("int")
    payers, non_payers = _collect_band_totals(
        banded_df, [payer_flag, 1 - payer_flag], resamples, seed
    )
    concordant_pairs = (payers * (non_payers.cumsum(axis=1) - non_payers / 2)).sum(
        axis=1
    )
    total_pairs = payers.sum(axis=1) * non_payers.sum(axis=1)
    return {
        "clf_auc": concordant_pairs / np.where(total_pairs > 0, total_pairs, np.nan)
    }


def _with_score_band(rows: DataFrame, score_col: str) -> DataFrame:
    """Add a ``band`` column that splits users into equal-sized buckets by descending score."""
    ranked_df = with_running_totals(
        rows, [-F.col(score_col), F.col(USER_ID)], {"users": F.lit(1)}
    )
    return ranked_df.select(
        *rows.columns,
        F.expr(f"int((cum_users - 1) * {NUM_BANDS} DIV total_users)").alias("band"),
    )


def _collect_band_totals(
    banded_df: DataFrame, measures: list[Column], resamples: int, seed: int
) -> list[np.ndarray]:
    """Collect a resample-by-band matrix of totals for each measure. Its size is bounded regardless of data volume."""
    resample = F.col("resample")
    measure_names = [f"amount_{index}" for index in range(len(measures))]
    projected_df = materialize(
        banded_df.select(
            USER_ID,
            "band",
            *(measure.alias(name) for measure, name in zip(measures, measure_names)),
        )
    )
    replicated_df = projected_df.withColumn(
        "resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))
    )
    replicated_df = replicated_df.withColumn(
        "chance",
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), USER_ID, resample), 32) / 2**32,
    )
    poisson_cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_DRAWS)
    )
    draws = F.when(resample == 0, 1)
    for count, threshold in enumerate(poisson_cdf):
        draws = draws.when(F.col("chance") < threshold, count)
    grouped = replicated_df.withColumn(
        "draws", draws.otherwise(_MAX_DRAWS).cast("double")
    ).groupBy(resample, "band")
    totals_pdf = (
        grouped.agg(
            *(F.sum(F.col(name) * F.col("draws")).alias(name) for name in measure_names)
        )
        .toArrow()
        .to_pandas()
    )
    return [
        totals_pdf.pivot(index="resample", columns="band", values=name)
        .fillna(0)
        .to_numpy()
        for name in measure_names
    ]
