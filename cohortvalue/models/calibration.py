"""Probability calibration: map a trained classifier's scores to observed payer rates.

Every calibrator is a Spark ML transformer from a score column to a probability column. The isotonic and sigmoid
fits both aggregate their input to one weighted row per distinct score, and neither uses class weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.operators.ranking import SCORE, count_by_score
from cohortvalue.sources.tables import InputError
from cohortvalue.sources.workspace import materialize

CALIBRATED_PROBABILITY = "calibrated_probability"


@dataclass(frozen=True)
class SigmoidCurve:
    """Sigmoid calibration curve: ``1 / (1 + exp(-(slope * score + intercept)))``."""

    slope: float
    intercept: float

    def transformer(self, score_col: str, output_col: str) -> Transformer:
        margin = f"{self.slope!r}D * `{score_col}` + {self.intercept!r}D"
        return SQLTransformer(
            statement=f"SELECT *, 1 / (1 + exp(-({margin}))) AS `{output_col}` FROM __THIS__"
        )


def fit_isotonic(
    train_df: DataFrame, score_col: str, label_col: str, output_col: str
) -> IsotonicRegressionModel | None:
    """Fit an isotonic regression (linear between fitted scores, constant outside), or return ``None`` if no rows."""
    # Spark ML evaluates its input once to log its size and again to fit. Materialize to avoid scoring users twice.
    counts_df = materialize(count_by_score(train_df, F.col(score_col), label_col))
    rates_df = counts_df.select(
        F.col(SCORE).alias(score_col),
        (F.col("payers") / F.col("users")).alias("rate"),
        "users",
    )
    model = IsotonicRegression(
        featuresCol=score_col,
        labelCol="rate",
        weightCol="users",
        predictionCol=output_col,
    ).fit(rates_df)
    return model if len(model.boundaries) else None


def fit_sigmoid(
    train_df: DataFrame, score_col: str, label_col: str
) -> SigmoidCurve | None:
    """Fit Platt scaling (unregularised logistic regression on smoothed labels), or return ``None`` if no rows."""
    counts_df = materialize(count_by_score(train_df, F.col(score_col), label_col))
    num_scores, num_users, num_payers = counts_df.agg(
        F.count("*"), F.sum("users"), F.sum("payers")
    ).first()
    if not num_scores:
        return None
    num_non_payers = num_users - num_payers
    payer_target = (num_payers + 1) / (num_payers + 2)
    non_payer_target = 1 / (num_non_payers + 2)
    if num_scores == 1:
        rate = (
            num_payers * payer_target + num_non_payers * non_payer_target
        ) / num_users
        return SigmoidCurve(0.0, math.log(rate / (1 - rate)))

    # Encode each smoothed label as a positive and a negative row that split its weight.
    positive_weight = (
        F.col("payers") * payer_target
        + (F.col("users") - F.col("payers")) * non_payer_target
    )
    weighted_df = counts_df.select(
        array_to_vector(F.array(SCORE)).alias("features"),
        F.posexplode(F.array(F.col("users") - positive_weight, positive_weight)).alias(
            "label", "weight"
        ),
    )
    model = LogisticRegression(
        weightCol="weight", regParam=0.0, tol=1e-13, maxIter=200
    ).fit(weighted_df)
    return SigmoidCurve(float(model.coefficients[0]), float(model.intercept))


def fit_calibrator(
    train_df: DataFrame, score_col: str, label_col: str, output_col: str, method: str
) -> Transformer:
    """Fit a calibrator using ``method``: ``isotonic``, ``sigmoid``, or ``none``, which copies the score unchanged."""
    if method == "none":
        return SQLTransformer(
            statement=f"SELECT *, `{score_col}` AS `{output_col}` FROM __THIS__"
        )
    if method == "isotonic":
        calibrator = fit_isotonic(train_df, score_col, label_col, output_col)
    else:
        curve = fit_sigmoid(train_df, score_col, label_col)
        calibrator = curve and curve.transformer(score_col, output_col)
    if calibrator is None:
        raise InputError("Cannot calibrate without labelled users")
    return calibrator


def with_isotonic_probability(
    df: DataFrame, train_df: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Add the probability from an isotonic fit on ``train_df``; null if ``train_df`` is empty."""
    model = fit_isotonic(train_df, score_col, label_col, CALIBRATED_PROBABILITY)
    return (
        model.transform(df)
        if model
        else df.withColumn(CALIBRATED_PROBABILITY, F.lit(None).cast("double"))
    )


def with_sigmoid_probability(
    df: DataFrame, train_df: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Add the probability, slope and intercept from a sigmoid fit on ``train_df``; null if ``train_df`` is empty."""
    curve = fit_sigmoid(train_df, score_col, label_col)
    if curve is None:
        return df.withColumns(
            dict.fromkeys(
                (CALIBRATED_PROBABILITY, "slope", "intercept"),
                F.lit(None).cast("double"),
            )
        )
    calibrated_df = curve.transformer(score_col, CALIBRATED_PROBABILITY).transform(df)
    return calibrated_df.withColumns(
        {"slope": F.lit(curve.slope), "intercept": F.lit(curve.intercept)}
    )
