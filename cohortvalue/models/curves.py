"""Validation metrics for each boosting round of an ensemble."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import IS_PAYER
from cohortvalue.functions.numeric import array_literal
from cohortvalue.models.trees import leaf_outputs
from cohortvalue.models.vectors import WEIGHT_COL, feature_vector
from cohortvalue.operators.ranking import SCORE, compute_ranking_metrics
from cohortvalue.sources.workspace import materialize

TREES_PER_BLOCK = 100


def rmse_by_round(model: GBTRegressionModel, skip: int, rows: DataFrame) -> list[float]:
    """Return the RMSE for each boosting round after the first ``skip``, computed in a single pass."""
    mse_by_round = model.evaluateEachIteration(
        rows.withColumn(WEIGHT_COL, F.lit(1.0)), "squared"
    )
    return [math.sqrt(mse) for mse in mse_by_round[skip:]]


def auc_by_round(
    model: GBTClassificationModel, skip: int, users: DataFrame, features: Sequence[str]
) -> Iterator[float | None]:
    """Yield the exact ROC AUC for each boosting round after the first ``skip``; ``None`` unless both classes occur.

    Leaf indices are computed once per user, and users with identical indices are aggregated. Rounds are then
    evaluated lazily, one block of trees at a time.
    """
    leaves_df = model.transform(
        users.select(feature_vector(features), IS_PAYER), {model.leafCol: "leaves"}
    )
    by_leaves = leaves_df.groupBy(
        vector_to_array("leaves").cast("array<int>").alias("leaves")
    )
    groups_df = by_leaves.agg(
        F.count("*").alias("users"), F.sum(IS_PAYER).alias("payers")
    )
    groups_df = materialize(
        groups_df.repartition(
            users.sparkSession.sparkContext.defaultParallelism, "leaves"
        )
    )
    leaf_values = array_literal(
        leaf_outputs(users.sparkSession, model), "array<double>"
    )
    for offset in range(skip, model.getNumTrees, TREES_PER_BLOCK):
        scores_df = groups_df.select(
            "users",
            "payers",
            F.posexplode(_cumulative_scores(leaf_values, offset)).alias("tree", SCORE),
        )
        counts_df = scores_df.groupBy("tree", SCORE).agg(
            F.sum("users").alias("users"), F.sum("payers").alias("payers")
        )
        yield from (
            row.clf_auc
            for row in sorted(compute_ranking_metrics(counts_df, ["tree"]).collect())
        )


def _cumulative_scores(leaf_values: Column, offset: int) -> Column:
    """Return an array of the row's cumulative score after each tree in the block starting at ``offset``."""

    def tree_outputs(start: int, count: int) -> Column:
        return F.transform(
            F.slice("leaves", start + 1, count),
            lambda leaf, i: leaf_values[i + start][leaf],
        )

    initial_score = F.aggregate(
        tree_outputs(0, offset), F.lit(0.0), lambda acc, x: acc + x
    )
    return F.aggregate(
        tree_outputs(offset, TREES_PER_BLOCK),
        F.array(initial_score),
        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        lambda acc: F.slice(acc, 2, TREES_PER_BLOCK),
    )
