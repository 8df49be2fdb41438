"""Per-user Shapley attributions and feature importance rankings for a boosted-tree stage."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import USER_ID
from cohortvalue.functions.numeric import pearson_corr
from cohortvalue.models.shapley import base_value, shapley_values, extract_leaves
from cohortvalue.models.trees import BoostedTrees, output_weights, load_tree_nodes
from cohortvalue.models.vectors import (
    INPUTS_COL,
    nullable_feature_array,
    imputed_feature_array,
    feature_vector,
)
from cohortvalue.operators.ordering import first_rows

NUM_TOP_FEATURES = 20
IMPORTANCE = "mean_abs_contribution"


def attributions(
    model: BoostedTrees,
    users: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (USER_ID,),
) -> DataFrame:
    """Compute the exact Shapley contribution of each feature for each user, without sampling or a shuffle.

    A user's contributions and ``base_value`` sum to ``model_output``: the log-odds for a classifier, or the unclipped
    prediction for a regressor. Rows from ``ValueModel.with_inputs`` are explained using the same imputed inputs as in
    scoring, while ``feature_value`` keeps the raw value.
    """
    trees = zip(
        load_tree_nodes(users.sparkSession, model), output_weights(model), strict=True
    )
    leaves = [leaf for nodes, weight in trees for leaf in extract_leaves(nodes, weight)]
    num_features = len(features)

    @F.arrow_udf("array<double>")
    def explain(values: pa.Array) -> pa.Array:
        contributions = shapley_values(
            leaves, values.flatten().to_numpy().reshape(-1, num_features)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * num_features, contributions.ravel()
        )

    if isinstance(model, GBTClassificationModel):
        output = 2 * vector_to_array(model.getRawPredictionCol())[1]
    else:
        output = F.col(model.getPredictionCol())
    imputed = (
        F.col(INPUTS_COL)
        if INPUTS_COL in users.columns
        else imputed_feature_array(features)
    )
    raw_values = nullable_feature_array(features).alias("values")
    scored = model.transform(
        users.select(
            *keys,
            raw_values,
            imputed.alias(INPUTS_COL),
            feature_vector(features, imputed),
        )
    )
    explained = scored.select(
        *keys,
        "values",
        output.alias("model_output"),
        explain(INPUTS_COL).alias("contributions"),
    )
    feature_index = F.col("place")
    return explained.select(
        "*", F.posexplode("contributions").alias("place", "contribution")
    ).select(
        *keys,
        F.lit(list(features))[feature_index].alias("feature"),
        F.col("values")[feature_index].alias("feature_value"),
        "contribution",
        F.lit(base_value(leaves)).alias("base_value"),
        "model_output",
    )


def attribution_summary(explained: DataFrame) -> DataFrame:
    """Summarize contributions per feature: mean absolute value, range, and correlation with the feature value."""
    contribution = F.col("contribution")
    return explained.groupBy("feature").agg(
        F.avg(F.abs(contribution)).alias(IMPORTANCE),
        F.min(contribution).alias("min_contribution"),
        F.max(contribution).alias("max_contribution"),
        pearson_corr(F.col("feature_value"), contribution).alias("direction"),
    )


def top_features(summary: DataFrame, count: int = NUM_TOP_FEATURES) -> DataFrame:
    """Return the top ``count`` features of an ``attribution_summary``, ranked by importance with ties broken by name."""
    ranked = first_rows(
        summary.select("feature", IMPORTANCE),
        [-F.col(IMPORTANCE), F.col("feature")],
        count,
        "rank",
    )
    return ranked.select(
        F.col("rank").cast("int").alias("feature_rank"), "feature", IMPORTANCE
    )
