"""Feature ablation: measure how a missing or zeroed feature affects a fitted model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import PAYER_PROBABILITY, PREDICTION, TARGET
from cohortvalue.models.hurdle import ValueModel
from cohortvalue.models.vectors import INPUTS_COL, nullable_feature_array
from cohortvalue.sources.workspace import stage_table

ABLATION_MODES = ("missing", "zero")


def missing_feature_impact(model: ValueModel, users_df: DataFrame) -> DataFrame:
    """Return one row per feature with the RMSE against ``target`` when the feature is intact, missing and zero, and
    the mean payer probability of affected users (those with a non-zero value) in each case.

    Every user is scored once as a baseline. An ablated variant is built and scored only if it can change the model
    inputs, which takes a single comparison for a user with no missing values.
    """
    features = model.settings.stored_features
    inputs = model.settings.inputs
    squared_error = (F.col(PREDICTION) - F.col(TARGET)) ** 2
    probability = F.col(PAYER_PROBABILITY)
    scored_df = model.score_inputs(
        model.with_inputs(users_df).withColumn("_intact", F.col(INPUTS_COL))
    )
    raw_inputs = nullable_feature_array(inputs)
    baseline_df = scored_df.select(
        TARGET,
        "_intact",
        raw_inputs.alias("_supplied"),
        F.exists(raw_inputs, F.isnull).alias("_has_gaps"),
        model.fills.if_missing(features).alias("_if_missing"),
        squared_error.alias("_error"),
        probability.alias("_p"),
    )
    baseline_df = stage_table(baseline_df, "intact-scores")

    feature_idx, mode = F.col("_place"), F.col("_way")
    is_affected = F.col("_intact")[feature_idx] != 0
    by_feature_df = baseline_df.withColumn(
        "_place", F.explode(F.lit(list(range(len(features)))))
    )
    variants_df = by_feature_df.withColumn(
        "_way", F.explode(F.lit(list(ABLATION_MODES)))
    )
    ablated_value = F.when(mode == "zero", 0.0).otherwise(
        F.col("_if_missing")[feature_idx]
    )
    # Ablating a funnel event also changes the values imputed for the user's other missing features.
    variants_df = variants_df.filter(
        F.col("_has_gaps") | (ablated_value != F.col("_intact")[feature_idx])
    )

    def ablate(value: Column, idx: Column | int) -> Column:
        return F.when(feature_idx != idx, value).when(mode == "zero", 0.0)

    fills = model.fills.stand_ins(
        lambda name: ablate(F.col("_supplied")[inputs.index(name)], inputs.index(name))
    )
    imputed = F.zip_with(
        F.transform("_supplied", ablate),
        fills,
        lambda value, fill: F.coalesce(value, fill, F.lit(0.0)),
    )
    ablated_df = variants_df.withColumn(INPUTS_COL, imputed)

    def sum_for_mode(name: str, metric: Column) -> Column:
        return F.sum(F.when(mode == name, metric))

    rescored_by_feature = model.score_inputs(ablated_df).groupBy(feature_idx)
    deltas_df = rescored_by_feature.agg(
        *(
            sum_for_mode(name, squared_error - F.col("_error")).alias(f"error_{name}")
            for name in ABLATION_MODES
        ),
        *(
            sum_for_mode(name, F.when(is_affected, probability - F.col("_p"))).alias(
                f"p_{name}"
            )
            for name in ABLATION_MODES
        ),
    )
    totals_df = by_feature_df.groupBy(feature_idx).agg(
        F.count("*").alias("test_users"),
        F.count_if(is_affected).alias("affected_users"),
        F.sum("_error").alias("error"),
        F.sum(F.when(is_affected, F.col("_p"))).alias("p"),
    )

    def total_for_mode(metric: str, name: str) -> Column:
        return F.col(metric) + (
            F.zeroifnull(f"{metric}_{name}") if name in ABLATION_MODES else 0
        )

    modes = ("intact", *ABLATION_MODES)
    return totals_df.join(deltas_df, "_place", "left").select(
        F.lit(list(features))[feature_idx].alias("feature"),
        "test_users",
        "affected_users",
        *(
            F.sqrt(F.abs(total_for_mode("error", name)) / F.col("test_users")).alias(
                f"rmse_{name}"
            )
            for name in modes
        ),
        *(
            F.try_divide(total_for_mode("p", name), "affected_users").alias(
                f"probability_{name}"
            )
            for name in modes
        ),
    )
