"""Feature vector assembly and weighted training sets for Spark ML."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import USER_ID
from cohortvalue.functions.numeric import nan_to_null
from cohortvalue.sources.workspace import materialize

INPUTS_COL = "_inputs"
FEATURES_COL = "_features"
LABEL_COL = "_outcome"
WEIGHT_COL = "_weight"

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
# The partition count grows with the data up to this limit, then stays fixed until partitions reach MAX_ROWS_PER_TASK.
SMALL_DATA_PARTITIONS = 32


def raw_feature_array(features: Sequence[str]) -> Column:
    """Return the features as an array of doubles, preserving nulls and NaNs."""
    values = (f"double(`{name}`)" for name in features)
    return F.expr(f"array({', '.join(values)})").cast("array<double>")


def imputed_feature_array(
    features: Sequence[str], fill_values: Column | None = None
) -> Column:
    """Return the feature array for tree models, imputing nulls and NaNs by position from ``fill_values`` (default 0).

    Imputation uses a higher-order function over the array. With one expression per feature, Spark would generate a
    method too large for the JVM to compile, and every row would be interpreted.
    """
    raw_array = raw_feature_array(features)
    fill_values = (
        F.array_repeat(F.lit(0.0), len(features))
        if fill_values is None
        else fill_values
    )
    imputed = F.zip_with(
        raw_array,
        fill_values,
        lambda value, fill_value: F.coalesce(nan_to_null(value), fill_value),
    )
    # array_contains returns null if there is no match and the array holds a null, so this detects both NaN and null.
    return F.when(~F.array_contains(raw_array, math.nan), raw_array).otherwise(imputed)


def nullable_feature_array(features: Sequence[str]) -> Column:
    """Return the features as an array with NaNs replaced by null."""
    return imputed_feature_array(
        features, F.array_repeat(F.lit(None).cast("double"), len(features))
    )


def feature_vector(features: Sequence[str], values: Column | None = None) -> Column:
    """Convert the features, or a prebuilt ``values`` array, to a Spark ML vector.

    The vector size is set in the column metadata so that Spark does not run a job to infer it.
    """
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    return array_to_vector(
        imputed_feature_array(features) if values is None else values
    ).alias(FEATURES_COL, metadata=metadata)


def training_set(
    users: DataFrame,
    features: Sequence[str],
    outcome: Column,
    weight: Column,
    size: int,
) -> DataFrame:
    """Build a materialized training set with one weighted row for each of the ``size`` users.

    Spark ML samples rows per partition. Partitioning and row order therefore depend only on the users, not on the
    storage layout or the cluster, so a seeded fit is reproducible anywhere.
    """
    num_partitions = max(
        2,
        min(SMALL_DATA_PARTITIONS, math.ceil(size / MIN_ROWS_PER_TASK)),
        math.ceil(size / MAX_ROWS_PER_TASK),
    )
    train_df = users.select(
        USER_ID,
        *features,
        outcome.cast("double").alias(LABEL_COL),
        weight.alias(WEIGHT_COL),
    )
    partitioned_df = train_df.repartition(num_partitions, USER_ID).sortWithinPartitions(
        USER_ID
    )
    return materialize(
        partitioned_df.select(feature_vector(features), LABEL_COL, WEIGHT_COL)
    )
