"""Tests for assembling tree model input vectors from a wide feature table."""

import math
import re

import pytest

from cohortvalue.models.fills import ImputationValues
from cohortvalue.models.vectors import (
    INPUTS_COL,
    nullable_feature_array,
    imputed_feature_array,
    feature_vector,
)
from cohortvalue.settings import DEFAULT_SPEC

# The JVM never JIT-compiles a method with more bytes of bytecode than this, however often it runs.
JIT_METHOD_SIZE_LIMIT = 8000
FEATURES = DEFAULT_SPEC.features
FILL_VALUES = ImputationValues(
    FEATURES, [["subscribe"]], [False], [[1.0] * len(FEATURES), [2.0] * len(FEATURES)]
)
STEPS = {
    "scoring": lambda users_df: FILL_VALUES.with_inputs(users_df, FEATURES),
    "training": lambda users_df: FILL_VALUES.completed(users_df).select(
        feature_vector(FEATURES)
    ),
}


@pytest.mark.parametrize("step", STEPS)
def test_imputation_codegen_stays_within_jit_method_size_limit(spark, tmp_path, step):
    spark.range(3).selectExpr(
        *(f"int(id) AS {name}" for name in FEATURES)
    ).write.parquet(f"{tmp_path}/users")
    result_df = STEPS[step](spark.read.parquet(f"{tmp_path}/users"))
    codegen_output = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        <= JIT_METHOD_SIZE_LIMIT
    )


def test_imputes_only_nulls_and_nans_with_per_feature_values(spark):
    users_df = spark.sql(
        "SELECT * FROM VALUES (1D, 2D, 3), (double('NaN'), NULL, NULL), (double('inf'), double('-inf'), 0) t(a, b, c)"
    )
    imputed_df = ImputationValues(("a", "b"), medians=[[10.0, 20.0]]).with_inputs(
        users_df, ("b", "c", "a")
    )
    rows = imputed_df.select(
        INPUTS_COL,
        imputed_feature_array(("a", "b")),
        nullable_feature_array(("a", "b")),
    ).collect()
    assert [tuple(row) for row in rows] == [
        ([2, 3, 1], [1, 2], [1, 2]),
        ([20, 0, 10], [0, 0], [None, None]),
        ([-math.inf, 0, math.inf], [math.inf, -math.inf], [math.inf, -math.inf]),
    ]
