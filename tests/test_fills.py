"""Test median imputation of missing features."""

from dataclasses import replace

import pytest

from cohortvalue.models.fills import ImputationValues
from cohortvalue.settings import PRODUCTION_SETTINGS
from tests.compare import executed_plans

SETTINGS = replace(PRODUCTION_SETTINGS, features=("subscribe", "two_week_revenue"))


def test_integer_medians_use_value_counts_regardless_of_partitioning(spark):
    for num_partitions in (1, 7):
        users = spark.range(0, 200_001, 1, num_partitions).selectExpr(
            "id % 2 AS subscribe", "id AS two_week_revenue"
        )
        with executed_plans(spark) as plans:
            assert ImputationValues.fit(users, SETTINGS).medians == [
                [0, 100_000],
                [1, 99_999],
            ]
        assert not [plan for plan in plans if "percentile" in plan]


@pytest.mark.parametrize("gap", ["NULL", "double('NaN')"])
def test_ignores_missing_values_and_uses_fallback_median_for_all_missing_group(
    spark, gap
):
    values_sql = f"VALUES (0, NULL), (0, {gap}), (1, 4), (1, 9), (1, {gap}), (1, NULL)"
    users = spark.sql(values_sql).toDF(*SETTINGS.features)
    imputation = ImputationValues.fit(users, SETTINGS)
    assert (imputation.medians, imputation.usual) == ([[0, 4], [1, 4]], [True])
    assert ImputationValues.fit(users.limit(0), SETTINGS).medians == [[0, 0], [0, 0]]
