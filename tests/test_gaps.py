"""Test missing-feature impact analysis on users who already have other missing values."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortvalue.models.gaps import missing_feature_impact
from cohortvalue.models.hurdle import ValueEstimator
from cohortvalue.settings import PRODUCTION_SETTINGS, TargetSettings
from tests.compare import get_physical_plan

FEATURES = ("subscribe_freq", "two_week_revenue")


@pytest.fixture(scope="module")
def users(spark):
    return spark.range(840).selectExpr(
        "id AS user_id",
        "date_add(DATE '2024-01-01', int(id DIV 40)) AS first_event_date",
        "if(id % 2 = 0, 'US', 'DE') AS country",
        "id % 3 DIV 2 AS subscribe_freq",
        "if(id % 7 = 0, NULL, subscribe_freq * (1D + id % 5)) AS two_week_revenue",
        "subscribe_freq * 10 * (1D + id % 5) + id % 2 AS first_year_revenue",
        "first_year_revenue AS target",
    )


@pytest.fixture(scope="module")
def model(users):
    settings = replace(
        PRODUCTION_SETTINGS.with_tree_limit(1),
        features=FEATURES,
        target=TargetSettings(cap_quantile=None),
    )
    return ValueEstimator(settings).fit(users)


@pytest.fixture(scope="module")
def impact(model, users):
    return missing_feature_impact(model, users)


def test_variants_are_filtered_before_building_feature_arrays(impact):
    filters = [
        line for line in get_physical_plan(impact).splitlines() if "- Filter" in line
    ]
    assert filters and not [
        line for line in filters if "array(" in line or "lambdafunction" in line
    ]


def test_rmse_matches_rescoring_with_feature_nulled_or_zeroed(model, users, impact):
    actual = {row.feature: row for row in impact.collect()}
    for feature in FEATURES:
        for variant, value in (("missing", None), ("zero", 0)):
            scored = (
                model.transform(users.withColumn(feature, F.lit(value).cast("double")))
                .toArrow()
                .to_pandas()
            )
            expected_rmse = np.sqrt(
                ((scored.predicted_ltv - scored.target) ** 2).mean()
            )
            assert actual[feature][f"rmse_{variant}"] == pytest.approx(expected_rmse)
