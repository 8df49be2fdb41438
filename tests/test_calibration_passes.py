"""Test that calibration does not recompute upstream scores."""

import pytest
from pyspark.sql import functions as F

from cohortvalue.models.calibration import fit_isotonic


def test_isotonic_fit_scores_each_user_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(user_id):
        call_count.add(1)
        return float(user_id % 2)

    users = spark.range(40).select(
        score("id").alias("raw"), F.expr("double(id % 4 = 1)").alias("revenue")
    )
    model = fit_isotonic(users, "raw", "revenue", "probability")
    assert list(model.predictions) == pytest.approx([0, 0.5])
    assert call_count.value == 40
