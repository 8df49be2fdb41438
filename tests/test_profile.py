"""Test that column profiling keeps the number of rows per task bounded."""

import re

import pytest

from cohortvalue.operators import quality
from tests.compare import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("size", [600, 1200])
def test_profile_scales_partitions_with_row_count_and_aggregates_after_shuffle(
    spark, monkeypatch, size
):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    df = spark.range(size).selectExpr(
        "string(id DIV 2) AS name", "if(id % 2 = 0, double('NaN'), NULL) AS amount"
    )
    profile = quality.column_profile(df)
    first_shuffle = get_physical_plan(profile).rpartition("Exchange")[2]
    assert (
        re.match(rf" hashpartitioning\(.*, {size // 100}\)", first_shuffle)
        and "Aggregate" not in first_shuffle
    )
    assert_same_rows(
        profile,
        [
            ("name", "string", 0, size, size // 2),
            ("amount", "double", size, size, size // 2),
        ],
    )
