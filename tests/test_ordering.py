"""Test the operators that avoid a global sort or large join against brute-force results on skewed data."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortvalue.operators import ordering
from cohortvalue.operators.lookup import LookupTable
from cohortvalue.operators.quantiles import (
    QUARTILES,
    describe_groups,
    exact_quantiles,
    value_counts,
)
from cohortvalue.sources.tables import create_local_df
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import NAN


def generate_skewed_rows(count):
    """Generate rows where about half share one group and about half share one score."""
    rng = random.Random(count)
    groups = ["hot"] * 4 + [None, "", '"é\\', "\U0001f30d"]
    return [
        dict(
            group=rng.choice(groups),
            score=rng.choice([0.0, rng.random()]),
            id=2**60 + i,
            amount=rng.random(),
        )
        for i in range(count)
    ]


def make_df(spark, rows):
    return create_local_df(
        spark, rows, "group string, score double, id long, amount double"
    )


@pytest.mark.parametrize(
    "count, grouped", [(0, False), (1, True), (700, False), (700, True)]
)
def test_running_totals_match_sorted_cumulative_sums(
    spark, monkeypatch, count, grouped
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 30)
    rows = generate_skewed_rows(count)

    def group_key(row):
        return str(row["group"]) if grouped else ""

    expected = []
    for _, members in groupby(
        sorted(rows, key=lambda row: (group_key(row), -row["score"], row["id"])),
        group_key,
    ):
        members = list(members)
        sums = list(accumulate(row["amount"] for row in members))
        expected += [
            (row["id"], rank + 1, len(members), sums[rank], sums[-1])
            for rank, row in enumerate(members)
        ]

    amounts = {"rows": F.lit(1), "amount": F.col("amount")}
    actual = ordering.with_running_totals(
        make_df(spark, rows),
        [-F.col("score"), F.col("id")],
        amounts,
        ["group"] * grouped,
    )
    assert_same_rows(
        actual.select("id", "cum_rows", "total_rows", "cum_amount", "total_amount"),
        expected,
    )


def test_single_group_with_tied_scores_is_spread_across_all_partitions(spark):
    df = spark.range(20_000).withColumns({"group": F.lit("hot"), "score": F.lit(0.0)})
    ranked = ordering.with_running_totals(
        df, [F.col("score"), F.col("id")], {"rows": F.lit(1)}, ["group"]
    )
    sizes = [
        row[1]
        for row in ranked.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("cum_rows") > 0))
        .collect()
    ]
    assert len(sizes) == 4 and max(sizes) < 7000


def test_quantiles_interpolate_and_ignore_missing_values(spark):
    df = create_local_df(
        spark, ({"x": x} for x in [0.0, 0.0, 0.0, 10.0, 100.0, None, NAN]), "x double"
    )
    assert exact_quantiles(df, "x", [0, 0.5, 0.99, 1]) == pytest.approx(
        [0, 0, 96.4, 100]
    )
    assert exact_quantiles(df.filter("x is null"), "x", [0.5]) == [None]


@pytest.mark.parametrize("max_sorted", [100_000, 5])
def test_quantiles_match_numpy_with_and_without_bracket_narrowing(spark, max_sorted):
    noise = F.pmod(F.xxhash64("id"), F.lit(10**9)) / 1e6
    df = spark.range(60_001, numPartitions=5).select(
        F.when(F.col("id") % 3 == 0, noise).otherwise(0.0).alias("x")
    )
    quantiles = [0.5, 0.66666, 0.93, 0.99999]
    expected = np.quantile(df.toArrow()["x"].to_numpy(), quantiles)
    assert exact_quantiles(df, "x", quantiles, max_sorted) == pytest.approx(
        expected, rel=1e-12
    )


def test_group_summary_statistics_match_numpy(spark):
    rows = [*generate_skewed_rows(500), {"group": "single", "score": 3.0}]
    expected = []
    for group in {row["group"] for row in rows}:
        scores = np.array([row["score"] for row in rows if row["group"] == group])
        stddev = scores.std(ddof=1) if len(scores) > 1 else None
        expected.append(
            (
                group,
                len(scores),
                scores.mean(),
                stddev,
                *np.quantile(scores, [0, 0.25, 0.5, 0.75, 1]),
            )
        )
    counts = value_counts(make_df(spark, rows), "score", ["group"])
    assert_same_rows(describe_groups(counts, ["group"], QUARTILES), expected)


@pytest.mark.parametrize(
    "budget, extra_key, broadcast",
    [(1000, "", True), (100, "", False), (1000, "x" * 3000, False)],
)
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, budget, extra_key, broadcast
):
    values = {"hot": 1, "\U0001f30d": 2, "unused": 3, extra_key: 4}
    entries = ({"group": key, "value": value} for key, value in values.items())
    lookup_df = create_local_df(spark, entries, "group string, value int")
    rows = generate_skewed_rows(200)
    joined = (
        LookupTable.of(lookup_df, ["group"], budget)
        .join(make_df(spark, rows))
        .select("id", "value")
    )
    assert_same_rows(joined, [(row["id"], values.get(row["group"])) for row in rows])
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == broadcast
