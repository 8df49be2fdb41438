"""Test that approximate results stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortvalue.operators import sketches
from cohortvalue.queries import cohorts, estimates, evaluation, exploration, inputs
from tests.compare import run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def close_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_event_users(spark, data_dir):
    _, summary = run_sql(exploration.EVENT_REVENUE_SUMMARY_SQL, data_dir)
    expected = {
        event_name: close_count(user_count) for event_name, user_count, _ in summary
    }
    assert dict(estimates.approx_event_users(spark, data_dir).collect()) == expected


def test_large_distinct_count_estimate_ignores_duplicates_and_partitioning(spark):
    events = spark.range(100_000, numPartitions=1).select(
        F.col("id").alias("user_id"), F.lit("e").alias("event_name")
    )
    estimate = sketches.approx_event_users(events).first().approx_users
    assert estimate == close_count(100_000)
    assert (
        sketches.approx_event_users(events.union(events).repartition(5))
        .first()
        .approx_users
        == estimate
    )


def test_cohort_retention(spark, data_dir):
    expected = {
        row[:2]: tuple(map(close_count, row[2:4]))
        for row in run_sql(cohorts.COHORT_RETENTION_SQL, data_dir)[1]
    }
    rows = estimates.approx_cohort_retention(spark, data_dir).collect()
    assert {row[:2]: row[2:4] for row in rows} == expected
    assert all(
        row.retention_rate == row.active_users / row.cohort_size <= 1 for row in rows
    )


def test_revenue_quantiles(spark, data_dir):
    labels = pd.read_parquet(f"{data_dir}/labelled_users.parquet").first_year_revenue
    rows = estimates.approx_revenue_quantiles(spark, data_dir).collect()
    assert [(row.pct, row.users) for row in rows] == [
        (percent, len(labels)) for percent in range(93, 100)
    ]
    for percent, _, estimate in rows:
        assert (
            (labels < estimate).mean() - 0.001
            <= percent / 100
            <= (labels <= estimate).mean() + 0.001
        )


def test_value_cutoffs(spark, data_dir):
    users = inputs.load_labelled_predictions(spark, data_dir).toArrow().to_pandas()
    rows = estimates.approx_value_cutoffs(spark, data_dir).collect()
    assert [row.top_pct for row in rows] == [1, 5, 10, 20]
    for percent, cutoff, top_users, capture in rows:
        top = users[users.predicted_ltv >= cutoff]
        tolerance = 0.001 * len(users) + 1
        assert (
            (users.predicted_ltv > cutoff).sum() - tolerance
            <= percent / 100 * len(users)
            <= len(top) + tolerance
        )
        assert (top_users, cutoff) == (len(top), top.predicted_ltv.min())
        assert capture == pytest.approx(
            top.first_year_revenue.sum() / users.first_year_revenue.sum()
        )


def test_payer_ranking(spark, data_dir):
    (expected,) = run_sql(evaluation.PAYER_RANKING_METRICS_SQL, data_dir)[1]
    assert tuple(
        estimates.approx_payer_ranking(spark, data_dir).first()
    ) == pytest.approx(expected, abs=0.002)


def test_payer_ranking_with_tightly_clustered_scores(spark):
    rng = np.random.default_rng(8)
    is_payer = rng.random(60_000) < 0.3
    score = 0.5 + (rng.normal(size=len(is_payer)) + is_payer) * 1e-9
    hits = is_payer[np.argsort(-score)]
    auc = hits.cumsum()[~hits].mean() / hits.sum()
    average_precision = (hits.cumsum() / np.arange(1, len(hits) + 1))[hits].mean()
    df = spark.createDataFrame(pa.table({"score": score, "y": is_payer.astype(float)}))
    actual = sketches.approx_payer_ranking(df, "score", "y").first()
    assert (actual.clf_auc, actual.clf_prauc) == pytest.approx(
        (auc, average_precision), abs=0.001
    )
