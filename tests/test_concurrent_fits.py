"""Test that concurrent model fits share a memory budget and reuse intermediate results."""

import time
from dataclasses import replace
from functools import partial
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.ml.regression import GBTRegressor

from cohortvalue.models import boosting, memory
from cohortvalue.models.fills import ImputationValues
from cohortvalue.operators.matrix import prepare_training
from cohortvalue.plans.experiments import fit_variants, tune_trees
from cohortvalue.session import run_concurrently
from cohortvalue.settings import PRODUCTION_SETTINGS, TargetSettings, TreeSettings

RAW = TargetSettings(cap_quantile=None)
LOGGED = TargetSettings(cap_quantile=None, log=True)
SETTINGS = replace(
    PRODUCTION_SETTINGS.with_tree_limit(1),
    features=("a",),
    country_prior=None,
    target=RAW,
    calibration="none",
)


@pytest.fixture(scope="module")
def users(spark):
    return spark.range(420).selectExpr(
        "id AS user_id",
        "date_add(DATE '2024-01-01', int(id DIV 20)) AS first_event_date",
        "'US' AS country",
        "id % 4 AS a",
        "10D * a AS first_year_revenue",
    )


def test_fits_exceeding_memory_budget_run_sequentially(spark, users, monkeypatch):
    events = []

    def fake_fit(*_):
        events.append("start")
        time.sleep(1)
        events.append("end")

    monkeypatch.setattr(GBTRegressor, "fit", fake_fit)
    monkeypatch.setattr(memory, "BYTES_PER_ROW", 2**40)
    run_concurrently(
        spark,
        [partial(boosting.fit_regressor, prepare_training(users, SETTINGS), SETTINGS)]
        * 2,
    )
    assert events == ["start", "end"] * 2


def test_small_fits_run_concurrently_after_large_fit_fails(spark):
    with pytest.raises(ZeroDivisionError), memory.reserve_training_memory(
        spark, 10**12, 30
    ):
        raise ZeroDivisionError
    barrier = Barrier(3)

    def fake_fit():
        with memory.reserve_training_memory(spark, 1000, 30):
            return barrier.wait(timeout=60)

    assert sorted(run_concurrently(spark, [fake_fit] * 3)) == [0, 1, 2]


def test_imputation_values_are_fitted_once_across_target_variants(users, monkeypatch):
    monkeypatch.setattr(
        ImputationValues, "fit", fit_spy := Mock(wraps=ImputationValues.fit)
    )
    experiments = fit_variants(
        users, {"raw": SETTINGS, "logged": replace(SETTINGS, target=LOGGED)}
    )
    assert fit_spy.call_count == 1
    assert [experiment.model.fills.medians for experiment in experiments.values()] == [
        [[1.0]]
    ] * 2


def test_tuning_builds_one_training_set_per_stage_and_matches_standalone_metrics(
    users, monkeypatch
):
    tree_settings = TreeSettings(trees=1, max_depth=1, patience=1)
    settings = replace(SETTINGS, classifier=tree_settings, regressor=tree_settings)
    standalone_metric = boosting.fit_regressor(
        prepare_training(users, settings), settings
    ).best_metric
    monkeypatch.setattr(
        boosting, "training_set", training_set_spy := Mock(wraps=boosting.training_set)
    )
    trials = tune_trees(users, settings, [{"max_depth": 1}, {"max_depth": 2}]).collect()
    assert training_set_spy.call_count == 2
    assert [trial.val_metric for trial in trials] == pytest.approx(
        [1, 1, standalone_metric, 0]
    )
