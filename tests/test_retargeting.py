"""Test refitting an existing model with different target settings."""

from dataclasses import replace

import pytest

from cohortvalue.plans.experiments import Experiment
from cohortvalue.settings import PRODUCTION_SETTINGS, PriorSettings, TargetSettings
from tests.compare import assert_same_rows


@pytest.mark.parametrize("prior", [None, PriorSettings(in_dollars=False)])
def test_retargeted_model_matches_fresh_fit_and_reuses_target_independent_stages(
    spark, prior
):
    users = spark.range(420).selectExpr(
        "id AS user_id",
        "date_add(DATE '2024-01-01', int(id DIV 20)) AS first_event_date",
        "if(id % 3 = 0, 'US', 'DE') AS country",
        "id % 4 AS a",
        "10D * a + if(country = 'US', 5, 0) AS first_year_revenue",
    )
    raw_target = TargetSettings(cap_quantile=None)
    log_target = TargetSettings(cap_quantile=None, log=True)
    settings = replace(
        PRODUCTION_SETTINGS.with_tree_limit(1),
        features=("a",),
        country_prior=prior,
        target=raw_target,
    )
    original = Experiment.fit(users, settings)
    retargeted = original.retargeted(users, log_target)
    assert_same_rows(
        retargeted.scores(),
        Experiment.fit(users, replace(settings, target=log_target)).scores(),
    )
    assert (
        original.retargeted(users, raw_target) is original
        and retargeted.model.fills is original.model.fills
    )
    assert (retargeted.model.classifier is original.model.classifier) == (prior is None)
