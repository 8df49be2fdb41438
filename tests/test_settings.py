import json
from dataclasses import asdict, replace

import pytest

from cohortvalue.settings import (
    EXPERIMENT_SETTINGS,
    PRODUCTION_SETTINGS,
    FeatureSpec,
    ModelSettings,
    SplitShares,
    TreeSettings,
)


def test_model_inputs_end_with_country_prior():
    assert (
        len(PRODUCTION_SETTINGS.inputs) == 37 and len(EXPERIMENT_SETTINGS.inputs) == 29
    )
    assert PRODUCTION_SETTINGS.inputs[0] == "day_1" and PRODUCTION_SETTINGS.inputs[
        -2:
    ] == ("two_week_revenue", "country_avg_revenue")
    assert (
        "country_avg_revenue"
        not in replace(EXPERIMENT_SETTINGS, country_prior=None).inputs
    )


@pytest.mark.parametrize(
    "settings",
    [
        PRODUCTION_SETTINGS,
        EXPERIMENT_SETTINGS,
        replace(EXPERIMENT_SETTINGS, country_prior=None, gate=None),
    ],
)
def test_settings_round_trip_through_json(settings):
    assert (
        PRODUCTION_SETTINGS.updated(json.loads(json.dumps(asdict(settings))))
        == settings
    )


def test_update_changes_only_specified_fields():
    updated = EXPERIMENT_SETTINGS.updated({"gate": None, "classifier": {"trees": 7}})
    assert updated == replace(
        EXPERIMENT_SETTINGS,
        gate=None,
        classifier=replace(EXPERIMENT_SETTINGS.classifier, trees=7),
    )


def test_tree_limit_never_increases_tree_count():
    limited = PRODUCTION_SETTINGS.with_tree_limit(700)
    assert (limited.classifier.trees, limited.regressor.trees) == (600, 700)


@pytest.mark.parametrize(
    "build",
    [
        lambda: FeatureSpec(last_day=63),
        lambda: FeatureSpec(day_intervals=((0, 2),)),
        lambda: FeatureSpec(events=("paywall",)),
        lambda: SplitShares(0.9, 0.2),
        lambda: TreeSettings(trees=0, max_depth=3),
        lambda: ModelSettings(calibration="platt"),
    ],
)
def test_invalid_settings_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
