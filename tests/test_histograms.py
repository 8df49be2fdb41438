"""Test that histogram-based boosting on columnar blocks produces the same model as Spark ML."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from cohortvalue.models import blocks, boosting, histograms, hurdle, vectors
from cohortvalue.models.bundle import ModelBundle
from cohortvalue.models.trees import load_tree_nodes
from cohortvalue.operators.matrix import prepare_training
from cohortvalue.settings import PRODUCTION_SETTINGS, TargetSettings, TreeSettings

TREE_SETTINGS = TreeSettings(
    trees=5,
    max_depth=3,
    learning_rate=0.3,
    column_sample=0.6,
    min_rows_per_leaf=40,
    max_bins=64,
)
SETTINGS = replace(
    PRODUCTION_SETTINGS,
    features=("flag", "count", "amount", "constant", "noise"),
    country_prior=None,
    target=TargetSettings(cap_quantile=None),
    classifier=TREE_SETTINGS,
    regressor=TREE_SETTINGS,
)


def generate_random_users(spark, num_users):
    return spark.range(0, num_users, 1, 4).selectExpr(
        "id AS user_id",
        "date_add(DATE '2024-01-01', int(id % 21)) AS first_event_date",
        "'US' AS country",
        "int(rand(10) < 0.3) AS flag",
        "int(7 * rand(20)) AS count",
        "randn(30) AS amount",
        "1 AS constant",
        "rand(40) AS noise",
        "greatest(0D, 3 * flag + count * amount + 5 * randn(50)) AS first_year_revenue",
    )


@pytest.fixture(scope="module")
def data(spark):
    return prepare_training(generate_random_users(spark, 20_000), SETTINGS)


def force_block_aggregation(monkeypatch):
    monkeypatch.setattr(boosting, "MIN_ROWS_FOR_BLOCKS", 0)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 1000)
    monkeypatch.setattr(histograms, "TREES_PER_DRAW", 3)
    monkeypatch.setattr(histograms, "MIN_ROWS_PER_TASK", 5000)
    monkeypatch.setattr(histograms, "MAX_COLLECTED_TALLIES", 2)


def describe_trees(spark, model):
    nodes = [
        node
        for tree in load_tree_nodes(spark, model)
        for _, node in sorted(tree.items())
    ]
    structure = [
        (node.id, node.leftChild, node.rightChild, node.split, node.rawCount)
        for node in nodes
    ]
    return structure, [
        [node.prediction, node.impurity, node.gain, *node.impurityStats]
        for node in nodes
    ]


def test_large_training_set_uses_block_aggregation_on_all_rows(spark, monkeypatch):
    for estimator_cls in (GBTClassifier, GBTRegressor):
        monkeypatch.setattr(
            estimator_cls, "fit", Mock(side_effect=AssertionError("fitted row by row"))
        )
    settings = replace(
        SETTINGS, classifier=replace(TREE_SETTINGS, trees=1, row_sample=1)
    )
    data = prepare_training(generate_random_users(spark, 330_000), settings)
    (nodes,) = load_tree_nodes(spark, boosting.fit_classifier(data, settings).model)
    assert (
        sum(node.rawCount for node in nodes.values() if node.leftChild < 0)
        == data.sizes["train"].users
    )


@pytest.mark.parametrize("fit", [boosting.fit_classifier, boosting.fit_regressor])
def test_tree_nodes_match_spark_ml(spark, data, monkeypatch, fit):
    monkeypatch.setattr(vectors, "MIN_ROWS_PER_TASK", 2000)
    expected = fit(data, SETTINGS).model
    force_block_aggregation(monkeypatch)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = fit(data, SETTINGS).model
    (structure, stats), (expected_structure, expected_stats) = describe_trees(
        spark, model
    ), describe_trees(spark, expected)
    assert type(model) is type(expected) and model.treeWeights == expected.treeWeights
    assert structure == expected_structure
    np.testing.assert_allclose(stats, expected_stats, rtol=1e-8, atol=1e-10)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_block_model_with_early_stopping_matches_spark_ml_after_save_and_load(
    spark, data, monkeypatch, tmp_path
):
    tree_settings = replace(
        TREE_SETTINGS, trees=3, max_depth=2, learning_rate=1.0, patience=1
    )
    settings = replace(
        SETTINGS,
        classifier=tree_settings,
        regressor=replace(tree_settings, learning_rate=0.9),
    )
    expected = hurdle.ValueEstimator(settings).fit_prepared(data)
    force_block_aggregation(monkeypatch)
    ModelBundle(
        hurdle.ValueEstimator(settings).fit_prepared(data, expected.fills), {}
    ).save(spark, str(tmp_path))
    scores = [
        model.transform(data.split("test"))
        .toArrow()
        .sort_by("user_id")["predicted_ltv"]
        for model in (ModelBundle.load(spark, str(tmp_path)).model, expected)
    ]
    np.testing.assert_allclose(*scores, atol=1e-9)


def test_bit_packed_histograms_match_per_feature_histograms():
    rng = np.random.default_rng(0)
    thresholds = [np.arange(count) + 0.5 for count in (1, 0, 5000, 2, 255, 1, 6)]
    values = np.column_stack(
        [rng.integers(len(splits) + 1, size=900) for splits in thresholds]
    )
    labels = rng.normal(size=900)
    weights = rng.random(900)
    sample_masks = rng.integers(4, size=900)
    batch = pa.record_batch(
        [list(values.astype(float)), labels, weights, sample_masks], list("abcd")
    )
    layout = blocks.build_bit_layout(thresholds)
    packed_blocks = [
        blocks.init_block(block, 0)
        for block in blocks.encode_blocks([batch[:0], batch], thresholds, layout)
    ]
    ((histogram,),) = blocks.tally(
        packed_blocks,
        layout,
        [blocks.pack_split(layout, 0, 6, 2)],
        [2],
        1,
        blocks.first_residual,
    )
    row_mask = (values[:, 6] > 2) & (sample_masks >= 2)
    for feature, bin_slice in blocks.histogram_slices(layout).items():
        row_stats = (1, weights, weights * labels, weights * labels**2)
        expected = [
            np.bincount(
                values[:, feature], row_mask * stat, bin_slice.stop - bin_slice.start
            )
            for stat in row_stats
        ]
        np.testing.assert_allclose(histogram[:, bin_slice], expected, atol=1e-12)
