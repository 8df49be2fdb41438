"""Test Shapley values of random trees against a brute-force sum over all coalitions."""

import math
from itertools import combinations, count
from unittest.mock import Mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from cohortvalue.models import shapley
from cohortvalue.models.shapley import base_value, shapley_values, extract_leaves

NUM_FEATURES = 5


def generate_random_tree(rng, depth):
    """Generate tree nodes in Spark ML's saved format. The last feature is unused; others may repeat on a path."""
    nodes, ids = {}, count()

    def build_subtree(weight, remaining_depth):
        node_id = next(ids)
        left = right = -1
        if remaining_depth and rng.random() < 0.85:
            left_fraction = rng.uniform(0.001, 0.999)
            left = build_subtree(weight * left_fraction, remaining_depth - 1)
            right = build_subtree(weight * (1 - left_fraction), remaining_depth - 1)
        split = Row(
            featureIndex=int(rng.integers(NUM_FEATURES - 1)),
            leftCategoriesOrThreshold=[float(rng.integers(3))],
        )
        nodes[node_id] = Row(
            prediction=rng.normal(),
            impurityStats=[weight],
            leftChild=left,
            rightChild=right,
            split=split,
        )
        return node_id

    build_subtree(100.0, depth)
    return nodes


def expected_output(nodes, row, coalition, node_id=0):
    node = nodes[node_id]
    if node.leftChild < 0:
        return node.prediction
    feature = node.split.featureIndex
    children = (node.leftChild, node.rightChild)
    if feature in coalition:
        goes_right = row[feature] > node.split.leftCategoriesOrThreshold[0]
        return expected_output(nodes, row, coalition, children[int(goes_right)])
    weights = [
        nodes[child].impurityStats[0] / node.impurityStats[0] for child in children
    ]
    return sum(
        weight * expected_output(nodes, row, coalition, child)
        for weight, child in zip(weights, children)
    )


def reference_shapley_value(nodes, row, feature):
    other_features = [other for other in range(len(row)) if other != feature]
    return sum(
        (
            expected_output(nodes, row, {*coalition, feature})
            - expected_output(nodes, row, coalition)
        )
        / (len(row) * math.comb(len(other_features), size))
        for size in range(len(row))
        for coalition in combinations(other_features, size)
    )


@settings(max_examples=40, deadline=None, database=None)
@given(seed=st.integers(0, 2**32), depth=st.integers(0, 6))
def test_shapley_values_match_brute_force(seed, depth):
    rng = np.random.default_rng(seed)
    nodes = generate_random_tree(rng, depth)
    rows = rng.integers(4, size=(4, NUM_FEATURES)).astype(float)[[0, 1, 2, 3, 1]]
    leaves = list(extract_leaves(nodes, 0.5))
    expected = [
        [
            0.5 * reference_shapley_value(nodes, row, feature)
            for feature in range(NUM_FEATURES)
        ]
        for row in rows
    ]
    np.testing.assert_allclose(shapley_values(leaves, rows), expected, atol=1e-12)
    assert math.isclose(
        base_value(leaves), 0.5 * expected_output(nodes, rows[0], ()), abs_tol=1e-12
    )


def test_shared_conditions_are_evaluated_once_and_cache_size_does_not_affect_values(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    leaves = [
        leaf
        for _ in range(20)
        for leaf in extract_leaves(generate_random_tree(rng, 4), 0.5)
    ]
    rows = rng.uniform(-1, 3, size=(50, NUM_FEATURES))
    conditions = [
        condition
        for leaf in leaves
        for condition in zip(leaf.features, leaf.low.flat, leaf.high.flat)
    ]
    monkeypatch.setattr(shapley, "_within", within_spy := Mock(wraps=shapley._within))
    values = shapley_values(leaves, rows)
    assert within_spy.call_count == len(set(conditions)) < len(conditions) / 5
    monkeypatch.setattr(shapley, "KEPT_CONDITIONS", 1)
    np.testing.assert_array_equal(shapley_values(leaves, rows), values)


def test_contributions_sum_to_prediction_at_max_path_length():
    size = shapley.MAX_PATH_FEATURES
    leaf = shapley.Leaf(
        3.0,
        np.arange(size),
        np.zeros((size, 1)),
        np.ones((size, 1)),
        np.full((size, 1), 0.9),
    )
    rows = np.vstack([np.ones(size), 1 - np.eye(size)])
    outputs = shapley_values([leaf], rows).sum(axis=1) + base_value([leaf])
    np.testing.assert_allclose(outputs, [3.0] + [0.0] * size, atol=1e-12)
