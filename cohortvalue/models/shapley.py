"""Exact Shapley values of tree ensembles for a batch of rows.

An absent feature follows both branches of a split in proportion to their training weight (Lundberg, Erion and Lee
2018, arXiv:1802.03888). Each leaf then defines a separate cooperative game: its output times one factor per feature
on its path, which is 0 or 1 if the feature is present and its cover fraction (share of training weight) otherwise.
The Shapley value of such a product is the integral of its derivative along the diagonal (Owen 1972), a polynomial
that Gauss-Legendre quadrature integrates exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Row

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PATH_FEATURES = 16
# LRU cache size for evaluated path conditions, most of which are shared between leaves. Each takes one byte per row.
KEPT_CONDITIONS = 256

_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(MAX_PATH_FEATURES // 2)


@dataclass(frozen=True)
class Leaf:
    """A leaf and its path conditions. A row reaches it if ``low < value <= high`` for each of ``features``."""

    output: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def credits(self) -> np.ndarray:
        """Return a lookup table of Shapley values by path feature (rows) and bitmask of met conditions (columns)."""
        num_features = len(self.features)
        delta = (
            np.arange(2**num_features) >> np.arange(num_features)[:, None] & 1
        ) - self.share
        factors = self.share + delta * (_POINTS[:, None, None] + 1) / 2
        leave_one_out = factors.prod(axis=1, keepdims=True) / factors
        return self.output * delta * np.tensordot(_WEIGHTS / 2, leave_one_out, axes=1)


def extract_leaves(nodes: Mapping[int, Row], weight: float) -> Iterator[Leaf]:
    """Yield the leaves of a saved Spark ML regression tree, with predictions scaled by ``weight``."""
    stack = [(nodes[0], {})]
    while stack:
        node, path = stack.pop()
        if len(path) > MAX_PATH_FEATURES:
            raise ValueError(
                f"Trees that test more than {MAX_PATH_FEATURES} features on one path are not supported"
            )
        if node.leftChild < 0:
            conditions = np.array(list(path.values())).reshape(-1, 3)
            yield Leaf(
                weight * node.prediction,
                np.array(list(path), dtype=int),
                *np.hsplit(conditions, 3),
            )
            continue
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, cover = path.get(feature, (-np.inf, np.inf, 1.0))
        child_bounds = {
            node.leftChild: (low, min(high, threshold)),
            node.rightChild: (max(low, threshold), high),
        }
        for child, bounds in child_bounds.items():
            child_cover = cover * nodes[child].impurityStats[0] / node.impurityStats[0]
            stack.append((nodes[child], path | {feature: (*bounds, child_cover)}))


def base_value(leaves: Sequence[Leaf]) -> float:
    """Return the expected model output when every feature is absent."""
    return float(sum(leaf.output * leaf.share.prod() for leaf in leaves))


def shapley_values(leaves: Sequence[Leaf], rows: np.ndarray) -> np.ndarray:
    """Return Shapley values in the shape of ``rows`` (users by features). Duplicate rows are computed only once."""
    row_keys = (
        np.ascontiguousarray(rows).view(f"V{rows.itemsize * rows.shape[1]}").ravel()
    )
    _, unique_idx, inverse_idx = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    columns = np.ascontiguousarray(rows[unique_idx].T)
    contributions = np.zeros_like(columns)
    evaluate_condition = lru_cache(KEPT_CONDITIONS)(
        lambda feature, low, high: _within(columns[feature], low, high)
    )
    for leaf in leaves:
        features = leaf.features.tolist()
        bitmasks = np.zeros(len(unique_idx), np.uint16)
        for condition in reversed(list(zip(features, leaf.low.flat, leaf.high.flat))):
            bitmasks += bitmasks
            bitmasks += evaluate_condition(*condition)
        bitmasks = bitmasks.astype(np.intp)
        for feature, lookup in zip(features, leaf.credits()):
            contributions[feature] += lookup[bitmasks]
    return contributions.T[inverse_idx]


def _within(values: np.ndarray, low: float, high: float) -> np.ndarray:
    return (values > low) & (values <= high)
