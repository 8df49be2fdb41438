"""Histogram-based gradient boosting for large training sets, computed over cached columnar blocks.

Spark ML caches several objects per row and scans every feature of every row for each level of each tree. Here a
row takes about 30 bytes, and only the smaller child of a split is aggregated. Its sibling's histogram is derived by
subtraction from the parent's.

Thresholds, row and column sampling, losses and split rules match Spark ML, and the result is a Spark ML model. The
summation order differs, so the trees can differ from Spark ML's where floating-point rounding breaks a tie between
gains or determines whether a node is pure.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortvalue.models import blocks
from cohortvalue.models.blocks import PackedSplit, BitLayout, encode_blocks, init_block
from cohortvalue.models.memory import room_to_cache
from cohortvalue.models.trees import (
    BoostedTrees,
    Booster,
    Node,
    find_candidate_splits,
    ensemble,
    iter_feature_subsets,
)
from cohortvalue.models.vectors import FEATURES_COL, LABEL_COL, WEIGHT_COL
from cohortvalue.sources.workspace import materialize

# Cached blocks hold the subsample bitmask for this many trees. They are then reloaded, which truncates their lineage.
TREES_PER_DRAW = 32
# A cached row holds its packed words, plus at most BYTES_PER_ROW for its subsample bitmask, label and margin.
BYTES_PER_WORD = 2
BYTES_PER_ROW = 30
MIN_ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 2_000_000
# Above this many partitions, histograms are reduced on the executors before being sent to the driver.
MAX_COLLECTED_TALLIES = 100
# Relative tolerance within which two gains are treated as equal.
GAIN_TOLERANCE = 1e-10


def fit_boosted(booster: Booster, train: DataFrame, rows: int) -> BoostedTrees:
    """Fit ``booster`` on ``train``, the output of ``training_set``. ``rows`` is its row count."""
    spark, (thresholds, features_per_node) = train.sparkSession, find_candidate_splits(
        booster, train
    )
    layout = blocks.build_bit_layout(thresholds)
    blocks_df = _materialize_blocks(booster, train, rows, thresholds, layout)
    loss_residual_fn = (
        blocks.logistic_residual
        if isinstance(booster, GBTClassifier)
        else blocks.squared_residual
    )
    weights = [1.0] + [booster.getStepSize()] * (booster.getMaxIter() - 1)
    roots, fitted_trees, cached_rdds = [], [], []
    # Each tree's blocks are derived from the previous tree's, so two RDDs are cached at a time.
    with room_to_cache(
        spark, 2 * rows * (BYTES_PER_ROW + BYTES_PER_WORD * len(layout))
    ):
        try:
            for tree_idx, weight in enumerate(weights):
                mask_idx, bit = divmod(tree_idx, TREES_PER_DRAW)
                source_rdd, pending_trees = (
                    (cached_rdds[-1], fitted_trees[-1:])
                    if bit
                    else (_read_blocks(blocks_df, mask_idx), fitted_trees[:])
                )
                current_rdd = source_rdd.map(
                    partial(blocks.with_trees, trees=pending_trees)
                )
                cached_rdds.append(
                    current_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                residual_fn = loss_residual_fn if tree_idx else blocks.first_residual
                histogram_fn = partial(
                    _aggregate_histograms,
                    current_rdd,
                    layout=layout,
                    bit=bit,
                    residual=residual_fn,
                )
                feature_subsets = iter_feature_subsets(
                    spark,
                    booster.getSeed() + tree_idx,
                    len(thresholds),
                    features_per_node,
                )
                nodes, splits = _grow_tree(
                    histogram_fn, feature_subsets, thresholds, layout, booster
                )
                roots.append(nodes[0])
                fitted_trees.append(
                    (splits, np.array([weight * node.prediction for node in nodes]))
                )
                if tree_idx:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
    return ensemble(spark, booster, roots, weights, len(thresholds))


def _materialize_blocks(
    booster: Booster,
    train: DataFrame,
    rows: int,
    thresholds: Sequence[np.ndarray],
    layout: BitLayout,
) -> DataFrame:
    """Encode and materialize the training set as blocks, with per-row bitmasks of the trees that sample each row."""

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in encode_blocks(batches, thresholds, layout):
            yield pa.record_batch([[pickle.dumps(block)]], ["block"])

    def encode_label(value: Column) -> Column:
        return 2 * value - 1 if isinstance(booster, GBTClassifier) else value

    # The higher-order function stops Spark's codegen from putting all masks in one method too large for the JVM to compile.
    label = F.transform(F.array(LABEL_COL), encode_label)[0].alias(LABEL_COL)
    masks = (
        _subsample_bitmask(booster, start).alias(f"draw_{start}")
        for start in range(0, booster.getMaxIter(), TREES_PER_DRAW)
    )
    masked_df = train.select(
        vector_to_array(FEATURES_COL).alias(FEATURES_COL), label, WEIGHT_COL, *masks
    )
    parallelism = train.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, math.ceil(rows / MIN_ROWS_PER_TASK)),
        math.ceil(rows / MAX_ROWS_PER_TASK),
    )
    return materialize(
        masked_df.coalesce(num_partitions).mapInArrow(serialize_blocks, "block binary")
    )


def _subsample_bitmask(booster: Booster, first_tree: int) -> Column:
    """Return a bitmask of the trees from ``first_tree`` that sample the row. The seeds reproduce Spark ML's sampling."""
    seed = booster.getSeed() + first_tree + 1
    rate = booster.getSubsamplingRate()
    bits = range(min(TREES_PER_DRAW, booster.getMaxIter() - first_tree))
    return F.expr(
        " | ".join(
            f"shiftleft(bigint(rand({seed + bit}L) < {rate!r}D), {bit})" for bit in bits
        )
    )


def _read_blocks(blocks_df: DataFrame, mask_idx: int) -> RDD:
    return blocks_df.rdd.map(lambda row: init_block(pickle.loads(row.block), mask_idx))


def _aggregate_histograms(cached: RDD, **request: object) -> np.ndarray:
    histograms_rdd = cached.mapPartitions(partial(blocks.tally, **request))
    if cached.getNumPartitions() > MAX_COLLECTED_TALLIES:
        return histograms_rdd.treeReduce(operator.add)
    return sum(histograms_rdd.collect())


def _grow_tree(
    histogram_fn: Callable[..., np.ndarray],
    feature_subsets: Iterator[Sequence[int]],
    thresholds: Sequence[np.ndarray],
    layout: BitLayout,
    booster: Booster,
) -> tuple[list[Node], list[PackedSplit]]:
    """Grow one tree with one pass over the data per level. Nodes consume feature subsets in Spark ML's order."""
    slices = blocks.histogram_slices(layout)
    splits = []
    histograms = {0: histogram_fn(forks=[], nodes=[0])[0]}
    nodes, level = [Node(*histograms[0][:, slices[0]].sum(axis=1))], [0]
    for depth in range(1, booster.getMaxDepth() + 1):
        next_level, sibling_groups = [], []
        for node_id in level:
            split = _find_best_split(
                histograms[node_id],
                next(feature_subsets),
                slices,
                booster.getMinInstancesPerNode(),
            )
            node, child_ids = nodes[node_id], (len(nodes), len(nodes) + 1)
            if split is None:
                node.splittable = False
                continue
            node.gain, node.feature, last_left_bin, node.children = split
            node.threshold = thresholds[node.feature][last_left_bin]
            splits.append(
                blocks.pack_split(layout, node_id, node.feature, last_left_bin)
            )
            nodes += node.children
            if impure_ids := [
                child
                for child in child_ids
                if abs(nodes[child].impurity) >= np.finfo(float).eps
            ]:
                next_level += impure_ids
                sibling_groups.append(
                    (node_id, *sorted(child_ids, key=lambda child: nodes[child].rows))
                )
        if depth == booster.getMaxDepth() or not sibling_groups:
            break
        smaller_hists = histogram_fn(
            forks=splits, nodes=[smaller for _, smaller, _ in sibling_groups]
        )
        for (parent, smaller, larger), smaller_hist in zip(
            sibling_groups, smaller_hists, strict=True
        ):
            larger_hist = histograms.pop(parent) - smaller_hist
            histograms[smaller], histograms[larger] = smaller_hist, np.where(
                larger_hist[0] > 0, larger_hist, 0.0
            )
        level = next_level[::-1]
    return nodes, splits


def _find_best_split(
    histogram: np.ndarray,
    features: Sequence[int],
    slices: Mapping[int, slice],
    min_rows: int,
) -> tuple[float, int, int, tuple[Node, Node]] | None:
    """Return (gain, feature, last left bin, children) for the first split with maximal variance reduction, if any."""
    cumsums = [histogram[:, slices[feature]].cumsum(axis=1) for feature in features]
    left = np.hstack(cumsums)
    right = np.hstack([sums[:, -1:] - sums for sums in cumsums])
    candidates = np.flatnonzero((left[0] >= min_rows) & (right[0] >= min_rows))
    if not len(candidates):
        return None
    left = left[:, candidates]
    right = right[:, candidates]
    _, weight, _, sum_squares = left[:, 0] + right[:, 0]
    gains = (
        left[1] * right[1] * ((left[2] / left[1] - right[2] / right[1]) / weight) ** 2
    )
    best = np.argmax(gains >= gains.max() * (1 - GAIN_TOLERANCE))
    if gains[best] <= GAIN_TOLERANCE**2 * sum_squares / weight:
        return None
    offsets = np.cumsum([0, *(sums.shape[1] for sums in cumsums)])
    feature_pos = np.searchsorted(offsets, candidates[best], side="right") - 1
    children = Node(*left[:, best]), Node(*right[:, best])
    return (
        gains[best],
        features[feature_pos],
        int(candidates[best] - offsets[feature_pos]),
        children,
    )
