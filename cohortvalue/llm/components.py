"""Connected components: distributed graph contraction for edge tables, and in-memory union-find within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.llm import salting
from cohortvalue.sources.workspace import stage_table

NODE = "node"
NEIGHBOUR = "neighbour"
ROOT = "root"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list (``node``, ``neighbour``) with ``root``, its component's representative.

    The graph is contracted until no edges remain (Łącki, Mirrokni and Włodarczyk 2018): each node is mapped
    to the node with the lowest hash among itself and its neighbours. Dense subgraphs collapse in a few iterations,
    and a chain shrinks by a constant fraction in each. To handle skew, the edges of high-degree nodes are partially
    aggregated before the shuffle and salted by degree in every join. Each iteration is materialized to shared storage.
    """
    contractions: list[_Contraction] = []
    edges_df = _materialize(edges_df)
    while (edge_count := edges_df.count()) or not contractions:
        contractions.append(contraction := _Contraction.of(edges_df, edge_count))
        contracted_df = contraction.follow(
            contraction.follow(edges_df, NODE).distinct(), NEIGHBOUR
        ).filter(F.col(NODE) != F.col(NEIGHBOUR))
        canonical_df = contracted_df.select(
            F.least(NODE, NEIGHBOUR).alias(NODE),
            F.greatest(NODE, NEIGHBOUR).alias(NEIGHBOUR),
        )
        edges_df = _materialize(canonical_df.distinct())
    roots_df = contractions.pop().moves
    for previous in reversed(contractions):
        # Reuse this iteration's hot keys: only a high-degree node can be the root of many nodes.
        roots_df = _materialize(
            _Contraction(roots_df, previous.hubs).follow(previous.moves, ROOT)
        )
    return roots_df


class _Contraction(NamedTuple):
    """One contraction step: the ``node`` to ``root`` mapping, and the hot keys with too many edges for one task."""

    moves: DataFrame
    hubs: salting.HotKeys

    @classmethod
    def of(cls, edges_df: DataFrame, edge_count: int) -> _Contraction:
        min_hash_node = F.when(
            F.xxhash64(NODE) < F.xxhash64(NEIGHBOUR), F.col(NODE)
        ).otherwise(F.col(NEIGHBOUR))
        endpoints_df = edges_df.select(
            F.explode(F.array(NODE, NEIGHBOUR)).alias("end"), min_hash_node.alias(ROOT)
        )
        by_node = endpoints_df.groupBy(F.col("end").alias(NODE))
        degree = F.col("degree")
        nodes_df = _materialize(
            by_node.agg(
                F.min_by(ROOT, F.xxhash64(ROOT)).alias(ROOT),
                F.count("*").alias("degree"),
            )
        )
        hot_keys = salting.HotKeys()
        if edge_count > salting.ROWS_PER_SALT:
            hot_keys = salting.HotKeys.of(
                nodes_df.filter(degree > salting.ROWS_PER_SALT), NODE, degree
            )
        return cls(nodes_df.select(NODE, ROOT), hot_keys)

    def follow(self, df: DataFrame, node_col: str) -> DataFrame:
        """Replace each node in ``node_col`` with its root, leaving unmapped nodes unchanged.

        Hot keys are salted by row hash, which distributes their edges by the other endpoint.
        """
        mapping_df = self.moves.select(
            F.col(NODE).alias(node_col), F.col(ROOT).alias("target")
        )
        joined_df = self.hubs.join(df, mapping_df, node_col, F.xxhash64(*df.columns))
        return joined_df.withColumn(node_col, F.coalesce("target", node_col)).select(
            *df.columns
        )


def _materialize(df: DataFrame) -> DataFrame:
    return stage_table(df, "components")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (left, right) pair in place. ``roots`` maps each element to the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
