"""Random-projection trees (Dasgupta and Freund 2008), searched with a single shared priority queue."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_NUM_CANDIDATE_DIRECTIONS = 4


@dataclass(frozen=True)
class ProjectionForest:
    """The splitting hyperplanes of all trees. A child is the index of another hyperplane, or ``~leaf`` for a leaf.

    Leaf ids are unique across the forest. ``leaf_sizes`` holds the number of training vectors in each leaf.
    """

    roots: list[int]
    normals: np.ndarray
    levels: np.ndarray
    children: np.ndarray
    leaf_trees: np.ndarray
    leaf_sizes: np.ndarray

    @classmethod
    def grow_tree(
        cls, vectors: np.ndarray, leaf_size: int, seed: Sequence[int]
    ) -> ProjectionForest:
        """Split by random hyperplanes until each leaf has at most ``leaf_size`` vectors, or only identical ones."""
        rng = np.random.default_rng(seed)
        normals = []
        thresholds = []
        children = []
        leaf_sizes = []

        def build_subtree(points: np.ndarray) -> int:
            plane = _choose_hyperplane(points, rng) if len(points) > leaf_size else None
            if plane is None:
                leaf_sizes.append(len(points))
                return ~(len(leaf_sizes) - 1)
            normal, threshold, above = plane
            children.append(
                (build_subtree(points[~above]), build_subtree(points[above]))
            )
            normals.append(normal)
            thresholds.append(threshold)
            return len(children) - 1

        root = build_subtree(vectors)
        planes = np.reshape(normals, (len(thresholds), vectors.shape[1])), np.array(
            thresholds
        )
        leaves = np.zeros(len(leaf_sizes), np.int32), np.array(leaf_sizes)
        return cls(
            [root], *planes, np.array(children, np.int32).reshape(-1, 2), *leaves
        )

    @classmethod
    def of(cls, trees: Sequence[ProjectionForest]) -> ProjectionForest:
        """Combine individual trees into one forest."""
        roots = []
        children = []
        plane_offset = 0
        leaf_offset = 0
        for tree in trees:
            nodes = np.append(tree.children, tree.roots)
            nodes += np.where(nodes >= 0, plane_offset, -leaf_offset)
            roots.append(int(nodes[-1]))
            children.append(nodes[:-1].reshape(-1, 2))
            plane_offset = plane_offset + len(tree.levels)
            leaf_offset = leaf_offset + len(tree.leaf_sizes)
        return cls(
            roots,
            np.concatenate([tree.normals for tree in trees]),
            np.concatenate([tree.levels for tree in trees]),
            np.concatenate(children, dtype=np.int32),
            np.concatenate(
                [tree.leaf_trees + tree_id for tree_id, tree in enumerate(trees)]
            ),
            np.concatenate([tree.leaf_sizes for tree in trees]),
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        current_nodes = np.tile(np.array(self.roots, np.int32), (len(vectors), 1))
        for nodes in current_nodes.T:
            while len(active := np.flatnonzero(nodes >= 0)):
                planes = nodes[active]
                above = (
                    np.einsum("ij,ij->i", vectors[active], self.normals[planes])
                    > self.levels[planes]
                )
                nodes[active] = self.children[planes, above.astype(np.intp)]
        return ~current_nodes

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order.

        A branch's cost in the shared queue is the sum of the squared margins that the query must cross to reach it.
        """
        queue = sorted((0.0, root) for root in self.roots)
        while queue:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self.normals[node] @ query - self.levels[node])
                below, above = self.children[node].tolist()
                node, sibling = (above, below) if margin > 0 else (below, above)
                heapq.heappush(queue, (cost + margin * margin, sibling))
            yield ~node

    def probe(self, query: np.ndarray, probes: int, wanted: int) -> list[int]:
        """Return the first ``probes`` leaves, plus any more needed to guarantee ``wanted`` distinct vectors."""
        leaves = []
        counts_by_tree = [0] * len(self.roots)
        has_enough = False
        for leaf in self.visit(query):
            leaves.append(leaf)
            if not has_enough:
                counts_by_tree[self.leaf_trees[leaf]] += self.leaf_sizes[leaf]
                has_enough = max(counts_by_tree) >= wanted
            if has_enough and len(leaves) >= probes:
                break
        return leaves

    def turns_until(
        self, query: np.ndarray, target_leaves: Sequence[Sequence[int]]
    ) -> list[int]:
        """Return the probe counts, in ascending order, needed to reach each target vector, given its leaf ids."""
        probe_counts, pending = [], [set(leaves) for leaves in target_leaves]
        for num_probes, leaf in enumerate(self.visit(query), start=1):
            probe_counts += [num_probes for leaves in pending if leaf in leaves]
            if not (pending := [leaves for leaves in pending if leaf not in leaves]):
                break
        return probe_counts


def _choose_hyperplane(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Return the unit normal, threshold and above-threshold mask for the highest-variance of a few random directions.

    The threshold lies in the gap nearest the median, so identical vectors stay on the same side.
    """
    endpoints = points[rng.integers(len(points), size=(2, _NUM_CANDIDATE_DIRECTIONS))]
    directions = np.vstack(
        [endpoints[0] - endpoints[1], rng.standard_normal(points.shape[1])]
    )
    directions /= np.maximum(
        np.linalg.norm(directions, axis=1, keepdims=True), math.ulp(0.0)
    )
    projections = points @ directions.T
    best = projections.var(axis=0).argmax()
    sorted_projections = np.sort(projections[:, best])
    gaps = np.flatnonzero(
        np.diff(sorted_projections) > 1e-12 * np.abs(sorted_projections).max()
    )
    if not len(gaps):
        return None
    gap = gaps[np.abs(gaps + 1 - len(points) / 2).argmin()]
    threshold = (sorted_projections[gap] + sorted_projections[gap + 1]) / 2
    return directions[best], threshold, projections[:, best] > threshold
