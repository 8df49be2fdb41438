"""Task-level computations for a probabilistic suffix tree, run on a batch of texts or on a shard of counts.

A token is the 64-bit hash of a word, or the end-of-text marker. A context is the tokens before a position, nearest
first; the end marker also marks the start of the text. Dropping a context's farthest token gives its parent in the
tree. Once the tree is built, a token frequent enough to be a context itself is encoded as that node's shorter id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from cohortvalue.llm.arrays import extend_hashes, lengths_to_offsets, iter_text_slices
from cohortvalue.llm.words import WordBuffer

END_TOKEN = np.uint64(0)
ROOT_KEY = np.uint64(1)
# Additive smoothing for the empty context: applied to every token, plus one extra bucket for all unseen tokens.
PSEUDO_COUNT = 0.1

_RARE_TOKEN = np.uint64(2**63)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens and offsets of one or more texts, splitting on ASCII whitespace and lowercasing A to Z."""
    tokens, lengths = [], []
    for rows in iter_text_slices(texts):
        words = WordBuffer.lower_cased(texts[rows])
        vocabulary, codes = words.vocabulary()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        tokens.append(np.insert(hashes[codes], words.offsets[1:], END_TOKEN))
        lengths.append(np.diff(words.offsets) + 1)
    return np.concatenate(tokens), lengths_to_offsets(np.concatenate(lengths))


def find_frequent_contexts(
    tokens: np.ndarray, max_depth: int, min_count: float, sample_one_in: int
) -> Iterator[pa.RecordBatch]:
    """Yield the empty context and those that occur at least ``min_count`` times, with their parent, depth and count.

    Rows with depth -1 are a hash-based sample of the (frequent context, next token) pairs, at ``1 / sample_one_in``.
    """

    def build_batch(
        depth: int, keys: np.ndarray, parents: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            "key": keys,
            "parent": parents,
            "depth": np.full(len(keys), depth),
            "count": counts,
        }
        return pa.record_batch(
            {name: values.view(np.int64) for name, values in columns.items()}
        )

    def sample_pairs(pairs: np.ndarray) -> pa.RecordBatch:
        sampled_keys, counts = np.unique(
            pairs[pairs <= (2**64 - 1) // sample_one_in], return_counts=True
        )
        return build_batch(-1, sampled_keys, sampled_keys, counts)

    positions, keys = np.arange(len(tokens)), np.full(len(tokens), ROOT_KEY)
    yield build_batch(0, keys[:1], keys[:1], np.array([len(tokens)]))
    yield sample_pairs(extend_hashes(keys, tokens))
    for depth in range(1, max_depth + 1):
        farthest = tokens.take(positions - depth, mode="wrap")
        codes, child_keys = pd.factorize(extend_hashes(keys, farthest))
        parents, counts = np.empty_like(child_keys), np.bincount(codes)
        parents[codes] = keys
        is_frequent = counts >= min_count
        yield build_batch(
            depth, child_keys[is_frequent], parents[is_frequent], counts[is_frequent]
        )
        frequent = np.flatnonzero(is_frequent[codes])
        positions, keys, can_extend = (
            positions[frequent],
            child_keys[codes[frequent]],
            farthest[frequent] != END_TOKEN,
        )
        yield sample_pairs(extend_hashes(keys, tokens[positions]))
        positions, keys = positions[can_extend], keys[can_extend]


def sum_pair_counts(
    nodes: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Sum the counts by (node, token) pair."""
    codes, vocabulary = pd.factorize(tokens)
    pair_codes, pairs = pd.factorize(nodes * len(vocabulary) + codes)
    nodes, codes = np.divmod(pairs, len(vocabulary))
    return [nodes, vocabulary[codes], np.bincount(pair_codes, counts).astype(np.int64)]


@dataclass
class ContextTree:
    """Candidate contexts sorted by depth, with the empty context as node 0, and the number of count shards."""

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    shards: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    @cached_property
    def _branches(self) -> np.ndarray:
        return self.nearest(self.depths == 1)

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's longest suffix in ``mask``, including the node itself, or the root if there is none."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parents).astype(np.int32)
        for _ in range(self.depths[-1]):
            ancestors = ancestors[ancestors]
        return ancestors

    def longest_contexts(self, tokens: np.ndarray) -> np.ndarray:
        """Return the deepest node that matches the context before each token."""
        nodes = np.zeros(len(tokens), np.int32)
        positions, keys = np.arange(len(tokens)), ROOT_KEY
        for depth in range(1, self.depths[-1] + 1):
            keys = extend_hashes(keys, tokens.take(positions - depth, mode="wrap"))
            node_ids = self._index.get_indexer(keys)
            matched = np.flatnonzero(node_ids >= 0)
            positions = positions[matched]
            keys = keys[matched]
            nodes[positions] = node_ids[matched]
        return nodes

    def shards_of(self, nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the shard that stores each token's counts after its context and after that context's suffixes.

        A rare token maps to one shard. A frequent token is salted by the preceding token, and the tree holds its total.
        """
        salts = np.where(
            tokens < _RARE_TOKEN, self.keys[self._branches[nodes]], ROOT_KEY
        )
        return (
            (extend_hashes(salts, tokens) >> np.uint64(32)) % np.uint64(self.shards)
        ).astype(np.int32)

    def distinct_pairs(
        self, nodes: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (node, re-encoded token) pairs, sorted by token and node, and the inverse indices."""
        codes, hashes = pd.factorize(tokens)
        token_nodes = self._index.get_indexer(extend_hashes(ROOT_KEY, hashes))
        vocabulary, ranks = np.unique(
            np.where(
                token_nodes >= 0, token_nodes.astype(np.uint64), hashes | _RARE_TOKEN
            ),
            return_inverse=True,
        )
        pairs, inverse = np.unique(
            ranks[codes] * len(self.keys) + nodes, return_inverse=True
        )
        codes, nodes = np.divmod(pairs, len(self.keys))
        return nodes, vocabulary[codes], inverse


@dataclass
class NodeTotals:
    """Each node's occurrence count and number of distinct next tokens. The root holds the corpus-wide totals."""

    occurrences: np.ndarray
    followers: np.ndarray

    def base_probabilities(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Return the smoothed unigram (empty-context) probabilities of tokens with the given counts."""
        denominator = (
            self.occurrences[0] - left_out + PSEUDO_COUNT * (self.followers[0] + 1)
        )
        return (counts - left_out + PSEUDO_COUNT) / denominator


@dataclass
class RetainedStates:
    """The contexts retained after pruning. ``of_node`` maps each node to its longest retained suffix."""

    tree: ContextTree
    totals: NodeTotals
    of_node: np.ndarray

    def suffixes(self, states: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each backoff level, yield the positions that have not yet reached the root and their current states."""
        positions = np.arange(len(states))
        for _ in range(self.tree.depths[-1]):
            positions = positions[states > 0]
            states = states[states > 0]
            yield positions, states
            states = self.of_node[self.tree.parents[states]]

    def probabilities(self, states: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Apply Witten-Bell smoothing to ``CountShard.look_up`` counts. More followers mean more backoff weight."""
        probs = np.zeros(len(states))
        backoff = np.ones(len(states))
        for (positions, suffixes), level_counts in zip(
            self.suffixes(states), counts[1:], strict=True
        ):
            weight = backoff[positions] / (
                self.totals.occurrences[suffixes] + self.totals.followers[suffixes]
            )
            probs[positions] += weight * level_counts[positions]
            backoff[positions] = weight * self.totals.followers[suffixes]
        return probs + backoff * self.totals.base_probabilities(counts[0])


class CountShard:
    """One shard of the (node, next token) counts, sorted by token and node."""

    def __init__(
        self,
        tree: ContextTree,
        nodes: np.ndarray,
        tokens: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        self.tree = tree
        self.nodes = nodes
        self.tokens = tokens
        self.counts = counts
        codes, vocabulary = pd.factorize(tokens)
        self._vocabulary = pd.Index(vocabulary)
        self._keys = codes * len(tree.keys) + nodes

    @classmethod
    def merge(
        cls,
        tree: ContextTree,
        nodes: np.ndarray,
        tokens: np.ndarray,
        counts: np.ndarray,
    ) -> CountShard:
        """Sum the counts recorded at the longest contexts and roll them up to every suffix of those contexts."""
        codes, vocabulary = pd.factorize(tokens, sort=True)
        num_nodes = len(tree.keys)
        depths = tree.depths[nodes]
        keys, sums = [], []
        parent_keys, level_sums = codes[:0], counts[:0]
        for depth in range(tree.depths[-1], -1, -1):
            rows = np.flatnonzero(depths == depth)
            key_codes, level_keys = pd.factorize(
                np.concatenate([codes[rows] * num_nodes + nodes[rows], parent_keys])
            )
            level_sums = np.bincount(
                key_codes, np.concatenate([counts[rows], level_sums])
            ).astype(np.int64)
            keys.append(level_keys)
            sums.append(level_sums)
            parent_keys = (
                level_keys
                - level_keys % num_nodes
                + tree.parents[level_keys % num_nodes]
            )
        order = np.argsort(merged := np.concatenate(keys))
        codes, nodes = np.divmod(merged[order], num_nodes)
        return cls(tree, nodes, vocabulary[codes], np.concatenate(sums)[order])

    def totals(self) -> NodeTotals:
        """Return this shard's partial totals. Frequent tokens span shards, so the root's followers exclude them."""
        num_nodes = len(self.tree.keys)
        followers = np.bincount(self.nodes, minlength=num_nodes)
        followers[0] -= np.count_nonzero(self.tokens[self.nodes == 0] < _RARE_TOKEN)
        return NodeTotals(
            np.bincount(self.nodes, self.counts, num_nodes).astype(np.int64), followers
        )

    def divergences(self, totals: NodeTotals) -> np.ndarray:
        """Return this shard's contribution to each node's occurrence-weighted KL divergence from its parent, in nats.

        Each occurrence is scored against smoothed leave-one-out distributions, so a context that differs from its
        parent only because of data sparsity gains nothing.
        """
        nodes, tree = self.nodes, self.tree
        probabilities = totals.base_probabilities(
            self._token_counts(self.tokens, totals), left_out=1
        )
        gains = np.zeros(len(tree.keys))
        depths = tree.depths[nodes]
        for depth in range(1, tree.depths[-1] + 1):
            rows = np.flatnonzero(depths == depth)
            node, count = nodes[rows], self.counts[rows]
            parent_probs = probabilities[
                np.searchsorted(
                    self._keys, self._keys[rows] - node + tree.parents[node]
                )
            ]
            escape = np.maximum(totals.followers[node] - (count == 1), 1)
            probabilities[rows] = (count - 1 + escape * parent_probs) / (
                totals.occurrences[node] - 1 + escape
            )
            gains += np.bincount(
                node, count * np.log(probabilities[rows] / parent_probs), len(gains)
            )
        return gains

    def look_up(
        self, nodes: np.ndarray, tokens: np.ndarray, states: RetainedStates
    ) -> np.ndarray:
        """Return token counts with one row per level: overall, after the token's state, then after each suffix."""
        counts = np.zeros((1 + self.tree.depths[-1], len(tokens)), np.int64)
        counts[0] = self._token_counts(tokens, states.totals)
        for (positions, suffixes), level_counts in zip(
            states.suffixes(nodes), counts[1:], strict=True
        ):
            level_counts[positions] = self._counts_after(suffixes, tokens[positions])
        return counts

    def _token_counts(self, tokens: np.ndarray, totals: NodeTotals) -> np.ndarray:
        counts = self._counts_after(0, tokens)
        is_frequent = tokens < _RARE_TOKEN
        counts[is_frequent] = totals.occurrences[tokens[is_frequent]]
        return counts

    def _counts_after(self, nodes: np.ndarray | int, tokens: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.zeros(len(tokens), np.int64)
        lookup_keys = self._vocabulary.get_indexer(tokens) * len(self.tree.keys) + nodes
        rows = np.searchsorted(self._keys, lookup_keys).clip(max=len(self._keys) - 1)
        return np.where(self._keys[rows] == lookup_keys, self.counts[rows], 0)
