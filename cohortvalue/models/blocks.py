"""Per-partition steps for training on large datasets: bin features, assign rows to tree nodes and build histograms.

Most features are flags or small counts, so the bin indices of several can be bit-packed into one short word. A single
histogram over that word covers all of its features.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a word's histogram and a block's rows both fit in the CPU cache.
WORD_BITS = 11
BLOCK_ROWS = 60_000

# The (feature index, bit width) fields of each word, starting from the least significant bits.
BitLayout = Sequence[Sequence[tuple[int, int]]]
# (node, word, mask, limit). Split i routes its node's rows to node 2i + 1, or to 2i + 2 if ``word & mask > limit``.
PackedSplit = tuple[int, int, int, int]
Block = dict[str, np.ndarray]
# Computes the pseudo-residuals for the next tree from the outcomes and margins (the summed output of earlier trees).
ResidualFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def first_residual(outcomes: np.ndarray, margins: np.ndarray) -> np.ndarray:
    return outcomes


def squared_residual(outcomes: np.ndarray, margins: np.ndarray) -> np.ndarray:
    return 2 * (outcomes - margins)


def logistic_residual(outcomes: np.ndarray, margins: np.ndarray) -> np.ndarray:
    return 4 * outcomes / (1 + np.exp(2 * outcomes * margins))


def build_bit_layout(thresholds: Sequence[np.ndarray]) -> BitLayout:
    """Assign features to words by first-fit decreasing on the bit width of their bin indices."""
    words = []
    for feature in sorted(
        range(len(thresholds)), key=lambda feature: -len(thresholds[feature])
    ):
        bits = len(thresholds[feature]).bit_length()
        word = next((word for word in words if _width(word) + bits <= WORD_BITS), None)
        if word is None:
            words.append(word := [])
        word.append((feature, bits))
    return words


def _width(word: Sequence[tuple[int, int]]) -> int:
    return sum(bits for _, bits in word)


def pack_split(
    layout: BitLayout, node: int, feature: int, last_left_bin: int
) -> PackedSplit:
    """Encode a node's split as a bitmask comparison on the word that contains its feature."""
    for word_index, word in enumerate(layout):
        for field_index, (field_feature, bits) in enumerate(word):
            if field_feature == feature:
                shift = _width(word[:field_index])
                return node, word_index, (2**bits - 1) << shift, last_left_bin << shift
    raise KeyError(feature)


def encode_blocks(
    batches: Iterable[pa.RecordBatch],
    thresholds: Sequence[np.ndarray],
    layout: BitLayout,
) -> Iterator[Block]:
    """Encode rows of features, outcome, weight and draws into blocks of bounded size.

    Each draw is a row-sampling bitmask for a group of trees, with one bit per tree.
    """
    buffered, num_rows = [], 0
    for batch in filter(len, batches):
        values, outcomes, weights, *draws = batch.columns
        buffered.append(
            (
                _pack_bins(values, thresholds, layout),
                np.array(outcomes),
                np.array(weights),
                np.stack(draws),
            )
        )
        num_rows += len(batch)
        if num_rows >= BLOCK_ROWS:
            yield _build_block(buffered)
            buffered, num_rows = [], 0
    if buffered:
        yield _build_block(buffered)


def _pack_bins(
    values: pa.Array, thresholds: Sequence[np.ndarray], layout: BitLayout
) -> np.ndarray:
    columns = values.flatten().to_numpy().reshape(-1, len(thresholds)).T
    words = np.zeros((len(layout), len(values)), np.int32)
    for packed, word in zip(words, layout):
        for feature, bits in reversed(word):
            packed <<= bits
            packed += np.searchsorted(thresholds[feature], columns[feature])
    return words


def _build_block(batches: Sequence[tuple[np.ndarray, ...]]) -> Block:
    """Merge batches, dictionary-encoding (outcome, weight) pairs so a classifier row needs one byte for both."""
    words, outcomes, weights, draws = (
        np.concatenate(parts, axis=-1) for parts in zip(*batches)
    )
    unique_pairs, pair_indices = np.unique(outcomes + 1j * weights, return_inverse=True)
    return {
        "words": _downcast(words),
        "draws": _downcast(draws),
        "labels": _downcast(pair_indices),
        "outcomes": unique_pairs.real.copy(),
        "weights": unique_pairs.imag.copy(),
    }


def _downcast(array: np.ndarray) -> np.ndarray:
    return array.astype(np.min_scalar_type(array.max()))


def _assign_nodes(words: np.ndarray, forks: Sequence[PackedSplit]) -> np.ndarray:
    nodes = np.zeros(words.shape[1], np.min_scalar_type(2 * len(forks)))
    for split_index, (node, word_index, mask, limit) in enumerate(forks):
        deltas = ((words[word_index] & mask) > limit).astype(nodes.dtype)
        deltas += 2 * split_index + 1 - node
        deltas *= (nodes == node).view(np.uint8)
        nodes += deltas
    return nodes


def init_block(block: Block, draw_index: int) -> Block:
    """Return the block with zero margins and only the sampling bitmask at ``draw_index``."""
    return block | {
        "draws": block["draws"][draw_index],
        "margins": np.zeros(len(block["labels"])),
    }


def with_trees(
    block: Block, trees: Sequence[tuple[Sequence[PackedSplit], np.ndarray]]
) -> Block:
    """Return the block with the outputs of ``trees`` added to its margins. Each tree is (splits, node outputs)."""
    margins = block["margins"]
    for splits, outputs in trees:
        margins = margins + outputs.take(_assign_nodes(block["words"], splits))
    return block | {"margins": margins}


def tally(
    blocks: Iterable[Block],
    layout: BitLayout,
    forks: Sequence[PackedSplit],
    nodes: Sequence[int],
    bit: int,
    residual: ResidualFn,
) -> Iterator[np.ndarray]:
    """Build a histogram of the sampled rows in each node.

    Each bin holds the row count, total weight, and weighted sums of residuals and squared residuals. Bins are ordered
    as in ``histogram_slices``. Sums are paired as complex numbers to halve the number of scatter writes.
    """
    word_histograms = [
        np.zeros((2, len(nodes) << _width(word)), complex) for word in layout
    ]
    node_to_slot = np.full(2 * len(forks) + 1, -1)
    node_to_slot[nodes] = range(len(nodes))
    for block in blocks:
        slots = node_to_slot.take(_assign_nodes(block["words"], forks))
        rows = np.flatnonzero((slots >= 0) & (block["draws"] >> bit & 1).astype(bool))
        slots = slots.take(rows)
        pair_indices = block["labels"].take(rows).astype(np.intp)
        weights = block["weights"].take(pair_indices)
        residuals = residual(
            block["outcomes"].take(pair_indices), block["margins"].take(rows)
        )
        counts, moments = np.empty((2, len(rows)), complex)
        counts.real, counts.imag, moments.real = 1, weights, weights * residuals
        moments.imag = moments.real * residuals
        for word, packed, histogram in zip(layout, block["words"], word_histograms):
            bin_indices = slots << _width(word)
            bin_indices += packed.take(rows)
            np.add.at(histogram[0], bin_indices, counts)
            np.add.at(histogram[1], bin_indices, moments)
    feature_histograms = []
    for word, histogram in zip(layout, word_histograms):
        for _, bits in reversed(word):
            histogram = histogram.reshape(2, len(nodes), 2**bits, -1)
            feature_histograms.append(histogram.sum(axis=3))
            histogram = histogram.sum(axis=2)
    counts, moments = np.concatenate(feature_histograms, axis=2)
    yield np.stack([counts.real, counts.imag, moments.real, moments.imag], axis=1)


def histogram_slices(layout: BitLayout) -> dict[int, slice]:
    """Map each feature to its slice of bins in the histogram produced by ``tally``."""
    slices, start = {}, 0
    for feature, bits in (field for word in layout for field in reversed(word)):
        slices[feature] = slice(start, start + 2**bits)
        start += 2**bits
    return slices
