"""A BM25 inverted index that answers threshold queries with block-max WAND (Ding and Suel 2011).

Blocks cover fixed ranges of entries, so summing the block maxima of a query's terms prunes most blocks up front
(Dimopoulos, Nepomnyachiy and Suel 2013). WAND then traverses the posting lists in the remaining blocks. The traversal
is vectorized across queries using arrays of cursors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cohortvalue.llm.arrays import (
    iter_row_slices,
    distinct,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
)

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 8

_WORK_AT_ONCE = 2**18
# Upper bounds and scores are summed in different orders, so comparisons allow for floating-point error.
_SCORE_TOLERANCE = 1e-7


class SearchHits(NamedTuple):
    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class CollectionStats(NamedTuple):
    """BM25 collection statistics: entry count, total word count and per-term document frequency (``holders``)."""

    entries: int
    words: int
    holders: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, offsets: np.ndarray) -> CollectionStats:
        posting_terms = distinct(terms.astype(np.int64) << 32 | owners(offsets)) >> 32
        return cls(len(offsets) - 1, len(terms), np.bincount(posting_terms))


class Bm25Index:
    """BM25 index with scores normalized per entry.

    An entry scores 1 for a query that contains all of its terms, so a single threshold applies to all entries.
    """

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        block_size: int = BLOCK_ENTRIES,
        collection: CollectionStats | None = None,
    ) -> None:
        """Index entries given as sequences of term ids. Every id from 0 to the maximum must occur.

        When indexing a subset, pass the full ``collection`` statistics to get the same scores as a full index.
        """
        self.size = size = len(offsets) - 1
        self.blocks = -(-size // block_size)
        self.keys, term_freqs = np.unique(
            terms.astype(np.int64) * size + owners(offsets), return_counts=True
        )
        posting_terms, self.entries = np.divmod(self.keys, size)

        total_entries, total_words, doc_freqs = collection or CollectionStats.of(
            terms, offsets
        )
        idf = np.log1p((total_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (
            1 - B + B * np.diff(offsets) / (total_words / total_entries)
        )
        weights = (
            idf[posting_terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[self.entries])
        )
        self.weights = weights / np.bincount(self.entries, weights)[self.entries]

        # A run is the segment of a term's posting list that falls within one block.
        self.run_offsets = run_offsets(
            posting_terms * self.blocks + self.entries // block_size
        )
        run_starts = self.run_offsets[:-1]
        self.run_blocks = self.entries[run_starts] // block_size
        self.run_maxima = np.maximum.reduceat(self.weights, run_starts)
        self.term_runs = run_offsets(posting_terms[run_starts])

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> SearchHits:
        """Return all entries that score at least ``threshold`` for each query.

        ``queries`` and ``terms`` are parallel arrays of query ids and term ids.
        """
        pairs = distinct(queries.astype(np.int64) << 32 | terms)
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        query_offsets = run_offsets(queries)
        first_runs = self.term_runs[terms]
        run_counts = self.term_runs[terms + 1] - first_runs
        cumulative_cost = (
            lengths_to_offsets(run_counts)[query_offsets]
            + np.arange(len(query_offsets)) * self.blocks
        )

        results = [SearchHits(queries[:0], terms[:0], np.empty(0))]
        for batch in iter_row_slices(cumulative_cost, _WORK_AT_ONCE):
            offsets = query_offsets[batch.start : batch.stop + 1]
            pair_slice = slice(offsets[0], offsets[-1])
            runs = concat_ranges(first_runs[pair_slice], run_counts[pair_slice])
            group_keys = (
                np.repeat(owners(offsets) * self.blocks, run_counts[pair_slice])
                + self.run_blocks[runs]
            )
            candidates = np.flatnonzero(
                (
                    np.bincount(group_keys, self.run_maxima[runs])
                    >= threshold - _SCORE_TOLERANCE
                )[group_keys]
            )
            for hits in self._wand(group_keys[candidates], runs[candidates], threshold):
                results.append(
                    hits._replace(queries=queries[offsets[hits.queries // self.blocks]])
                )
        return SearchHits(*map(np.concatenate, zip(*results)))

    def _wand(
        self, group_keys: np.ndarray, runs: np.ndarray, threshold: float
    ) -> Iterator[SearchHits]:
        """Run WAND with one cursor per run. Each group key identifies a (query, block) pair."""
        cursors = self.run_offsets[runs]
        while len(cursors):
            order = np.argsort(group_keys * self.size + self.entries[cursors])
            group_keys = group_keys[order]
            runs = runs[order]
            cursors = cursors[order]
            entries = self.entries[cursors]
            offsets = run_offsets(group_keys)
            group_starts = offsets[:-1]
            group_indices = owners(offsets)

            # The pivot is the first entry at which the cumulative score upper bound reaches the threshold.
            upper_bounds = np.append(0, np.cumsum(self.run_maxima[runs]))
            pivot_ends = np.searchsorted(
                upper_bounds, upper_bounds[group_starts] + threshold - _SCORE_TOLERANCE
            )
            has_pivot = pivot_ends <= offsets[1:]
            pivots = entries[np.clip(pivot_ends - 1, group_starts, offsets[1:] - 1)]

            # Score the pivot once no cursor is behind it; otherwise advance the lagging cursors to it.
            is_aligned = has_pivot & (entries[group_starts] == pivots)
            scores = np.bincount(
                group_indices,
                self.weights[cursors] * (entries == pivots[group_indices]),
            )
            is_hit = is_aligned & (scores >= threshold - _SCORE_TOLERANCE / 2)
            yield SearchHits(
                group_keys[group_starts[is_hit]], pivots[is_hit], scores[is_hit]
            )

            lag = np.where(has_pivot, pivots + is_aligned, 0)[group_indices] - entries
            to_advance = np.flatnonzero(lag > 0)
            cursors[to_advance] = np.searchsorted(
                self.keys, self.keys[cursors[to_advance]] + lag[to_advance]
            )
            is_active = has_pivot[group_indices] & (
                cursors < self.run_offsets[runs + 1]
            )
            group_keys = group_keys[is_active]
            runs = runs[is_active]
            cursors = cursors[is_active]
