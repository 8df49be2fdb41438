"""A byte-level BPE vocabulary and the pair merging that encodes text slices as token ids."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from cohortvalue.llm.arrays import unpack

ID_TYPE = np.dtype("<i4")
# Slices up to this length are merged in one vectorized batch, as rows of a matrix, and cached.
SHORT_SLICE_BYTES = 96
CACHED_SLICES = 250_000

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """BPE tokens and their ranks. A token's rank is its id, and the lowest-ranked adjacent pair merges first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Read a ``.tiktoken`` file, which has a base64 token and its rank on each line."""
        fields = (
            line.partition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in fields})

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with null for unused ids."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )

    def encode(self, slices: pa.Array) -> pa.Array:
        """Return each slice's token ids as packed integers. Only cache misses are merged, once per distinct slice."""
        encoded = slices.dictionary_encode()
        unique_pieces = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self._cache.get, unique_pieces))
        merged = self._merge(
            [piece for piece, ids in zip(unique_pieces, cached_ids) if ids is None]
        )
        if len(self._cache) > CACHED_SLICES:
            self._cache.clear()
        self._cache.update(
            entry for entry in merged.items() if len(entry[0]) <= SHORT_SLICE_BYTES
        )
        packed = [ids or merged[piece] for piece, ids in zip(unique_pieces, cached_ids)]
        return pa.array(packed, pa.large_binary()).take(encoded.indices)

    def _merge(self, pieces: Sequence[bytes]) -> dict[bytes, bytes]:
        merged, short_pieces = {}, []
        for piece in pieces:
            if piece in self.ranks:
                merged[piece] = self.ranks[piece].to_bytes(ID_TYPE.itemsize, "little")
            elif len(piece) > SHORT_SLICE_BYTES:
                merged[piece] = self._merge_long(piece)
            else:
                short_pieces.append(piece)
        return merged | dict(zip(short_pieces, self._merge_short(short_pieces)))

    def _merge_short(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Merge one pair per row at each step, dropping a matrix column and adding the slices of the new width."""
        data, offsets = unpack(pa.array(pieces, pa.large_binary()))
        lengths = np.diff(offsets)
        max_width = lengths.max(initial=0)
        results = np.empty(len(pieces), object)
        rows = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, new_rows])
            ids = np.vstack(
                [ids, self._byte_ids[data[offsets[new_rows, None] + np.arange(width)]]]
            )
            ranks = self._ranks_with_next(ids)
            merge_positions = ranks.argmin(axis=1)
            min_ranks = ranks.min(axis=1)
            done = min_ranks == _NO_MERGE
            results[rows[done]] = (
                ids[done].astype(ID_TYPE).view(f"V{ID_TYPE.itemsize * width}").ravel()
            )
            rows = rows[~done]
            ids = ids[~done]
            merge_positions = merge_positions[~done]
            ids[np.arange(len(rows)), merge_positions] = min_ranks[~done]
            ids = np.where(
                np.arange(width - 1) <= merge_positions[:, None],
                ids[:, :-1],
                ids[:, 1:],
            )
        return results.tolist()

    def _ranks_with_next(self, ids: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pairs
        keys = ids[:, :-1] * len(self.tokens) + ids[:, 1:]
        pair_ranks = np.full(ids.shape, _NO_MERGE)
        pair_ranks[:, :-1] = ranks[pairs.get_indexer(keys.ravel())].reshape(keys.shape)
        return pair_ranks

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """An index of the id pairs that form a token, and their ranks with a trailing sentinel for all other pairs."""
        ranks, vocab_size = self.ranks, len(self.tokens)
        pair_ranks = {
            ranks[token[:split]] * vocab_size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(pair_ranks.keys(), np.int64), np.array(
            [*pair_ranks.values(), _NO_MERGE]
        )

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge a long slice in O(n log n) using a heap of pairs over a linked list of tokens."""
        size = len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_pair(start: int) -> None:
            end = next_start[next_start[start]]
            if end <= size and (rank := self.ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_start[start]
            if middle and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = end, 0, start
                push_pair(start)
                if start:
                    push_pair(prev_start[start])
        tokens = (
            piece[start:end] for start, end in enumerate(next_start[:size]) if end
        )
        return np.fromiter(map(self.ranks.get, tokens), ID_TYPE).tobytes()
