"""Vectorized byte-pair encoding (BPE) merges over contiguous arrays of boundaries and ranks.

Each word has a row of start offsets for its parts and a row of merge ranks for adjacent pairs.
Each step finds the lowest rank in every row, removes that boundary and recomputes the two
neighboring ranks. Words with the same number of parts share a matrix, so no padding is needed.
"""

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

# Scanning is quadratic in word length, so longer words use an equivalent heap-based algorithm.
SHORT_WORD_BYTES = 96
NO_RANK = np.iinfo(np.int32).max
NO_TOKEN = -1


class Merges:
    """A BPE merge table: token ids for the 256 bytes and each pair's merged token, in rank order."""

    def __init__(self, byte_ids: Sequence[int], merges: Mapping[tuple[int, int], int]):
        self._byte_ids = np.array(byte_ids, np.int32)
        self._pairs = np.array([left << 32 | right for left, right in merges], np.int64)
        self._merged = np.array(list(merges.values()), np.int32)

    def apply(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Encode the words between `bounds`; return the token starting at each byte, or `NO_TOKEN`."""
        tokens = self._byte_ids[data]
        starts, lengths = bounds[:-1], np.diff(bounds)
        is_long = lengths > SHORT_WORD_BYTES
        self._merge_short(tokens, starts[~is_long], lengths[~is_long])
        for start, end in zip(starts[is_long], bounds[1:][is_long]):
            tokens[start:end] = self._merge_long(tokens[start:end].tolist())
        return tokens

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        max_length = lengths.max(initial=0)
        byte_ranks = np.append(self._ranks(tokens[:-1], tokens[1:]), np.int32(NO_RANK))
        boundaries = ranks = np.empty((0, max_length), np.int32)
        for n_parts in range(max_length, 1, -1):
            new_boundaries = (
                starts[lengths == n_parts, None] + np.arange(n_parts)
            ).astype(np.int32)
            boundaries = np.vstack([boundaries, new_boundaries])
            ranks = np.vstack([ranks, byte_ranks[new_boundaries]])
            ranks[:, -1] = NO_RANK

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != NO_RANK
            keep_mask = can_merge[:, None] & (
                np.arange(n_parts) != merge_pos[:, None] + 1
            )
            merge_pos = merge_pos[can_merge]
            tokens[boundaries[can_merge, merge_pos]] = self._merged[
                min_ranks[can_merge]
            ]
            tokens[boundaries[can_merge, merge_pos + 1]] = NO_TOKEN
            boundaries = boundaries[keep_mask].reshape(-1, n_parts - 1)
            ranks = ranks[keep_mask].reshape(-1, n_parts - 1)

            for neighbor in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((neighbor >= 0) & (neighbor < n_parts - 2))
                left, right = (
                    tokens[boundaries[rows, neighbor[rows] + offset]]
                    for offset in (0, 1)
                )
                ranks[rows, neighbor[rows]] = self._ranks(left, right)

    def _merge_long(self, tokens: list[int]) -> list[int]:
        end = len(tokens)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))

        def get_pair_rank(left: int) -> int:
            if left < 0 or next_pos[left] == end or tokens[left] == NO_TOKEN:
                return NO_RANK
            return self._rank_of.get(
                tokens[left] << 32 | tokens[next_pos[left]], NO_RANK
            )

        heap = sorted((get_pair_rank(left), left) for left in range(end))
        while heap[0][0] != NO_RANK:
            rank, left = heapq.heappop(heap)
            if rank == get_pair_rank(left):
                right = next_pos[left]
                tokens[left], tokens[right] = int(self._merged[rank]), NO_TOKEN
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for neighbor in (prev_pos[left], left):
                    heapq.heappush(heap, (get_pair_rank(neighbor), neighbor))
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._index.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(indices < 0, NO_RANK, indices).astype(np.int32)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._pairs)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
