"""Batched byte-pair encoding (BPE) merges, with optional dropout.

Each chunk starts as individual symbols, with a priority queue of candidate merges between adjacent
symbols. The lowest-ranked candidate is popped first, with ties going to the leftmost. It is skipped
if a keyed hash of its position and piece id is below the dropout rate (Provilkov et al.,
"BPE-Dropout", 2020); otherwise it is applied and the new symbol's candidates are enqueued. Merging
is vectorized across short chunks with NumPy.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from stayline.llm import arrays

# Sentinel for a symbol that was merged into its left neighbour.
ABSORBED = -1

_LONGEST_SHORT_CHUNK = 96
_CHUNKS_PER_BATCH = 2**13
_DROPOUT_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class MergeTable:
    """Lookup table from id pairs to merged pieces and their ranks. Lower ranks merge first."""

    def __init__(
        self, merges: Mapping[tuple[int, int], int], ranks: np.ndarray
    ) -> None:
        # The first id past the vocabulary is the "no merge" sentinel.
        self._none = len(ranks)
        self._pieces = {
            left * self._none + right: piece_id
            for (left, right), piece_id in merges.items()
        }
        self._pairs, self._merged = pd.Index(list(self._pieces)), np.array(
            [*self._pieces.values(), self._none]
        )
        self._urgency = np.append(ranks, ranks.max() + 1).astype(np.int64) << 32

    def apply(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray | None = None,
        dropout: float = 0,
    ) -> None:
        """Merge the chunks of ``symbols`` delimited by ``offsets`` in place. Dropout requires a random seed per symbol."""
        threshold = round(dropout * 2**32)
        for batch_start in range(0, len(offsets) - 1, _CHUNKS_PER_BATCH):
            batch_offsets = offsets[batch_start : batch_start + _CHUNKS_PER_BATCH + 1]
            batch_slice = slice(batch_offsets[0], batch_offsets[-1])
            is_short = np.diff(batch_offsets) <= _LONGEST_SHORT_CHUNK
            starts = (batch_offsets[:-1] - batch_offsets[0])[is_short]
            sizes = np.diff(batch_offsets)[is_short]
            self._merge_together(
                symbols[batch_slice],
                starts,
                sizes,
                seeds[batch_slice] if threshold else None,
                threshold,
            )
            for long_chunk in map(
                slice, batch_offsets[:-1][~is_short], batch_offsets[1:][~is_short]
            ):
                chunk_seeds = seeds[long_chunk].tolist() if threshold else None
                symbols[long_chunk] = self._merge_by_heap(
                    symbols[long_chunk].tolist(), chunk_seeds, threshold
                )

    def _offered(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged.take(self._pairs.get_indexer(left * self._none + right))

    def _merge_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        seeds: np.ndarray | None,
        threshold: int,
    ) -> None:
        """Merge many chunks in place, processing one candidate per chunk in each vectorized iteration."""
        positions = arrays.concat_ranges(starts, sizes)
        candidates = np.append(self._offered(symbols[:-1], symbols[1:]), self._none)
        candidates[starts + sizes - 1] = self._none
        while len(sizes):
            offsets = arrays.lengths_to_offsets(sizes)
            best = np.minimum.reduceat(
                self._urgency.take(candidates.take(positions))
                | np.arange(len(positions)),
                offsets[:-1],
            )
            is_active = best < self._urgency[self._none]
            chunk_idx = np.flatnonzero(is_active)
            merge_idx = best.take(chunk_idx) & (2**32 - 1)
            left = positions.take(merge_idx)
            piece_ids = candidates.take(left)
            candidates[left] = self._none
            if threshold:
                accepted = np.flatnonzero(
                    _draw(seeds.take(left), piece_ids.view(np.uint64)) >= threshold
                )
                chunk_idx = chunk_idx.take(accepted)
                merge_idx = merge_idx.take(accepted)
                left = left.take(accepted)
                piece_ids = piece_ids.take(accepted)

            symbols[left], symbols[positions.take(merge_idx + 1)] = piece_ids, ABSORBED
            interior = np.flatnonzero(merge_idx > offsets.take(chunk_idx))
            prev_pos = positions.take(merge_idx.take(interior) - 1)
            candidates[prev_pos] = self._offered(
                symbols.take(prev_pos), piece_ids.take(interior)
            )
            interior = np.flatnonzero(merge_idx + 2 < offsets.take(chunk_idx + 1))
            candidates[left.take(interior)] = self._offered(
                piece_ids.take(interior),
                symbols.take(positions.take(merge_idx.take(interior) + 2)),
            )

            keep_mask = np.repeat(is_active, sizes)
            keep_mask[merge_idx + 1] = False
            sizes[chunk_idx] -= 1
            positions = positions.compress(keep_mask)
            sizes = sizes.compress(is_active)

    def _merge_by_heap(
        self, symbols: list[int], seeds: list[int] | None, threshold: int
    ) -> list[int]:
        """Merge one long chunk using a heap, since the vectorized path would need an iteration per symbol."""
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def lookup_merge(left: int) -> int | None:
            has_pair = (
                left >= 0
                and symbols[left] != ABSORBED
                and next_pos[left] < len(symbols)
            )
            return (
                self._pieces.get(symbols[left] * self._none + symbols[next_pos[left]])
                if has_pair
                else None
            )

        def enqueue(left: int) -> None:
            if (piece_id := lookup_merge(left)) is not None:
                heapq.heappush(heap, (self._urgency.item(piece_id), left, piece_id))

        for left in range(len(symbols)):
            enqueue(left)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            if lookup_merge(left) == piece_id and (
                not threshold or _draw(seeds[left], piece_id) >= threshold
            ):
                right = next_pos[left]
                symbols[left], symbols[right] = piece_id, ABSORBED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                enqueue(prev_pos[left])
                enqueue(left)
        return symbols


def _draw(seed, piece_id):
    """Compute a merge's 32-bit dropout hash from its position seed and piece id. Accepts ints or uint64 arrays."""
    return ((seed ^ piece_id) * _DROPOUT_HASH_MULTIPLIER >> 32) & (2**32 - 1)
