"""Multi-string Burrows-Wheeler transform (BWT) construction and merging by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). The
longest common prefix (LCP) array is computed as a by-product, as in Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stayline.llm import arrays

# String terminator. Terminators sort before all other symbols, with ties broken by position.
END = 0


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix, in sorted suffix order."""

    symbols: np.ndarray
    positions: np.ndarray


def transform(strings: np.ndarray, offset: int = 0) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard by prefix doubling. Positions start at ``offset``."""
    is_end = strings == END
    keys = np.where(is_end, np.cumsum(is_end), strings.astype(np.int64) + len(strings))
    prefix_length = 1
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        if len(unique_keys) == len(strings):
            positions = np.argsort(ranks)
            return BurrowsWheelerTransform(strings[positions - 1], positions + offset)
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        prefix_length *= 2


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Merge the shards' BWTs, ordering suffixes by their first ``depth`` symbols.

    Each iteration stably sorts the current interleave by BWT symbol, which extends the sorted prefix
    by one symbol without comparing suffixes. Also returns the LCP array, capped at ``depth``: the
    number of iterations in which each suffix shared a block with its predecessor.
    """
    symbols = np.concatenate([shard.symbols for shard in shards]).astype(np.int64)
    shard_offsets = arrays.lengths_to_offsets([len(shard.symbols) for shard in shards])
    indices = np.arange(len(symbols))
    # LF mapping: the row, in the same shard, of the suffix that starts one symbol earlier.
    lf_mapping = np.empty_like(indices)
    lf_mapping[np.lexsort((symbols, arrays.offsets_to_row_indices(shard_offsets)))] = (
        indices
    )
    end_rows = lf_mapping[symbols == END]

    bucket_keys = symbols << 32
    interleave = indices
    block_ids = np.zeros_like(indices)
    lcp = np.zeros(len(symbols), np.int32)
    for _ in range(depth):
        sorted_keys = np.sort(bucket_keys.take(interleave) | indices)
        source_indices = sorted_keys & (2**32 - 1)
        interleave = lf_mapping.take(interleave.take(source_indices))
        interleave[: len(end_rows)] = end_rows
        block_keys = sorted_keys - source_indices + block_ids.take(source_indices)
        is_block_start = np.ones(len(symbols), bool)
        is_block_start[len(end_rows) :] = (
            block_keys[len(end_rows) :] != block_keys[len(end_rows) - 1 : -1]
        )
        if is_block_start.all():
            break
        lcp += ~is_block_start
        block_ids = np.cumsum(is_block_start)
    positions = np.concatenate([shard.positions for shard in shards])
    return BurrowsWheelerTransform(symbols[interleave], positions[interleave]), lcp
