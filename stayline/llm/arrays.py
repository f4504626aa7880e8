"""NumPy helpers for flattened ragged arrays, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and row offsets; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the maximal runs of true values as (start, end) rows, with the end exclusive."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Compute a well-distributed 64-bit hash of each integer using SplitMix64."""
    hashes = values.astype(np.uint64) + _STEP
    hashes = (hashes ^ (hashes >> 30)) * _FIRST
    hashes = (hashes ^ (hashes >> 27)) * _SECOND
    return hashes ^ (hashes >> 31)


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` values by repeatedly doubling the hashed span."""
    hashes, span = values.astype(np.uint64), 1
    while span < ngram_size:
        step = min(span, ngram_size - span)
        combined = hashes[:-step] * _FIRST
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes * _SECOND


class WindowRuns(NamedTuple):
    """Runs of windows sharing a minimizer: row index, first and last window start, and minimizer start."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    minimizer: np.ndarray


def find_window_runs(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> WindowRuns:
    """Group each row's sliding windows by minimizer: the leftmost n-gram with the smallest hash in the window.

    The minimizer depends only on a window's content, so identical windows have it at the same relative offset.
    """
    min_keys = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    ngrams_per_window = window_size - ngram_size + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    window_start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    run_boundaries = np.unique(
        np.concatenate(
            [
                np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1,
                offsets,
                window_start_limits,
            ]
        )
    )
    first = run_boundaries[:-1]
    last = run_boundaries[1:] - 1
    row_idx = np.searchsorted(offsets, first, "right") - 1
    is_valid = first < window_start_limits[row_idx]
    return WindowRuns(
        row_idx[is_valid],
        first[is_valid],
        last[is_valid],
        (min_keys[first[is_valid]] & _LOW_32_BITS_MASK).astype(np.int64),
    )
