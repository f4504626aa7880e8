"""Split texts into passages and extract fixed-length feature vectors with values between 0 and about 1."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from stayline.llm import arrays

PASSAGE_BYTES = 400

# Character classes for the byte histogram. All remaining control and non-ASCII bytes share one extra class.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    *string.ascii_lowercase,
    *string.punctuation,
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 64
_REPEAT_NGRAM_SIZE = 4

NUM_FEATURES = len(_CHAR_CLASSES) + 1 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 5


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``; an empty text yields one empty
    passage. The features are the relative frequencies of byte classes, word lengths, hashed words and
    three kinds of repetition, plus the passage length and log text length. All are sqrt-scaled.
    """
    data, text_offsets = arrays.flatten_bytes(texts)
    text_lengths = np.diff(text_offsets)
    passage_counts = np.maximum(1, -(-text_lengths // PASSAGE_BYTES))
    passage_offsets = arrays.lengths_to_offsets(passage_counts)
    text_idx = arrays.offsets_to_row_indices(passage_offsets)
    split_offsets = np.append(
        text_offsets[text_idx]
        + arrays.concat_ranges(0, passage_counts)
        * text_lengths[text_idx]
        // passage_counts[text_idx],
        len(data),
    )
    byte_to_passage = arrays.offsets_to_row_indices(split_offsets)

    word_starts, word_lengths, word_hashes = _extract_words(data, text_offsets)
    word_to_passage = byte_to_passage[word_starts]
    text_word_keys = word_hashes + arrays.mix64(text_idx[word_to_passage])
    ngram_hashes = arrays.hash_ngrams(text_word_keys, _REPEAT_NGRAM_SIZE)
    repetitions = (
        word_to_passage[1:][text_word_keys[1:] == text_word_keys[:-1]],
        word_to_passage[
            _find_duplicate_indices(word_hashes + arrays.mix64(word_to_passage))
        ],
        word_to_passage[_find_duplicate_indices(ngram_hashes)],
    )
    word_counts = np.maximum(np.bincount(word_to_passage, minlength=len(text_idx)), 1)

    def compute_frequencies(
        passage_idx: np.ndarray, bin_idx: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            passage_idx * num_bins + bin_idx, minlength=len(text_idx) * num_bins
        ).reshape(-1, num_bins)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    features = [
        compute_frequencies(
            byte_to_passage, _BYTE_TO_CLASS.take(data), len(_CHAR_CLASSES) + 1
        ),
        compute_frequencies(
            word_to_passage,
            np.minimum(word_lengths, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
        ),
        compute_frequencies(
            word_to_passage,
            (word_hashes % _WORD_BUCKETS).astype(np.int64),
            _WORD_BUCKETS,
        ),
        *(
            np.bincount(passage_idx, minlength=len(text_idx)) / word_counts
            for passage_idx in repetitions
        ),
        np.diff(split_offsets) / PASSAGE_BYTES,
        np.log1p(text_lengths[text_idx]) / 10,
    ]
    return np.sqrt(np.column_stack(features)).astype(np.float32), passage_offsets


def _extract_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start offset, its length, and a hash of its length and first eight bytes."""
    is_word_byte = np.concatenate([[False], data > ord(" "), [False]])
    continues_word = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
    lengths = np.flatnonzero(is_word_byte[:-1] & ~continues_word) - starts
    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    prefixes = byte_windows[starts] << (8 * np.maximum(8 - lengths, 0)).astype(
        np.uint64
    )
    return starts, lengths, arrays.mix64(prefixes + lengths.astype(np.uint64))


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of duplicate values, excluding the first occurrence of each."""
    order = np.argsort(values)
    is_group_start = np.ones(len(values), bool)
    is_group_start[1:] = values[order[1:]] != values[order[:-1]]
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = False
    return np.flatnonzero(is_duplicate)
