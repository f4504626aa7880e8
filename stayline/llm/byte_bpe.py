"""Fast byte-level BPE encoding with a per-word cache.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex, and merges never cross those splits.
Texts are chunked at positions where the regex is guaranteed to split. Chunks that are a single plain
word only need the BPE merges, which are applied in bulk; all other chunks fall back to the tokenizer.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stayline.llm import arrays
from stayline.llm.merges import ABSORBED, MergeTable

# Latin, Greek or Cyrillic letters, with an optional leading space.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωЀ-ҁ]+\z"
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|[A-Za-z]+\|>")
_MAX_CACHE_BYTES = 8 * 2**20


class ByteBpe:
    """Encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Other tokenizer types are supported but get no speedup, because their texts are not chunked.
    """

    def __init__(self, file: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(file)
        self._byte_ids, self._merges = (
            _build_byte_merges(config["model"])
            if _is_standard_byte_bpe(config)
            else (None, None)
        )
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._merges:
            return self._by_tokenizer(texts.cast(pa.large_binary()))
        data, offsets = arrays.flatten_bytes(texts)
        is_chunk_start = _find_safe_split_points(data)
        is_chunk_start[offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        n_cached = len(self._known)
        chunks = pa.concat_arrays(
            [self._known, arrays.to_binary_array(data, chunk_offsets)]
        ).dictionary_encode()
        dictionary_ids = pa.concat_arrays(
            [self._known_ids, self._packed_ids(chunks.dictionary[n_cached:])]
        )
        if chunks.dictionary.nbytes + dictionary_ids.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._known_ids = chunks.dictionary, dictionary_ids
        ids, id_offsets = arrays.flatten_bytes(
            dictionary_ids.take(chunks.indices[n_cached:])
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(chunk_offsets, offsets)] // 4,
        )

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk and pack its token ids into a single binary value."""
        is_word = pc.match_substring_regex(
            chunks.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        encoded = (
            self._by_merges(chunks.filter(is_word)),
            self._by_tokenizer(chunks.filter(pc.invert(is_word))),
        )
        words_first = pa.concat_arrays(
            arrays.to_binary_array(ids.view(np.uint8), 4 * offsets)
            for ids, offsets in encoded
        )
        return words_first.take(pc.subtract(pc.rank(is_word, "descending"), 1))

    def _by_merges(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(words)
        symbols = self._byte_ids.take(data)
        self._merges.apply(symbols, offsets)
        token_indices = np.flatnonzero(symbols != ABSORBED)
        return symbols.take(token_indices).astype(np.uint32), np.searchsorted(
            token_indices, offsets
        )

    def _by_tokenizer(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = (chunk.decode(errors="replace") for chunk in chunks.to_pylist())
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids = pa.array(encoded, pa.list_(pa.uint32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)


def _is_standard_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer only uses the default split regex, byte merges and special ``<|tokens|>``."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("lstrip", "rstrip", "single_word")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and not any(map(model.get, unsupported_model_options))
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            and not any(map(token.get, unsupported_token_options))
            for token in config.get("added_tokens", [])
        )
    )


def _build_byte_merges(model: dict) -> tuple[np.ndarray | None, MergeTable | None]:
    """Build the byte-to-id lookup and the merge table.

    Returns ``(None, None)`` if a byte has no id or several merges produce the same token.
    """
    vocab = model["vocab"]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merged_ids = {
        (vocab[left], vocab[right]): vocab[left + right] for left, right in pairs
    }
    # Printable bytes other than space map to their own code point; the rest map, in order, to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_ids = [
        vocab.get(
            chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        )
        for byte in range(256)
    ]
    if None in byte_ids or len(set(merged_ids.values())) < len(pairs):
        return None, None
    ranks = np.zeros(max(vocab.values()) + 1, np.int64)
    ranks[list(merged_ids.values())] = range(len(merged_ids))
    return np.array(byte_ids), MergeTable(merged_ids, ranks)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking where the pre-tokenizer is guaranteed to split."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_delimiter = is_visible & ~is_letter & (data != ord("|"))
    # No two-byte UTF-8 character from U+00C0 onwards is whitespace.
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    is_visible[1:] |= is_two_byte_lead[:-1]
    is_newline = data == ord("\n")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_visible[:-1] & (is_newline | (data == ord(" ")))[1:]) | (
        is_letter[:-1] & is_delimiter[1:]
    )
    is_split[2:-1] |= (
        is_visible[:-2] & is_newline[1:-1] & (is_letter | is_two_byte_lead)[2:]
    )
    return is_split
