"""A SentencePiece BPE tokenizer with merge dropout and lossless decoding.

A merge cannot span two characters that are never adjacent in any piece, so the text is split at
those boundaries into chunks that are merged independently.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from stayline.llm import arrays
from stayline.llm.merges import ABSORBED, MergeTable

# The marker that SentencePiece uses for a space.
_SPACE_MARK = "▁"


class PieceModel:
    """Tokenizer built from a SentencePiece model file. Text is not normalized, and unknown characters use byte fallback."""

    def __init__(self, file: bytes) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=file)
        # The unknown token is never emitted, so its id is reused as the "no piece" sentinel.
        self._size = model.vocab_size()
        self._none = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if self._none in self._byte_ids:
            raise ValueError("a model without byte fallback cannot encode every text")
        self._prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )
        vocab = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(self._size)
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
                or model.is_unused(piece_id)
            )
        }

        merges = {
            (vocab[piece[:split]], vocab[piece[split:]]): piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        scores = np.array([model.get_score(piece_id) for piece_id in range(self._size)])
        self._merges = MergeTable(merges, np.unique(-scores, return_inverse=True)[1])

        alphabet = [piece for piece in vocab if len(piece) == 1]
        self._letter_of_code = np.zeros(0x110000, np.int32)
        self._letter_of_code[list(map(ord, alphabet))] = np.arange(1, len(alphabet) + 1)
        self._id_of_letter = np.array([self._none, *map(vocab.get, alphabet)])
        bigrams = self._letter_of_code[
            [pair for piece in vocab for pair in pairwise(map(ord, piece))]
        ]
        self._joinable = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._joinable[bigrams[:, 0], bigrams[:, 1]] = True

        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        self._surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self._size)],
            pa.large_binary(),
        )

    def encode(
        self, texts: list[bytes], seeds: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and row offsets. Each text's seed determines the merges dropped."""
        prefixed_texts = [
            self._prefix + text.decode(errors="surrogateescape") if text else ""
            for text in texts
        ]
        lengths = np.array(list(map(len, prefixed_texts)), np.int64)
        code_points = np.frombuffer(
            "".join(prefixed_texts).encode("utf-32-le", "surrogatepass"), np.uint32
        )
        char_idx = self._letter_of_code.take(code_points)
        symbols = self._id_of_letter.take(char_idx)

        continues_chunk = np.zeros(len(code_points) + 1, bool)
        continues_chunk[1:-1] = self._joinable.take(
            char_idx[:-1] * len(self._joinable) + char_idx[1:]
        )
        continues_chunk[arrays.lengths_to_offsets(lengths)] = False
        self._merges.apply(
            symbols,
            np.flatnonzero(~continues_chunk),
            arrays.mix64(arrays.concat_ranges(seeds, lengths)),
            dropout,
        )

        is_unknown = symbols == self._none
        fallback_bytes = [
            chr(code_point).encode(errors="surrogateescape")
            for code_point in code_points[is_unknown].tolist()
        ]
        token_counts = (symbols != ABSORBED).astype(np.int64)
        token_counts[is_unknown] = list(map(len, fallback_bytes))
        ids = np.repeat(symbols.astype(np.int32), token_counts)
        ids[ids == self._none] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return (
            ids,
            arrays.lengths_to_offsets(token_counts)[arrays.lengths_to_offsets(lengths)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each row of token ids to text, skipping control and out-of-vocabulary ids."""
        valid_ids = np.where((ids >= 0) & (ids < self._size), ids, self._none)
        data, byte_offsets = arrays.flatten_bytes(self._surfaces.take(valid_ids))
        prefix = self._prefix.encode()
        return [
            text.removeprefix(prefix)
            for text in arrays.to_binary_array(data, byte_offsets[offsets]).to_pylist()
        ]
