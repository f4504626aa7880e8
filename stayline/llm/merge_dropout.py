"""SentencePiece encoding with seeded BPE dropout, and decoding. Neither requires a shuffle."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from stayline.llm import arrays
from stayline.llm.documents import map_batches, broadcast_vocabulary, to_keyed_texts
from stayline.llm.piece_model import PieceModel

DROPOUT = 0.1


def encode_pieces(
    docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Encode each row, returning ``doc_id``, token ``ids`` and ``lossless`` (whether the text round-trips).

    Each merge is skipped with probability ``dropout``. At 0 the output matches SentencePiece, except
    that a literal U+2581 is encoded as bytes to distinguish it from a space. The output depends only on
    the seed, document id and text, so task retries are deterministic. Use a new seed for each epoch.

    A null or empty text produces no tokens. A null id is treated like any other key, and duplicate rows
    get identical tokens. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    get_model = broadcast_vocabulary(docs.sparkSession, model_path, PieceModel)

    def encode_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        ids, offsets = get_model().encode(texts, batch["key"].to_numpy(), dropout)
        lossless = list(map(bytes.__eq__, get_model().decode(ids, offsets), texts))
        return [batch["doc_id"], pa.ListArray.from_arrays(offsets, ids), lossless]

    keyed_docs = to_keyed_texts(docs).select(
        "doc_id", "text", xxhash64("text_key", lit(seed).cast("long")).alias("key")
    )
    return map_batches(
        keyed_docs,
        encode_batch,
        "doc_id long, ids array<int>, lossless boolean",
        batch_size=2**17,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and token ``ids`` into ``doc_id`` and ``text``.

    A null or empty array decodes to an empty string. Null elements, control ids and out-of-vocabulary
    ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_model = broadcast_vocabulary(encoded.sparkSession, model_path, PieceModel)

    def decode_batch(batch: pa.RecordBatch) -> list:
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        )
        texts = get_model().decode(
            batch["ids"].flatten().fill_null(-1).to_numpy(), offsets
        )
        return [batch["doc_id"], [text.decode(errors="replace") for text in texts]]

    rows = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<long>"))
    return map_batches(rows, decode_batch, "doc_id long, text string", sized_by="ids")
