"""Pack documents into training sequences so that similar documents share a context window.

Each document's hashed token counts are projected to a low-dimensional point. Documents are
range-sorted by the Hilbert key of that point and concatenated, and the token stream is split into
fixed-length sequences. Only the last sequence may need padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from stayline.llm import arrays
from stayline.llm.byte_bpe import ByteBpe
from stayline.llm.documents import map_batches, broadcast_vocabulary, to_keyed_texts
from stayline.plans.ordered import RangePartitionedRows
from stayline.plans.workspace import new_shared_path

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1

_HASHED_FEATURES = 512
_DIMENSIONS = 4
_BITS_PER_DIMENSION = 15

_TOKENIZED_SCHEMA = (
    "doc_id long, text_key long, curve_key long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize the documents, append ``eos_id`` to each, and split them into pieces of fully packed sequences.

    Each piece has ``doc_id``, its ``start`` and ``length`` within a document of ``doc_tokens`` tokens,
    its ``sequence_id`` and ``offset`` within that sequence, the document's ``curve_key``, and its token
    ``ids`` as little-endian uint32. Sequences are numbered from 0 in Hilbert order. The result is backed
    by a new staging table of tokenized documents in the shared directory.

    A null or empty text produces only ``eos_id``, and a long text spans multiple sequences. Hilbert key
    ties are broken by id (nulls first), then by text hash. Every row is packed, including duplicates.
    Other columns are ignored, and empty input returns an empty result.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs room for at least one token")
    spark = docs.sparkSession
    get_tokenizer = broadcast_vocabulary(spark, tokenizer_path, ByteBpe)

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = get_tokenizer().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        # Serialize ids as uint16 when they fit; the width is inferred from each row's byte length on read.
        downcast_ids = ids.astype("<u2" if ids.max() < 2**16 else "<u4")
        serialized = arrays.to_binary_array(
            downcast_ids.view(np.uint8), offsets * downcast_ids.itemsize
        )
        return [
            batch["doc_id"],
            batch["text_key"],
            _compute_curve_keys(ids, offsets),
            np.diff(offsets),
            serialized,
        ]

    def split_into_pieces(batch: pa.RecordBatch) -> list:
        doc_tokens = batch["doc_tokens"].to_numpy()
        doc_ends = batch["end"].to_numpy()
        doc_starts = doc_ends - doc_tokens
        piece_counts = (
            (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        )
        row_idx = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(piece_counts))
        sequence_ids = arrays.concat_ranges(doc_starts // sequence_length, piece_counts)
        piece_starts = np.maximum(doc_starts[row_idx], sequence_ids * sequence_length)
        piece_lengths = (
            np.minimum(doc_ends[row_idx], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        serialized = zip(batch["ids"].to_pylist(), doc_tokens.tolist(), strict=True)
        ids = np.concatenate(
            [
                np.frombuffer(buffer, f"<u{len(buffer) // count}")
                for buffer, count in serialized
            ],
            dtype="<u4",
        )
        return [
            batch["doc_id"].take(row_idx),
            *(
                piece_starts - doc_starts[row_idx],
                piece_lengths,
                doc_tokens[row_idx],
                sequence_ids,
                piece_starts % sequence_length,
            ),
            batch["curve_key"].take(row_idx),
            arrays.to_binary_array(
                ids.view(np.uint8), 4 * arrays.lengths_to_offsets(piece_lengths)
            ),
        ]

    tokenized = map_batches(
        to_keyed_texts(docs).select("doc_id", "text_key", "text"),
        tokenize_batch,
        _TOKENIZED_SCHEMA,
        batch_size=2**21,
    )
    tokenized = tokenized.withColumn("row_id", monotonically_increasing_id())
    staging_path = new_shared_path(spark, "tokenized")
    tokenized.write.option("compression", "zstd").option(
        "parquet.block.size", 16 * 2**20
    ).parquet(staging_path)
    tokenized = spark.read.schema(tokenized.schema).parquet(staging_path)

    # Sort only the keys and lengths, so the token ids are shuffled just once, in the join.
    sorted_keys = RangePartitionedRows.of(
        tokenized.drop("ids"), [], ["curve_key", "doc_id", "text_key", "row_id"]
    )
    end_offsets = sorted_keys.with_totals({"end": col("doc_tokens")}).select(
        "row_id", "end"
    )
    return map_batches(
        tokenized.join(end_offsets, "row_id"),
        split_into_pieces,
        _PIECES_SCHEMA,
        sized_by="ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assemble the pieces from ``pack_documents`` into one row per sequence.

    Each row has ``sequence_id``, ``input_ids``, and the ``doc_ids`` and ``lengths`` of its pieces.
    A sequence is padded with ``pad_id`` unless its length is a power of two.
    """

    def pad_batch(batch: pa.RecordBatch) -> list:
        sequences = [
            np.frombuffer(ids, "<u4").astype(np.int32)
            for ids in batch["ids"].to_pylist()
        ]
        padded = [
            (
                ids
                if len(ids).bit_count() == 1
                else np.pad(
                    ids, (0, sequence_length - len(ids)), constant_values=pad_id
                )
            )
            for ids in sequences
        ]
        return [batch["sequence_id"], padded, batch["doc_ids"], batch["lengths"]]

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", concatenated_ids, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )
    schema = "sequence_id long, input_ids array<int>, doc_ids array<long>, lengths array<long>"
    return map_batches(sequences, pad_batch, schema, sized_by="ids")


def _compute_curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from a random projection of its sqrt-scaled, hashed token counts."""
    feature_idx = (
        (arrays.mix64(np.arange(int(ids.max()) + 1)) % _HASHED_FEATURES)
        .astype(np.int64)
        .take(ids)
    )
    num_bins = (len(offsets) - 1) * _HASHED_FEATURES
    counts = np.bincount(
        arrays.offsets_to_row_indices(offsets) * _HASHED_FEATURES + feature_idx,
        minlength=num_bins,
    )
    # Integer values sum without rounding error, so keys do not depend on how rows are batched.
    vectors = np.floor(16 * np.sqrt(counts)).reshape(-1, _HASHED_FEATURES)
    hashes = arrays.mix64(np.arange(_HASHED_FEATURES * _DIMENSIONS)).reshape(
        -1, _DIMENSIONS
    )
    # Each projection vector has balanced signs, so document length alone does not shift the point.
    projection = np.where(hashes.argsort(axis=0) % 2, 1.0, -1.0)
    points = np.einsum("df,fk->dk", vectors, projection) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    quantized = ((np.tanh(points) + 1) / 2 * (2**_BITS_PER_DIMENSION - 1)).astype(
        np.int64
    )
    return compute_hilbert_keys(quantized, _BITS_PER_DIMENSION)


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys, parity = np.zeros((2, len(points)), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> bit) & 1
            keys = keys << 1 | parity
    return keys
