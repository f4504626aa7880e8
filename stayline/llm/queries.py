"""Predefined corpus jobs that take ``(spark, data_dir)`` and read the ``documents`` and ``labels`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, sha2, size

from stayline.llm import (
    exact_dedup,
    license_scan,
    merge_dropout,
    packing,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from stayline.llm.attention import GatedAttention
from stayline.llm.documents import resolve_vocabulary_path
from stayline.plans.parallel import repartition_small_input
from stayline.sources import files

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# DuckDB equivalent of ``run_exact_dedup``.
EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(
        files.require_path(spark, f"{data_dir}/{name}.parquet", f"table {name}")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the input is a few small files."""
    return repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any 50-word passage that also appears in a document with a smaller id."""
    result = substring_dedup.remove_duplicate_passages(read_documents(spark, data_dir))
    return result.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
        "spans",
    )


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license notices and SPDX tags, and evaluate the resulting license terms."""
    return license_scan.scan_licenses(read_documents(spark, data_dir))


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus."""
    return suffix_dedup.remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts and mark the one with the largest id as kept."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def run_bpe_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with 10% BPE dropout and check that it decodes to the original text."""
    encoded = merge_dropout.encode_pieces(
        read_documents(spark, data_dir), resolve_vocabulary_path(PIECE_MODEL_FILE)
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "lossless", "ids"
    )


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits."""
    result = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return result.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def run_quality_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a quarter of the ids held out of training."""
    docs = read_documents(spark, data_dir)
    scores = quality.score_quality(docs, train_quality_model(spark, docs, data_dir))
    predicted = (col("score") >= quality.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> GatedAttention:
    """Train the quality classifier on the labelled rows of ``docs``, excluding the holdout set."""
    return quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, keeping similar documents adjacent."""
    return build_packing_manifest(read_documents(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the pieces from ``packing.pack_documents``, with their token ids replaced by a CRC-32 checksum."""
    pieces = packing.pack_documents(docs, resolve_vocabulary_path(BYTE_BPE_FILE))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
