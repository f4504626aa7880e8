"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last preserves its input columns, including extra columns of any name. Null text is
treated as empty, null and duplicate ids are allowed, and empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stayline.llm import (
    exact_dedup,
    quality,
    queries,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from stayline.plans.scratch import released_shuffles
from stayline.plans.workspace import OUTPUT_SETTING, get_job_output_dir, pinned
from stayline.session import get_or_create_session
from stayline.sources.tables import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``labels`` and drop low-quality documents. Keep all if there are no labels."""
    return quality.drop_low_quality(
        docs, queries.train_quality_model(spark, docs, sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including fully duplicated rows, keeping one row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per SimHash cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring, then every 50-word passage still present in an earlier document.

    A duplicate passage survives the first pass if its words are short or its line breaks differ.
    ``n_chars`` is recomputed, and no rows are dropped.
    """
    with released_shuffles(spark):
        deduped = pinned(suffix_dedup.drop_repeated_text(docs))
    deduped = substring_dedup.drop_duplicate_passages(deduped)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the packing manifest."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read by the next stage."""
    output_dir = get_job_output_dir(spark, "corpus_pipeline")
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py DATA_DIR OUTPUT_DIR")
    run(
        get_or_create_session(settings={OUTPUT_SETTING: sys.argv[2]}), sys.argv[1]
    ).show()
