"""Shared helpers for document operators: document keys, Arrow batch processing and tokenizer loading."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayline.errors import MissingInputError, InvalidDataError

Built = TypeVar("Built")

# Non-null composite key that distinguishes documents even when their ids are null or duplicated.
DOC_KEY_COLUMNS = ["id_key", "text_key"]

BATCH_BYTES = 2**19
MAX_VOCABULARY_BYTES = 64 * 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def to_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``DOC_KEY_COLUMNS``, ``text`` as UTF-8 bytes, and the full input row as the struct ``row``.

    Nesting the caller's columns in ``row`` avoids name collisions with operator columns. Spark prunes it if unused.
    """
    doc_id = col("doc_id").cast("long")
    return docs_df.select(
        doc_id.alias("doc_id"),
        coalesce(doc_id, lit(0)).alias("id_key"),
        xxhash64(doc_id, text_or_empty()).alias("text_key"),
        text_or_empty().cast("binary").alias("text"),
        struct("*").alias("row"),
    )


def deduplicate_by_key(texts_df: DataFrame) -> DataFrame:
    """Keep one row per ``DOC_KEY_COLUMNS`` value.

    Duplicates are dropped map-side before the shuffle, which a subsequent join on the same key reuses.
    """
    return texts_df.dropDuplicates(DOC_KEY_COLUMNS)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to non-empty batches of rows.

    Each batch is limited to ``batch_size`` bytes or elements of the ``sized_by`` column, plus at most
    one extra row, so that working arrays fit in the CPU cache regardless of partition size.
    """
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch[sized_by]
            sizes = (
                pc.list_value_length(column)
                if pa.types.is_list(column.type)
                else pc.binary_length(column)
            )
            sizes = sizes.fill_null(0).to_numpy().astype(np.int64) + 1
            starts = np.flatnonzero(
                np.diff((np.cumsum(sizes) - sizes) // batch_size, prepend=-1)
            )
            for start, n_rows in zip(
                starts, np.diff(starts, append=len(sizes)), strict=True
            ):
                yield build_batch(func(batch.slice(start, n_rows)))

    return df.mapInArrow(process_partition, schema)


def make_batch_builder(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that builds a record batch with ``schema`` from lists, NumPy arrays or Arrow arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Sequence) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def broadcast_vocabulary(
    spark: SparkSession, path: str, factory: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Size-check and broadcast a tokenizer file. The returned getter calls ``factory`` once per Python worker."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise InvalidDataError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["file"])
        return broadcast.value["built"]

    return get_or_build
