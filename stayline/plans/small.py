"""Helpers for moving small, size-checked results between Spark and the Python driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayline.errors import InvalidDataError


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``df`` if it has at most ``max_rows`` rows; otherwise return None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df``, raising an ``InvalidDataError`` that includes ``description`` if it exceeds ``max_rows``."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise InvalidDataError(f"expected at most {max_rows} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df if records else df.limit(0)
