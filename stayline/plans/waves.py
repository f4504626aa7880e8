"""Long-running per-row computations, split into batches so they can resume after a job restart."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, pmod, xxhash64

from stayline.functions.columns import quoted
from stayline.sources import files
from stayline.sources.tables import write_table

log = logging.getLogger(__name__)


def content_fingerprint(*dfs: DataFrame) -> str:
    """Hash the DataFrames' schemas and rows into a directory name, ignoring row order and partitioning."""
    summaries = []
    for df in dfs:
        columns = [col(quoted(name)) for name in df.columns]
        # xxhash64 skips nulls, so hash each column's null flag as well.
        row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
        summaries.append((df.dtypes, *df.agg(count("*"), F.sum(row_hash)).first()))
    return hashlib.sha256(repr(summaries).encode()).hexdigest()[:16]


def compute_in_batches(
    df: DataFrame,
    partition_column: str,
    num_batches: int,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> DataFrame:
    """Hash-partition ``df`` into batches, apply ``transform`` to each and write the results to ``output_dir``.

    Completed batches are not recomputed, so the directory name must change whenever anything
    the result depends on changes; see ``content_fingerprint``.
    """
    spark, output_dir = df.sparkSession, f"{output_dir}/{num_batches}_waves"
    # The constant salt keeps the batches independent of any other hash partitioning on the same column.
    batched_df = df.withColumn(
        "_wave", pmod(xxhash64(lit("wave"), quoted(partition_column)), lit(num_batches))
    )
    if not files.is_write_complete(spark, f"{output_dir}/rows"):
        write_table(batched_df, f"{output_dir}/rows", ["_wave"])
    batched_df = spark.read.schema(batched_df.schema).parquet(f"{output_dir}/rows")

    paths = [f"{output_dir}/{batch_id}" for batch_id in range(num_batches)]
    for batch_id, path in enumerate(paths):
        if files.is_write_complete(spark, path):
            log.info("reusing wave %d of %d", batch_id + 1, num_batches)
        else:
            write_table(
                transform(batched_df.filter(col("_wave") == batch_id).drop("_wave")),
                path,
            )
    return spark.read.parquet(*paths)
