"""Parallelism helpers for repartitioning small inputs and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stayline.plans.workspace import pinned
from stayline.sources import files

Result = TypeVar("Result")

# Files below this size tend to be one Parquet row group, which a single task has to read.
_SINGLE_TASK_BYTES = 128 * 2**20
_MAX_CONCURRENT_JOBS = 8


def repartition_small_input(
    df: DataFrame, partition_column: str, reused: bool = False
) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    If ``reused``, the result is checkpointed so the shuffle runs only once. An input that already
    scans in parallel is returned unchanged, so large tables are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = files.list_input_file_sizes(df, num_cores - 1)
    if file_sizes and sum(file_sizes) < num_cores * _SINGLE_TASK_BYTES:
        repartitioned_df = df.repartition(num_cores, partition_column)
        return pinned(repartitioned_df) if reused else repartitioned_df
    return df


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], Result]],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent steps concurrently and return their results in input order.

    All steps finish before the first error is raised, so a failure leaves no job running.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
