"""Temporary staging of a job's large intermediate tables in the shared directory."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from stayline.plans.workspace import new_shared_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]

# Per-session stack of config values saved by active contexts; the first is the session's original value.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. Contexts may overlap across threads."""
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame as Parquet and reads it back.

    Staged tables survive executor loss and are far smaller than checkpoints. Each table's shuffle
    files are cleaned up as soon as it is written. The tables are stored in a new directory that is
    deleted on exit, so anything needed later must be checkpointed with ``pinned`` inside the context.
    """
    staging_dir = new_shared_path(spark, name)
    table_ids = count()

    def stage(df: DataFrame) -> DataFrame:
        path = f"{staging_dir}/{next(table_ids)}"
        df.write.option("compression", "zstd").option(
            "parquet.block.size", 32 * 2**20
        ).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        with released_shuffles(spark):
            yield stage
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)
