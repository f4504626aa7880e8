"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.stayline.outputDir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="stayline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def pinned(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to a reliable checkpoint and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_job_output_dir(spark: SparkSession, job_name: str) -> str:
    """Return the default output directory for a job.

    If ``spark.stayline.outputDir`` is set, the path is stable across runs, so a rerun resumes or
    overwrites the previous one. Otherwise each run gets a new path under the shared directory.
    """
    root = spark.conf.get(OUTPUT_SETTING, None)
    return (
        f"{root.rstrip('/')}/{job_name}" if root else new_shared_path(spark, job_name)
    )
