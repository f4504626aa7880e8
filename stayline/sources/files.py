"""Hadoop FileSystem helpers for path lookups and small JSON files on HDFS, object stores and local disks."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stayline.errors import MissingInputError


def _get_filesystem_and_path(spark: SparkSession, path: str, is_uri: bool = False):
    jvm = spark.sparkContext._jvm
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        jvm.java.net.URI(path) if is_uri else path
    )
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a path or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def require_path(spark: SparkSession, pattern: str, description: str) -> str:
    """Return ``pattern`` if it matches any path; otherwise raise ``MissingInputError`` with ``description``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise MissingInputError(f"{description} not found at {pattern}")
    return pattern


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_input_file_sizes(df: DataFrame, max_files: int) -> list[int] | None:
    """Return the size in bytes of each input file of ``df``, or None if there are more than ``max_files``."""
    # Keep the list in the JVM: a large table has millions of files, and Py4J fetches them one at a time.
    uris = df._jdf.inputFiles()
    if len(uris) > max_files:
        return None
    resolved_paths = (
        _get_filesystem_and_path(df.sparkSession, uri, is_uri=True) for uri in uris
    )
    return [
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    ]


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return bool(glob_paths(spark, f"{folder}/_SUCCESS"))


def write_json(spark: SparkSession, path: str, payload: dict[str, Any]) -> None:
    """Write a small JSON object to ``path``, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(payload).encode()))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read an object written by ``write_json``, or return None if the file is missing or partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
