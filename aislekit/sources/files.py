"""File utilities for the cluster's file system (HDFS, an object store or a mounted disk)."""

from __future__ import annotations

import json
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import RDD
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def has_success_marker(spark: SparkSession, table_path: str) -> bool:
    """Return whether Spark finished writing the table; an interrupted write leaves no ``_SUCCESS`` marker."""
    return exists(spark, f"{table_path}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of everything under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write or overwrite a file, creating parent folders if necessary."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or folder to a path that does not exist yet."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        hadoop_conf,
    )


def discard_checkpoint(spark: SparkSession, superseded: RDD) -> None:
    """Delete the checkpoint files written for the ``superseded`` RDD during this run."""
    checkpoint_path = superseded.getCheckpointFile()
    if checkpoint_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, checkpoint_path)
        fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a UTF-8 JSON document."""
    write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document."""
    return json.loads(read_bytes(spark, path))


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a :func:`qualify_path` result to an Arrow file system and path, as Python workers have no JVM access."""
    return FileSystem.from_uri(
        quote(qualified_path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def open_arrow_file(qualified_path: str) -> pa.NativeFile:
    """Open a file for random-access reads, given a path from :func:`qualify_path`."""
    fs, path = resolve_arrow_path(qualified_path)
    return fs.open_input_file(path)
