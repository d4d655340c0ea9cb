"""Write binary files directly from Spark tasks to any file system that Arrow supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from aislekit.session import resolve_output_folder
from aislekit.sources import files

WRITE_BUFFER_BYTES = 1 << 20


def resolve_empty_output_dir(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return the fully qualified output folder. It must be empty so that stale files are not mistaken for output."""
    folder = files.qualify_path(spark, resolve_output_folder(spark, output_dir, label))
    if files.glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty.")
    return folder


def part_file_name(extension: str) -> str:
    """Return the file name for the current task's partition, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():08d}.{extension}"


@contextmanager
def publish(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or duplicate task attempts are safe."""
    filesystem, path = files.resolve_arrow_path(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=WRITE_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")
