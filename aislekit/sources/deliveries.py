"""Read delivered files regardless of name, nesting depth, size or compression.

Following Spark's convention, names that start with a dot or an underscore mark incomplete or auxiliary files.
"""

from __future__ import annotations

import gzip
import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislekit.operators.batches import map_batches
from aislekit.sources import files
from aislekit.sources.tables import create_local_dataframe

FileRow = dict[str, str | bytes | None]

GZIP_MAGIC = b"\x1f\x8b"
ROWS_PER_BATCH = 2000
# Files up to this size have their content inlined in the row. Larger files are streamed by the reading task.
LARGE_FILE_BYTES = 16 << 20
# Target bytes of small files per task, and the estimated cost of opening a file. Spark's default open cost of 4 MB
# creates one task per 32 files however small they are, and each task reports to the driver in every stage.
BYTES_PER_TASK = 32 << 20
FILE_OPEN_COST_BYTES = 32 << 10
# When each row is a whole file, the default 10,000-row Arrow batch is large, and Python holds several copies of it.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}

_GZIP_ERRORS = gzip.BadGzipFile, EOFError, zlib.error
# Exceptions raised by malformed content. Storage errors are excluded so that the task fails and is retried.
READ_ERRORS = (*_GZIP_ERRORS, ValueError, RecursionError)

_SCHEME_AND_HOST_PATTERN = "^[^/]*:(//[^/]*)?"


@dataclass(frozen=True)
class FileSource:
    """A single file, a folder or a glob pattern, read recursively.

    Each ``file_name`` is the file's path relative to the common root of ``path``, so it is unique.
    """

    spark: SparkSession
    path: str

    def scan(self, file_format: str) -> DataFrame:
        """Load the files recursively with the given Spark file format."""
        return self.spark.read.load(self.path, file_format, recursiveFileLookup=True)

    def name_of(self, full_path: Column) -> Column:
        """Derive ``file_name`` from a fully qualified path."""
        literal_prefix = re.split(r"[*?\[{]", self.path)[0]
        is_root = literal_prefix == self.path and files.is_folder(
            self.spark, literal_prefix
        )
        root = files.qualify_path(
            self.spark,
            (
                literal_prefix
                if is_root
                else literal_prefix[: literal_prefix.rfind("/") + 1] or "."
            ),
        )
        root_path = re.sub(_SCHEME_AND_HOST_PATTERN, "", root).rstrip("/")
        return substr(
            regexp_replace(full_path, _SCHEME_AND_HOST_PATTERN, ""),
            lit(len(root_path) + 2),
        ).alias("file_name")

    def name_of_uri(self, uri: Column) -> Column:
        """Derive ``file_name`` from a percent-encoded URI."""
        return self.name_of(url_decode(replace(uri, lit("+"), lit("%2B"))))

    def empty_files(self, binary_files: DataFrame) -> DataFrame:
        """Return the ``file_name`` of each zero-byte file, which Spark lists for a scan but never reads."""
        uris = binary_files.inputFiles()
        listed_df = create_local_dataframe(self.spark, zip(uris), "uri string").select(
            self.name_of_uri(col("uri"))
        )
        scanned_df = binary_files.select(self.name_of(col("path"))).coalesce(
            self._tasks_for(len(uris))
        )
        return listed_df.join(scanned_df.hint("merge"), "file_name", "left_anti")

    def read_contents(
        self, binary_files: DataFrame, parse: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``parse`` to rows of ``file_name`` and either ``content`` (small files, if available) or ``path``.

        Each file is read by a single task, so the output of large files is rebalanced afterwards.
        """
        file_name = self.name_of(col("path"))
        is_large = col("length") > LARGE_FILE_BYTES
        source_col = "content" if "content" in binary_files.columns else "path"
        sizes_df = binary_files.select("length").coalesce(self._tasks_for(0))
        agg_exprs = (
            count_if(is_large),
            count_if(~is_large),
            F.sum(when(~is_large, col("length"))),
        )
        num_large_files, num_small_files, small_file_bytes = sizes_df.agg(
            *agg_exprs
        ).first()
        num_partitions = self._tasks_for(num_small_files, small_file_bytes or 0)
        parsed_small_df = parse(
            binary_files.where(~is_large)
            .select(file_name, source_col)
            .coalesce(num_partitions)
        )
        large_files_df = binary_files.where(is_large).select(file_name, "path")
        return (
            parsed_small_df.union(parse(large_files_df).hint("rebalance"))
            if num_large_files
            else parsed_small_df
        )

    def _tasks_for(self, file_count: int, byte_count: int = 0) -> int:
        required_tasks = math.ceil(
            (file_count * FILE_OPEN_COST_BYTES + byte_count) / BYTES_PER_TASK
        )
        return max(required_tasks, self.spark.sparkContext.defaultParallelism)


def map_files(
    files_df: DataFrame, parse: Callable[[FileRow], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map ``parse`` over rows of ``file_name`` and either ``content`` or ``path``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def parse_files(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = (row for file in batch.to_struct_array() for row in parse(file.as_py()))
        return (
            pa.record_batch(list(zip(*chunk)), schema=schema)
            for chunk in batched(rows, ROWS_PER_BATCH)
        )

    return map_batches(files_df, parse_files, schema)


@contextmanager
def opened(file: FileRow) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, or a ``GzipFile`` if compressed. Detection uses magic bytes, not the name."""
    with (
        pa.BufferReader(file["content"])
        if "content" in file
        else files.open_arrow_file(file["path"])
    ) as stream:
        is_compressed = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        stream.seek(0)
        yield gzip.open(stream) if is_compressed else stream


def describe_read_error(error: Exception, default_reason: str) -> str:
    """Format a read error as a quarantine reason, using ``default_reason`` for non-gzip errors."""
    return f"{'damaged gzip data' if isinstance(error, _GZIP_ERRORS) else default_reason}: {getattr(error, 'msg', error)}"
