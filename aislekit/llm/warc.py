"""WARC archives: a writer that deduplicates payloads, and a reader that splits compressed files."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    sha1,
    struct,
    unhex,
    when,
)

from aislekit.llm import task_files, warc_format
from aislekit.llm.rows import task_salt, long_id
from aislekit.llm.words import CHUNK_BYTES, chunks, text_or_empty
from aislekit.operators.batches import map_batches
from aislekit.operators.joins import join_lookup
from aislekit.session import ship_package
from aislekit.sources import files
from aislekit.sources.tables import write_table

EXTENSION = "warc.gz"
COMPRESSION_LEVEL = 3
MIN_SPLIT_BYTES = 128 << 10
MAX_SPLIT_BYTES = 128 << 20
SPLITS_PER_CORE = 4
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> str:
    """Write a WARC record for every row of ``page_id``, ``url`` and ``html``, and return the output folder.

    Among pages with the same payload of at least ``min_revisit_bytes``, the one with the largest id becomes a
    response record and the others become revisit records. Only digests are shuffled to find duplicates. Each
    partition is written to one file, and ``manifest.parquet`` lists the files. The folder must be empty.

    Null html is written as an empty payload. A null id sorts lowest, and rows that tie for the largest id
    are all responses. A null or empty URL reads back as null; spaces and control characters in URLs are
    percent-encoded. Other columns are ignored, and empty input produces no archive files.
    """
    spark = pages.sparkSession
    folder = task_files.resolve_empty_output_dir(spark, folder, "archives")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            chunk
            for batch in batches
            for chunk in chunks(batch, batch["payload_bytes"].to_numpy(), CHUNK_BYTES)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in slices)
        if (first_row := next(rows, None)) is None:
            return
        file_name = task_files.part_file_name(EXTENSION)
        record_count = 0
        with task_files.publish(folder, file_name) as stream:
            for record_count, page in enumerate(chain([first_row], rows), 1):
                record = warc_format.serialize(page, date)
                stream.write(
                    zlib.compress(record, COMPRESSION_LEVEL, warc_format.GZIP_WINDOW)
                )
        yield pa.record_batch({"file": [file_name], "records": [record_count]})

    ship_package(spark)
    manifest = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "file string, records long"
    )
    write_table(manifest, folder, "manifest")
    return folder


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        long_id("page_id"),
        col("url").cast("string"),
        payload.alias("payload"),
        octet_length(payload).alias("payload_bytes"),
        unhex(sha1(payload)).alias("digest"),
    )
    duplicate_digests = (
        captures.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    original = when(is_revisit, col("original"))
    return join_lookup(captures, duplicate_digests, ["digest"], task_salt()).withColumn(
        "original", original
    )


def read_archives(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files at or below ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    Files are split into ranges of ``split_bytes`` without an index, by default a few per core, and each
    task reads the records that start in its range. ``page_id`` and ``refers_to`` are null in archives written
    by other tools. Corruption anywhere in a file fails the job; records are never dropped silently.
    """
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*.{EXTENSION}", recursiveFileLookup=True
    )
    if split_bytes is None:
        total_bytes = listing.agg(F.sum("length")).first()[0] or 0
        target_bytes = total_bytes // (
            SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        split_bytes = min(max(target_bytes, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes))
    splits = listing.select("path", explode(starts).alias("start"))

    def read_splits(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for split in batch.to_pylist():
            yield from _read_range(
                split["path"], split["start"], split["start"] + split_bytes
            )

    return map_batches(
        splits.repartitionByRange(max(splits.count(), 1), "path", "start"),
        read_splits,
        RECORD_SCHEMA,
    )


def _read_range(path: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with files.open_arrow_file(path) as file:
        try:
            for offset, record in warc_format.ArchiveReader(file).records(start, end):
                rows.append((path, offset, *record))
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        except warc_format.CorruptArchiveError as error:
            error.add_note(f"The archive is {path}.")
            raise
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=RECORD_SCHEMA)


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from a response with the same digest, leaving it null if there is no match."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop("payload")
    responses = records.filter("record_type = 'response'")
    joined = join_lookup(
        responses,
        revisits.select("payload_digest").distinct(),
        ["payload_digest"],
        "offset",
        "inner",
    )
    payloads = joined.groupBy("payload_digest").agg(
        any_value("payload").alias("payload")
    )
    return records.filter(~is_revisit).unionByName(
        join_lookup(revisits, payloads, ["payload_digest"], "offset")
    )
