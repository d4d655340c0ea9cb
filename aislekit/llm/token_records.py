"""Store token ids as length-delimited binary records, with an offset index for random access.

All numbers are little-endian. A record is::

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload

and its payload is::

    int64 doc_id | uint8 1, or 0 if the id is null | uint8 bytes per token id | token ids

An output folder contains ``part-*.records`` files, whose names sort in document order, and ``index.parquet``.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import cache, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from aislekit.llm import task_files
from aislekit.llm.rows import long_id, materialize
from aislekit.llm.tokenizing import (
    ID_LISTS,
    TextEncoder,
    load_tokenizer,
    read_definition,
    text_encoder,
)
from aislekit.llm.words import (
    CHUNK_BYTES,
    chunks,
    lengths_to_offsets,
    text_chunks,
    text_or_empty,
)
from aislekit.operators.batches import map_batches
from aislekit.operators.joins import join_lookup
from aislekit.session import ship_package
from aislekit.sources import files
from aislekit.sources.tables import read_table, write_table

LENGTH = struct.Struct("<Q")
CHECKSUM = struct.Struct("<I")
PAYLOAD_HEAD = struct.Struct("<q?B")
# The standard constant for masking a checksum stored alongside the data it covers.
MASK_DELTA = 0xA282EAD8
CACHE_BYTES = 40 << 20
MAX_OPEN_FILES = 256


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, rotated and offset so that data with embedded checksums is still protected."""
    crc = zlib.crc32(data)
    return CHECKSUM.pack(((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF)


def encode_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document as a record. ``ids`` must be little-endian unsigned integers."""
    payload = (
        PAYLOAD_HEAD.pack(doc_id or 0, doc_id is not None, ids.itemsize) + ids.tobytes()
    )
    length = LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record's length and both checksums, and return its document id and token ids."""
    payload = record[LENGTH.size + CHECKSUM.size : -CHECKSUM.size]
    length = LENGTH.pack(len(payload))
    if not record.startswith(length + masked_checksum(length)) or not record.endswith(
        masked_checksum(payload)
    ):
        raise CorruptRecordError("A token record is damaged.")
    doc_id, has_id, width = PAYLOAD_HEAD.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=PAYLOAD_HEAD.size
    )


def write_records(
    docs: DataFrame,
    end_id: int,
    folder: str | None = None,
    tokenizer_path: str | None = None,
) -> str:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write the records by ascending ``doc_id``.

    Returns the output folder, which must be empty beforehand. Its index has one row per record: ``doc_id``,
    ``file``, ``offset``, ``length``, ``n_tokens``, and ``start``, the global token offset across all files.

    Every row becomes a record; for a null or empty text it contains only ``end_id``. Null ids sort last,
    ties on the id are broken by a hash of the text, and other columns are ignored. Empty input produces an
    empty index.
    """
    spark = docs.sparkSession
    folder = task_files.resolve_empty_output_dir(spark, folder, "token-records")
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_chunks = chain.from_iterable(map(text_chunks, batches))
        if (first := next(doc_chunks, None)) is not None:
            yield from _write_file(
                chain([first], doc_chunks), folder, definition.value, end_id
            )

    # Shuffle before tokenizing: otherwise sampling the range bounds would run the tokenizer a second time.
    sort_keys = [asc_nulls_last("doc_id"), "tie_break"]
    texts = docs.select(
        long_id("doc_id"), text_or_empty(), xxhash64("text").alias("tie_break")
    )
    ship_package(spark)
    schema = (
        "doc_id long, file string, offset long, length long, n_tokens long, start long"
    )
    entries = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, schema)
    )
    write_table(_apply_global_offsets(materialize(entries, "entries")), folder, "index")
    return folder


def _write_file(
    doc_chunks: Iterator[pa.RecordBatch], folder: str, definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    encode, max_token_id = _worker_encoder(definition)
    id_dtype = "<u2" if max(max_token_id, end_id) < 1 << 16 else "<u4"
    file_name = task_files.part_file_name("records")
    byte_offset = 0
    token_offset = 0
    with task_files.publish(folder, file_name) as stream:
        for chunk in doc_chunks:
            encoded = encode(chunk["text"])
            lengths = encoded.value_lengths().to_numpy()
            ids = np.insert(
                encoded.flatten().to_numpy().astype(id_dtype), lengths.cumsum(), end_id
            )
            starts = lengths_to_offsets(lengths + 1)
            spans = zip(chunk["doc_id"].to_pylist(), pairwise(starts))
            records = [
                encode_record(doc_id, ids[start:end]) for doc_id, (start, end) in spans
            ]
            offsets = lengths_to_offsets([len(record) for record in records])
            stream.write(b"".join(records))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "file": pa.repeat(file_name, len(records)),
                    "offset": byte_offset + offsets[:-1],
                    "length": np.diff(offsets),
                    "n_tokens": np.diff(starts),
                    "start": token_offset + starts[:-1],
                }
            )
            byte_offset, token_offset = (
                byte_offset + offsets[-1],
                token_offset + starts[-1],
            )


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> tuple[TextEncoder, int]:
    tokenizer = load_tokenizer(definition)

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    return text_encoder(tokenizer, encode, CACHE_BYTES), max(
        tokenizer.get_vocab().values()
    )


def _apply_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert each ``start`` from a per-file to a global token offset. The window runs over one row per file."""
    totals = entries.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    file_offsets = totals.select(
        "file",
        (F.sum("total").over(Window.orderBy("file")) - col("total")).alias("earlier"),
    )
    adjusted = join_lookup(entries, file_offsets, ["file"], "offset").withColumn(
        "start", col("start") + col("earlier")
    )
    return adjusted.select(*entries.columns)


def read_index(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read the index, randomly partitioned and ordered if a seed is given. Only the narrow index rows are shuffled."""
    index = read_table(spark, folder, "index")
    if shuffle_seed is None:
        return index
    shuffle_key = xxhash64(lit(shuffle_seed), "start")
    return index.repartition(shuffle_key).sortWithinPartitions(shuffle_key)


def read_records(index: DataFrame, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for the given index rows, preserving their order.

    With ``as_bytes`` the ids are one binary value of little-endian 32-bit integers, ready to load as a
    tensor. A corrupt record fails the job.
    """
    folder = files.qualify_path(index.sparkSession, folder)

    def read_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.maximum(batch["length"].to_numpy(), CHUNK_BYTES // MAX_OPEN_FILES)
        for entries in chunks(batch, sizes, CHUNK_BYTES):
            doc_ids, sequences = zip(
                *map(unframe, _fetch_record_bytes(entries, folder))
            )
            int32_ids = [ids.astype("<i4") for ids in sequences]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": entries["start"],
                    "n_tokens": pa.array(map(len, int32_ids), pa.int64()),
                    "ids": (
                        pa.array([ids.tobytes() for ids in int32_ids])
                        if as_bytes
                        else pa.array(int32_ids, ID_LISTS)
                    ),
                }
            )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_batches(
        index.select("file", "offset", "length", "start"), read_batch, schema
    )


def _fetch_record_bytes(entries: pa.RecordBatch, folder: str) -> list[bytes]:
    with ExitStack() as stack:
        open_cached = cache(
            lambda name: stack.enter_context(files.open_arrow_file(f"{folder}/{name}"))
        )
        return [
            open_cached(entry["file"]).read_at(entry["length"], entry["offset"])
            for entry in entries.to_pylist()
        ]
