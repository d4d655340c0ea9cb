"""Words, as column expressions and as Arrow arrays. A word is a run of anything but ASCII white space."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, col, lit, regexp_replace
from pyspark.sql.types import StructType

from aislekit.session import ship_package

ChunkMapper = Callable[[pa.RecordBatch], pa.RecordBatch]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20


def text_or_empty(name: str = "text") -> Column:
    """A string column under its own name, with the empty string for null."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def word_array(text: Column) -> Column:
    """The words of a text. The JVM splits at a single character much faster than at a pattern."""
    return array_remove(F.split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


class EncodedWords(NamedTuple):
    """The words of several texts: those of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts that are not null, so that further work is needed only once for each distinct word."""
    split = pc.ascii_split_whitespace(texts)
    pieces = split.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    encoded = pieces.filter(is_word).dictionary_encode()
    offsets = split.offsets.to_numpy()
    blanks_before = np.flatnonzero(~is_word).searchsorted(offsets)
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), offsets - blanks_before
    )


def lookup_word_indices(known: pa.Array, words: pa.Array) -> np.ndarray:
    """Where each of the distinct ``words`` stands in a larger list of distinct words, or -1."""
    found = (
        pc.index_in(known, value_set=words.cast(known.type)).fill_null(-1).to_numpy()
    )
    hits = np.flatnonzero(found >= 0)
    positions = np.full(len(words), -1, np.int32)
    positions[found[hits]] = hits
    return positions


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive runs with the given lengths, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The exact sum of each run of integers or flags; a run may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def chunks(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Consecutive slices whose rows' sizes add up to at most ``limit`` plus that of one row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def text_chunks(
    batch: pa.RecordBatch, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices with about ``limit`` bytes of ``text`` each, which bounds the memory for their words."""
    return chunks(batch, pc.binary_length(batch["text"]).to_numpy(), limit)


def map_texts(
    texts: DataFrame,
    function: ChunkMapper,
    schema: StructType | str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Turn each of the :func:`text_chunks` of a table into one batch of results.

    A task hands its memory back when it ends. The allocators would keep it for as long as the worker lives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            function(chunk) for batch in batches for chunk in text_chunks(batch, limit)
        )
        _release_free_memory()

    ship_package(texts.sparkSession)
    return texts.mapInArrow(run, schema)


def _release_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
