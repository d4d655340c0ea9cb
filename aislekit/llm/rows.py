"""Helpers for materializing DataFrames, mapping sorted groups, and joining filter results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, spark_partition_id, struct, xxhash64

from aislekit.operators.joins import join_lookup
from aislekit.session import resolve_output_folder, ship_package
from aislekit.sources.tables import write_table

GroupsMapper = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in shared storage, so it is computed once and survives executor loss."""
    return write_table(df, resolve_output_folder(df.sparkSession, None, label), label)


def long_id(name: str) -> Column:
    """Cast an integer id column of any width to bigint."""
    return col(name).cast("long").alias(name)


def row_key(*content_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of the columns that a filter depends on.

    Unlike the id alone, the key is never null, and rows with the same key always get the same filter result.
    """
    digest = xxhash64(*content_cols, *[isnull(name) for name in content_cols])
    return struct(long_id("doc_id"), digest.alias("digest")).alias("row_key")


def task_salt() -> Column:
    """Return a salt that spreads a hot key across tasks even if its rows are identical."""
    return spark_partition_id()


def with_row_key(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``row_key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(key, struct("*").alias("row"))


def drop_rejected(keyed_docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Drop the keyed rows whose filter result has ``kept`` set to false."""
    rejected_keys = filter_results.filter(~col("kept")).select("row_key").distinct()
    return join_lookup(keyed_docs, rejected_keys, ["row_key"], task_salt(), "left_anti")


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the boundary offsets of the runs of equal integer keys in a non-empty batch."""
    key_changed = np.logical_or.reduce(
        [np.diff(batch[key].to_numpy()) != 0 for key in keys]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])


def map_groups(
    df: DataFrame, keys: Sequence[str], func: GroupsMapper, schema: str
) -> DataFrame:
    """Call ``func(batch, bounds)`` on batches of complete groups. The caller must bound the group size.

    When most groups have one or two rows, this is far cheaper than one call per group.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            bounds = group_bounds(batch, keys)
            if len(bounds) > 2:
                yield from func(batch.slice(0, bounds[-2]), bounds[:-1])
            pending = [batch.slice(bounds[-2])]
        for batch in pending:
            yield from func(batch, np.array([0, batch.num_rows]))

    ship_package(df.sparkSession)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )
