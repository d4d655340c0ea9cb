"""NumPy interop: Arrow batch processing on executors and tree aggregation of partial results."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from aislekit.session import ship_package
from aislekit.sources.tables import SizeLimitExceededError

Summary = TypeVar("Summary")
BatchMapper = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]

MERGE_FAN_IN = 32
MAX_SUMMARY_BYTES = 512 << 20


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per non-null list. Null elements become NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array) - list_array.null_count, width)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(np.ascontiguousarray(matrix).ravel())
    )


def group_indices(keys: pa.Array) -> dict[Any, np.ndarray]:
    """Map each distinct value of an Arrow column to its row indices. The column must not contain nulls."""
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    index_groups = np.split(
        codes.argsort(kind="stable"), np.bincount(codes).cumsum()[:-1]
    )
    return dict(zip(encoded.dictionary.to_pylist(), index_groups))


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``function`` as a vectorized Arrow UDF."""
    ship_package(spark)
    return arrow_udf(function, result_type)


def with_batch_columns(
    rows: DataFrame,
    function: Callable[[pa.Array], list],
    input_col: Column,
    output_types: dict[str, str],
) -> DataFrame:
    """Add columns computed by calling ``function`` once per batch of ``input_col``.

    ``output_types`` maps each new column's name to its SQL type.
    """

    def compute_struct(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(function(values), list(output_types))

    struct_udf = make_arrow_udf(
        rows.sparkSession,
        compute_struct,
        ", ".join(map(" ".join, output_types.items())),
    )
    return (
        rows.withColumn("_computed", struct_udf(input_col))
        .select("*", "_computed.*")
        .drop("_computed")
    )


def map_batches(
    rows: DataFrame, function: BatchMapper, schema: pa.Schema | str | None = None
) -> DataFrame:
    """Flat-map ``function`` over the non-empty Arrow batches of ``rows``. ``schema`` defaults to the input schema."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(
        map_partition,
        (
            from_arrow_schema(schema)
            if isinstance(schema, pa.Schema)
            else schema or rows.schema
        ),
    )


def sum_batches(
    rows: DataFrame, summarize: Callable[[pa.RecordBatch], dict[Any, Summary]]
) -> dict[Any, Summary]:
    """Compute a fixed-size summary of each batch and sum the summaries by key.

    Each task aggregates its own batches. The partial sums are then tree-aggregated on the executors
    until only a few remain, which bounds the number of summaries held by any one process.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = reduce(
            _merge_summaries,
            (summarize(batch) for batch in batches if batch.num_rows),
            {},
        )
        yield pa.record_batch({"summary": pa.array([pickle.dumps(total)], pa.binary())})

    ship_package(rows.sparkSession)
    partial_sums = rows.mapInArrow(aggregate_partition, "summary binary").rdd
    if partial_sums.getNumPartitions() <= MERGE_FAN_IN:
        return reduce(_merge_summary_row, partial_sums.collect(), {})
    depth = math.ceil(math.log(partial_sums.getNumPartitions(), MERGE_FAN_IN))
    return partial_sums.treeAggregate({}, _merge_summary_row, _merge_summaries, depth)


def _merge_summary_row(total: dict, row: Row) -> dict:
    return _merge_summaries(total, pickle.loads(row.summary))


def _merge_summaries(left: dict, right: dict) -> dict:
    merged = left | {
        key: left[key] + value if key in left else value for key, value in right.items()
    }
    if (
        len(merged) > max(len(left), len(right))
        and len(pickle.dumps(merged)) > MAX_SUMMARY_BYTES
    ):
        raise SizeLimitExceededError(
            f"The sums of {len(merged):,} groups take more than {MAX_SUMMARY_BYTES:,} bytes."
        )
    return merged
