"""Parquet and CSV table I/O, and helpers for safely moving small results to and from the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislekit.session import run_concurrently
from aislekit.sources import files

# The default size of a Parquet row group, which is the smallest unit that a scan can assign to a task.
ROW_GROUP_BYTES = 128 << 20

# RFC 4180 quoting, with whitespace preserved, so that any name survives a round trip.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class SizeLimitExceededError(ValueError):
    """Raised when data that must fit in memory exceeds its size limit."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``; it may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read a Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Lazily read several Parquet tables."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for jobs with expensive per-row processing.

    A table with too few files and row groups to use all cores is repartitioned evenly. Larger tables
    are returned without a shuffle.
    """
    return spread(read_table(spark, data_dir, name), data_dir, name)


def spread(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_repartitioned`, but for ``rows`` already filtered from the table, so only those are shuffled."""
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.size_in_bytes(spark, table_path(data_dir, name))
        < num_cores * ROW_GROUP_BYTES
    )
    return (
        rows.repartition(num_cores)
        if is_small and len(rows.inputFiles()) < num_cores
        else rows
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write or overwrite table ``name`` in ``folder``, and return a DataFrame that reads it back."""
    path = table_path(folder, name)
    # Floats rarely repeat, and attempting dictionary encoding on them triples the write time of a feature table.
    is_mostly_float = 2 * sum(
        dtype in ("float", "double") for _, dtype in df.dtypes
    ) > len(df.columns)
    df.write.mode("overwrite").option(
        "parquet.enable.dictionary", not is_mostly_float
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write the independent tables of a report concurrently."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), folder, name)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, *[partial(build_and_write, name) for name in builders]
            ),
        )
    )


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write or overwrite a CSV dataset with a header, and read it back with the same schema."""
    path = f"{folder}/{name}.csv"
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by :func:`write_csv`.

    Setting ``nullValue`` to a sentinel that never occurs in the data lets the parser distinguish an
    unquoted empty field (null) from a quoted one (the empty string).
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, nullValue="\x00")
        .csv(path)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side fitted values or settings. It has a known size and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    columns = [list(column) for column in zip(*rows)] or [[] for _ in spark_schema]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(spark_schema)), spark_schema
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising instead of truncating if there are more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise SizeLimitExceededError(f"There are more than {max_rows:,} {description}.")
    return rows


def write_arrays(
    spark: SparkSession, arrays: dict[str, np.ndarray], folder: str, name: str
) -> None:
    """Save the named arrays of a fitted model as one Parquet table."""
    rows = [
        (key, list(array.shape), array.astype(np.float64).ravel())
        for key, array in arrays.items()
    ]
    write_table(
        create_local_dataframe(
            spark, rows, "name string, shape array<int>, values array<double>"
        ),
        folder,
        name,
    )


def read_arrays(spark: SparkSession, folder: str, name: str) -> dict[str, np.ndarray]:
    """Load the arrays saved by :func:`write_arrays`."""
    table = read_table(spark, folder, name).toArrow()
    return {
        key.as_py(): values.values.to_numpy().reshape(shape.as_py())
        for key, shape, values in zip(table["name"], table["shape"], table["values"])
    }
