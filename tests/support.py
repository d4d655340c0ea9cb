"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import gzip
import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from aislekit.schemas import TABLES


def as_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet part file to each named table in ``data_dir``."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            as_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def load(data_dir: str | Path, table_name: str) -> pa.Table:
    """Read a full Parquet table with PyArrow, without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def read_json(path: Path) -> dict | list:
    """Parse a UTF-8 JSON file."""
    return json.loads(path.read_text(encoding="utf-8"))


def write_exports(output_dir: Path, feed_rows: Iterable[dict]) -> str:
    """Write the body of each ``feed_files`` row to its own gzip file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for row in feed_rows:
        (output_dir / row["file_name"]).write_bytes(gzip.compress(row["body"].encode()))
    return str(output_dir)


def get_modification_times(root_dir: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``root_dir``."""
    return {
        path: path.stat().st_mtime_ns for path in root_dir.rglob("*") if path.is_file()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame, expected: pa.Table | DataFrame, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows, expected_rows = (
        sorted(map(_row_values, table.to_pylist()), key=_sort_key)
        for table in (actual.toArrow(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _row_values(row: dict) -> list:
    return list(row.values())


def _sort_key(row: list) -> tuple:
    def has_float(value: object) -> bool:
        return isinstance(value, float) or (
            isinstance(value, list) and any(map(has_float, value))
        )

    return [repr(value) for value in row if not has_float(value)], repr(row)


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return left == right
