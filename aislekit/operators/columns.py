"""Helpers for renaming columns and reshaping nested and array columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    explode_outer,
    expr,
    from_json,
    get,
    map_entries,
    size,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import MapType, NumericType, StructType

from aislekit.functions.names import normalize_column_name
from aislekit.schemas import SchemaError


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Normalize all column names to lowercase letters, digits and underscores."""
    names = [normalize_column_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(f"Several columns would be named {', '.join(duplicates)}.")
    return df.toDF(*names)


def normalize_details(products_df: DataFrame) -> DataFrame:
    """Convert ``details`` from a struct or map, as written by other tools, to an array of key-value entries."""
    data_type = products_df.schema["details"].dataType
    if isinstance(data_type, (StructType, MapType)):
        details_map = from_json(
            to_json("details", {"ignoreNullFields": "false"}), "map<string,string>"
        )
        return products_df.withColumn("details", map_entries(details_map))
    return products_df


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def numbered_columns(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names ``<prefix>_0``, ``<prefix>_1`` and so on, in numeric order."""
    parts = (name.rpartition("_") for name in df.columns)
    indices = sorted(
        int(suffix) for stem, _, suffix in parts if stem == prefix and suffix.isdigit()
    )
    return [f"{prefix}_{index}" for index in indices]


def as_array(columns: Iterable[str], element_type: str = "float") -> Column:
    """Combine columns into a single array column, preserving nulls."""
    return expr(
        f"cast(array({', '.join(map(quoted, columns))}) as array<{element_type}>)"
    )


def build_zero_counts(spark: SparkSession, num_columns: int) -> DataFrame:
    """Build a placeholder row with a null ``value`` and ``count`` 0 for each column index (``place``).

    These rows ensure every column appears in a report even when the input table is empty.
    """
    return spark.range(0, num_columns, 1, 1).selectExpr(
        "int(id) AS place", "NULL AS value", "0 AS count"
    )


def expand_array_columns(df: DataFrame, array_lengths: dict[str, int]) -> DataFrame:
    """Expand each named array into ``<name>_0``, ``<name>_1`` and so on in one projection, keeping column order."""
    select_exprs = []
    for name in df.columns:
        if name in array_lengths:
            select_exprs += [
                f"{quoted(name)}[{index}] AS {quoted(f'{name}_{index}')}"
                for index in range(array_lengths[name])
            ]
        else:
            select_exprs.append(quoted(name))
    return df.selectExpr(*select_exprs)


def collapse_to_array(
    df: DataFrame, prefix: str, element_type: str = "double"
) -> DataFrame:
    """Collapse numbered columns into a single array column, reversing :func:`expand_array_columns`."""
    columns = numbered_columns(df, prefix)
    return df.withColumn(prefix, as_array(columns, element_type)).drop(*columns)


def explode_groups(
    df: DataFrame,
    keep_cols: Iterable[str],
    items: Column,
    key: Callable[[Column], Column] = lambda item: item,
) -> DataFrame:
    """Group each row's array elements by key and emit one row per group, with its sorted ``items``.

    Equivalent to ``explode`` followed by ``groupBy(row, key)``, but without a shuffle. The key must be
    the element itself or its first field.
    """
    keep_cols = list(keep_cols)
    sorted_items = col("_ordered")
    group_starts = col("_starts")

    def mark_group_start(item: Column, index: Column) -> Column:
        return when(~key(item).eqNullSafe(key(get(sorted_items, index - 1))), index)

    def slice_group(start: Column, group_index: Column) -> Column:
        return F.slice(
            sorted_items,
            start + 1,
            coalesce(get(group_starts, group_index + 1), size(sorted_items)) - start,
        )

    # Use explode_outer: with explode, the optimizer would copy these lambdas, including the sort, into a filter.
    return (
        df.select(*keep_cols, sort_array(items).alias("_ordered"))
        .withColumn("_starts", array_compact(transform(sorted_items, mark_group_start)))
        .select(
            *keep_cols,
            explode_outer(transform(group_starts, slice_group)).alias("items"),
        )
        .filter(col("items").isNotNull())
    )
