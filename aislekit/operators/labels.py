"""Label encoding. A class id is a category's zero-based index among all categories sorted by code point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, get, lit

from aislekit.sources import files
from aislekit.sources.tables import create_local_dataframe

MAPPING_FILE = "category_mapping.json"


def encode_labels(
    df: DataFrame, classes: Sequence[str], output_col: str = "class_id"
) -> DataFrame:
    """Add a class id column, which is null for categories not in ``classes``."""
    mapping_df = create_local_dataframe(
        df.sparkSession, enumerate(classes), f"{output_col} int, category string"
    )
    return df.join(broadcast(mapping_df), "category", "left").select(
        *df.columns, output_col
    )


def decode_label(class_id: Column | str, classes: Sequence[str] | None) -> Column:
    """Return the category for a class id, or null if ``classes`` is missing or the id is out of range."""
    class_id = col(class_id) if isinstance(class_id, str) else class_id
    return get(lit(list(classes or [])).cast("array<string>"), class_id.cast("int"))


def write_mapping(spark: SparkSession, classes: Sequence[str], folder: str) -> None:
    """Write the mapping from class name to id as a JSON object."""
    files.write_json(
        spark,
        f"{folder}/{MAPPING_FILE}",
        {name: class_id for class_id, name in enumerate(classes)},
    )


def read_label_mapping(spark: SparkSession, folder: str) -> list[str]:
    """Read the label mapping and return the class names ordered by id."""
    mapping = files.read_json(spark, f"{folder}/{MAPPING_FILE}")
    return sorted(mapping, key=mapping.get)
