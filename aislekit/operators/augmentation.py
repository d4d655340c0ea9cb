"""SMOTE oversampling: synthesize minority-class rows by interpolating between real ones (Chawla et al., 2002)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zip_with,
)

from aislekit.operators.sampling import CategorySizes, random_sort_key
from aislekit.sources.tables import create_local_dataframe

INTERPOLATION_STEPS = 1 << 24


def generate_synthetic_rows(
    train_df: DataFrame, category_sizes: CategorySizes, target_size: int
) -> DataFrame:
    """Generate rows to bring each category with at least two and fewer than ``target_size`` rows up to that size.

    ``train_df`` must have ``row_id``, ``category`` and ``features``. Base rows are chosen round-robin. Each
    synthetic row, numbered by ``copy_no``, is a random interpolation between its base row and a random
    ``partner_id`` from the same category. A feature is null if it is null in either row. Only minority-class
    rows are shuffled.
    """
    minority_sizes = [
        (name, size) for name, size in category_sizes.items() if 2 <= size < target_size
    ]
    minority_df = train_df.join(
        broadcast(
            create_local_dataframe(
                train_df.sparkSession, minority_sizes, "category string, size int"
            )
        ),
        "category",
    )
    row_index = (
        row_number().over(
            Window.partitionBy("category").orderBy(random_sort_key("row_id", "augment"))
        )
        - 1
    )
    indexed_df = minority_df.select(
        "row_id", "category", "features", "size", row_index.alias("place")
    )
    num_copies = ceil((target_size - col("size") - col("place")) / col("size")).cast(
        "int"
    )
    base_df = indexed_df.filter(num_copies > 0).withColumn(
        "copy_no", explode(sequence(lit(1), num_copies))
    )

    partner_offset = 1 + pmod(
        xxhash64(random_sort_key("row_id", "partner"), "copy_no"), col("size") - 1
    )
    partners_df = indexed_df.drop("size").toDF(
        "partner_id", "category", "partner_features", "place"
    )
    pairs_df = base_df.withColumn(
        "place", (col("place") + partner_offset) % col("size")
    ).join(partners_df, ["category", "place"])
    weight = (
        pmod(
            xxhash64(random_sort_key("row_id", "step"), "copy_no"),
            lit(INTERPOLATION_STEPS),
        )
        / INTERPOLATION_STEPS
    )
    interpolated = zip_with(
        "features",
        "partner_features",
        lambda start, end: (1 - weight) * start + weight * end,
    )
    return pairs_df.select(
        "row_id",
        "copy_no",
        "partner_id",
        "category",
        interpolated.cast("array<float>").alias("features"),
    )
