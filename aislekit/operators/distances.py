"""Exact Kolmogorov-Smirnov distances for many float features, computed without sorting their values.

Each 32-bit float is bucketed by its high 16 bits. The first pass counts values per bucket, which gives the
difference between the two empirical CDFs at each bucket's upper edge and an upper bound on the difference
within it. The second pass counts individual values, but only in the few buckets whose bound exceeds the
largest difference found. Regardless of skew, a feature has at most 65,536 buckets and a bucket has at most
65,536 distinct values, so no window partition exceeds that size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    greatest,
    lit,
    shiftright,
    try_divide,
)

from aislekit.operators.batches import map_batches, to_matrix
from aislekit.operators.columns import as_array
from aislekit.operators.order_statistics import BUCKET_BITS, encode_value_cells
from aislekit.session import reliable_checkpoint


def ks_distances(df: DataFrame, features: Sequence[str], is_first: Column) -> DataFrame:
    """Compute the two-sample KS ``distance`` and non-null sample sizes ``n`` and ``m`` per ``feature`` index.

    The distance is null if either sample has no non-null values.
    """
    vectors_df = df.select(
        is_first.alias("is_first"), as_array(features).alias("vector")
    )
    feature_window = Window.partitionBy("feature")
    cumulative_window = feature_window.orderBy("bucket")
    buckets_df = reliable_checkpoint(
        _count_by_cell(vectors_df, len(features))
        .withColumnRenamed("cell", "bucket")
        .withColumn("feature", shiftright("bucket", BUCKET_BITS))
        .withColumns(
            {
                f"{sample}_before": F.sum(sample).over(cumulative_window) - col(sample)
                for sample in ("first", "second")
            }
        )
        .withColumns(
            {
                "n": F.sum("first").over(feature_window),
                "m": F.sum("second").over(feature_window),
            }
        )
        .withColumn(
            "distance",
            F.max(_cdf_difference(col("first"), col("second"))).over(feature_window),
        )
    )
    candidates_df = buckets_df.filter(
        greatest(_cdf_difference(col("first"), 0), _cdf_difference(0, col("second")))
        > col("distance")
    )
    bucket_window = Window.partitionBy("bucket").orderBy("cell")
    values_df = (
        _count_by_cell(
            vectors_df,
            len(features),
            _build_bucket_bitmap(candidates_df, len(features)),
        )
        .withColumn("bucket", shiftright("cell", BUCKET_BITS))
        .join(candidates_df.drop("first", "second"), "bucket")
        .withColumn(
            "distance",
            _cdf_difference(
                F.sum("first").over(bucket_window), F.sum("second").over(bucket_window)
            ),
        )
    )
    stat_cols = ["n", "m", "distance"]
    defaults_df = df.sparkSession.range(0, len(features), 1, 1).select(
        "id", lit(0), lit(0), lit(None)
    )
    distances_df = (
        buckets_df.select("feature", *stat_cols)
        .union(values_df.select("feature", *stat_cols))
        .union(defaults_df)
    )
    return distances_df.groupBy("feature").agg(
        *[F.max(name).alias(name) for name in stat_cols]
    )


def _cdf_difference(first_count: Column | int, second_count: Column | int) -> Column:
    """Return the absolute CDF difference after including the given number of a bucket's values from each sample."""
    return F.abs(
        try_divide(col("first_before") + first_count, "n")
        - try_divide(col("second_before") + second_count, "m")
    )


def _build_bucket_bitmap(buckets_df: DataFrame, num_features: int) -> np.ndarray:
    """Build a membership bitmap with one bit per possible bucket. Its size is fixed at 8 kB per feature."""
    bit_mask = expr("shiftleft(1L, int(bucket % 64))")
    word_indices, words = (
        buckets_df.groupBy(shiftright("bucket", 6))
        .agg(bit_or(bit_mask))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(num_features << BUCKET_BITS - 6, np.int64)
    bitmap[word_indices.to_numpy()] = words.to_numpy()
    return bitmap


def _count_by_cell(
    vectors_df: DataFrame, num_features: int, bucket_bitmap: np.ndarray | None = None
) -> DataFrame:
    """Count each sample's values per ``cell``.

    A cell is a bucket by default. If ``bucket_bitmap`` is given, a cell is a distinct value in one of the
    selected buckets. Cell ids are ordered by feature, then by value.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        matrix = to_matrix(batch["vector"], num_features)
        is_first = batch["is_first"].to_numpy(zero_copy_only=False)
        for use_first in (True, False):
            cells = encode_value_cells(matrix[is_first == use_first])
            buckets = cells >> BUCKET_BITS
            selected_cells = (
                buckets
                if bucket_bitmap is None
                else cells[bucket_bitmap[buckets >> 6] >> (buckets & 63) & 1 == 1]
            )
            cells, counts = np.unique_counts(selected_cells)
            yield pa.record_batch(
                {
                    "cell": cells,
                    "first": counts * use_first,
                    "second": counts * (not use_first),
                }
            )

    partial_counts_df = map_batches(
        vectors_df, count_batch, "cell bigint, first bigint, second bigint"
    )
    return partial_counts_df.groupBy("cell").agg(
        F.sum("first").alias("first"), F.sum("second").alias("second")
    )
