"""Numeric column profiling: summary statistics, histograms, box plots, density estimates and percentiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from aislekit.functions.numbers import finite_or_null
from aislekit.operators.batches import sum_batches, to_matrix
from aislekit.operators.columns import as_array, build_zero_counts
from aislekit.operators.joins import join_lookup
from aislekit.operators.moments import ColumnStats
from aislekit.operators.order_statistics import exact_quantiles
from aislekit.operators.ordering import (
    interpolated_quantile,
    nearest_quantile,
    running_sums,
    cumulative_value_counts,
)
from aislekit.sources.tables import create_local_dataframe

QUANTILES = {"min": 0.0, "25%": 0.25, "50%": 0.5, "75%": 0.75, "max": 1.0}
FENCE_FACTOR = 1.5
FENCE_TOLERANCE = 1e-9
MIN_DENSITY = 1e-15
# Beyond this many bandwidths, the Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute nine exact summary statistics per column, as rows of ``column_name``, ``statistic`` and ``value``."""
    values_df = df.select(
        posexplode(as_array(columns, "double")).alias("place", "x"),
        lit(1).alias("rows"),
    )
    frequencies_df = (
        values_df.union(build_zero_counts(df.sparkSession, len(columns)))
        .groupBy("place", finite_or_null("x").alias("value"))
        .agg(F.sum("rows").alias("rows"))
        .withColumn("n", when(col("value").isNotNull(), col("rows")).otherwise(0))
        .withColumn("mass", col("n") * col("value"))
    )
    count = F.sum("n")
    mean = try_divide("mass_total", "n_total")
    statistics = {
        "count": count,
        "null_count": F.sum("rows") - count,
        "mean": F.max(mean),
        "std": sqrt(
            try_divide(F.sum(col("n") * (col("value") - mean) ** 2), count - 1)
        ),
        **{
            name: nearest_quantile(probability)
            for name, probability in QUANTILES.items()
        },
    }
    summary_df = (
        running_sums(frequencies_df, ["place"], ["value"], ["n", "mass"])
        .groupBy(lit(np.array(columns))[col("place")].alias("column_name"))
        .agg(*[statistic.alias(name) for name, statistic in statistics.items()])
    )
    return summary_df.unpivot("column_name", list(statistics), "statistic", "value")


def describe_floats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the :func:`describe` statistics for many float32 columns in three passes, shuffling only counts."""
    num_columns = len(columns)
    finite_values = transform(
        as_array(columns), lambda value: when(F.abs(value) < math.inf, value)
    )
    vectors_df = df.select(finite_values.alias("vector"))

    def summarize(batch: pa.RecordBatch) -> dict:
        return {
            "rows": batch.num_rows,
            "spreads": ColumnStats.of(to_matrix(batch["vector"], num_columns)),
        }

    totals = sum_batches(vectors_df, summarize) or {
        "rows": 0,
        "spreads": ColumnStats.of(np.zeros((0, num_columns))),
    }
    column_stats = totals["spreads"]
    probabilities = list(QUANTILES.values())
    quantiles = exact_quantiles(
        vectors_df,
        num_columns,
        probabilities,
        lambda probability, n: floor((n - 1) * probability + 0.5),
    )
    statistics = {
        "count": column_stats.count,
        "null_count": totals["rows"] - column_stats.count,
        "mean": np.where(column_stats.count > 0, column_stats.mean, np.nan),
        "std": np.where(column_stats.count > 1, column_stats.deviation, np.nan),
        **dict(zip(QUANTILES, quantiles.T)),
    }
    records = [
        (column, name, None if np.isnan(value) else float(value))
        for name, values in statistics.items()
        for column, value in zip(columns, values)
    ]
    return create_local_dataframe(
        df.sparkSession, records, "column_name string, statistic string, value double"
    )


def histogram(df: DataFrame, column: str, num_bins: int = 20) -> DataFrame:
    """Count finite values in equal-width bins, including empty bins."""
    values_df = df.select(finite_or_null(column).alias("x")).dropna()
    low, high = values_df.agg(F.min("x"), F.max("x")).first()
    if low is None:
        return create_local_dataframe(
            df.sparkSession,
            [],
            "bin int, lower_edge double, upper_edge double, row_count bigint",
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_width = high / num_bins - low / num_bins

    def get_edge(index: Column) -> Column:
        return when(index < num_bins, low + index * bin_width).otherwise(high)

    # Floating-point division can be off by one bin near an edge, so check the estimate against the actual edges.
    approx_bin = least(
        floor(try_divide(col("x") / 2 - low / 2, lit(bin_width / 2))), lit(num_bins - 1)
    )
    bin_index = (
        when(col("x") < get_edge(approx_bin), approx_bin - 1)
        .when(col("x") >= get_edge(approx_bin + 1), approx_bin + 1)
        .otherwise(approx_bin)
    )
    binned_df = values_df.select(
        least(bin_index, lit(num_bins - 1)).alias("bin"), lit(1).alias("n")
    )
    counts_df = _sum_over_range(binned_df, num_bins).toDF("bin", "row_count")
    return counts_df.select(
        "bin",
        get_edge(col("bin")).alias("lower_edge"),
        get_edge(col("bin") + 1).alias("upper_edge"),
        "row_count",
    )


def density(df: DataFrame, column: str, num_points: int = 100) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on a uniform grid spanning all values."""
    values_df = df.select(finite_or_null(column).alias("x")).dropna()
    count, stddev, low, high = values_df.agg(
        F.count("x"), stddev_samp("x"), F.min("x"), F.max("x")
    ).first()
    if low == high:
        return create_local_dataframe(
            df.sparkSession, [], f"point_no int, {column} double, density double"
        )
    bandwidth = stddev * count**-0.2
    start = low - 2 * bandwidth
    step = (high - low + 4 * bandwidth) / (num_points - 1)
    grid_value = start + col("point_no") * step

    grid_index = floor((col("x") - start) / step)
    radius = math.ceil(KERNEL_CUTOFF * bandwidth / step) + 1
    support_indices = sequence(
        greatest(grid_index - radius, lit(0)),
        least(grid_index + radius, lit(num_points - 1)),
    )
    support_df = (
        values_df.groupBy("x").count().withColumn("point_no", explode(support_indices))
    )
    kernels_df = support_df.select(
        "point_no",
        col("count") * exp(-0.5 * ((grid_value - col("x")) / bandwidth) ** 2),
    )
    estimate = col("mass") / (count * bandwidth * math.sqrt(2 * math.pi))
    return (
        _sum_over_range(kernels_df, num_points)
        .toDF("point_no", "mass")
        .select(
            "point_no",
            grid_value.alias(column),
            when(estimate < MIN_DENSITY, 0.0).otherwise(estimate).alias("density"),
        )
    )


def _sum_over_range(amounts_df: DataFrame, size: int) -> DataFrame:
    """Sum (index, amount) rows by index, zero-filling missing indices from 0 to ``size - 1``."""
    zeros_df = amounts_df.sparkSession.range(0, size, 1, 1).withColumn("amount", lit(0))
    return zeros_df.union(amounts_df).groupBy(col("id").cast("int")).sum("amount")


def box_plot_stats(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for the finite values in each group."""
    cumulative_df = cumulative_value_counts(
        df.withColumn("box", struct(*group_cols)), ["box"], finite_or_null(column)
    )
    quartiles_df = cumulative_df.groupBy("box").agg(
        interpolated_quantile(0.25).alias("q1"),
        interpolated_quantile(0.5).alias("median"),
        interpolated_quantile(0.75).alias("q3"),
    )
    fence_margin = FENCE_FACTOR * (col("q3") - col("q1"))
    is_low_outlier = col("value") < col("q1") - fence_margin - FENCE_TOLERANCE
    is_high_outlier = col("value") > col("q3") + fence_margin + FENCE_TOLERANCE
    inlier_value = when(~is_low_outlier & ~is_high_outlier, col("value"))
    statistics = {
        "low_whisker": F.min(inlier_value),
        "high_whisker": F.max(inlier_value),
        "low_outliers": F.sum(when(is_low_outlier, col("n")).otherwise(0)),
        "high_outliers": F.sum(when(is_high_outlier, col("n")).otherwise(0)),
        f"max_{column}": F.max("value"),
    }
    grouped = join_lookup(cumulative_df, quartiles_df, ["box"], "value").groupBy(
        "box", "n_total", "q1", "median", "q3"
    )
    summary_df = grouped.agg(
        *[statistic.alias(name) for name, statistic in statistics.items()]
    )
    return summary_df.select(
        "box.*",
        col("n_total").alias(f"{column}_count"),
        "q1",
        "median",
        "q3",
        *statistics,
    )


def approximate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of the finite values per group, using mergeable sketches with bounded rank error."""
    estimates = percentile_approx(
        column, [percent / 100 for percent in percents], round(1 / rank_error)
    )
    estimates_df = (
        df.filter(finite_or_null(column).isNotNull())
        .groupBy(*group_cols)
        .agg(F.count("*").alias(f"{column}_count"), estimates.alias("estimates"))
    )
    pairs = explode(map_from_arrays(lit(list(percents)), "estimates")).alias(
        "percent", f"{column}_estimate"
    )
    return estimates_df.select("*", pairs).select(
        *group_cols, "percent", f"{column}_count", f"{column}_estimate"
    )
