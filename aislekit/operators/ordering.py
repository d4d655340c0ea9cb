"""Running totals, ranks and exact quantiles for groups that are too large for one task.

A plain window sends each group to a single task. Here the rows are split into range partitions of
about equal size instead, so that a large group spans many of them. The window runs within each partition,
and the carry-over from preceding partitions is joined from a table with at most two rows per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from aislekit.operators.joins import join_lookup
from aislekit.session import reliable_checkpoint

_PARTITION_COLUMNS = ["_slice", "_group"]


def running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<measure>_through`` and the group total ``<measure>_total``.

    ``order_by`` must be unique within each group.
    """
    partitioned = _range_partition_with_carry(df, group_by, order_by, measures, F.sum)
    window = Window.partitionBy(*_PARTITION_COLUMNS).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = []
    for name in measures:
        sums.append(
            (
                F.sum(name).over(running_window) + coalesce(f"_before_{name}", lit(0))
            ).alias(f"{name}_through")
        )
        sums.append(
            coalesce(f"_all_{name}", F.sum(name).over(full_window)).alias(
                f"{name}_total"
            )
        )
    return partitioned.select(*df.columns, *sums)


def running_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measure: str,
) -> DataFrame:
    """Replace ``measure`` with its inclusive running maximum, ignoring nulls."""
    partitioned = _range_partition_with_carry(df, group_by, order_by, [measure], F.max)
    window = (
        Window.partitionBy(*_PARTITION_COLUMNS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_max = greatest(F.max(measure).over(window), f"_before_{measure}")
    return partitioned.withColumn(measure, cumulative_max).select(*df.columns)


def row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = running_sums(df.withColumn("_row", lit(1)), group_by, order_by, ["_row"])
    return numbered.select(*df.columns, col("_row_through").alias(name))


def _range_partition_with_carry(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Range-partition the rows and add cross-partition aggregates for groups at a partition boundary.

    Range bounds come from a random sample, so the result is checkpointed: every consumer and every
    retried task must see the same partitions.
    """
    repartitioned = df.repartitionByRange(*group_by, *order_by)
    checkpointed = reliable_checkpoint(
        repartitioned.withColumn("_slice", spark_partition_id())
    ).withColumn("_group", struct(*group_by))
    bounds = checkpointed.groupBy("_slice").agg(
        array(F.min("_group"), F.max("_group")).alias("_edges")
    )
    boundary_rows = checkpointed.join(broadcast(bounds), "_slice").filter(
        array_contains("_edges", col("_group"))
    )
    partial_aggs = boundary_rows.groupBy(*_PARTITION_COLUMNS).agg(
        *[agg_fn(name).alias(name) for name in measures]
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = partial_aggs.select(
        *_PARTITION_COLUMNS,
        *[
            agg_fn(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ],
        *[agg_fn(name).over(full_window).alias(f"_all_{name}") for name in measures],
    )
    return checkpointed.join(broadcast(carry), _PARTITION_COLUMNS, "left")


def cumulative_value_counts(
    df: DataFrame, group_by: Sequence[str], value: Column | str
) -> DataFrame:
    """Build a column's cumulative frequency table: ``value``, ``n``, ``n_through`` and ``n_total`` per group.

    Aggregate it by group with :func:`interpolated_quantile` or :func:`nearest_quantile`.
    """
    value = col(value) if isinstance(value, str) else value
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*group_by, value.alias("value"))
        .agg(count("*").alias("n"))
    )
    return running_sums(counts, group_by, ["value"], ["n"])


def interpolated_quantile(probability: float) -> Column:
    """Return the exact quantile, linearly interpolated at position ``(n - 1) * probability``."""
    position = (col("n_total") - 1) * probability
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def nearest_quantile(probability: float) -> Column:
    """Return the observed value nearest to position ``(n - 1) * probability``, rounding up on ties."""
    return value_at(floor((col("n_total") - 1) * probability + 0.5))


def value_at(position: Column) -> Column:
    """Return the value at a 0-based position in the sorted group."""
    return F.min(when(col("n_through") > position, col("value")))


def rank_by_count(
    counts: DataFrame, group_by: Sequence[str], count_column: str, item_column: str
) -> DataFrame:
    """Add each item's ``count_rank`` (1 for the largest, shared on ties) and ``count_total`` within its group.

    Only the distinct counts are ranked. Counts that sum to n have at most sqrt(2n) distinct values,
    so the window stays small however many rows ``counts`` has.
    """
    frequencies = counts.groupBy(*group_by, count_column).agg(count("*").alias("_ties"))
    window = Window.partitionBy(*group_by).orderBy(desc(count_column))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = frequencies.select(
        *group_by,
        count_column,
        (F.sum("_ties").over(window) - col("_ties") + 1).alias("count_rank"),
        F.sum(col("_ties") * col(count_column)).over(full_window).alias("count_total"),
    )
    return join_lookup(counts, ranks, [*group_by, count_column], item_column)
