"""Exact stratified splits, subsamples and folds.

Rows are ordered by a seeded hash of their id, so sampling is deterministic regardless of row order or
file layout. Full rows are never sorted or shuffled: two passes over the category and hash find each
category's split boundaries, and rows are then assigned by comparing their hash to those boundaries.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, row_number, shiftright, xxhash64

from aislekit.schemas import MAX_CLASSES, SEED
from aislekit.sources.tables import collect_bounded, create_local_dataframe

log = logging.getLogger(__name__)

CategorySizes = dict[str, int]

# Approximate number of rows per hash bucket. Only buckets that contain a split boundary are ranked.
ROWS_PER_BUCKET = 200_000


def random_sort_key(id_column: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return a reproducible random sort key. Different salts give independent orderings."""
    return xxhash64(lit(f"{salt}:{seed}"), id_column)


def allocate_proportionally(sizes: CategorySizes, sample_size: int) -> CategorySizes:
    """Allocate ``sample_size`` rows in proportion to category size, using the largest remainder method."""
    total = sum(sizes.values())
    if sample_size >= total:
        return dict(sizes)
    allocation = {name: size * sample_size // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(sizes[name] * sample_size % total), name)
    )
    for name in by_remainder[: sample_size - sum(allocation.values())]:
        allocation[name] += 1
    return allocation


def remaining_sizes(sizes: CategorySizes, taken: CategorySizes) -> CategorySizes:
    """Return each category's row count after subtracting ``taken``."""
    return {name: size - taken[name] for name, size in sizes.items()}


def split_sizes(sizes: CategorySizes) -> dict[str, CategorySizes]:
    """Allocate 20% to test and 25% of the remainder to validation, both rounded up, and the rest to train."""
    test = allocate_proportionally(sizes, -(-sum(sizes.values()) // 5))
    remaining = remaining_sizes(sizes, test)
    validation = allocate_proportionally(remaining, -(-sum(remaining.values()) // 4))
    return {
        "test": test,
        "validation": validation,
        "train": remaining_sizes(remaining, validation),
    }


def fold_sizes(sizes: CategorySizes, num_folds: int) -> list[CategorySizes]:
    """Allocate rows to folds round-robin, category by category, balancing both per-category and total counts."""
    offset, result = 0, [{} for _ in range(num_folds)]
    for name, size in sorted(sizes.items()):
        for fold, allocation in enumerate(result):
            allocation[name] = size // num_folds + (
                (fold - offset) % num_folds < size % num_folds
            )
        offset += size
    return result


def category_counts(rows: DataFrame) -> CategorySizes:
    """Count the rows in each non-null category, sorted by name in code point order."""
    counts = rows.filter(col("category").isNotNull()).groupBy("category").count()
    return dict(sorted(collect_bounded(counts, MAX_CLASSES, "categories")))


@dataclass(frozen=True)
class StratifiedDataset:
    """Labeled rows with unique ids, and the size of each category."""

    rows: DataFrame
    id_column: str
    sizes: CategorySizes
    seed: int = SEED

    @classmethod
    def of(cls, rows: DataFrame, id_column: str, seed: int = SEED) -> StratifiedDataset:
        """Create a dataset from the rows with a non-null category."""
        return cls(
            rows.filter(col("category").isNotNull()),
            id_column,
            category_counts(rows),
            seed,
        )

    def split(self) -> DataFrame:
        """Add ``split``: 60% train, 20% validation and 20% test in every category."""
        return self.deal(split_sizes(self.sizes), "split")

    def subsample(self, size: int) -> DataFrame:
        """Add ``split``, dividing ``size`` sampled rows as in :meth:`split` and marking the rest ``unused``."""
        sample_sizes = allocate_proportionally(self.sizes, size)
        splits = split_sizes(sample_sizes) | {
            "unused": remaining_sizes(self.sizes, sample_sizes)
        }
        return self.deal(splits, "subsample").withColumnRenamed("subsample", "split")

    def folds(self, count: int = 5) -> DataFrame:
        """Add ``fold``, from 0 to ``count - 1``."""
        small_categories = [name for name, size in self.sizes.items() if size < count]
        if small_categories:
            log.warning(
                "Categories with fewer than %d rows are missing from some folds: %s",
                count,
                small_categories,
            )
        splits = {
            str(fold): allocation
            for fold, allocation in enumerate(fold_sizes(self.sizes, count))
        }
        return self.deal(splits, "fold").withColumn("fold", col("fold").cast("int"))

    def deal(self, splits: dict[str, CategorySizes], column: str) -> DataFrame:
        """Randomly assign rows to splits with exact per-category sizes, storing the split name in ``column``."""
        key = random_sort_key(self.id_column, column, self.seed)
        ends = {
            name: list(accumulate(sizes[name] for sizes in splits.values()))[:-1]
            for name in self.sizes
        }
        boundary_keys = self._keys_at(
            key,
            {
                (name, end)
                for name in ends
                for end in ends[name]
                if end < self.sizes[name]
            },
        )
        bounds = [
            (
                name,
                [
                    boundary_keys[name, end]
                    for end in ends[name]
                    if end < self.sizes[name]
                ],
            )
            for name in ends
        ]
        bounds_df = create_local_dataframe(
            self.rows.sparkSession, bounds, "category string, cuts array<bigint>"
        )
        split_name = lit(list(splits))[
            F.size(F.filter("cuts", lambda bound: bound <= key))
        ]
        return self.rows.join(broadcast(bounds_df), "category").select(
            *self.rows.columns, split_name.alias(column)
        )

    def _keys_at(
        self, key: Column, positions: set[tuple[str, int]]
    ) -> dict[tuple[str, int], int]:
        """Look up the sort key for each (category, 0-based position) pair."""
        bucket_bits = max(
            (max(self.sizes.values(), default=0) // ROWS_PER_BUCKET).bit_length(), 6
        )
        keyed = self.rows.select(
            "category",
            key.alias("key"),
            shiftright(key, 64 - bucket_bits).alias("bucket"),
        )
        bucket_start = F.sum("count").over(
            Window.partitionBy("category").orderBy("bucket")
        ) - col("count")
        buckets = (
            keyed.groupBy("category", "bucket")
            .count()
            .withColumn("before", bucket_start)
        )
        positions_df = create_local_dataframe(
            self.rows.sparkSession, sorted(positions), "category string, place bigint"
        )
        offset = col("place") - col("before")
        targets = buckets.join(broadcast(positions_df), "category").filter(
            offset.between(0, col("count") - 1)
        )
        rank = (
            row_number().over(Window.partitionBy("category", "place").orderBy("key"))
            - 1
        )
        ranked = keyed.join(broadcast(targets), ["category", "bucket"]).withColumn(
            "rank", rank
        )
        return {
            (row.category, row.place): row.key
            for row in ranked.filter(col("rank") == offset).collect()
        }


def sample_per_group(
    rows: DataFrame, group: str, id_column: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample up to ``size`` random rows per group, numbered from 1 in ``draw_no``.

    Spark applies the limit within each partition before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(group).orderBy(
        xxhash64(group, random_sort_key(id_column, "sample", seed)), id_column
    )
    return rows.withColumn("draw_no", row_number().over(window)).filter(
        col("draw_no") <= size
    )
