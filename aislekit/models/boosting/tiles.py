"""Feature-parallel aggregation that avoids shuffling histograms.

A tile is a task that aggregates one column slice for one group of classes. Row partitions compute their gradients
and node assignments, a few bytes each, and write them once for all tiles of a class. Each tile streams them and
aggregates over its own columns. Its histograms are then complete, so it searches them locally and emits only the
best split for each node.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from aislekit.models.boosting.binning import BINS, transpose_bins
from aislekit.models.boosting.packing import PackedArray, downcast_integers
from aislekit.models.boosting.summing import (
    HALF_RANGE,
    PAIRS_PER_COHORT,
    GradientPairs,
    unpack_gradient_hessian,
)
from aislekit.operators.lineage import unbatched

# No class has more than half of all gradients, so the load can be balanced across two groups.
CLASS_GROUPS = 2
# Capped because the binned rows are replicated to every group.
MAX_GROUPS = 6
# Ensures that no tile stores all columns.
MIN_SLICES = 2
# With fewer columns, the overhead of reading the gradients is too high.
MIN_COLUMNS_PER_TILE = 8
# Sized so that a chunk of cells, and the cohort sums for one column, fit in a core's cache.
CELLS_PER_STEP = 1 << 15
MAX_COHORTS = 1024
# Hessian sums below this limit fit exactly in the float64 significand bits not used by the gradients.
EXACT_HESSIANS = 1 << 53 - 32


@dataclass(frozen=True)
class TileGrid:
    """A grid of ``groups`` class groups by ``slices`` column slices, covering ``width`` columns."""

    slices: int
    width: int
    groups: int = CLASS_GROUPS

    @classmethod
    def filling(
        cls, partition_count: int, width: int, fit_count: int = 1
    ) -> TileGrid | None:
        """Return the largest grid with up to one tile per partition, or None if no layout meets the slice limits.

        Every slice unpacks its group's gradients again, so fits that share a pass get more groups and fewer slices.
        """
        max_groups = min(max(CLASS_GROUPS, fit_count), MAX_GROUPS)
        grids = (
            cls(partition_count // groups, width, groups)
            for groups in range(CLASS_GROUPS, max_groups + 1)
        )
        valid_grids = (
            grid
            for grid in grids
            if MIN_SLICES <= grid.slices <= width // MIN_COLUMNS_PER_TILE
        )
        return max(
            valid_grids, key=lambda grid: (grid.count, grid.groups), default=None
        )

    @property
    def count(self) -> int:
        """The number of tiles. Tile ``t`` belongs to group ``t % groups``."""
        return self.groups * self.slices

    def columns_of(self, tile: int) -> slice:
        """Return the column slice assigned to a tile."""
        slice_idx = tile // self.groups
        return slice(
            self.width * slice_idx // self.slices,
            self.width * (slice_idx + 1) // self.slices,
        )

    def cut(self, bins: RDD) -> RDD:
        """Repartition (rows, columns) batches so each tile gets its column slice, with shape (columns, rows).

        A row's bins stay contiguous in memory, so fetching the rows of a class reads no others. Each slice is
        shuffled once for all groups.
        """

        def pack_column_slices(batches: Iterator[np.ndarray]) -> Iterator[list]:
            slices = [
                self.columns_of(tile) for tile in range(0, self.count, self.groups)
            ]
            return (
                [PackedArray.of(batch[:, columns]) for columns in slices]
                for batch in batches
            )

        groups_rdd = bins.context.parallelize(list(range(self.groups)), self.groups)
        replicated_rdd = (
            _shuffle_batches(bins, pack_column_slices, self.slices)
            .cartesian(groups_rdd)
            .keys()
        )
        return unbatched(
            replicated_rdd.map(lambda packed: packed.unpacked().view(np.uint8).T)
        )

    def exchange(
        self, batches: RDD, shard_fn: Callable[[Iterator], Iterable[list]]
    ) -> RDD:
        """Shard each batch with ``shard_fn`` and send each tile its group's shard, in the same order as :meth:`cut`."""
        return batches.context.union(
            [_shuffle_batches(batches, shard_fn, self.groups)] * self.slices
        )


def _shuffle_batches(
    batches: RDD, shard_fn: Callable[[Iterator], Iterable[list]], partition_count: int
) -> RDD:
    def key_by_target(partition_id: int, records: Iterator) -> Iterator[tuple]:
        for batch_idx, shards in enumerate(shard_fn(records)):
            yield from (
                ((target, partition_id, batch_idx), shard)
                for target, shard in enumerate(shards)
            )

    keyed_rdd = batches.mapPartitionsWithIndex(key_by_target)
    return unbatched(
        keyed_rdd.repartitionAndSortWithinPartitions(
            partition_count, itemgetter(0)
        ).values()
    )


def balance_groups(
    loads: dict[Hashable, int], group_count: int = CLASS_GROUPS
) -> list[list]:
    """Greedily assign the keys to ``group_count`` sorted groups of similar total load."""
    groups = [[] for _ in range(group_count)]
    group_loads = [0] * group_count
    for key in sorted(loads, key=loads.get, reverse=True):
        least_loaded = group_loads.index(min(group_loads))
        groups[least_loaded].append(key)
        group_loads[least_loaded] += loads[key]
    return [sorted(group) for group in groups]


class RoutedPairs(NamedTuple):
    """Gradient pairs of one class with their node assignments.

    ``places`` has shape (trees, pairs) and holds the 1-based position of the open node reached, or 0 for none.
    """

    rows: np.ndarray
    gradients: np.ndarray
    hessians: np.ndarray
    places: np.ndarray

    def select(self, indexer: slice) -> RoutedPairs:
        """Return a slice of the pairs."""
        return RoutedPairs(
            self.rows[indexer],
            self.gradients[indexer],
            self.hessians[indexer],
            self.places[:, indexer],
        )

    def histograms(self, columns: np.ndarray, open_counts: Sequence[int]) -> np.ndarray:
        """Build (gradient, hessian) histograms of shape (nodes, columns, bins, 2), given open-node counts per tree."""
        sum_bound = np.cumsum(np.abs(self.gradients, dtype=np.int64) + self.hessians)
        overflow_cuts = sum_bound.searchsorted(
            np.arange(HALF_RANGE // 2, sum_bound[-1], HALF_RANGE // 2)
        )
        precision_cuts = (
            np.flatnonzero(
                np.diff(self.hessians.cumsum(dtype=np.int64) // (EXACT_HESSIANS // 2))
            )
            + 1
        )
        chunks = (
            self.select(slice(*bounds))
            for bounds in pairwise(
                sorted({0, *overflow_cuts, *precision_cuts, len(sum_bound)})
            )
        )
        sums = next(chunks)._summed(columns, open_counts)
        for chunk in chunks:
            sums = np.add(sums, chunk._summed(columns, open_counts), dtype=np.int64)
        return sums

    def _summed(self, columns: np.ndarray, open_counts: Sequence[int]) -> np.ndarray:
        """Aggregate once per tree bundle by cohort (pairs that reach the same nodes), then roll up to nodes."""
        pair_count = len(self.rows)
        node_offsets = np.cumsum([0, *open_counts]).tolist()
        chunk_width = math.ceil(
            len(columns) / math.ceil(len(columns) * pair_count / CELLS_PER_STEP)
        )
        size = chunk_width * BINS
        cardinalities = [node_count + 1 for node_count in open_counts]
        index_dtype = np.min_scalar_type(max(MAX_COHORTS, *cardinalities) * size)
        bundles = []
        for trees in _bundle_trees(
            cardinalities, min(pair_count // PAIRS_PER_COHORT, MAX_COHORTS)
        ):
            cohorts = np.zeros(pair_count, index_dtype)
            for tree in trees:
                cohorts *= cardinalities[tree]
                cohorts += self.places[tree].astype(index_dtype)
            bundles.append(
                (
                    trees,
                    cohorts * size,
                    math.prod(cardinalities[tree] for tree in trees) * size,
                )
            )

        columns = transpose_bins(columns.T.take(self.rows, axis=0))
        amounts = np.tile(
            self.gradients + (self.hessians.astype(np.int64) << 32), chunk_width
        )
        if self.hessians.sum(dtype=np.int64) < EXACT_HESSIANS:
            amounts = amounts.astype(np.float64)
        column_offsets = np.arange(0, size, BINS, dtype=index_dtype)[:, None]
        sums = np.empty(
            (node_offsets[-1], math.ceil(len(columns) / chunk_width), size), np.int64
        )
        for chunk_idx, start in enumerate(range(0, len(columns), chunk_width)):
            cells = (
                columns[start : start + chunk_width]
                + column_offsets[: len(columns) - start]
            )
            for trees, cohort_offsets, length in bundles:
                joint = _sums_by_cell(
                    (cells + cohort_offsets).ravel().astype(np.intp),
                    amounts[: cells.size],
                    length,
                )
                for tree in trees[:-1]:
                    joint = joint.reshape(cardinalities[tree], -1, size)
                    sums[node_offsets[tree] : node_offsets[tree + 1], chunk_idx] = (
                        np.einsum("ijk->ik", joint[1:])
                    )
                    joint = joint.sum(axis=0)
                sums[
                    node_offsets[trees[-1]] : node_offsets[trees[-1] + 1], chunk_idx
                ] = joint.reshape(-1, size)[1:]
        return unpack_gradient_hessian(sums).reshape(len(sums), -1, BINS, 2)[
            :, : len(columns)
        ]


def _sums_by_cell(cells: np.ndarray, amounts: np.ndarray, length: int) -> np.ndarray:
    """Sum ``amounts`` by cell. Weighted ``np.bincount`` is much faster than ``np.add.at``, but is float64-only."""
    if amounts.dtype == np.float64:
        return np.bincount(cells, amounts, length)
    sums = np.zeros(length, amounts.dtype)
    np.add.at(sums, cells, amounts)
    return sums


def _bundle_trees(cardinalities: Sequence[int], max_cohorts: int) -> list[list[int]]:
    """Bundle the trees that have open nodes by first-fit bin packing, with ``max_cohorts`` as the capacity."""
    bundles = []
    for tree, count in enumerate(cardinalities):
        if count > 1:
            candidates = [
                trees
                for trees in bundles
                if count * math.prod(cardinalities[other] for other in trees)
                <= max_cohorts
            ]
            if candidates:
                candidates[0].append(tree)
            else:
                bundles.append([tree])
    return bundles


class PackedRoutes(NamedTuple):
    """A batch's routed pairs compressed for the shuffle to the tiles, with pair ``counts`` per class.

    Node assignments are run-length encoded. Row indices are delta-encoded with wraparound at ``row_mask``,
    and each hessian is bit-packed into the lowest ``hessian_bits``, below its gradient.
    """

    counts: np.ndarray
    row_mask: int
    hessian_bits: int
    parts: list[PackedArray]

    @classmethod
    def of(cls, pairs: GradientPairs, positions: Sequence[np.ndarray]) -> PackedRoutes:
        """Pack one or more pairs. Compression is best when the rows of each class are in ascending order."""
        keys = np.stack([*positions, downcast_integers(pairs.classes)])
        order = np.lexsort(keys)
        keys = keys.take(order, axis=1)
        run_starts = np.flatnonzero(
            np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        )
        row_mask = (1 << int(pairs.rows.max()).bit_length()) - 1
        hessian_bits = int(pairs.hessians.max()).bit_length()
        row_deltas = np.diff(pairs.rows.take(order), prepend=0) & row_mask
        amounts = (
            pairs.gradients.astype(np.int64) << hessian_bits | pairs.hessians
        ).take(order)
        node_deltas = np.diff(keys[:-1].take(run_starts, axis=1), prepend=np.int8(0))
        # Row deltas are unsigned, so zigzag-decode them first to cancel the encoding that PackedArray applies.
        parts = (
            (row_deltas >> 1) ^ -(row_deltas & 1),
            amounts,
            np.diff(run_starts, append=len(order)),
            *node_deltas,
        )
        return cls(
            np.bincount(pairs.classes),
            row_mask,
            hessian_bits,
            [PackedArray.of(part) for part in parts],
        )

    def unpacked(self, first_row: int) -> Iterator[tuple[int, RoutedPairs]]:
        """Yield (class ID, pairs) for each non-empty class, with row indices offset by ``first_row``."""
        row_deltas, amounts, run_lengths, *node_deltas = self.parts
        rows = (row_deltas.unsigned().cumsum(dtype=np.intp) & self.row_mask) + first_row
        amounts = amounts.unpacked()
        gradients, node_deltas = amounts >> self.hessian_bits, np.stack(
            [part.unpacked() for part in node_deltas]
        )
        positions = downcast_integers(node_deltas.cumsum(axis=1, dtype=np.intp)).repeat(
            run_lengths.unpacked(), axis=1
        )
        hessians = downcast_integers(amounts & np.int64((1 << self.hessian_bits) - 1))
        routed = RoutedPairs(rows, gradients, hessians, positions)
        for class_id, (start, stop) in enumerate(
            pairwise([0, *self.counts.cumsum().tolist()])
        ):
            if start < stop:
                yield class_id, routed.select(slice(start, stop))
