"""Task-side logic for one training pass over a block of rows: update the margins and compute gradients."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from aislekit.models.boosting.binning import BINS, transpose_bins
from aislekit.models.boosting.histograms import HESSIAN_STEPS, SplitRules
from aislekit.models.boosting.packing import PackedArray, downcast_integers
from aislekit.models.boosting.summing import GradientPairs
from aislekit.models.descent import Splits

# Leaf sums are fixed-point multiples of this unit, which makes them independent of summation order.
LEAF_UNIT = 2.0**-20
# Rows are routed in chunks of about this many (row, class) pairs, to fit in a core's cache.
PAIRS_PER_ROUTING = 1 << 14
# The equivalent chunk size for computing gradients.
PAIRS_PER_MEASURE = 1 << 16
# Minimum row count at which bitset-based tree traversal is faster.
MIN_ROWS_FOR_BITS = 1500
ROWS_PER_DESCENT = 30_000
# Added to every hessian to count a leaf's rows in the high bits that one chunk's hessian sum leaves unused.
ROW_MARK = PAIRS_PER_MEASURE / LEAF_UNIT

# IDs of the independent per-row random streams.
_ROW_SAMPLE, _GRADIENT_ROUNDING, _HESSIAN_ROUNDING = range(3)


@dataclass(frozen=True)
class TreeSet:
    """The partially built trees of one boosting iteration. Node ``k`` is the root for class ``k``.

    A row goes to node ``left`` if its bin in ``column`` is at most ``cut``, otherwise to ``left + 1``.
    A leaf points to itself. ``owner`` maps each node to its class. ``open_nodes``, sorted by class, may still
    be split on the columns that ``allowed`` marks for their class.
    """

    number: int
    depth: int
    owner: np.ndarray
    column: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    open_nodes: np.ndarray
    allowed: np.ndarray

    def route(
        self, bins: np.ndarray, rows: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf node ID for each (row, class) pair."""
        nodes, row_offsets = classes, rows * bins.shape[1]
        for _ in range(self.depth):
            nodes = self._below(bins, row_offsets, nodes)
        return nodes

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf node IDs for all rows, with shape (rows, classes)."""
        class_count = len(self.allowed)
        leaves = np.empty((len(bins), class_count), np.min_scalar_type(len(self.left)))
        if len(bins) >= MIN_ROWS_FOR_BITS:
            splits = Splits(
                self.column,
                self.cut + 1,
                np.stack([self.left, self.left + (self.cut < BINS)]),
            )
            for start in range(0, len(bins), ROWS_PER_DESCENT):
                chunk = slice(start, start + ROWS_PER_DESCENT)
                for rows, nodes in splits.descend(
                    transpose_bins(bins[chunk]), np.arange(class_count), self.depth
                ):
                    leaves[chunk][rows] = nodes
            return leaves
        chunk_size = max(PAIRS_PER_ROUTING // class_count, 1)
        row_offsets = (np.arange(min(chunk_size, len(bins))) * bins.shape[1])[
            :, None
        ].repeat(class_count, axis=1)
        for start in range(0, len(bins), chunk_size):
            chunk = bins[start : start + chunk_size]
            nodes = self.left[:class_count] + (
                chunk.take(self.column[:class_count], axis=1) > self.cut[:class_count]
            )
            for _ in range(self.depth - 1):
                nodes = self._below(chunk, row_offsets[: len(chunk)], nodes)
            leaves[start : start + chunk_size] = nodes
        return leaves

    @cached_property
    def place_of(self) -> np.ndarray:
        """Each node's 1-based position among the open nodes of its class, or 0 if it is not open."""
        node_classes = self.owner[self.open_nodes]
        positions = np.zeros(len(self.left), np.intp)
        positions[self.open_nodes] = np.arange(
            1, len(node_classes) + 1
        ) - node_classes.searchsorted(node_classes)
        return downcast_integers(positions)

    def _below(
        self, bins: np.ndarray, row_offsets: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        cells = self.column.take(nodes)
        cells += row_offsets
        children = self.left.take(nodes)
        children += bins.take(cells) > self.cut.take(nodes)
        return children


class LeafUpdate(NamedTuple):
    """Leaf values from the previous pass, and the ``closing`` trees whose leaf sums are computed next."""

    leaf_values: np.ndarray | None
    closing: TreeSet | None


@dataclass(frozen=True)
class PassSpec:
    """Parameters of one pass over the rows for a single fit."""

    number: int
    update: LeafUpdate
    growing: tuple[TreeSet, ...]
    unit: float
    subsample: float
    min_child_weight: float

    @property
    def node_count(self) -> int:
        """The number of open nodes across all growing trees."""
        return sum(len(trees.open_nodes) for trees in self.growing)

    def slots(self) -> list[np.ndarray]:
        """Assign slot IDs to the open nodes of all growing trees in class order, since a class's nodes share rows."""
        if not self.growing:
            return []
        node_classes = [trees.owner[trees.open_nodes] for trees in self.growing]
        slot_ids = np.concatenate(node_classes).argsort(kind="stable").argsort()
        return np.split(slot_ids, np.cumsum([len(part) for part in node_classes])[:-1])

    def reached(
        self, bins: np.ndarray, keys: np.ndarray, pairs: GradientPairs
    ) -> np.ndarray:
        """Return the slot ID each pair contributes to (-1 for none), with shape (trees, pairs), newest tree first."""
        nodes, keys = [], keys[pairs.rows]
        for trees, slots in zip(self.growing, self.slots()):
            slot_by_node = np.full(
                len(trees.left), -1, np.min_scalar_type(-1 - self.node_count)
            )
            slot_by_node[trees.open_nodes] = slots
            pair_slots = slot_by_node.take(trees.route(bins, pairs.rows, pairs.classes))
            nodes.append(np.where(_in_sample(keys, trees, self), pair_slots, -1))
        return np.stack(nodes[::-1])

    def open_counts(self) -> list[tuple[int, ...]]:
        """Return the number of open nodes per growing tree for each class."""
        counts = (
            np.bincount(trees.owner[trees.open_nodes], minlength=len(trees.allowed))
            for trees in self.growing
        )
        return list(zip(*(class_counts.tolist() for class_counts in counts)))

    def places(
        self, bins: np.ndarray, keys: np.ndarray, pairs: GradientPairs
    ) -> list[np.ndarray]:
        """Return each pair's open-node position (:attr:`TreeSet.place_of`) per growing tree, or 0 for none."""
        positions = [
            _in_sample(keys, trees, self).astype(trees.place_of.dtype).take(pairs.rows)
            for trees in self.growing
        ]
        for start in range(0, len(pairs.rows), PAIRS_PER_ROUTING):
            chunk = slice(start, start + PAIRS_PER_ROUTING)
            for trees, tree_positions in zip(self.growing, positions):
                tree_positions[chunk] *= trees.place_of.take(
                    trees.route(bins, pairs.rows[chunk], pairs.classes[chunk])
                )
        return positions

    def rules(self) -> SplitRules:
        """Return the split constraints for the open nodes, indexed by slot ID."""
        width = self.growing[0].allowed.shape[1] if self.growing else 0
        allowed = np.empty((self.node_count, width), bool)
        for trees, slots in zip(self.growing, self.slots()):
            allowed[slots] = trees.allowed[trees.owner[trees.open_nodes]]
        return SplitRules(allowed, self.unit, self.min_child_weight)


class PassTotals(NamedTuple):
    """Summary statistics of a pass. ``leaves`` holds (gradient sum, hessian sum, row count) for each node."""

    train_errors: int = 0
    validation_errors: int = 0
    gradient_mass: float = 0.0
    leaves: np.ndarray | float = 0.0

    def __add__(self, other: PassTotals) -> PassTotals:
        return PassTotals(*(left + right for left, right in zip(self, other)))


class FitState(NamedTuple):
    """One fit's state between passes: (rows, classes) margins and leaves for the batch rows selected by ``uses``."""

    uses: np.ndarray
    margins: np.ndarray
    leaves: np.ndarray | None

    @classmethod
    def at_start(
        cls, row_count: int, class_count: int, row_mask: np.ndarray | bool = True
    ) -> FitState:
        """Create the initial state, with all margins set to zero."""
        row_mask = np.full(row_count, row_mask)
        return cls(
            row_mask,
            np.zeros((np.count_nonzero(row_mask), class_count), np.float32),
            None,
        )

    def updated(self, bins: np.ndarray, update: LeafUpdate) -> FitState:
        """Add the new leaf values to the margins, and find each row's leaves in the closing trees."""
        margins = self._margins_after(update)
        closing = update.closing
        return FitState(
            self.uses,
            margins,
            closing and closing.leaves(bins if self.uses.all() else bins[self.uses]),
        )

    def saved(self, update: LeafUpdate) -> FitCheckpoint:
        """Return a checkpoint of the updated margins.

        This is the first half of :meth:`updated`: the old leaves are no longer needed, and the new ones are
        not computed yet.
        """
        return FitCheckpoint(
            self.uses, PackedArray.of(self._margins_after(update).view(np.int32).T)
        )

    def _margins_after(self, update: LeafUpdate) -> np.ndarray:
        return (
            self.margins
            if update.leaf_values is None
            else self.margins + update.leaf_values.take(self.leaves)
        )


class FitCheckpoint(NamedTuple):
    """A checkpointed :class:`FitState`, storing bit-exact margins with shape (classes, rows)."""

    uses: np.ndarray
    margins: PackedArray

    def resumed(self, bins: np.ndarray, update: LeafUpdate) -> FitState:
        """Restore the state and finish the ``update`` that :meth:`FitState.saved` began."""
        margins = self.margins.unpacked().T.astype(np.int32, order="C").view(np.float32)
        return FitState(self.uses, margins, None).updated(
            bins, LeafUpdate(None, update.closing)
        )


@dataclass(frozen=True)
class Block:
    """One fit's view of a batch of rows during a pass. The last three fields are its :class:`FitState`."""

    keys: np.ndarray
    labels: np.ndarray
    is_train: np.ndarray
    is_validation: np.ndarray
    uses: np.ndarray
    margins: np.ndarray
    leaves: np.ndarray | None

    def measure(self, spec: PassSpec) -> tuple[PassTotals, GradientPairs | None]:
        """Compute the block's error counts and leaf sums, and the quantized gradients used to split open nodes."""
        used_rows = np.flatnonzero(self.uses)
        predictions = self.margins.argmax(axis=1)
        is_error = predictions != self.labels[used_rows]
        train_idx = np.flatnonzero(self.is_train[used_rows])
        totals = PassTotals(
            int(is_error[train_idx].sum()),
            int(is_error[self.is_validation[used_rows]].sum()),
        )
        quantized = []
        for chunk in np.array_split(
            train_idx, len(train_idx) * self.margins.shape[1] // PAIRS_PER_MEASURE + 1
        ):
            rows = used_rows[chunk]
            row_idx = np.arange(len(chunk))
            gradients = self.margins.take(chunk, axis=0)
            gradients -= gradients[row_idx, predictions[chunk]][:, None]
            np.exp(gradients, out=gradients)
            gradients /= gradients.sum(axis=1, keepdims=True)
            hessians = 2 * gradients * (1 - gradients)
            gradients[row_idx, self.labels[rows]] -= 1
            l1_norm = (
                np.rint(np.abs(gradients).sum(axis=1) / LEAF_UNIT).sum(dtype=np.float64)
                * LEAF_UNIT
            )
            totals += PassTotals(
                gradient_mass=l1_norm,
                leaves=self._leaf_sums(chunk, rows, gradients, hessians, spec),
            )
            if spec.node_count:
                quantized.append(self._rounded(rows, gradients, hessians, spec))
        return totals, (
            GradientPairs(*map(np.concatenate, zip(*quantized))) if quantized else None
        )

    def _leaf_sums(
        self,
        state_idx: np.ndarray,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        spec: PassSpec,
    ) -> np.ndarray:
        closing = spec.update.closing
        if closing is None:
            return np.zeros((0, 3))
        leaves = self.leaves.take(state_idx, axis=0).ravel().astype(np.intp)
        size = len(closing.left)
        scale = _in_sample(self.keys[rows], closing, spec)[:, None] / np.float32(
            LEAF_UNIT
        )
        packed = np.add(np.rint(hessians * scale), ROW_MARK, dtype=np.float64)
        gradient, hessian = (
            np.bincount(leaves, part.ravel(), size)
            for part in (np.rint(gradients * scale), packed)
        )
        counts = np.floor(hessian / ROW_MARK)
        return np.column_stack(
            [gradient * LEAF_UNIT, (hessian - counts * ROW_MARK) * LEAF_UNIT, counts]
        )

    def _rounded(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        spec: PassSpec,
    ) -> GradientPairs:
        # Stochastic rounding of a row's cumulative sum is unbiased for each class and needs one random draw per row.
        keys = self.keys[rows]
        cumulative = np.abs(gradients.T.copy())
        for previous, current in zip(cumulative, cumulative[1:]):
            current += previous
        cumulative /= spec.unit
        cumulative += _uniform(keys, _GRADIENT_ROUNDING, spec.number)
        units = np.diff(
            np.floor(cumulative, out=cumulative), axis=0, prepend=np.float32(0)
        )
        nonzero_idx = np.flatnonzero(units > 0)
        classes, row_idx = np.divmod(nonzero_idx, len(rows))
        cells = row_idx * len(units) + classes
        units = units.take(nonzero_idx)
        gradients = gradients.take(cells)
        hessian_units = HESSIAN_STEPS * units * hessians.take(cells) / np.abs(gradients)
        hessian_units += _uniform(keys, _HESSIAN_ROUNDING, spec.number).take(row_idx)
        return GradientPairs(
            rows[row_idx],
            classes,
            np.copysign(units, gradients).astype(np.int32),
            hessian_units.astype(np.int32),
        )


def _in_sample(keys: np.ndarray, trees: TreeSet, spec: PassSpec) -> np.ndarray:
    return _uniform(keys, _ROW_SAMPLE, trees.number) < spec.subsample


def _uniform(keys: np.ndarray, stream_id: int, number: int) -> np.ndarray:
    """Hash each row key to a uniform value in [0, 1) using the SplitMix64 finalizer."""
    state = keys + np.uint64((4 * number + stream_id + 1) * 0x9E3779B97F4A7C15 % 2**64)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (state >> 40).astype(np.float32) / 2**24
