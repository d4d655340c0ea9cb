"""Gradient histograms by node, column and bin: aggregation across tasks and best-split search.

A gradient and its hessian are stored as one complex number, so that a single addition updates both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import numpy as np

from aislekit.models.boosting.binning import BINS
from aislekit.models.boosting.packing import PackedArray, downcast_integers
from aislekit.models.boosting.summing import GradientPairs, node_histograms

L2_PENALTY = 1.0
# Hessians are quantized this many times more finely than gradients.
HESSIAN_STEPS = 4
# Number of binned rows equal in size to one node's histogram, which has two 8-byte sums per bin.
ROWS_PER_HISTOGRAM = 16 * BINS
# A histogram compressed for a shuffle is smaller than this many rows, which are shared by a class's nodes.
ROWS_PER_PACKED_HISTOGRAM = 8 * BINS
NODES_PER_PACKET = 8
MAX_PENDING_ENTRIES = 1 << 20
# The split search processes nodes in chunks whose histograms fit in a core's cache.
CELLS_PER_STEP = 1 << 16

# A node's best split, its gain (-inf if no split is possible), and the hessian sum of each child.
# The score ranks candidate splits of the same node.
SPLIT = np.dtype(
    [
        ("column", "i4"),
        ("cut", "u1"),
        ("gain", "f4"),
        ("weights", "f4", 2),
        ("score", "f4"),
    ]
)
NO_SPLIT = np.array((0, 0, -np.inf, 0, -np.inf), SPLIT)


class SplitRules(NamedTuple):
    """Split search parameters: per-node column mask, gradient quantization step and minimum child weight."""

    allowed: np.ndarray
    unit: float
    min_child_weight: float


class HistogramEntries(NamedTuple):
    """Unaggregated updates: entry ``i`` adds ``amounts[i]`` to the histogram of ``nodes[i]`` at ``bins[rows[i]]``."""

    bins: np.ndarray
    rows: np.ndarray
    nodes: np.ndarray
    amounts: np.ndarray

    @classmethod
    def sorted_by_node(cls, parts: Sequence[HistogramEntries]) -> HistogramEntries:
        """Concatenate ``parts`` and sort the entries by node, the order that the other methods rely on."""
        row_offsets = np.cumsum([0, *(len(part.bins) for part in parts)])
        shifted = [
            part._replace(rows=part.rows + offset)
            for part, offset in zip(parts, row_offsets)
        ]
        bins, rows, nodes, amounts = map(np.concatenate, zip(*shifted))
        order = nodes.argsort(kind="stable")
        return cls(bins, rows[order], nodes[order], amounts[order])

    def select(self, indexer: np.ndarray | slice) -> HistogramEntries:
        """Return the entries selected by a mask, index array or slice."""
        return HistogramEntries(
            self.bins, self.rows[indexer], self.nodes[indexer], self.amounts[indexer]
        )

    def trimmed(self) -> HistogramEntries:
        """Return the same entries with unreferenced binned rows dropped."""
        is_used = np.zeros(len(self.bins), bool)
        is_used[self.rows] = True
        return self._replace(
            bins=self.bins[is_used],
            rows=(is_used.cumsum(dtype=np.int32) - 1)[self.rows],
        )

    def histograms(self, nodes: range) -> np.ndarray:
        """Build histograms of shape (bins, nodes, columns). All entries must belong to ``nodes``."""
        width = self.bins.shape[1]
        sums = np.zeros((BINS, len(nodes), width), np.complex64)
        cell_offsets = np.arange(
            sums[0].size, dtype=np.min_scalar_type(sums.size - 1)
        ).reshape(-1, width)
        cells = np.multiply(
            self.bins.take(self.rows, axis=0),
            cell_offsets.size,
            dtype=cell_offsets.dtype,
        )
        cells += cell_offsets.take(self.nodes - np.intp(nodes.start), axis=0)
        np.add.at(
            sums.ravel(), cells.ravel().astype(np.intp), self.amounts.repeat(width)
        )
        return sums


@dataclass
class GradientAccumulator:
    """Partial gradient sums per node, each stored in the smaller of two representations.

    Nodes with many rows are aggregated into fixed-size histograms in ``summed``. Deep nodes with few rows
    keep their unaggregated entries in ``loose``. A task therefore shuffles at most one histogram's worth of
    data per node regardless of its row count, and far less for sparse nodes. The histograms hold integers,
    with gradients and hessians interleaved.
    """

    summed: dict[int, np.ndarray] = field(default_factory=dict)
    loose: list[HistogramEntries] = field(default_factory=list)
    pending: int = 0

    def add(self, entries: HistogramEntries) -> None:
        """Buffer entries, compacting the buffer when too many are pending."""
        self.loose.append(entries)
        self.pending += max(len(entries.rows), len(entries.bins))
        if self.pending > MAX_PENDING_ENTRIES:
            self.loose = [self._condensed().trimmed()]

    def add_pairs(
        self, bins: np.ndarray, pairs: GradientPairs, nodes: np.ndarray
    ) -> None:
        """Accumulate (row, class) pairs. ``nodes`` holds their node IDs with shape (trees, pairs), or -1 for none."""
        counts = np.roll(np.bincount(nodes.ravel() + 1), -1)
        is_dense = (counts > ROWS_PER_PACKED_HISTOGRAM).take(nodes)
        for node, histogram in node_histograms(
            bins, pairs, np.where(is_dense, nodes, -1)
        ):
            self._add_histogram(node, histogram)
        tree_idx, pair_idx = np.nonzero(~is_dense & (nodes >= 0))
        amounts = (pairs.gradients[pair_idx] + 1j * pairs.hessians[pair_idx]).astype(
            np.complex64
        )
        self.add(
            HistogramEntries(
                bins, pairs.rows[pair_idx], nodes[tree_idx, pair_idx], amounts
            ).trimmed()
        )

    def merge(self, other: GradientAccumulator) -> None:
        """Merge another task's partial sums into this accumulator."""
        for node, histogram in other.summed.items():
            self._add_histogram(node, histogram)
        for entries in other.loose:
            self.add(entries)

    def divided(self, ranges: Sequence[range]) -> list[GradientAccumulator]:
        """Partition the sums into one accumulator per node range."""
        if not self.loose:
            return [GradientAccumulator() for _ in ranges]
        sparse_entries = self._condensed()
        return [
            GradientAccumulator(
                {node: self.summed[node] for node in self.summed.keys() & nodes},
                [entries.trimmed()],
            )
            for nodes, entries in zip(
                ranges, _split_by_node_range(sparse_entries, ranges)
            )
        ]

    def packed(self, allowed: np.ndarray) -> PackedAccumulator:
        """Compress the sums for a shuffle, zeroing histogram columns that are not ``allowed`` for their node."""
        packets = {}
        for nodes in batched(sorted(self.summed), NODES_PER_PACKET):
            sums = downcast_integers(np.stack([self.summed[node] for node in nodes]))
            sums *= allowed[list(nodes)].repeat(2, axis=1)[:, None].astype(sums.dtype)
            packets[nodes] = PackedArray.of(sums)
        return PackedAccumulator(
            packets,
            [(PackedArray.of(entries.bins), *entries[1:]) for entries in self.loose],
        )

    def best_splits(self, nodes: range, rules: SplitRules) -> np.ndarray:
        """Return the highest-gain :data:`SPLIT` for each node. The sums of all tasks must be merged first."""
        if not nodes or not self.loose:
            return np.full(len(nodes), NO_SPLIT)
        sparse_entries = self._condensed()
        chunk_size = max(CELLS_PER_STEP // (BINS * sparse_entries.bins.shape[1]), 1)
        chunks = [
            nodes[start : start + chunk_size]
            for start in range(0, len(nodes), chunk_size)
        ]
        splits = []
        for chunk, entries in zip(chunks, _split_by_node_range(sparse_entries, chunks)):
            histograms = entries.histograms(chunk)
            for node in self.summed.keys() & chunk:
                histograms.view(np.float32)[:, node - chunk.start] = self.summed[node]
            splits.append(
                _maximize_split_gain(
                    histograms, rules.allowed[chunk.start : chunk.stop], rules
                )
            )
        return np.concatenate(splits)

    def _condensed(self) -> HistogramEntries:
        """Aggregate dense nodes' entries into histograms and return the rest, leaving one representation per node."""
        entries = HistogramEntries.sorted_by_node(self.loose)
        counts = np.bincount(entries.nodes, minlength=max(self.summed, default=0) + 1)
        is_dense = counts > ROWS_PER_HISTOGRAM
        is_dense[list(self.summed)] = True
        ends = counts.cumsum()
        for node in np.flatnonzero(is_dense).tolist():
            for start in range(
                ends[node] - counts[node], ends[node], ROWS_PER_HISTOGRAM
            ):
                chunk = entries.select(
                    slice(start, min(start + ROWS_PER_HISTOGRAM, ends[node]))
                )
                sums = chunk.histograms(range(node, node + 1)).view(np.float32)[:, 0]
                self._add_histogram(node, sums.astype(np.int64))
        self.loose, self.pending = [entries.select(np.repeat(~is_dense, counts))], 0
        return self.loose[0]

    def _add_histogram(self, node: int, histogram: np.ndarray) -> None:
        self.summed[node] = (
            np.add(self.summed[node], histogram, dtype=np.int64)
            if node in self.summed
            else histogram
        )


class PackedAccumulator(NamedTuple):
    """A :class:`GradientAccumulator` compressed for the shuffle to a reducer."""

    packets: dict[tuple[int, ...], PackedArray]
    loose: list[tuple]

    def unpacked(self) -> GradientAccumulator:
        """Decompress the accumulator. Histogram columns that are not allowed for a node are zero."""
        summed = {
            node: sums
            for nodes, packet in self.packets.items()
            for node, sums in zip(nodes, packet.unpacked())
        }
        return GradientAccumulator(
            summed,
            [
                HistogramEntries(bins.unpacked().view(np.uint8), *rest)
                for bins, *rest in self.loose
            ],
        )


def _split_by_node_range(
    entries: HistogramEntries, ranges: Sequence[range]
) -> list[HistogramEntries]:
    bounds = entries.nodes.searchsorted([(nodes.start, nodes.stop) for nodes in ranges])
    return [entries.select(slice(start, stop)) for start, stop in bounds.tolist()]


def find_best_splits(sums: np.ndarray, rules: SplitRules) -> np.ndarray:
    """Return the best :data:`SPLIT` for each node.

    ``sums`` must be fully aggregated, with shape (nodes, columns, bins, 2) and (gradient, hessian) on the last axis.
    """
    chunk_size = max(CELLS_PER_STEP // (BINS * sums.shape[1]), 1)
    splits = []
    for start in range(0, len(sums), chunk_size):
        histograms = (
            sums[start : start + chunk_size]
            .astype(np.float32)
            .view(np.complex64)[..., 0]
        )
        splits.append(
            _maximize_split_gain(
                histograms.transpose(2, 0, 1).copy(),
                rules.allowed[start : start + chunk_size],
                rules,
            )
        )
    return np.concatenate(splits)


def _maximize_split_gain(
    histograms: np.ndarray, allowed: np.ndarray, rules: SplitRules
) -> np.ndarray:
    """Maximize g^2/a + (G - g)^2/b over all splits, where a and b are the child hessian sums plus the L2 penalty.

    Since a + b is constant within a node, this equals G^2/(a + b) + (a + b) * (g - a*G/(a + b))^2 / (a*b),
    which needs one division per cell and avoids catastrophic cancellation.
    """
    for previous, current in zip(histograms, histograms[1:]):
        current += previous
    hessian_unit = rules.unit / HESSIAN_STEPS
    penalty = np.float32(L2_PENALTY / hessian_unit)
    min_weight = np.float32(max(rules.min_child_weight / hessian_unit, 1))
    scores = histograms.real.reshape(BINS, -1).copy()
    left = histograms.imag.reshape(BINS, -1).copy()
    gradient = scores[-1].copy()
    hessian = left[-1].copy()
    right = hessian - left
    meets_min_weight = (left >= min_weight) & (right >= min_weight)
    left += penalty
    right += penalty
    right *= left
    left *= gradient / (hessian + 2 * penalty)
    scores -= left
    scores *= scores
    scores /= right
    scores *= meets_min_weight
    scores = scores.reshape(histograms.shape)

    nodes = np.arange(len(allowed))
    splits = np.zeros(len(allowed), SPLIT)
    column_scores = np.where(allowed, scores.max(axis=0), -1)
    splits["column"] = column = column_scores.argmax(axis=1)
    splits["score"] = column_scores[nodes, column]
    splits["cut"] = cut = scores[:, nodes, column].argmax(axis=0)
    parent = histograms[-1, nodes, column]
    left_child = histograms[cut, nodes, column]
    total_weight = parent.imag + 2 * penalty
    parent_correction = (
        np.square(parent.real) / (parent.imag + penalty) * penalty / total_weight
    )
    gain = (total_weight * scores[cut, nodes, column] - parent_correction) * (
        rules.unit**2 / hessian_unit
    )
    splits["gain"] = np.where(
        np.minimum(left_child.imag, parent.imag - left_child.imag) >= min_weight,
        gain,
        -np.inf,
    )
    splits["weights"] = (
        np.column_stack([left_child.imag, parent.imag - left_child.imag]) * hessian_unit
    )
    return splits
