"""Vectorized traversal of many decision trees using bitsets, with 64 rows per machine word.

Each distinct split condition is evaluated once for all rows and stored as one bit per row. The rows reaching a node are
also a bitset, so each tree level takes a few bitwise operations instead of several lookups per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The cost of bitset traversal doubles with each level. Beyond this depth, per-row traversal is cheaper.
LEVELS_BY_BITS = 8
# Arrays of this size fit in a CPU core's cache.
BYTES_PER_STEP = 1 << 18


class Splits(NamedTuple):
    """Tree splits: a row goes to ``children[1, node]`` if its ``column`` value >= ``threshold``, else the other child.

    Both children of a leaf point to the leaf itself.
    """

    column: np.ndarray
    threshold: np.ndarray
    children: np.ndarray

    def descend(
        self, values: np.ndarray, roots: np.ndarray, depth: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices with their (rows, trees) terminal nodes. ``values`` must be (columns, rows) without NaN."""
        levels = [roots[None]]
        for _ in range(min(depth, LEVELS_BY_BITS)):
            levels.append(np.concatenate(self.children[:, levels[-1]]))
        frontier = levels.pop()
        paths = (
            self._paths(values, levels)
            if levels
            else np.zeros((len(roots), values.shape[1]), np.uint8)
        )
        tree_offsets = np.arange(len(roots)) * len(frontier)
        frontier = frontier.T.ravel()
        for rows in _chunk_slices(values.shape[1], tree_offsets.nbytes):
            nodes = frontier.take(np.add(paths[:, rows].T, tree_offsets, order="C"))
            for _ in range(depth - len(levels)):
                feature_values = np.take_along_axis(
                    values[:, rows].T, self.column[nodes], axis=1
                )
                nodes = self.children[
                    (feature_values >= self.threshold[nodes]).view(np.uint8), nodes
                ]
            yield rows, nodes

    def _paths(self, values: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Return a (trees, rows) array of decision paths, encoded as one bit per level."""
        nodes = np.concatenate(levels)
        row_count = values.shape[1]
        bitsets, condition_ids = self._outcomes(values, nodes)
        paths = np.zeros((nodes.shape[1], row_count), np.uint8)
        for trees in _chunk_slices(len(paths), len(levels[-1]) * bitsets[:1].nbytes):
            node_masks = np.full(
                (1, len(paths[trees]), bitsets.shape[1]), ~np.uint64(0)
            )
            for level in range(len(levels)):
                right_masks = bitsets.take(
                    condition_ids[len(node_masks) - 1 : 2 * len(node_masks) - 1, trees],
                    axis=0,
                )
                right_masks &= node_masks
                bits = np.bitwise_or.reduce(right_masks).view(np.uint8)
                paths[trees] += np.unpackbits(bits, axis=1, count=row_count) * np.uint8(
                    1 << level
                )
                if level + 1 < len(levels):
                    node_masks = np.concatenate([node_masks ^ right_masks, right_masks])
        return paths

    def _outcomes(
        self, values: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a row bitset for each distinct split condition, and each node's condition index."""
        thresholds, threshold_ids = np.unique(
            self.threshold[nodes], return_inverse=True
        )
        conditions, condition_ids = np.unique(
            self.column[nodes] * len(thresholds) + threshold_ids, return_inverse=True
        )
        columns, threshold_ids = np.divmod(conditions, len(thresholds))
        bitsets = np.zeros((len(conditions), -(-values.shape[1] // 64)), np.uint64)
        for chunk in _chunk_slices(len(conditions), values[0].nbytes):
            bits = np.packbits(
                values.take(columns[chunk], axis=0)
                >= thresholds[threshold_ids[chunk], None],
                axis=1,
            )
            bitsets.view(np.uint8)[chunk, : bits.shape[1]] = bits
        return bitsets, condition_ids


def _chunk_slices(count: int, bytes_per_item: int) -> Iterator[slice]:
    chunk_size = max(BYTES_PER_STEP // max(bytes_per_item, 1), 1)
    return (slice(start, start + chunk_size) for start in range(0, count, chunk_size))
