"""Histogram aggregation for dense nodes, sharing work across growing trees that group rows the same way.

A (row, class) pair adds the same gradient and hessian to one node in each growing tree of its class. Pairs that
reach the same nodes in several trees form a cohort, whose histogram is built once and added to each of those nodes.
Once the class total is known, the largest cohort is derived by histogram subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from aislekit.models.boosting.binning import BINS

# Allocating a cohort's histogram and merging it into its nodes costs about as much as adding this many pairs.
PAIRS_PER_COHORT = 32
PAIRS_PER_STEP = 128
# During aggregation, a gradient and its hessian are packed into the two halves of one 64-bit integer.
HALF_RANGE = 1 << 31


class GradientPairs(NamedTuple):
    """The (row, class) pairs with a nonzero quantized gradient. Gradients and hessians are in integer units."""

    rows: np.ndarray
    classes: np.ndarray
    gradients: np.ndarray
    hessians: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> GradientPairs:
        """Return the pairs selected by a mask, index array or slice."""
        return GradientPairs(*(array[indexer] for array in self))


def node_histograms(
    bins: np.ndarray, pairs: GradientPairs, nodes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node ID with its sums by bin and column.

    ``nodes`` holds node IDs with shape (trees, pairs), or -1 for none. Gradients and hessians are interleaved
    in the output. A node whose sums could overflow 32 bits is yielded as several partial histograms.
    """
    active_idx = np.flatnonzero(nodes.max(axis=0) >= 0)
    for class_group in _group_indices(pairs.classes[active_idx]):
        pair_idx = active_idx[class_group]
        sum_bound = np.cumsum(
            np.abs(pairs.gradients[pair_idx], dtype=np.int64) + pairs.hessians[pair_idx]
        )
        for chunk in np.split(
            pair_idx, np.flatnonzero(np.diff(sum_bound // (HALF_RANGE // 2))) + 1
        ):
            yield from _class_histograms(
                bins, pairs.select(chunk), nodes.take(chunk, axis=1)
            )


def _class_histograms(
    bins: np.ndarray, pairs: GradientPairs, nodes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    amounts = pairs.gradients + (pairs.hessians.astype(np.int64) << 32)
    class_total = None

    def build_histogram(pair_idx: np.ndarray) -> np.ndarray:
        return _histogram(bins, pairs.rows.take(pair_idx), amounts.take(pair_idx))

    for trees, cohorts in _bundle_trees(nodes):
        totals: dict[int, np.ndarray] = {}
        groups = sorted(_group_indices(cohorts), key=len)
        # The nodes of a bundle's first tree, including -1 for unassigned pairs, sum to the class total.
        first_tree_nodes = set()
        for pair_idx in groups:
            first_node, *other_nodes = nodes[trees, pair_idx[0]].tolist()
            if pair_idx is groups[-1] and class_total is not None:
                sums = class_total - sum(totals[node] for node in first_tree_nodes)
            else:
                sums = build_histogram(pair_idx)
            first_tree_nodes.add(first_node)
            for node in (first_node, *(node for node in other_nodes if node >= 0)):
                if node in totals:
                    totals[node] += sums
                else:
                    totals[node] = sums.copy() if other_nodes else sums
        if class_total is None:
            class_total = sum(totals[node] for node in first_tree_nodes)
        yield from (
            (node, unpack_gradient_hessian(total).reshape(BINS, -1))
            for node, total in totals.items()
            if node >= 0
        )


def unpack_gradient_hessian(total: np.ndarray) -> np.ndarray:
    """Unpack 64-bit sums in place into 32-bit gradients and hessians.

    The offset undoes the borrow from the hessian bits caused by a negative gradient sum.
    """
    total += HALF_RANGE
    total ^= HALF_RANGE
    return total.astype("<i8", copy=False).view("<i4")


def _bundle_trees(nodes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield bundles of consecutive trees with each pair's cohort ID, extending a bundle while that saves work."""
    start, cohorts = 0, _dense_rank(nodes[0])
    for tree in range(1, len(nodes)):
        tree_cohorts = _dense_rank(nodes[tree])
        joint_cohorts = _dense_rank(cohorts * (tree_cohorts.max() + 1) + tree_cohorts)
        if (joint_cohorts.max() - cohorts.max()) * PAIRS_PER_COHORT <= np.count_nonzero(
            nodes[tree] >= 0
        ):
            cohorts = joint_cohorts
        else:
            yield slice(start, tree), cohorts
            start, cohorts = tree, tree_cohorts
    yield slice(start, None), cohorts


def _dense_rank(values: np.ndarray) -> np.ndarray:
    """Return the 0-based dense rank of each value."""
    shifted = values - np.intp(values.min())
    return ((np.bincount(shifted) > 0).cumsum() - 1).take(shifted)


def _group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """Return an array of indices for each distinct key."""
    order = keys.astype(np.min_scalar_type(keys.max(initial=0))).argsort(kind="stable")
    return [
        order[start:stop]
        for start, stop in pairwise([0, *np.bincount(keys).cumsum().tolist()])
        if start < stop
    ]


def _histogram(bins: np.ndarray, rows: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    width = bins.shape[1]
    sums = np.zeros(BINS * width, np.int64)
    columns = _column_of_cell(width)
    for start in range(0, len(rows), PAIRS_PER_STEP):
        chunk = slice(start, start + PAIRS_PER_STEP)
        cells = bins.take(rows[chunk], axis=0).ravel().astype(columns.dtype)
        cells *= width
        cells += columns[: len(cells)]
        np.add.at(sums, cells.astype(np.intp), amounts[chunk].repeat(width))
    return sums


@cache
def _column_of_cell(width: int) -> np.ndarray:
    return np.tile(
        np.arange(width, dtype=np.min_scalar_type(BINS * width)), PAIRS_PER_STEP
    )
