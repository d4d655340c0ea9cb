"""Tests for how a task processes a batch of synthetic rows in a single boosting pass."""

from __future__ import annotations

import numpy as np
import pytest

from aislekit.models.boosting import BoostSettings, Fit, passes, training
from aislekit.models.boosting.binning import BINS
from aislekit.models.boosting.passes import (
    LEAF_UNIT,
    PassSpec,
    FitState,
    TreeSet,
    LeafUpdate,
)
from aislekit.models.ensemble import softmax

ROWS, CLASSES = 5000, 3
# Class 0 has a tree of depth 2, class 1 has a single split, and class 2 has no splits.
TREES = TreeSet(
    number=0,
    depth=2,
    owner=np.array([0, 1, 2, 0, 0, 1, 1, 0, 0]),
    column=np.array([0, 1, 0, 0, 2, 0, 0, 0, 0]),
    cut=np.uint8([0, BINS - 2, BINS, BINS, 12, BINS, BINS, BINS, BINS]),
    left=np.array([3, 5, 2, 3, 7, 5, 6, 7, 8]),
    open_nodes=np.array([7, 8]),
    allowed=np.ones((CLASSES, 4), bool),
)
BOOSTING_PASS = PassSpec(
    2, LeafUpdate(None, TREES), (TREES,), unit=0.4, subsample=1.0, min_child_weight=1
)


@pytest.fixture
def batch() -> training._BinnedBatch:
    rng = np.random.default_rng(0)
    bins = rng.integers(0, BINS, (ROWS, 4), np.uint8)
    keys = rng.integers(0, 2**63, ROWS, np.uint64)
    return training._BinnedBatch(
        bins, keys, *rng.integers(0, 3, (2, ROWS)), ["train", "validation", "spare"]
    )


def test_large_batch_assigns_leaves_without_per_row_traversal(batch, monkeypatch):
    expected = TREES.route(batch.bins, *np.indices((ROWS, CLASSES)))
    monkeypatch.delattr(TreeSet, "_below")
    np.testing.assert_array_equal(TREES.leaves(batch.bins), expected)


@pytest.mark.parametrize(
    "parts", [("train", "validation"), ("absent", "validation"), ("absent", "absent")]
)
def test_fit_state_excludes_unused_rows(batch, parts):
    fit = Fit(BoostSettings(), parts[:1], parts[1:])
    filtered_state, full_state = (
        state.updated(batch.bins, BOOSTING_PASS.update).updated(
            batch.bins, LeafUpdate(np.arange(9, dtype=np.float32) / 5, TREES)
        )
        for state in (batch.start_of(fit, CLASSES), FitState.at_start(ROWS, CLASSES))
    )
    assert (
        len(filtered_state.margins)
        == len(filtered_state.leaves)
        == np.isin(np.take(batch.part_names, batch.parts), parts).sum()
    )
    np.testing.assert_equal(
        batch.block_for(fit, filtered_state).measure(BOOSTING_PASS),
        batch.block_for(fit, full_state).measure(BOOSTING_PASS),
    )


def test_sums_and_gradients_are_independent_of_chunk_size(batch, monkeypatch):
    margins = np.random.default_rng(1).normal(size=(ROWS, CLASSES)).astype(np.float32)
    leaves = TREES.leaves(batch.bins)
    fit = Fit(BoostSettings(), tuple(batch.part_names))
    block = batch.block_for(fit, FitState(np.ones(ROWS, bool), margins, leaves))
    totals, pairs = block.measure(BOOSTING_PASS)
    probs = softmax(margins)
    row_stats = (
        probs - np.eye(CLASSES, dtype=np.float32)[batch.labels],
        2 * probs * (1 - probs),
        np.ones_like(probs),
    )
    expected = [
        np.bincount(leaves.ravel(), np.rint(stat / LEAF_UNIT).ravel()) * LEAF_UNIT
        for stat in row_stats
    ]
    np.testing.assert_array_equal(totals.leaves.T, expected)

    monkeypatch.setattr(passes, "PAIRS_PER_MEASURE", 500)
    chunked_totals, chunked_pairs = block.measure(BOOSTING_PASS)
    np.testing.assert_equal(chunked_totals, totals)
    assert sorted(zip(*chunked_pairs)) == sorted(zip(*pairs))
