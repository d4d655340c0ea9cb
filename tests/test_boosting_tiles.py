"""Tests for per-tile histogram aggregation and split finding, using synthetic data."""

from __future__ import annotations

import pickle
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD

from aislekit.models.boosting import BoostSettings, Fit, training
from aislekit.models.boosting.binning import BINS, Binning
from aislekit.models.boosting.growth import BoostingState
from aislekit.models.boosting.passes import FitState
from aislekit.models.boosting.summing import GradientPairs
from aislekit.models.boosting.tiles import (
    PackedRoutes,
    RoutedPairs,
    TileGrid,
    balance_groups,
)
from aislekit.session import ship_package


@pytest.mark.parametrize(
    ("count", "scale"), [(1, 1), (9000, 1), (70_000, 1), (9000, 1 << 21)]
)
def test_histograms_are_exact_for_any_gradient_count_and_magnitude(count, scale):
    rng = np.random.default_rng(0)
    open_node_counts = [30, 0, 7, 2, 1]
    columns = rng.integers(0, BINS, (11, 500), np.uint8)
    routes = np.stack(
        [rng.integers(0, node_count + 1, count) for node_count in open_node_counts]
    )
    grad_hess = scale * np.column_stack(
        [rng.choice([-3, -1, 2], count), rng.integers(0, 9, count)]
    )
    routed = RoutedPairs(rng.integers(0, 500, count), *grad_hess.T, routes)
    expected = []
    for node_count, node_indices in zip(open_node_counts, routes):
        sums = np.zeros((node_count + 1, 11, BINS, 2), np.int64)
        np.add.at(
            sums,
            (node_indices[:, None], np.arange(11), columns.T[routed.rows]),
            grad_hess[:, None],
        )
        expected.append(sums[1:])
    np.testing.assert_array_equal(
        routed.histograms(columns, open_node_counts), np.concatenate(expected)
    )


def test_sums_beyond_float64_precision_are_exact_without_scatter_add(monkeypatch):
    count = 9000
    gradient = -3
    hessian = 1001
    original_add = np.add
    routed = RoutedPairs(
        np.zeros(count, int),
        np.full(count, gradient),
        np.full(count, hessian),
        np.ones((1, count), int),
    )
    monkeypatch.setattr(
        np, "add", lambda *args, **kwargs: original_add(*args, **kwargs)
    )
    sums = routed.histograms(np.zeros((1, 1), np.uint8), [1])
    assert sums[0, 0].tolist() == [[count * gradient, count * hessian]] + [[0, 0]] * (
        BINS - 1
    )


def test_tiles_partition_both_columns_and_classes():
    grid = TileGrid.filling(12, 202)
    tile_columns = [range(202)[grid.columns_of(tile)] for tile in range(grid.count)]
    assert [column for columns in tile_columns[::2] for column in columns] == list(
        range(202)
    ) and tile_columns[::2] == tile_columns[1::2]
    assert set(map(len, tile_columns)) == {33, 34}
    assert TileGrid.filling(3, 202) is TileGrid.filling(200, 202) is None
    assert balance_groups({"a": 1, "b": 6, "c": 2, "d": 3}) == [["b"], ["a", "c", "d"]]


def test_chunked_tile_split_search_matches_row_partitioned_search(monkeypatch):
    monkeypatch.setattr(training, "ROWS_PER_TILE_STRETCH", 500)
    rng = np.random.default_rng(0)
    fits = [Fit(BoostSettings(n_estimators=4, max_depth=3))]
    grid = TileGrid(3, 10)
    batches = []
    for size in (300, 300, 700, 1):
        bins = rng.integers(0, BINS, (size, 10), np.uint8)
        keys = rng.integers(0, 2**63, size, np.uint64)
        batches.append(
            training._BinnedBatch(
                bins, keys, bins.argmax(axis=1), np.zeros(size, int), ["train"]
            )
        )
    binning = Binning(
        list("abcdefghij"), np.arange(10), np.zeros(10, bool), np.zeros((10, BINS - 1))
    )
    boosting_state = BoostingState(fits[0], binning, 10, {"train": 1301}, seed=0)
    blocks = [(batch, {0: FitState.at_start(len(batch.bins), 10)}) for batch in batches]
    while boosting_state.step:
        pass_specs = SimpleNamespace(value={0: boosting_state.step})
        candidates = []
        blocks = [
            (
                batch,
                training._update_states({0: boosting_state.step.update}, batch, states),
            )
            for batch, states in blocks
        ]
        payloads = list(
            training._distribute_to_tiles(fits, pass_specs, {0: [0, 1] * 5}, blocks)
        )
        for tile in range(grid.count):
            tile_inputs = [
                (batch.bins.T[grid.columns_of(tile)], payload[tile % 2])
                for batch, payload in zip(batches, payloads)
            ]
            candidates += training._search_tile(grid, pass_specs, tile, tile_inputs)
        [(_, totals, splits, _)] = training._choose(pass_specs, reversed(candidates))
        [(_, expected)] = training._reduce_to_best_splits(
            pass_specs, 1, training._emit_local_sums(fits, pass_specs, 1, blocks)
        )
        np.testing.assert_equal((totals, splits), expected)
        boosting_state.record(totals, splits)


def test_fits_sharing_a_pass_use_wider_tiles_and_rarely_span_groups():
    grids = [TileGrid.filling(12, 202, fit_count) for fit_count in (1, 4, 5, 45)]
    assert [(grid.groups, grid.slices) for grid in grids] == [
        (2, 6),
        (4, 3),
        (4, 3),
        (6, 2),
    ]
    groups = training._assign_class_groups(
        {(fit_id, class_id): 10 for fit_id in range(45) for class_id in range(4)}, 6
    )
    assert np.ptp(np.bincount(np.concatenate(list(groups.values())), minlength=6)) <= 2
    assert sum(len(set(fit_groups)) for fit_groups in groups.values()) < 45 + 6


@pytest.mark.parametrize("tiles", [TileGrid(3, 10), TileGrid(2, 10, groups=4)])
def test_tiles_store_bins_in_row_major_order(spark, tiles):
    ship_package(spark)
    batches = list(np.random.default_rng(0).integers(0, BINS, (5, 50, 10), np.uint8))
    partitions = tiles.cut(spark.sparkContext.parallelize(batches, 2)).glom().collect()
    np.testing.assert_equal(
        partitions,
        [
            [bins.T[tiles.columns_of(tile)] for bins in batches]
            for tile in range(tiles.count)
        ],
    )
    assert all(
        columns.T.flags.c_contiguous
        for partition in partitions
        for columns in partition
    )


@pytest.mark.parametrize(
    ("rows", "scale", "nodes"),
    [(1, 0, 1), (256, 1, 127), (2**16, 30, 128), (10**5, 2**27, 9)],
)
def test_packed_routes_round_trip_is_lossless(rows, scale, nodes):
    rng = np.random.default_rng(0)
    grad_hess = scale * rng.integers([[-3], [0]], 9, (2, 3000), np.int32)
    pairs = GradientPairs(
        rng.integers(0, rows, 3000), rng.choice([0, 2, nodes], 3000), *grad_hess
    )
    routes = rng.choice([0, 1, nodes], (3, 3000)).astype(np.min_scalar_type(-1 - nodes))
    unpacked = [
        (row - 7, class_id, *rest)
        for class_id, routed in PackedRoutes.of(pairs, routes).unpacked(first_row=7)
        for row, *rest in zip(*routed[:3], *routed.places)
    ]
    assert sorted(unpacked) == sorted(zip(*pairs, *routes))


def test_packing_deduplicates_identical_routes():
    rng = np.random.default_rng(0)
    ones = np.ones(20_000, np.int32)
    pairs = GradientPairs(
        np.sort(rng.choice(60_000, len(ones), replace=False)), ones, ones, ones
    )
    routes = rng.integers(0, 32, (8, 50), np.int8)[:, rng.integers(0, 50, len(ones))]
    assert len(pickle.dumps(PackedRoutes.of(pairs, routes))) < 2 * len(ones)


def test_columns_are_packed_and_shuffled_once_for_all_groups(spark, monkeypatch):
    shuffle_bytes = spark.sparkContext.accumulator(0)
    original_partition_by = RDD.partitionBy

    def tracked_partition_by(rdd, *args):
        return original_partition_by(
            rdd.map(lambda pair: shuffle_bytes.add(len(pickle.dumps(pair))) or pair),
            *args,
        )

    ship_package(spark)
    monkeypatch.setattr(RDD, "partitionBy", tracked_partition_by)
    bins = np.random.default_rng(0).integers(0, BINS, (2, 5000, 10), np.uint8)
    assert (
        TileGrid(2, 10, groups=3)
        .cut(spark.sparkContext.parallelize(list(bins), 2))
        .count()
        == 2 * 6
    )
    assert 0 < shuffle_bytes.value < 0.75 * bins.size
