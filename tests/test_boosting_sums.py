"""Tests for how the trainer aggregates and shuffles gradients, using synthetic data."""

from __future__ import annotations

import pickle
from dataclasses import asdict, replace

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD

from aislekit.models.boosting import Booster, BoostSettings, Fit, summing, training
from aislekit.models.boosting.binning import BINS
from aislekit.models.boosting.histograms import GradientAccumulator
from aislekit.models.boosting.packing import PackedArray
from aislekit.models.boosting.summing import GradientPairs
from aislekit.models.boosting.teams import (
    PartitionGroups,
    pack_pairs_by_class,
    unpack_pairs,
)
from aislekit.operators import lineage
from aislekit.sources.tables import read_table

ROWS, WIDTH, TREES = 20_000, 40, 5


def make_skewed_class_data(
    scale: int = 1,
) -> tuple[np.ndarray, GradientPairs, np.ndarray]:
    """Generate bins, gradient pairs and node assignments for two-node trees, with -1 marking excluded pairs."""
    rng = np.random.default_rng(0)
    bins = rng.integers(0, BINS, (ROWS, WIDTH), np.uint8)
    grad_hess = scale * rng.integers(-3, 4, ROWS), scale * rng.integers(0, 9, ROWS)
    nodes = 2 * np.arange(TREES)[:, None] + (bins.T[:TREES] > 20)
    return (
        bins,
        GradientPairs(np.arange(ROWS), np.zeros(ROWS, int), *grad_hess),
        np.where(bins.T[-TREES:] > 2, nodes, -1),
    )


@pytest.mark.parametrize(
    "scale", [1, 1 << 21], ids=["small units", "sums beyond 32 bits"]
)
def test_histograms_are_exact_without_reaggregating_rows_per_tree(monkeypatch, scale):
    (bins, pairs, nodes), row_counts, original_histogram = (
        make_skewed_class_data(scale),
        [],
        summing._histogram,
    )
    monkeypatch.setattr(
        summing,
        "_histogram",
        lambda *args: row_counts.append(len(args[1])) or original_histogram(*args),
    )
    accumulator = GradientAccumulator()
    accumulator.add_pairs(bins, pairs, nodes)
    for node in range(2 * TREES):
        in_node = nodes[node // 2] == node
        expected = np.zeros((BINS, WIDTH, 2), np.int64)
        np.add.at(
            expected,
            (bins[in_node], np.arange(WIDTH)),
            np.column_stack(pairs[2:])[in_node, None],
        )
        np.testing.assert_array_equal(
            accumulator.summed[node], expected.reshape(BINS, -1)
        )
    assert scale > 1 or sum(row_counts) <= ROWS


@pytest.mark.parametrize(
    "values", [[], [0], [-128, 127], [128], [-(2**15) - 1, 5], [-(2**63), 2**63 - 1]]
)
def test_packed_array_round_trip_is_lossless(values):
    assert PackedArray.of(np.array(values, np.int64)).unpacked().tolist() == values


def test_serialized_histograms_are_packed_and_pruned_to_allowed_columns():
    accumulator = GradientAccumulator()
    feature_mask = np.tile(np.arange(WIDTH) < WIDTH // 2, (2 * TREES, 1))
    accumulator.add_pairs(*make_skewed_class_data())
    serialized = pickle.dumps(accumulator.packed(feature_mask))
    assert len(serialized) < sum(sums.size for sums in accumulator.summed.values())
    expected = {
        node: sums * feature_mask[node].repeat(2)
        for node, sums in accumulator.summed.items()
    }
    np.testing.assert_equal(pickle.loads(serialized).unpacked().summed, expected)


def test_partition_group_is_balanced_with_minimal_class_overlap():
    classes = np.random.default_rng(0).choice(21, ROWS, p=[0.4] + [0.03] * 20)
    pairs = make_skewed_class_data()[1]._replace(classes=classes)
    group = PartitionGroups(12).team_of(3)
    shards = [unpack_pairs(packed) for packed in pack_pairs_by_class(pairs, len(group))]
    assert (
        list(group) == [1, 3, 5, 7, 9, 11]
        and np.ptp([len(shard.rows) for shard in shards]) <= 1
    )
    assert sum(len(set(shard.classes)) for shard in shards) < 21 + len(group)
    assert sorted(pair for shard in shards for pair in zip(*shard)) == list(zip(*pairs))


@pytest.mark.parametrize("fits_per_member", [4, 0], ids=["by class", "by fit"])
def test_partition_groups_produce_same_models_after_cache_eviction(
    spark, monkeypatch, set_option, fits_per_member
):
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(5000, 3)).astype(np.float32),
        columns=list("xyz"),
    )
    pdf = pdf.assign(
        row_id=pdf.index, class_id=(pdf.x > 0.3) * (1 + (pdf.y > pdf.z)), split="train"
    )
    booster = Booster(spark.createDataFrame(pdf), list("xyz"), 3)
    fits = [
        Fit(BoostSettings(n_estimators=rounds, max_depth=2, learning_rate=0.4))
        for rounds in (1, 3)
    ]
    baseline = booster.train(fits, partitions=2)
    original_release = lineage.IterationStateCache.release_older

    def release_and_evict(cache):
        original_release(cache)
        cache.rows.unpersist(blocking=True)

    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "400")
    monkeypatch.setattr(lineage.IterationStateCache, "release_older", release_and_evict)
    for name, value in {
        "MIN_ROWS_FOR_TEAMS": 0,
        "ROWS_PER_STRETCH": 1200,
        "FITS_PER_MEMBER": fits_per_member,
    }.items():
        monkeypatch.setattr(training, name, value)
    for actual, expected in zip(
        booster.train(fits, partitions=5), baseline, strict=True
    ):
        np.testing.assert_equal(asdict(actual.model), asdict(expected.model))
        assert actual[1:] == expected[1:]


def make_wide_rows(spark, row_count: int):
    """Return a wide DataFrame with eight noisy classes, along with its feature names.

    The first feature has missing values. The last duplicates the second, so the two tie on every split.
    """
    rng = np.random.default_rng(0)
    values = rng.normal(size=(row_count, WIDTH)).astype(np.float32)
    class_id = (values[:, 1::5] + rng.normal(size=(row_count, 8))).argmax(axis=1)
    values[(class_id == 0) & (values[:, 0] > 0), 0], values[:, -1] = (
        np.nan,
        values[:, 1],
    )
    pdf = pd.DataFrame(values).add_prefix("x")
    labeled_pdf = pdf.assign(
        row_id=pdf.index,
        class_id=class_id,
        split=rng.choice(["train"] * 3 + ["validation"], row_count),
    )
    return spark.createDataFrame(labeled_pdf), list(pdf.columns)


def test_wide_table_shuffle_per_pass_is_smaller_than_binned_data(spark, monkeypatch):
    shuffle_sizes = []
    original_partition_by = RDD.partitionBy

    def tracked_partition_by(rdd, *args):
        shuffle_sizes.append(size := spark.sparkContext.accumulator(0))
        return original_partition_by(
            rdd.map(lambda pair: size.add(len(pickle.dumps(pair))) or pair), *args
        )

    monkeypatch.setattr(RDD, "partitionBy", tracked_partition_by)
    monkeypatch.setattr(training, "MIN_ROWS_FOR_TEAMS", 0)
    Booster(*make_wide_rows(spark, 6000), 8).train(
        [Fit(BoostSettings(n_estimators=3, max_depth=3))], partitions=4
    )
    _, *pass_shuffle_bytes = (size.value for size in shuffle_sizes)
    assert 0 < max(pass_shuffle_bytes) < 6000 * WIDTH / 2


def test_tiles_produce_same_models_after_cache_eviction(spark, monkeypatch, set_option):
    booster = Booster(*make_wide_rows(spark, 3000), 9)
    original_release = lineage.IterationStateCache.release_older
    overrides = [
        {"max_depth": 3},
        {"max_depth": 1, "colsample_bytree": 0.03},
        {"gamma": 1e6},
    ]
    fits = [
        Fit(BoostSettings(n_estimators=3, learning_rate=0.4, **override))
        for override in overrides
    ]
    baseline = booster.train(fits, partitions=2)

    def release_and_evict(cache):
        original_release(cache)
        cache.rows.unpersist(blocking=True)

    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "400")
    monkeypatch.setattr(lineage.IterationStateCache, "release_older", release_and_evict)
    monkeypatch.setattr(training, "MIN_ROWS_FOR_TEAMS", 0)
    monkeypatch.delattr(training, "_search_by_rows")
    for actual, expected in zip(
        booster.train(fits, partitions=5), baseline, strict=True
    ):
        np.testing.assert_equal(asdict(actual.model), asdict(expected.model))
        assert actual[1:] == expected[1:]


def with_read_counter(df, rows_read):
    """Wrap ``df`` so that every evaluation adds its row count to the ``rows_read`` accumulator."""
    return df.mapInArrow(
        lambda batches: (rows_read.add(batch.num_rows) or batch for batch in batches),
        df.schema,
    )


def test_training_evaluates_input_once(spark):
    (df, features), rows_read = make_wide_rows(
        spark, 200
    ), spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    Booster(df.mapInArrow(count_reads, df.schema), features, 8).train(
        [Fit(BoostSettings(1, 1))]
    )
    assert rows_read.value == 200


@pytest.mark.parametrize("fits_per_member", [4, 0], ids=["by class", "by fit"])
def test_many_tile_groups_produce_same_models(
    spark, monkeypatch, set_option, fits_per_member
):
    booster = Booster(*make_wide_rows(spark, 3000), 8)
    fits = [
        Fit(BoostSettings(2, 2)),
        Fit(BoostSettings(1, 1)),
        Fit(BoostSettings(2, 2), ("validation",), ()),
    ]
    baseline = booster.train(fits, partitions=2)
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    monkeypatch.setattr(training, "MIN_ROWS_FOR_TEAMS", 0)
    monkeypatch.setattr(training, "FITS_PER_MEMBER", fits_per_member)
    monkeypatch.delattr(training, "_search_by_rows")
    for actual, expected in zip(
        booster.train(fits, partitions=6), baseline, strict=True
    ):
        np.testing.assert_equal(asdict(actual.model), asdict(expected.model))
        assert actual[1:] == expected[1:]


def test_large_table_batches_are_merged_without_changing_model(
    spark, monkeypatch, set_option
):
    booster = Booster(*make_wide_rows(spark, 3000), 8)
    batch_counts = []
    original_train = training._train_in_step
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    monkeypatch.setattr(
        training,
        "_train_in_step",
        lambda *args: batch_counts.append(args[1].count()) or original_train(*args),
    )
    monkeypatch.setattr(training, "MIN_ROWS_FOR_TEAMS", 0)
    [unmerged] = booster.train([Fit(BoostSettings(2, 2))], partitions=4)
    monkeypatch.setattr(training, "MIN_ROWS_FOR_JOINING", 3000)
    [merged] = booster.train([Fit(BoostSettings(2, 2))], partitions=4)
    np.testing.assert_equal(asdict(merged.model), asdict(unmerged.model))
    assert merged[1:] == unmerged[1:] and batch_counts[0] >= 30 and batch_counts[1] == 8
