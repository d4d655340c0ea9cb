"""Tests for the gradient-boosted tree trainer on small synthetic datasets."""

from __future__ import annotations

from dataclasses import asdict, replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from aislekit.models.boosting import Booster, BoostSettings, Fit, histograms, training
from aislekit.models.boosting.binning import BINS, Binning
from aislekit.models.boosting.histograms import (
    HistogramEntries,
    SplitRules,
    GradientAccumulator,
)
from aislekit.models.ensemble import LEAF, TreeEnsemble, softmax
from aislekit.operators import lineage
from aislekit.operators.batches import to_list_array
from aislekit.schemas import SchemaError
from aislekit.session import get_shared_folder
from tests.plain_trees import expected_tree_output

FEATURES = ["x", "y", "gap", "noise", "constant"]
SETTINGS = BoostSettings(
    n_estimators=12, max_depth=3, learning_rate=0.4, min_child_weight=1
)


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Build a dataset where a missing ``gap`` marks class 2 and thresholds on ``x`` and ``y`` separate the rest."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(900, 4)).astype(np.float32), columns=FEATURES[:4]
    ).assign(constant=1.0)
    pdf.loc[rng.random(900) < 0.2, "gap"] = np.nan
    class_id = np.where(pdf.gap.isna(), 2, (pdf.x > -0.3) & (pdf.y < 0.5))
    return pdf.assign(
        row_id=range(900),
        class_id=class_id,
        split=rng.choice(["train", "train", "validation"], 900),
    )


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(table).replace(float("nan"), None)


@pytest.fixture(scope="module")
def fitted(rows):
    return Booster(rows, FEATURES, 3).train([Fit(SETTINGS)])[0]


def test_learns_feature_interactions_and_missing_values(rows, fitted):
    scored_pdf = fitted.model.score(rows).toPandas()
    error_rates = (
        (scored_pdf.y_pred != scored_pdf.class_id).groupby(scored_pdf.split).mean()
    )
    assert error_rates["validation"] < 0.05
    assert (error_rates["train"], error_rates["validation"]) == (
        fitted.train_errors[-1],
        fitted.validation_error,
    )
    assert (scored_pdf.y_pred == 2).equals(scored_pdf.gap.isna())


def test_model_is_independent_of_partitioning(rows, fitted):
    [result] = Booster(rows.orderBy("noise").repartition(7), FEATURES, 3).train(
        [Fit(SETTINGS)], partitions=4
    )
    np.testing.assert_equal(asdict(result.model), asdict(fitted.model))
    assert result[1:] == fitted[1:]


@pytest.mark.parametrize(
    "limits",
    [{}, {"LARGEST_SHARED_TASK": 1}],
    ids=["shared passes", "one after another"],
)
def test_model_is_independent_of_fit_scheduling(rows, fitted, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(training, name, limit)
    fits = [
        Fit(replace(SETTINGS, n_estimators=2, max_depth=5), keep_model=False),
        Fit(SETTINGS),
    ]
    short_result, full_result = Booster(rows, FEATURES, 3).train(fits)
    np.testing.assert_equal(asdict(full_result.model), asdict(fitted.model))
    assert full_result[1:] == fitted[1:]
    assert (short_result.model, short_result.kept_rounds) == (None, 2)


def test_model_is_unchanged_by_cache_eviction_after_every_pass(
    spark, rows, fitted, monkeypatch
):
    original_release = lineage.IterationStateCache.release_older

    def release_and_evict(cache):
        original_release(cache)
        cache.current.unpersist(blocking=True)
        cache.rows.unpersist(blocking=True)

    monkeypatch.setattr(lineage, "CHECKPOINT_INTERVAL", 3)
    monkeypatch.setattr(lineage.IterationStateCache, "release_older", release_and_evict)
    [recovered] = Booster(rows, FEATURES, 3).train([Fit(SETTINGS)], partitions=2)
    np.testing.assert_equal(asdict(recovered.model), asdict(fitted.model))


def test_input_read_count_is_independent_of_fit_count(spark, rows, monkeypatch):
    monkeypatch.setattr(training, "LARGEST_SHARED_TASK", 1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    booster = Booster(rows.mapInArrow(count_reads, rows.schema), FEATURES, 3)
    cumulative_reads = []
    for fit_count in (1, 3):
        booster.train([Fit(replace(SETTINGS, n_estimators=1))] * fit_count)
        cumulative_reads.append(rows_read.value)
    assert cumulative_reads[1] == 2 * cumulative_reads[0]


def test_bin_thresholds_are_exact_quantiles_of_all_rows(spark):
    rng = np.random.default_rng(0)
    values = np.float32(
        [
            rng.normal(size=60_000),
            19_000 + rng.random(60_000),
            rng.integers(-2, 3, 60_000),
        ]
    ).T
    vectors_df = spark.createDataFrame(
        pa.table({"vector": to_list_array(values)})
    ).repartition(5)
    probabilities = (1 - np.cos(np.pi * np.arange(1, BINS) / BINS)) / 2
    expected = np.sort(values, axis=0)[(probabilities * len(values)).astype(int)].T
    np.testing.assert_array_equal(
        Binning.fit(vectors_df, FEATURES[:3], np.zeros(3, bool)).thresholds, expected
    )


def test_training_cleans_up_checkpoints(spark, rows, monkeypatch):
    monkeypatch.setattr(lineage, "CHECKPOINT_INTERVAL", 2)
    get_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    Booster(rows, FEATURES, 3).train(
        [Fit(replace(SETTINGS, n_estimators=2))], partitions=2
    )
    assert set(checkpoint_dir.iterdir()) <= existing_paths


def test_leaf_values_are_newton_steps_on_exact_gradients(spark, rows, table):
    settings = replace(SETTINGS, n_estimators=4, subsample=1.0)
    [result] = Booster(rows, FEATURES, 3).train([Fit(settings)])
    train_pdf = table[table.split == "train"]
    records = train_pdf.astype(object).where(train_pdf.notna(), None).to_dict("records")
    margins = np.zeros((len(train_pdf), 3))
    for tree in result.model.to_table(spark).toArrow().to_pylist():
        class_id, nodes = tree["class_index"], tree["nodes"]
        if class_id == 0:
            probabilities = softmax(margins)
        p = probabilities[:, class_id]
        indexed_nodes = [node | {"leaf": node_id} for node_id, node in enumerate(nodes)]
        leaf_ids = np.array(
            [expected_tree_output(indexed_nodes, record) for record in records]
        )
        for leaf_id in set(leaf_ids):
            in_leaf = leaf_ids == leaf_id
            step = -(p - (train_pdf.class_id == class_id))[in_leaf].sum() / (
                (2 * p * (1 - p))[in_leaf].sum() + 1
            )
            assert nodes[leaf_id]["leaf"] == pytest.approx(
                settings.learning_rate * step, abs=1e-5
            )
            assert nodes[leaf_id]["cover"] == in_leaf.sum()
            margins[in_leaf, class_id] += nodes[leaf_id]["leaf"]
        assert nodes[0]["cover"] == len(train_pdf)


def make_random_entries(count: int) -> HistogramEntries:
    """Generate histogram entries skewed across five nodes, with most in the first and very few in the last."""
    rng = np.random.default_rng(1)
    nodes = rng.choice(5, count, p=[0.6, 0.25, 0.1, 0.04, 0.01])
    grad_hess = (rng.integers(-3, 4, count) + 1j * rng.integers(0, 9, count)).astype(
        np.complex64
    )
    return HistogramEntries(
        rng.integers(0, BINS, (count, 6), np.uint8), np.arange(count), nodes, grad_hess
    )


def test_task_emits_at_most_one_histogram_per_node():
    accumulator = GradientAccumulator()
    accumulator.add(make_random_entries(30_000))
    partials = accumulator.divided([range(node, node + 1) for node in range(5)])
    assert [list(partial.summed) for partial in partials] == [[0], [1], [2], [3], []]
    *large_node_pending, small_node_pending = (
        len(partial.loose[0].bins) for partial in partials
    )
    assert (
        not any(large_node_pending)
        and 0 < small_node_pending <= histograms.ROWS_PER_HISTOGRAM
    )


@pytest.mark.parametrize("pending", [histograms.MAX_PENDING_ENTRIES, 100])
def test_best_split_from_merged_histograms_maximizes_gain(monkeypatch, pending):
    monkeypatch.setattr(histograms, "MAX_PENDING_ENTRIES", pending)
    entries = make_random_entries(4000)
    ranges = [range(2), range(2, 2), range(2, 5)]
    bins = entries.bins.T
    nodes = entries.nodes
    gradients = entries.amounts.real
    hessians = entries.amounts.imag
    reducers = [GradientAccumulator() for _ in ranges]
    for task_indices in np.array_split(np.arange(4000), 3):
        accumulator = GradientAccumulator()
        for block_indices in np.array_split(task_indices, 4):
            accumulator.add(entries.select(block_indices).trimmed())
        for reducer, partial in zip(reducers, accumulator.divided(ranges)):
            reducer.merge(partial)
    feature_mask = np.random.default_rng(2).random((5, 6)) < 0.7
    rules = SplitRules(feature_mask, unit=0.5, min_child_weight=10)
    splits = np.concatenate(
        [
            reducer.best_splits(node_range, rules)
            for reducer, node_range in zip(reducers, ranges)
        ]
    )

    def compute_gain(node: int, column: int, threshold: int) -> float:
        child_masks = [
            (nodes == node) & mask
            for mask in (bins[column] <= threshold, bins[column] > threshold)
        ]
        grad = np.array([0.5 * gradients[mask].sum() for mask in child_masks])
        hess = np.array(
            [
                0.5 * hessians[mask].sum() / histograms.HESSIAN_STEPS
                for mask in child_masks
            ]
        )
        is_valid = feature_mask[node, column] and hess.min() >= 10
        return (
            (grad**2 / (hess + 1)).sum() - grad.sum() ** 2 / (hess.sum() + 1)
            if is_valid
            else -np.inf
        )

    for node in range(5):
        best_gain = max(
            compute_gain(node, column, threshold)
            for column in range(6)
            for threshold in range(BINS)
        )
        assert compute_gain(
            node, splits["column"][node], splits["cut"][node]
        ) == pytest.approx(best_gain)
        assert splits["gain"][node] == pytest.approx(best_gain, rel=1e-4)


def test_hyperparameters_constrain_tree_growth(rows, fitted):
    overrides = [
        {"max_depth": 1},
        {"gamma": 1e6},
        {"min_child_weight": 1e6},
        {"colsample_bytree": 0.2},
    ]
    fits = [Fit(replace(SETTINGS, **override)) for override in overrides]
    stumps, high_gamma, high_min_weight, subsampled = (
        result.model for result in Booster(rows, FEATURES, 3).train(fits)
    )
    assert [
        model.depth() for model in (fitted.model, stumps, high_gamma, high_min_weight)
    ] == [3, 1, 0, 0]
    assert len(fitted.model.roots) == 3 * SETTINGS.n_estimators
    is_split = subsampled.feature != LEAF
    assert (
        pd.Series(subsampled.feature[is_split])
        .groupby(subsampled.tree_of_node[is_split])
        .nunique()
        .max()
        == 1
    )


def test_early_stopping_keeps_earliest_best_model(rows):
    [result] = Booster(rows, FEATURES, 3).train(
        [Fit(replace(SETTINGS, n_estimators=200), patience=5)]
    )
    assert result.kept_rounds == np.argmin(result.validation_errors) + 1
    assert len(result.validation_errors) == result.kept_rounds + 5
    assert result.model.tree_round.max() + 1 == result.kept_rounds


def test_model_round_trip_preserves_scores(spark, rows, fitted):
    reloaded = TreeEnsemble.from_table(fitted.model.to_table(spark).repartition(3))
    assert sorted(reloaded.score(rows).select("row_id", "y_proba").collect()) == sorted(
        fitted.model.score(rows).select("row_id", "y_proba").collect()
    )
    with pytest.raises(SchemaError, match="gap is missing"):
        reloaded.score(rows.drop("gap"))


def test_trains_on_single_class_and_single_row(rows):
    single_row_df = (
        rows.where("class_id = 0 AND split = 'train'").orderBy("row_id").limit(1)
    )
    [result] = Booster(single_row_df, FEATURES, 1).train([Fit(SETTINGS, patience=2)])
    assert result.model.score(single_row_df).first().y_proba == [1.0]


def test_rejects_empty_training_split_and_invalid_settings(rows):
    with pytest.raises(ValueError, match="no labeled rows"):
        Booster(rows, FEATURES, 3).train([Fit(SETTINGS, train=("elsewhere",))])
    with pytest.raises(ValueError, match="shares"):
        BoostSettings(subsample=0)
