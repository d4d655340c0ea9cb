"""Tests for jobs that compare a model or decision rule variant against the baseline on holdout data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from aislekit.jobs import get_reference_sql
from aislekit.models import maps
from aislekit.models.boosting import BoostSettings
from aislekit.models.maps import map_points
from aislekit.models.store import ModelStore
from aislekit.plans import decisions
from aislekit.plans.evaluation import best_class_thresholds
from aislekit.plans.features import map_feature_space
from aislekit.schemas import VECTOR_FEATURES
from aislekit.sources.tables import create_local_dataframe, read_table
from tests.odd_rows import START
from tests.support import load, read_json, run_sql

FAST_SETTINGS = BoostSettings(
    n_estimators=12, max_depth=4, learning_rate=0.4, min_child_weight=1
)


def held_out_accuracy(results: pd.DataFrame, prediction_col: str) -> float:
    return (results[prediction_col] == results.category)[results.split == "test"].mean()


def majority_class_accuracy(results: pd.DataFrame) -> float:
    return results.category.value_counts(normalize=True).max()


def test_predicts_most_probable_class_meeting_its_threshold(spark, any_dir, tmp_path):
    results = (
        decisions.score_with_class_thresholds(spark, any_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_id")
    )
    model = ModelStore(spark, any_dir).latest()
    scored_df = (
        model.trees.score(read_table(spark, any_dir, "feature_rows"))
        .orderBy("row_id")
        .select("y_proba")
    )
    probabilities = np.stack(scored_df.toPandas().y_proba)
    best_thresholds = run_sql(
        get_reference_sql(best_class_thresholds), any_dir
    ).to_pandas()
    model_thresholds = (
        best_thresholds[best_thresholds.model_id == model.model_id]
        .set_index("class_id")
        .threshold
    )
    thresholds = np.array(
        [
            model_thresholds.get(class_id, 0.5)
            for class_id in range(probabilities.shape[1])
        ]
    )

    meets_threshold = probabilities >= thresholds
    expected = (probabilities + meets_threshold).argmax(axis=1)
    np.testing.assert_array_equal(
        results[["y_pred", "passing_count"]].T, [expected, meets_threshold.sum(axis=1)]
    )
    np.testing.assert_array_equal(results.threshold, thresholds[expected])
    np.testing.assert_array_equal(
        results.confidence, probabilities[np.arange(len(expected)), expected]
    )
    assert read_json(tmp_path / "thresholds.json") == {
        "model_id": model.model_id,
        "thresholds": thresholds.tolist(),
    }
    scores = (
        load(tmp_path, "category_scores")
        .to_pandas()
        .query("answer == 'predicted' and support > 0")
    )
    recalls = (results.predicted == results.category).groupby(results.category).mean()
    assert scores.set_index("category").recall.to_dict() == pytest.approx(
        recalls.to_dict()
    )


def test_routing_uses_threshold_with_best_validation_accuracy(spark, any_dir, tmp_path):
    results = decisions.route_by_confidence(spark, any_dir, str(tmp_path)).toPandas()
    departments = load(any_dir, "taxonomy").to_pandas().set_index("category").department

    def predict(threshold: float) -> pd.Series:
        use_specialist = results.specialist_predicted.notna() & (
            results.general_confidence < threshold
        )
        return results.specialist_predicted.where(
            use_specialist, results.general_predicted
        )

    correct_counts = [
        (predict(tenths / 10) == results.category)[results.split == "validation"].sum()
        for tenths in range(11)
    ]
    assert set(results.cut_off) == {
        np.argmax(correct_counts) / 10
    } and results.predicted.equals(predict(results.cut_off[0]))
    assert sorted(results.row_id) == sorted(
        load(any_dir, "feature_rows")["row_id"].to_pylist()
    )
    assert results.department.equals(
        results.general_predicted.map(departments).fillna("Other")
    )
    specialist_rows = results.dropna(subset="specialist_predicted")
    assert specialist_rows.department.equals(
        specialist_rows.specialist_predicted.map(departments).fillna("Other")
    )
    assert len(load(tmp_path, "unlabeled_results")) == results.category.isna().sum()
    assert read_json(tmp_path / "report.json")["test_accuracy"] == held_out_accuracy(
        results, "predicted"
    )


def neighbours(points: np.ndarray) -> list[set[int]]:
    squared_norms = np.square(points).sum(axis=1)
    distances = (
        squared_norms
        + squared_norms[:, None]
        - 2 * points @ points.T
        + np.diag(np.full(len(points), np.inf))
    )
    return [set(row[:15]) for row in distances.argsort(kind="stable")]


def test_embedding_preserves_more_neighbours_than_pca(spark, data_dir):
    embedding = (
        map_feature_space(spark, data_dir)
        .toPandas()
        .sort_values("row_id")[["x", "y"]]
        .to_numpy()
    )
    points = (
        load(data_dir, "feature_rows")
        .sort_by("row_id")
        .to_pandas()[list(VECTOR_FEATURES)]
        .to_numpy(float)
    )
    centred = points - points.mean(axis=0)
    true_neighbours = neighbours(points)
    pca = centred @ np.linalg.svd(centred, full_matrices=False).Vh[:2].T
    overlap, pca_overlap = (
        sum(
            len(a & b) for a, b in zip(true_neighbours, neighbours(coords), strict=True)
        )
        for coords in (embedding, pca)
    )
    assert overlap > 1.5 * pca_overlap


@pytest.mark.parametrize(
    "points",
    [[], [[1.0, 2.0]], [[1.0, 2.0]] * 90 + [[1.5, 2.0], [70.0, 0.0], [71.0, 0.0]]],
)
def test_embedding_is_finite_for_empty_single_and_duplicate_inputs(spark, points):
    points_df = create_local_dataframe(
        spark, enumerate(points), "row_id long, point array<float>"
    )
    embedding = map_points(points_df, "row_id", rows_per_sheet=20).collect()
    assert len(embedding) == len(points) and np.isfinite(embedding).all()


def compute_map_coordinates(
    spark, points: np.ndarray, rows_per_sheet: int
) -> np.ndarray:
    points_df = create_local_dataframe(
        spark, enumerate(points.tolist()), "row_id long, point array<float>"
    )
    return np.array(sorted(map_points(points_df, "row_id", rows_per_sheet).collect()))[
        :, 1:
    ]


def test_partitioned_dense_region_preserves_neighbours_and_colocates_duplicates(spark):
    rng = np.random.default_rng(0)
    dense_points = rng.random((560, 2)) @ rng.normal(size=(2, 8))
    points = np.vstack(
        [dense_points, np.full((1, 8), 500), np.repeat(dense_points[:1], 30, axis=0)]
    )
    embedding = compute_map_coordinates(spark, points, rows_per_sheet=70)
    assert (
        np.mean(
            [
                len(a & b) / 15
                for a, b in zip(neighbours(points), neighbours(embedding), strict=True)
            ]
        )
        > 0.65
    )
    assert (embedding[-30:] == embedding[0]).all() and len(
        np.unique(embedding, axis=0)
    ) == 561


def test_initial_region_count_is_bounded_for_large_inputs(spark):
    points = np.random.default_rng(0).random((30_000, 2)).tolist()
    assignments_df, regions_df = maps._build_initial_regions(
        create_local_dataframe(
            spark, enumerate(points), "_digest long, point array<float>"
        )
    )
    assert regions_df.count() <= 40 and assignments_df.count() == len(points)
