"""Tests for the training jobs, evaluated on held-out data."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql.functions import substring

from aislekit.features.dense import StandardizationStats
from aislekit.models.boosting import BoostSettings
from aislekit.models.discriminant import ClassSummary
from aislekit.models.ensemble import softmax
from aislekit.models.hierarchy import TwoStageModel
from aislekit.models.stacking import StackedModel
from aislekit.plans import alternatives
from aislekit.schemas import FEATURES
from aislekit.sources.tables import read_table
from tests.support import assert_tables_equal, load, read_json

FAST_SETTINGS = BoostSettings(
    n_estimators=6, max_depth=2, learning_rate=0.3, min_child_weight=1
)


@pytest.fixture(scope="module")
def labeled(data_dir) -> pd.DataFrame:
    return load(data_dir, "feature_rows").to_pandas().dropna(subset="category")


@pytest.fixture(scope="module")
def useful(labeled) -> float:
    """Return the accuracy threshold: three times the majority-class baseline."""
    return 3 * labeled.category.value_counts(normalize=True).max()


def standardize_features(pdf: pd.DataFrame) -> pd.DataFrame:
    values = pdf[list(FEATURES)].astype(float)
    return ((values - values.mean()) / values.std().where(values.nunique() > 1)).fillna(
        0
    )


def check_split_and_get_accuracy(
    predictions: pd.DataFrame, labeled: pd.DataFrame
) -> float:
    """Check that each labeled row appears once and the split is stratified, then return the test accuracy."""
    assert sorted(zip(predictions.row_id, predictions.category)) == sorted(
        zip(labeled.row_id, labeled.category)
    )
    counts = pd.crosstab(predictions.category, predictions.split)[
        ["train", "validation", "test"]
    ]
    assert (
        np.abs(counts - np.outer(counts.sum(axis=1), [0.6, 0.2, 0.2])).to_numpy().max()
        < 2
    )
    assert set(predictions.predicted) <= set(
        predictions.category[predictions.split == "train"]
    )
    assert predictions.confidence.between(0, 1, inclusive="right").all()
    return (predictions.predicted == predictions.category)[
        predictions.split == "test"
    ].mean()


def test_multimodal_network_learns_from_stored_text_vectors(spark, data_dir, tmp_path):
    predictions_pdf = alternatives.train_multimodal_network(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    products = load(data_dir, "products").to_pandas().dropna(subset="category")
    products_with_vectors = products[
        products.product_id.isin(
            load(data_dir, "text_vectors")["product_id"].to_pylist()
        )
    ]
    accuracy = check_split_and_get_accuracy(
        *(
            pdf.rename(columns={"product_id": "row_id"})
            for pdf in (predictions_pdf, products_with_vectors)
        )
    )
    baseline_accuracy = products_with_vectors.category.value_counts(
        normalize=True
    ).max()
    assert (
        read_json(tmp_path / "report.json")["test_accuracy"]
        == accuracy
        > 3 * baseline_accuracy
    )


def test_class_summary_matches_pandas_reference(spark, any_dir):
    train_df = (
        read_table(spark, any_dir, "feature_rows")
        .dropna(subset="category")
        .repartition(3)
    )
    summary = ClassSummary.of(
        train_df,
        StandardizationStats.fit(train_df, FEATURES),
        substring("category", 1, 1),
    )
    train_pdf = train_df.toPandas()
    scaled = standardize_features(train_pdf)
    means = scaled.groupby(train_pdf.category).mean()
    assert summary.classes == [(name[:1], name) for name in means.index]
    np.testing.assert_allclose(summary.means, means, atol=1e-9)
    for group, residuals in (scaled - means.loc[train_pdf.category].to_numpy()).groupby(
        train_pdf.category.str[:1]
    ):
        np.testing.assert_allclose(
            summary.scatter[group], residuals.T @ residuals, atol=1e-8
        )


def test_random_forest_writes_importances_for_all_features(
    spark, data_dir, labeled, useful, tmp_path
):
    predictions_df = alternatives.train_random_forest(spark, data_dir, str(tmp_path))
    assert check_split_and_get_accuracy(predictions_df.toPandas(), labeled) > useful
    importances = load(tmp_path, "feature_importance").to_pandas()
    assert sorted(importances.feature_name) == sorted(FEATURES)
    assert (
        importances.importance.is_monotonic_decreasing
        and importances.importance.sum() == pytest.approx(1)
    )
    assert RandomForestClassificationModel.load(f"{tmp_path}/model").numFeatures == len(
        FEATURES
    )


def test_l1_logistic_regression_minimizes_objective(spark, any_dir):
    train_pdf = load(any_dir, "feature_rows").to_pandas().dropna(subset="category")
    x = standardize_features(train_pdf).assign(intercept=1).to_numpy()
    y = pd.get_dummies(train_pdf.category).to_numpy()
    penalty = np.append(np.full(len(FEATURES), 0.01), 0)[:, None]

    def objective(weights: np.ndarray) -> float:
        return (
            -np.log(softmax(x @ weights)[y]).mean() + (penalty * np.abs(weights)).sum()
        )

    step_size = 2 * len(x) / np.linalg.norm(x, 2) ** 2
    reference_weights = np.zeros((x.shape[1], y.shape[1]))
    extrapolated = reference_weights
    for iteration in range(1500):
        updated = extrapolated - step_size * x.T @ (
            softmax(x @ extrapolated) - y
        ) / len(x)
        thresholded = updated - updated.clip(-step_size * penalty, step_size * penalty)
        reference_weights, extrapolated = thresholded, thresholded + (
            thresholded - reference_weights
        ) * iteration / (iteration + 3)

    coefficients = alternatives.train_l1_logistic(spark, any_dir).toPandas()
    weights = coefficients.pivot(
        index="feature_name", columns="category", values="coefficient"
    ).loc[[*FEATURES, "intercept"]]
    assert objective(weights.to_numpy()) < 1.002 * objective(reference_weights)
    assert coefficients.selected.equals(
        (coefficients.coefficient != 0) & (coefficients.feature_name != "intercept")
    )
    assert 0 < coefficients.selected.mean() < 0.3


def test_predicted_category_belongs_to_predicted_department(
    spark, data_dir, labeled, useful, tmp_path
):
    predictions_df = alternatives.hierarchical_classifier(
        spark, data_dir, str(tmp_path)
    )
    predictions_pdf = predictions_df.toPandas()
    departments = (
        load(data_dir, "taxonomy").to_pandas().set_index("category").department
    )
    assert (
        predictions_pdf.category.map(departments)
        .fillna("Other")
        .equals(predictions_pdf.department)
    )
    assert (
        predictions_pdf.predicted.map(departments)
        .fillna("Other")
        .equals(predictions_pdf.predicted_department)
    )
    report = read_json(tmp_path / "report.json")
    assert (
        report["department_test_accuracy"]
        >= report["test_accuracy"]
        == check_split_and_get_accuracy(predictions_pdf, labeled)
        > useful
    )
    features_df = read_table(spark, data_dir, "feature_rows").dropna(subset="category")
    rescored_df = TwoStageModel.load(spark, str(tmp_path)).classify(features_df)
    assert_tables_equal(
        rescored_df.select("row_id", "predicted", "confidence"),
        predictions_df.select("row_id", "predicted", "confidence"),
    )


def test_stacked_ensemble_accuracy_is_comparable_to_base_models(
    spark, data_dir, labeled, useful, tmp_path
):
    predictions_df = alternatives.stacked_ensemble(spark, data_dir, str(tmp_path))
    report = read_json(tmp_path / "report.json")
    assert (
        report["test_accuracy"]
        == check_split_and_get_accuracy(predictions_df.toPandas(), labeled)
        > useful
    )
    assert (
        report["test_accuracy"]
        >= max(report["tree_test_accuracy"], report["neural_test_accuracy"]) - 0.05
    )
    features_df = read_table(spark, data_dir, "feature_rows").dropna(subset="category")
    assert_tables_equal(
        StackedModel.load(spark, str(tmp_path)).classify(features_df, ["row_id"]),
        predictions_df.drop("category", "split"),
    )


def test_feature_selection_halves_feature_set_at_each_step(
    spark, data_dir, useful, tmp_path
):
    steps = alternatives.select_features(spark, data_dir, str(tmp_path)).collect()
    assert [step.feature_count for step in steps] == [201, 100, 50, 25, 12, 6]
    assert all(len(set(step.feature_names)) == step.feature_count for step in steps)
    assert all(step.feature_names == sorted(step.feature_names) for step in steps)
    assert all(
        set(current.feature_names) < set(previous.feature_names)
        for previous, current in zip(steps, steps[1:])
    )
    steps_within_tolerance = [
        step
        for step in steps
        if step.validation_accuracy >= steps[0].validation_accuracy - 0.01
    ]
    assert [step for step in steps if step.chosen] == steps_within_tolerance[-1:]
    assert (
        read_json(tmp_path / "chosen_features.json")
        == steps_within_tolerance[-1].feature_names
    )
    assert min(steps[0].validation_accuracy, steps[3].validation_accuracy) > useful
