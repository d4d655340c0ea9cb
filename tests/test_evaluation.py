"""Tests for evaluation and drift job outputs not covered by the reference SQL."""

from __future__ import annotations

import json

import numpy as np
import pytest

from aislekit.jobs import get_reference_sql
from aislekit.plans import evaluation, monitoring
from aislekit.schemas import FEATURES
from aislekit.sources.tables import read_csv, read_table
from tests.odd_rows import LATEST_MODEL, make_edge_case_tables
from tests.support import assert_tables_equal, load, read_json, run_sql, write_tables

NAMED_PREDICTIONS_SQL = """
SELECT model_id, product_id, class_names[y_pred + 1] AS category, y_pred, y_test, y_proba
FROM holdout_predictions LEFT JOIN model_runs USING (model_id)
"""


def test_prediction_export_round_trip_is_lossless(spark, any_dir, tmp_path):
    evaluation.export_predictions(spark, any_dir, str(tmp_path))
    exported_df = evaluation.export_predictions(spark, any_dir, str(tmp_path))
    assert_tables_equal(
        exported_df, run_sql(NAMED_PREDICTIONS_SQL, any_dir), tolerance=0
    )
    for model_dir in tmp_path.iterdir():
        wide_df = read_table(spark, model_dir, "predictions")
        assert wide_df.columns[:5] == [
            "category",
            "product_id",
            "y_pred",
            "y_test",
            "y_proba_0",
        ]
        assert_tables_equal(
            read_csv(spark, f"{model_dir}/predictions.csv", wide_df.schema),
            wide_df,
            tolerance=0,
        )


def test_export_prevents_path_traversal_via_model_id(spark, tmp_path):
    model_ids = ["../..", "a/b", "", "100% *?", "_hidden"]
    rows = [
        {
            "product_id": 1,
            "model_id": model_id,
            "y_test": 0,
            "y_pred": 0,
            "y_proba": [1.0],
        }
        for model_id in model_ids
    ]
    input_dir = write_tables(tmp_path / "in", holdout_predictions=rows, model_runs=[])
    exported_df = evaluation.export_predictions(spark, input_dir, str(tmp_path / "out"))
    assert sorted(row.model_id for row in exported_df.collect()) == sorted(model_ids)
    assert len(list((tmp_path / "out").iterdir())) == len(model_ids)


def test_wide_confusion_matrix_has_true_classes_as_rows(spark, odd_dir, tmp_path):
    cells = evaluation.confusion_matrix(spark, odd_dir, str(tmp_path)).toPandas()
    for model_id, model_cells in cells.groupby("model_id"):
        wide_pdf = load(tmp_path / f"model-{model_id}", "confusion_matrix").to_pandas()
        expected = model_cells.pivot(
            index="true_id", columns="pred_id", values="row_count"
        )
        np.testing.assert_array_equal(wide_pdf.iloc[:, 2:], expected)


def test_metrics_history_retains_models_absent_from_later_runs(
    spark, odd_dir, tmp_path
):
    predictions = make_edge_case_tables()["holdout_predictions"]
    for is_latest in (False, True, True):
        rows = [
            row for row in predictions if (row["model_id"] == LATEST_MODEL) == is_latest
        ]
        run_dir = tmp_path / f"in-{len(list(tmp_path.iterdir()))}"
        input_dir = write_tables(run_dir, holdout_predictions=rows)
        history_df = evaluation.overall_metrics(spark, input_dir, str(tmp_path / "out"))
    assert_tables_equal(
        history_df, run_sql(get_reference_sql(evaluation.overall_metrics), odd_dir)
    )


def test_correlations_match_pandas(spark, any_dir):
    features_pdf = load(any_dir, "feature_rows").to_pandas()
    pairs = monitoring.correlation_shift(spark, any_dir).toPandas()
    assert len(pairs.drop_duplicates(["feature_a", "feature_b"])) == 20_100
    assert (pairs.feature_a < pairs.feature_b).all()
    feature_indices = [
        [FEATURES.index(name) for name in pairs[column]]
        for column in ("feature_a", "feature_b")
    ]
    for column, mask in (
        ("labeled_corr", features_pdf.category.notna()),
        ("unlabeled_corr", features_pdf.category.isna()),
    ):
        expected = (
            features_pdf.loc[mask, list(FEATURES)]
            .astype(float)
            .corr()
            .to_numpy()[*feature_indices]
        )
        assert pairs[column].to_numpy() == pytest.approx(
            expected, abs=1e-9, nan_ok=True
        )
    assert pairs.alert.equals((pairs.unlabeled_corr - pairs.labeled_corr).abs() > 0.2)


def test_drift_is_undefined_without_unlabeled_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        feature_rows=[
            row for row in make_edge_case_tables()["feature_rows"] if row["category"]
        ],
    )
    assert (
        monitoring.correlation_shift(spark, input_dir)
        .where("unlabeled_corr IS NOT NULL OR alert")
        .isEmpty()
    )
    assert_tables_equal(
        monitoring.feature_ks_drift(spark, input_dir),
        run_sql(get_reference_sql(monitoring.feature_ks_drift), input_dir),
    )
