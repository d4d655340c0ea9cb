"""Tests for fitted features, validated against dense linear algebra and holdout accuracy."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from aislekit.features import vocabulary
from aislekit.features.dense import FieldSVD, PrincipalComponents, StandardizationStats
from aislekit.features.vocabulary import IdfWeights
from aislekit.jobs import get_reference_sql
from aislekit.plans import attributes, features, text
from aislekit.schemas import FEATURES, VECTOR_FEATURES, VECTOR_GROUPS
from aislekit.sources.tables import create_local_dataframe, read_table
from tests.support import as_table, assert_tables_equal, load, run_sql, write_tables


def build_presence_matrix(folder: str) -> pd.DataFrame:
    rows = [
        {
            "details_" + re.sub("[^a-z0-9]", "_", entry["key"].lower()): 1.0
            for entry in details or []
            if entry["value"] is not None
        }
        for details in load(folder, "products")["details"].to_pylist()
    ]
    return pd.DataFrame(rows).fillna(0).sort_index(axis=1)


def nearest_centroid_accuracy(vectors: np.ndarray, labels: np.ndarray) -> float:
    """Fit a nearest-centroid classifier on the even rows and return its accuracy on the odd rows."""
    centroids = pd.DataFrame(vectors[::2]).groupby(labels[::2]).mean()
    distances = np.square(vectors[1::2, None] - centroids.to_numpy()).sum(axis=2)
    return (centroids.index[distances.argmin(axis=1)] == labels[1::2]).mean()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("engineered")


@pytest.fixture(scope="module")
def result(spark, data_dir, folder):
    return features.engineer_features(spark, data_dir, str(folder))


class TestEngineeredFeatures:
    def test_each_feature_group_beats_majority_class_baseline(self, result, folder):
        assert load(folder, "engineered").column_names == [
            "product_id",
            "category",
            *FEATURES,
        ]
        pdf = result.toPandas().dropna(subset="category")
        baseline_accuracy = pdf.category.value_counts(normalize=True).max()
        for group in VECTOR_GROUPS:
            assert (
                nearest_centroid_accuracy(np.stack(pdf[group]), pdf.category.to_numpy())
                > 1.5 * baseline_accuracy
            )

    def test_log_price_is_min_max_scaled(self, result, data_dir):
        pdf = result.toPandas().merge(
            load(data_dir, "products").select(["product_id", "price"]).to_pandas()
        )
        log_prices = np.log(pdf.price.where((pdf.price > 0) & np.isfinite(pdf.price)))
        np.testing.assert_allclose(
            pdf.price_log_norm,
            (log_prices - log_prices.min()) / (log_prices.max() - log_prices.min()),
            atol=1e-7,
        )

    def test_features_are_independent_of_row_order(
        self, spark, result, data_dir, tmp_path
    ):
        reordered_dir = write_tables(
            tmp_path, products=load(data_dir, "products").to_pylist()[::-1]
        )
        refit_df = features.engineer_features(spark, reordered_dir)
        original_pdf, refit_pdf = (
            df.orderBy("product_id").toPandas() for df in (result, refit_df)
        )
        for group in VECTOR_GROUPS:
            np.testing.assert_allclose(
                np.stack(original_pdf[group]), np.stack(refit_pdf[group]), atol=1e-6
            )


def test_edge_case_features_are_finite_and_zero_beyond_matrix_rank(spark, odd_dir):
    titles = load(odd_dir, "products").select(["product_id", "title"]).to_pandas()
    pdf = features.engineer_features(spark, odd_dir).toPandas().merge(titles)
    assert len(pdf) == len(titles)
    for group in VECTOR_GROUPS:
        matrix = np.stack(pdf[group])
        assert matrix.shape[1] == 50 and np.isfinite(matrix).all()
        assert matrix[:, 0].any() and not matrix[:, 45:].any()
    assert (pdf.title_emb.map(tuple).groupby(pdf.title.fillna("")).nunique() == 1).all()


def test_all_null_catalog_produces_zero_vectors(spark, tmp_path):
    row = features.engineer_features(
        spark, write_tables(tmp_path, products=[{"product_id": 1}])
    ).first()
    assert row.price_log_norm is None
    assert all(row[group] == [0.0] * 50 for group in VECTOR_GROUPS)


def test_vocabulary_over_broadcast_limit_produces_same_vectors(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(vocabulary, "MAX_BROADCAST_CHARACTERS", 0)
    job = attributes.encode_attribute_presence
    assert_tables_equal(job(spark, odd_dir), run_sql(get_reference_sql(job), odd_dir))


def test_saved_idf_weights_apply_to_new_rows(spark, tmp_path):
    catalog_df = spark.createDataFrame(
        as_table("products", [{"title": "red toy"}, {"title": "toy"}, {}])
    )
    record = {"listing_id": 1, "title": "Red red unseen", "features": ["toy"]}
    listing_df = spark.createDataFrame(as_table("listings", [record]))
    [row] = (
        IdfWeights.fit(catalog_df, str(tmp_path))
        .weigh(listing_df, "listing_id")
        .collect()
    )
    assert row == (1, "title", "red", 2, pytest.approx(2 * np.log(4 / 2)))


def test_reduced_text_vectors_match_numpy_svd(spark, any_dir, tmp_path):
    reduced_df = text.reduce_text_vectors(spark, any_dir, str(tmp_path))
    pdf = reduced_df.toPandas().merge(
        load(any_dir, "text_vectors").to_pandas(), how="outer", validate="1:1"
    )
    assert pdf.reduced.isna().equals(pdf.embedding.isna())
    spectrum = (
        text.text_vector_spectrum(spark, any_dir).toPandas().sort_values("component")
    )
    assert set(spectrum.text_field) == set(pdf.dropna().text_field)
    for field, field_pdf in pdf.dropna().groupby("text_field"):
        matrix = np.stack(field_pdf.embedding).astype(float)
        u, singular_values, _ = np.linalg.svd(
            np.vstack([matrix, np.zeros((96, 96))]), full_matrices=False
        )
        np.testing.assert_allclose(
            np.abs(np.stack(field_pdf.reduced)),
            np.abs(u * singular_values)[: len(field_pdf), :50],
            atol=1e-6,
        )
        field_spectrum = spectrum[spectrum.text_field == field]
        np.testing.assert_allclose(
            field_spectrum.singular_value, singular_values, atol=1e-7
        )
        cumulative_energy_ratio = (
            np.cumsum(singular_values**2) / np.square(matrix).sum()
            if matrix.any()
            else np.nan
        )
        np.testing.assert_allclose(field_spectrum.kept_share, cumulative_energy_ratio)
        assert set(field_spectrum.vector_count) == {len(field_pdf)}

    reduced_col = FieldSVD.load(spark, str(tmp_path)).column(spark).alias("reduced")
    assert_tables_equal(
        read_table(spark, any_dir, "text_vectors").select(
            "product_id", "text_field", reduced_col
        ),
        reduced_df,
    )


def test_joint_pca_is_fitted_on_labeled_rows_only(spark, any_dir, tmp_path):
    pdf = features.reduce_joint_features(spark, any_dir, str(tmp_path)).toPandas()
    pdf = pdf.merge(
        load(any_dir, "feature_rows").to_pandas(), how="outer", validate="1:1"
    )
    matrix = pdf[list(VECTOR_FEATURES)].to_numpy(float)
    is_labeled = pdf.category.notna()
    centered = matrix - matrix[is_labeled].mean(axis=0)
    _, singular_values, components = np.linalg.svd(
        np.vstack([centered[is_labeled], np.zeros((50, 200))]), full_matrices=False
    )
    expected = (centered @ components.T * (singular_values > 1e-9))[:, :50]
    np.testing.assert_allclose(
        np.abs(np.stack(pdf.components)), np.abs(expected), atol=1e-7
    )
    np.testing.assert_allclose(
        PrincipalComponents.load(spark, str(tmp_path)).mean,
        matrix[is_labeled].mean(axis=0),
    )


def test_saved_standardization_stats_reproduce_scaled_vectors(spark, odd_dir, tmp_path):
    scaled_df = features.scale_features(spark, odd_dir, str(tmp_path)).drop(
        "price_missing"
    )
    scaled_col = (
        StandardizationStats.load(spark, str(tmp_path)).column(spark).alias("scaled")
    )
    assert_tables_equal(
        read_table(spark, odd_dir, "feature_rows").select("row_id", scaled_col),
        scaled_df,
        tolerance=0,
    )
