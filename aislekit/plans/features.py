"""Jobs for feature engineering, scaling and dimensionality reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislekit.features.dense import PrincipalComponents, StandardizationStats
from aislekit.features.text_components import HashedTerms
from aislekit.features.transform import FeatureTransform, TextEncoder
from aislekit.features.vectors import StoredVectors, with_stored_vectors
from aislekit.models.maps import map_points
from aislekit.operators.columns import as_array, numbered_columns
from aislekit.schemas import FEATURES, PRICE_FEATURE, VECTOR_FEATURES, VECTOR_GROUPS
from aislekit.session import resolve_output_folder
from aislekit.sources.tables import (
    read_repartitioned,
    read_table,
    read_tables,
    write_table,
)


def engineer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: TextEncoder = HashedTerms(),
) -> DataFrame:
    """Build 201 features from the catalog: price, plus 50 components each for attributes and three text fields.

    Writes them as named columns to ``engineered`` and saves the fitted transform for new products.
    The returned DataFrame has one array column per group of 50.
    """
    products = read_repartitioned(spark, data_dir, "products")
    return _build_features(
        products, encoder, resolve_output_folder(spark, output_dir, "features")
    )


def engineer_from_text_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the same 201 features for products with externally computed embeddings in ``text_vectors``.

    This lets a large language model encode the text once, outside this job, on suitable hardware.
    """
    products = with_stored_vectors(
        *read_tables(spark, data_dir, "products", "text_vectors")
    )
    return _build_features(
        products, StoredVectors(), resolve_output_folder(spark, output_dir, "features")
    )


def _build_features(
    products: DataFrame, encoder: TextEncoder, folder: str
) -> DataFrame:
    passthrough_columns = ["product_id", "category"]
    transform, engineered = FeatureTransform.fit_and_write(
        products, passthrough_columns, folder, "engineered", encoder
    )
    transform.save(products.sparkSession, f"{folder}/transform")
    array_columns = [
        as_array(numbered_columns(engineered, group)).alias(group)
        for group in VECTOR_GROUPS
    ]
    return engineered.select(*passthrough_columns, PRICE_FEATURE, *array_columns)


def scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save means and standard deviations on the labeled rows, and standardize every row into a vector."""
    feature_rows = read_table(spark, data_dir, "feature_rows")
    scaler = StandardizationStats.fit(
        feature_rows.filter(col("category").isNotNull()), FEATURES
    )
    scaler.save(spark, resolve_output_folder(spark, output_dir, "scaling"))
    price_missing = col(PRICE_FEATURE).isNull()
    return feature_rows.select(
        "row_id",
        scaler.column(spark).alias("scaled"),
        price_missing.alias("price_missing"),
    )


def reduce_joint_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Jointly reduce the four feature groups to 50 principal components to remove redundancy between them.

    The components are fitted on the labeled rows, saved, and applied to all rows.
    """
    feature_rows = read_table(spark, data_dir, "feature_rows")
    model = PrincipalComponents.fit(
        feature_rows.filter(col("category").isNotNull()), VECTOR_FEATURES
    )
    model.save(spark, resolve_output_folder(spark, output_dir, "joint-components"))
    return feature_rows.select(
        "row_id", model.column(spark, VECTOR_FEATURES).alias("components")
    )


def map_feature_space(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a neighbour-preserving embedding of all rows to visualize category overlap and where new rows fall."""
    feature_rows = read_repartitioned(spark, data_dir, "feature_rows")
    points = map_points(
        feature_rows.select(
            "row_id", "category", as_array(VECTOR_FEATURES).alias("point")
        ),
        "row_id",
    )
    return write_table(
        points, resolve_output_folder(spark, output_dir, "map"), "map_points"
    )
