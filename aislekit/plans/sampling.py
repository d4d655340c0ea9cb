"""Jobs that encode labels and create reproducible splits, folds and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislekit.operators.joins import join_large_table
from aislekit.operators.labels import encode_labels, write_mapping
from aislekit.operators.sampling import (
    StratifiedDataset,
    category_counts,
    sample_per_group,
)
from aislekit.session import reliable_checkpoint, resolve_output_folder
from aislekit.sources.tables import read_table, table_path


def encode_category_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the categories from 0 in code point order, write the mapping and encode each product's label."""
    products = read_table(spark, data_dir, "products").select("product_id", "category")
    classes = list(category_counts(products))
    write_mapping(spark, classes, resolve_output_folder(spark, output_dir, "labels"))
    return encode_labels(products, classes)


def split_train_val_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split labeled products 60/20/20, stratified by category, and write them to ``splits``, partitioned by split."""
    path = table_path(resolve_output_folder(spark, output_dir, "splits"), "splits")
    splits_df = StratifiedDataset.of(
        read_table(spark, data_dir, "products"), "product_id"
    ).split()
    splits_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("split").parquet(path)
    return (
        spark.read.schema(splits_df.schema)
        .parquet(path)
        .select("product_id", "category", "split")
    )


def subsample_for_tuning(
    spark: SparkSession, data_dir: str, size: int = 5000
) -> DataFrame:
    """Sample exactly ``size`` labeled products, stratified by category, and split the sample 60/20/20."""
    return _read_labeled_products(spark, data_dir).subsample(size)


def assign_cv_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign labeled products to cross-validation folds that are balanced overall and within each category."""
    return _read_labeled_products(spark, data_dir).folds(folds)


def sample_rows_to_explain(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Randomly sample each model's holdout predictions and join product titles for manual review."""
    predictions = read_table(spark, data_dir, "holdout_predictions").drop("y_proba")
    sample_df = reliable_checkpoint(
        sample_per_group(predictions, "model_id", "product_id", size)
    )
    joined_df = join_large_table(
        sample_df,
        read_table(spark, data_dir, "products").select("product_id", "title"),
        "product_id",
    )
    return joined_df.select(
        "model_id", "draw_no", "product_id", "y_test", "y_pred", "title"
    )


def _read_labeled_products(spark: SparkSession, data_dir: str) -> StratifiedDataset:
    return StratifiedDataset.of(
        read_table(spark, data_dir, "products").select("product_id", "category"),
        "product_id",
    )
