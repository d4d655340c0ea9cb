"""Jobs that evaluate and compare all model versions on their holdout predictions."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, xxhash64

from aislekit.functions.names import class_name
from aislekit.operators import errors, metrics, registry
from aislekit.operators.columns import collapse_to_array, expand_array_columns
from aislekit.operators.labels import write_mapping
from aislekit.schemas import MAX_MODELS
from aislekit.session import resolve_output_folder, run_concurrently
from aislekit.sources.keyed import KeyedTable
from aislekit.sources.tables import collect_bounded, read_table, write_csv, write_table


def overall_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert every model's nine overall metrics into ``metrics_history``, and return that history."""
    folder = resolve_output_folder(spark, output_dir, "metrics")
    history = KeyedTable(spark, f"{folder}/metrics_history", ["model_id", "metric"])
    history.upsert(metrics.compute_overall_metrics(_read_predictions(spark, data_dir)))
    return history.read()


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for every named class of every model."""
    return metrics.compute_per_class_metrics(
        _read_predictions(spark, data_dir), _read_model_runs(spark, data_dir)
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows per true and predicted class, and write each model's confusion matrix in wide format."""
    folder = resolve_output_folder(spark, output_dir, "confusion")
    confusion_counts = metrics.confusion(
        _read_predictions(spark, data_dir), _read_model_runs(spark, data_dir)
    )
    cells = write_table(confusion_counts, folder, "confusion_cells")

    def write_matrix(model_df: DataFrame, model_folder: str) -> DataFrame:
        return write_table(
            metrics.pivot_confusion_matrix(model_df), model_folder, "confusion_matrix"
        )

    _write_per_model(cells, folder, write_matrix)
    return cells


def top_bottom_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's five best and five worst classes by F1."""
    return metrics.select_top_bottom_classes(per_class_metrics(spark, data_dir))


def top_confusion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's ten most frequently confused class pairs."""
    return metrics.get_top_confusions(
        _read_predictions(spark, data_dir), _read_model_runs(spark, data_dir)
    )


def f1_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize F1 by support bucket to show how many examples a category needs."""
    return metrics.f1_by_support_bucket(_read_predictions(spark, data_dir))


def best_class_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each class's F1, searching all observed probabilities."""
    return metrics.find_best_thresholds(_read_predictions(spark, data_dir))


def accuracy_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the predictions that each confidence threshold would accept or route to specialists."""
    return metrics.evaluate_confidence_thresholds(_read_predictions(spark, data_dir))


def confident_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a review queue of misclassifications with at least 90% confidence; many are label errors."""
    products = read_table(spark, data_dir, "products")
    queue = errors.review_queue(
        _read_predictions(spark, data_dir), _read_model_runs(spark, data_dir), products
    )
    return write_table(
        queue, resolve_output_folder(spark, output_dir, "errors"), "review_queue"
    )


def error_rate_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product attributes associated with higher error rates for each model."""
    return errors.attribute_error_rates(
        _read_predictions(spark, data_dir), read_table(spark, data_dir, "products")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use McNemar's test to check whether each model significantly outperforms the previous one on shared products."""
    return metrics.run_mcnemar_test(_read_predictions(spark, data_dir))


def class_metric_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the categories whose F1 fell by more than 0.05 from one model to the next."""
    return metrics.f1_changes(
        _read_predictions(spark, data_dir), _read_model_runs(spark, data_dir)
    )


def export_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each model's predictions as Parquet and CSV, with the category first and a column per class.

    Returns the rows read back from the CSV files.
    """
    named_predictions = metrics.with_class_names(
        _read_predictions(spark, data_dir), _read_model_runs(spark, data_dir)
    )
    predictions = named_predictions.select(
        "model_id",
        class_name("y_pred").alias("category"),
        "product_id",
        "y_pred",
        "y_test",
        "y_proba",
    )

    def export_model_predictions(model_df: DataFrame, folder: str) -> DataFrame:
        model_id, class_count = model_df.select("model_id", size("y_proba")).first()
        wide_df = write_table(
            expand_array_columns(model_df.drop("model_id"), {"y_proba": class_count}),
            folder,
            "predictions",
        )
        return collapse_to_array(
            write_csv(wide_df, folder, "predictions"), "y_proba"
        ).withColumn("model_id", lit(model_id))

    exported_dfs = _write_per_model(
        predictions,
        resolve_output_folder(spark, output_dir, "export"),
        export_model_predictions,
    )
    combined_df = reduce(DataFrame.unionByName, exported_dfs, predictions.limit(0))
    return combined_df.select(
        "model_id", "product_id", "category", "y_pred", "y_test", "y_proba"
    )


def register_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the training runs into ``model_registry``, export their class mappings and flag the latest model.

    The stored table also includes each run's search space. ``is_latest`` is computed at read time,
    so backfilling an old run cannot leave two models flagged as latest.
    """
    folder = resolve_output_folder(spark, output_dir, "registry")
    runs = _read_model_runs(spark, data_dir)
    table = KeyedTable(spark, f"{folder}/model_registry", ["model_id"])
    table.upsert(registry.registry_rows(runs))
    mappings = collect_bounded(
        runs.select("class_names", "model_id").dropna(), MAX_MODELS, "models"
    )
    run_concurrently(
        spark,
        *[
            partial(write_mapping, spark, class_names, _model_folder(folder, model_id))
            for class_names, model_id in mappings
        ],
    )
    return registry.with_latest_flag(table.read()).select(
        "model_id",
        "training_date",
        "is_latest",
        "class_count",
        "readable",
        "best_cv_score",
        *registry.HYPERPARAMETER_NAMES,
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")


def _read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def _model_folder(folder: str, model_id: str) -> str:
    """Return the model's output path. IDs come from the data, so they are URL-encoded to prevent path traversal."""
    return f"{folder}/model-{quote(model_id, safe='')}"


def _write_per_model(
    df: DataFrame, folder: str, write_fn: Callable[[DataFrame, str], DataFrame]
) -> list[DataFrame]:
    """Write each model's rows to a separate folder, since wide tables have a different schema per model.

    The rows are first staged in a single scan, partitioned by model, so each write reads only its own partition.
    """
    spark = df.sparkSession
    staging_path = resolve_output_folder(spark, None, "by-model")
    hashed_df = df.withColumn("model_hash", xxhash64("model_id"))
    hashed_df.write.partitionBy("model_hash").parquet(staging_path)
    partitioned_df = spark.read.schema(hashed_df.schema).parquet(staging_path)

    def write_model_partition(model_id: str, model_hash: int) -> DataFrame:
        model_df = partitioned_df.filter(
            (col("model_hash") == model_hash) & (col("model_id") == model_id)
        )
        return write_fn(model_df.drop("model_hash"), _model_folder(folder, model_id))

    model_keys = collect_bounded(
        partitioned_df.select("model_id", "model_hash").distinct(), MAX_MODELS, "models"
    )
    return run_concurrently(
        spark, *[partial(write_model_partition, *model_key) for model_key in model_keys]
    )
