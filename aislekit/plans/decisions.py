"""Jobs that tune the decision rules applied to the latest model's probabilities, without retraining it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count_if,
    get,
    lit,
    size,
    when,
    zip_with,
)

from aislekit.features.dense import StandardizationStats
from aislekit.functions.numbers import argmax
from aislekit.models.hierarchy import TwoStageModel, with_department
from aislekit.models.labeled import report_accuracy, with_predicted_label
from aislekit.models.store import ModelStore
from aislekit.operators import metrics
from aislekit.operators.labels import decode_label
from aislekit.operators.sampling import StratifiedDataset
from aislekit.schemas import FEATURES, MAX_CLASSES
from aislekit.session import reliable_checkpoint, resolve_output_folder
from aislekit.sources import files
from aislekit.sources.tables import (
    collect_bounded,
    read_repartitioned,
    read_table,
    write_table,
)

DEFAULT_THRESHOLD = 0.5
CONFIDENCE_THRESHOLDS = tuple(tenths / 10 for tenths in range(11))


def score_with_class_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify all rows using per-class probability thresholds, and report the effect on each category.

    Each threshold maximizes its class's F1 on the model's stored holdout predictions. The prediction is the
    most probable class that meets its threshold, falling back to the overall argmax if none does. This
    lets minority classes be predicted despite their consistently low probabilities.
    """
    folder = resolve_output_folder(spark, output_dir, "thresholds")
    store = ModelStore(spark, data_dir)
    model = store.latest()
    best_thresholds = metrics.find_best_thresholds(
        store.table("holdout_predictions", model.model_id)
    )
    threshold_by_class = dict(
        collect_bounded(
            best_thresholds.select("class_id", "threshold"), MAX_CLASSES, "classes"
        )
    )
    threshold_values = [
        threshold_by_class.get(class_id, DEFAULT_THRESHOLD)
        for class_id in range(model.trees.class_count)
    ]
    files.write_json(
        spark,
        f"{folder}/thresholds.json",
        {"model_id": model.model_id, "thresholds": threshold_values},
    )

    thresholds = lit(np.array(threshold_values))
    predicted_class = coalesce(argmax("passing"), "plain_pred")
    scored = model.trees.score(
        read_repartitioned(spark, data_dir, "feature_rows")
    ).withColumnRenamed("y_pred", "plain_pred")
    thresholded = scored.withColumn(
        "passing",
        zip_with("y_proba", thresholds, lambda p, threshold: when(p >= threshold, p)),
    )
    predictions = thresholded.select(
        "row_id",
        "category",
        "plain_pred",
        size(array_compact("passing")).alias("passing_count"),
        predicted_class.alias("y_pred"),
        decode_label(predicted_class, model.classes).alias("predicted"),
        get("y_proba", predicted_class).alias("confidence"),
        get(thresholds, predicted_class).alias("threshold"),
    )
    results = write_table(predictions, folder, "results")
    results_with_baseline = results.withColumn(
        "plain_predicted", decode_label("plain_pred", model.classes)
    )
    write_table(
        metrics.category_scores(
            results_with_baseline, ["plain_predicted", "predicted"]
        ),
        folder,
        "category_scores",
    )
    return results


def route_by_confidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route the latest model's low-confidence rows to a specialist model for the predicted department.

    Rows are routed below a confidence threshold, which is tuned for accuracy on the validation split.
    """
    folder = resolve_output_folder(spark, output_dir, "routing")
    general_model = ModelStore(spark, data_dir).latest()
    feature_rows = read_repartitioned(spark, data_dir, "feature_rows")
    taxonomy = read_table(spark, data_dir, "taxonomy")
    labeled = StratifiedDataset.of(feature_rows, "row_id").split()
    train = with_department(
        labeled.filter(col("split") == "train"), taxonomy, "category", "row_id"
    )
    specialist_prediction = lit(None).cast("string")
    if not train.isEmpty():
        specialists = TwoStageModel.fit(
            train, StandardizationStats.fit(train, FEATURES)
        )
        specialists.save(spark, f"{folder}/specialists")
        specialist_prediction = specialists.specialist_choice(spark, "department")

    all_rows = labeled.union(
        feature_rows.filter(col("category").isNull()).withColumn(
            "split", lit("unlabeled")
        )
    )
    scored = with_predicted_label(
        general_model.trees.score(all_rows), general_model.classes, "general_predicted"
    )
    predictions = reliable_checkpoint(
        with_department(scored, taxonomy, "general_predicted", "row_id").select(
            "row_id",
            "category",
            "split",
            "general_predicted",
            col("confidence").alias("general_confidence"),
            "department",
            specialist_prediction.alias("specialist_predicted"),
        )
    )
    correct_counts = [
        count_if(_routed_prediction(threshold) == col("category"))
        for threshold in CONFIDENCE_THRESHOLDS
    ]
    threshold = CONFIDENCE_THRESHOLDS[
        np.argmax(
            list(
                predictions.filter(col("split") == "validation")
                .agg(*correct_counts)
                .first()
            )
        )
    ]
    routing_columns = {
        "cut_off": lit(threshold),
        "routed": _is_routed(threshold),
        "predicted": _routed_prediction(threshold),
    }
    results = write_table(
        predictions.withColumns(routing_columns), folder, "predictions"
    )

    write_table(
        results.filter(col("split") == "unlabeled"), folder, "unlabeled_results"
    )
    files.write_json(
        spark,
        f"{folder}/specialists/routing.json",
        {"cut_off": threshold, "model_id": general_model.model_id},
    )
    metric_conditions = {
        "routed_share": col("routed"),
        "general_test_accuracy": col("general_predicted").eqNullSafe(col("category")),
        "test_accuracy": col("predicted").eqNullSafe(col("category")),
    }
    report_accuracy(results, folder, metric_conditions)
    return results


def _is_routed(threshold: float) -> Column:
    return col("specialist_predicted").isNotNull() & (
        col("general_confidence") < threshold
    )


def _routed_prediction(threshold: float) -> Column:
    return when(_is_routed(threshold), col("specialist_predicted")).otherwise(
        col("general_predicted")
    )
