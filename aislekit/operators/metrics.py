"""Classification metrics computed from test-set predictions.

``predictions`` has ``model_id``, ``y_test``, ``y_pred`` and ``y_proba``, and may hold any number of
models. ``runs`` has each model's ``class_names``. Predictions are aggregated to counts per class or
class pair before any shuffle; names and ranks are then added to those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from aislekit.functions.names import class_label, class_name
from aislekit.functions.numbers import CHI_SQUARE_CRITICAL, ratio_or_zero
from aislekit.operators.columns import quoted
from aislekit.operators.ordering import running_sums
from aislekit.schemas import MAX_CLASSES, MAX_MODELS
from aislekit.sources.tables import collect_bounded, create_local_dataframe

TOP_K = (3, 5)
LOW_F1_THRESHOLD = 0.3
F1_DROP_ALERT_THRESHOLD = 0.05


def is_correct() -> Column:
    """Return whether the predicted class matches the true class."""
    return col("y_pred") == col("y_test")


def with_class_names(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``class_names``, which is null for models missing from ``runs``."""
    return df.join(runs.select("model_id", "class_names"), "model_id", "left")


def class_scores(predictions: DataFrame, top_k: Sequence[int] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for every class present in the labels or predictions."""
    true_proba = col("y_proba")[col("y_test")]
    true_rank = size(
        F.filter(
            "y_proba",
            lambda p, i: (p > true_proba) | ((p == true_proba) & (i > col("y_test"))),
        )
    )
    hit_columns = [f"top{k}_hits" for k in top_k]
    cells = (
        predictions.withColumn("ahead", true_rank) if top_k else predictions
    ).groupBy("model_id", "y_test", "y_pred")
    counts = cells.agg(
        count("*").alias("n"),
        *[count_if(col("ahead") < k).alias(h) for k, h in zip(top_k, hit_columns)],
    )
    exploded = counts.withColumn(
        "class_id", explode(array_distinct(array("y_test", "y_pred")))
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    is_true = col("y_test") == col("class_id")
    is_predicted = col("y_pred") == col("class_id")
    class_counts = exploded.groupBy("model_id", "class_id").agg(
        sum_if("n", is_true).alias("support"),
        sum_if("n", is_predicted).alias("predicted"),
        sum_if("n", is_correct()).alias("correct"),
        *[sum_if(name, is_true).alias(name) for name in hit_columns],
    )
    return class_counts.withColumns(
        {
            "precision": ratio_or_zero("correct", "predicted"),
            "recall": ratio_or_zero("correct", "support"),
            "f1_score": 2 * col("correct") / (col("predicted") + col("support")),
        }
    )


def compute_overall_metrics(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, macro and weighted precision, recall and F1, and top-3 and top-5 accuracy per model."""
    scores = {"precision": "precision", "recall": "recall", "f1": "f1_score"}
    row_count = F.sum("support")
    metrics = {
        "accuracy": F.sum("correct") / row_count,
        **{f"{name}_macro": avg(score) for name, score in scores.items()},
        **{
            f"{name}_weighted": F.sum(col(score) * col("support")) / row_count
            for name, score in scores.items()
        },
        **{f"top{k}_accuracy": F.sum(f"top{k}_hits") / row_count for k in TOP_K},
    }
    metrics["recall_weighted"] = metrics["accuracy"]
    wide = (
        class_scores(predictions, TOP_K)
        .groupBy("model_id")
        .agg(*[v.alias(name) for name, v in metrics.items()])
    )
    return wide.unpivot("model_id", list(metrics), "metric", "value")


def compute_per_class_metrics(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute metrics for each named class. Per-class accuracy is defined as recall."""
    named = with_class_names(class_scores(predictions), runs).withColumn(
        "class_name", class_name("class_id")
    )
    metric_columns = [
        "precision",
        "recall",
        "f1_score",
        "support",
        col("recall").alias("accuracy"),
    ]
    return named.dropna(subset="class_name").select(
        "model_id", "class_id", "class_name", *metric_columns
    )


def category_scores(results: DataFrame, prediction_columns: Sequence[str]) -> DataFrame:
    """Score each column of predicted names (``answer``) per ``category``, ignoring unlabeled rows."""
    unpivoted = results.dropna(subset="category").unpivot(
        "category", list(prediction_columns), "model_id", "y_pred"
    )
    scores = class_scores(unpivoted.withColumnRenamed("category", "y_test")).dropna(
        subset="class_id"
    )
    metric_columns = ["precision", "recall", "f1_score", "support"]
    return scores.select("model_id", "class_id", *metric_columns).toDF(
        "answer", "category", *metric_columns
    )


def select_top_bottom_classes(class_metrics: DataFrame, limit: int = 5) -> DataFrame:
    """Select each model's highest- and lowest-F1 classes from :func:`compute_per_class_metrics` output."""
    exploded = class_metrics.withColumn("side", explode(lit(["top", "bottom"])))
    sort_key = when(col("side") == "top", -col("f1_score")).otherwise(col("f1_score"))
    rank = row_number().over(
        Window.partitionBy("model_id", "side").orderBy(sort_key, "class_id")
    )
    ranked = exploded.select(
        "model_id",
        "side",
        rank.alias("place"),
        "class_id",
        "class_name",
        "f1_score",
        "support",
    )
    return ranked.filter(col("place") <= limit)


def f1_by_support_bucket(predictions: DataFrame) -> DataFrame:
    """Aggregate F1 by class support, in power-of-two buckets."""
    bucket = expr("if(support = 0, 0L, shiftleft(1L, length(bin(support)) - 1))").alias(
        "support_from"
    )
    return (
        class_scores(predictions)
        .groupBy("model_id", bucket)
        .agg(
            count("*").cast("int").alias("class_count"),
            F.sum("support").alias("total_support"),
            avg("f1_score").alias("mean_f1"),
            F.min("f1_score").alias("min_f1"),
            count_if(col("f1_score") < LOW_F1_THRESHOLD)
            .cast("int")
            .alias("weak_classes"),
        )
    )


def _count_confusion_cells(predictions: DataFrame) -> DataFrame:
    cells = predictions.groupBy(
        "model_id", col("y_test").alias("true_id"), col("y_pred").alias("pred_id")
    )
    return cells.agg(count("*").alias("row_count"))


def _with_class_pair_names(cells: DataFrame, runs: DataFrame) -> DataFrame:
    names = {"true_name": class_label("true_id"), "pred_name": class_label("pred_id")}
    return with_class_names(cells, runs).withColumns(names)


def confusion(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model's confusion matrix in long format, including zero-count cells."""
    counts = _count_confusion_cells(predictions)
    classes = array_union(collect_set("true_id"), collect_set("pred_id"))
    grid = (
        counts.filter("row_count > 0")
        .groupBy("model_id")
        .agg(classes.alias("classes"))
        .withColumn("true_id", explode("classes"))
        .withColumn("pred_id", explode("classes"))
    )
    cells = grid.join(counts, ["model_id", "true_id", "pred_id"], "left").fillna(
        0, ["row_count"]
    )
    return _with_class_pair_names(cells, runs).select(
        "model_id", "true_id", "pred_id", "true_name", "pred_name", "row_count"
    )


def pivot_confusion_matrix(cells: DataFrame) -> DataFrame:
    """Pivot one model's :func:`confusion` output to a row per true class and a column per predicted class."""
    names = dict(
        sorted(
            collect_bounded(
                cells.select("pred_id", "pred_name").distinct(), MAX_CLASSES, "classes"
            )
        )
    )
    counts = map_from_entries(collect_list(struct("pred_id", "row_count")))
    matrix = (
        cells.groupBy("true_id", "true_name")
        .agg(counts.alias("counts"))
        .orderBy("true_id")
    )
    # Column names are case-insensitive, but category names may differ only by case.
    used_names = {"true_id", "true_name", ""}
    columns = []
    for class_id, name in names.items():
        alias = f"{name} ({class_id})" if name.lower() in used_names else name
        used_names.add(alias.lower())
        columns.append(f"counts[{class_id}] AS {quoted(alias)}")
    return matrix.selectExpr("true_id", "true_name", *columns)


def get_top_confusions(
    predictions: DataFrame, runs: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each model's most frequent misclassifications, with the count in the reverse direction."""
    pair_window = Window.partitionBy(
        "model_id", least("true_id", "pred_id"), greatest("true_id", "pred_id")
    )
    cell_metrics = {
        "share_of_true": col("row_count")
        / F.sum("row_count").over(Window.partitionBy("model_id", "true_id")),
        "reverse_count": F.sum("row_count").over(pair_window) - col("row_count"),
    }
    cells = (
        _count_confusion_cells(predictions)
        .repartition("model_id")
        .withColumns(cell_metrics)
    )
    rank = row_number().over(
        Window.partitionBy("model_id").orderBy(desc("row_count"), "true_id", "pred_id")
    )
    top_errors = (
        cells.filter("true_id != pred_id")
        .withColumn("place", rank)
        .filter(col("place") <= limit)
    )
    return _with_class_pair_names(top_errors, runs).select(
        "model_id",
        "place",
        "true_name",
        "pred_name",
        col("row_count").alias("error_count"),
        *cell_metrics,
    )


def find_best_thresholds(predictions: DataFrame) -> DataFrame:
    """Find the probability threshold that maximizes one-vs-rest F1 for each true class."""
    scores = predictions.select(
        "model_id", "y_test", posexplode("y_proba").alias("class_id", "threshold")
    )
    threshold_counts = scores.groupBy("model_id", "class_id", "threshold").agg(
        count("*").alias("positives"),
        count_if(col("y_test") == col("class_id")).alias("hits"),
    )
    curve = running_sums(
        threshold_counts,
        ["model_id", "class_id"],
        [desc("threshold")],
        ["positives", "hits"],
    )
    true_positives = col("hits_through")
    positives = col("positives_through")
    support = col("hits_total")
    point = struct(
        (2 * true_positives / (positives + support)).alias("f1_score"),
        "threshold",
        (true_positives / positives).alias("precision"),
        (true_positives / support).alias("recall"),
        support.alias("support"),
    )
    # Lowering the threshold without adding a true positive cannot improve F1, so skip those thresholds.
    best = (
        curve.filter("hits > 0")
        .groupBy("model_id", "class_id")
        .agg(F.max(point).alias("best"))
    )
    metric_columns = ("threshold", "precision", "recall", "f1_score", "support")
    return best.select(
        "model_id", "class_id", *[f"best.{name}" for name in metric_columns]
    )


def evaluate_confidence_thresholds(
    predictions: DataFrame, percents: Sequence[int] = range(0, 100, 10)
) -> DataFrame:
    """Compute coverage and the accuracy of accepted and rejected predictions at each confidence threshold."""
    thresholds = lit(sorted(percents))
    num_passed = size(
        F.filter(
            thresholds, lambda percent: col("y_proba")[col("y_pred")] >= percent / 100
        )
    )
    counts = predictions.groupBy("model_id", num_passed.alias("passed")).agg(
        count("*").alias("n"), count_if(is_correct()).alias("right")
    )
    accepted = (col("passed") > col("place")).cast("int")
    accepted_rows = F.sum(accepted * col("n"))
    routed_rows = F.sum((1 - accepted) * col("n"))
    return (
        counts.select("*", posexplode(thresholds).alias("place", "min_percent"))
        .groupBy("model_id", "min_percent")
        .agg(
            accepted_rows.alias("accepted_rows"),
            (accepted_rows / F.sum("n")).alias("coverage"),
            try_divide(F.sum(accepted * col("right")), accepted_rows).alias(
                "accepted_accuracy"
            ),
            try_divide(F.sum((1 - accepted) * col("right")), routed_rows).alias(
                "routed_accuracy"
            ),
        )
    )


def _consecutive_model_pairs(df: DataFrame) -> DataFrame:
    """Pair each model after the first with its predecessor. Returns at most ``MAX_MODELS`` rows."""
    model_ids = sorted(
        row.model_id
        for row in collect_bounded(
            df.select("model_id").distinct(), MAX_MODELS, "models"
        )
    )
    return create_local_dataframe(
        df.sparkSession,
        zip(model_ids[1:], model_ids),
        "model_id string, previous_model_id string",
    )


def run_mcnemar_test(predictions: DataFrame) -> DataFrame:
    """Run McNemar's test for each model against its predecessor, on the products that both predicted."""
    model_pairs = _consecutive_model_pairs(predictions)
    product_window = Window.partitionBy("product_id").orderBy("model_id")
    outcomes = predictions.select(
        "product_id", "model_id", is_correct().alias("new")
    ).withColumns(
        {
            "old": lag("new").over(product_window),
            "previous_model_id": lag("model_id").over(product_window),
        }
    )
    new_correct = col("new")
    old_correct = col("old")
    cases = {
        "shared_rows": lit(True),
        "both_right": new_correct & old_correct,
        "only_new_right": new_correct & ~old_correct,
        "only_old_right": ~new_correct & old_correct,
        "both_wrong": ~new_correct & ~old_correct,
    }
    counts = outcomes.groupBy(*model_pairs.columns).agg(
        *[count_if(case).alias(name) for name, case in cases.items()]
    )
    net_gain = col("only_new_right") - col("only_old_right")
    chi_square = ratio_or_zero(
        net_gain**2, col("only_new_right") + col("only_old_right")
    )
    return (
        model_pairs.join(counts, model_pairs.columns, "left")
        .fillna(0, list(cases))
        .select(
            "*",
            try_divide(net_gain, "shared_rows").alias("accuracy_gain"),
            chi_square.alias("chi_square"),
            ((net_gain > 0) & (chi_square > CHI_SQUARE_CRITICAL)).alias("promote"),
        )
    )


def f1_changes(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each class's F1 with the previous model's, matching classes by name."""
    class_window = Window.partitionBy("class_name").orderBy("model_id")
    metrics = compute_per_class_metrics(predictions, runs).withColumn(
        "last", lag(struct("model_id", "f1_score")).over(class_window)
    )
    previous_f1 = when(
        col("last.model_id") == col("previous_model_id"), col("last.f1_score")
    )
    change = col("f1_score") - previous_f1
    return metrics.join(
        broadcast(_consecutive_model_pairs(predictions)), "model_id"
    ).select(
        "model_id",
        "class_name",
        "support",
        "f1_score",
        previous_f1.alias("previous_f1"),
        change.alias("f1_change"),
        coalesce(F.round(change, 9) < -F1_DROP_ALERT_THRESHOLD, lit(False)).alias(
            "alert"
        ),
    )
