"""Jobs that train alternatives to the boosted-tree classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislekit.features.dense import StandardizationStats
from aislekit.features.transform import FeatureTransform
from aislekit.features.vectors import StoredVectors, with_stored_vectors
from aislekit.models import estimators
from aislekit.models.bayes import TitleNaiveBayes
from aislekit.models.discriminant import ClassSummary, compute_accuracies
from aislekit.models.estimators import ForestSettings, NetworkSettings
from aislekit.models.hierarchy import TwoStageModel, with_department
from aislekit.models.labeled import (
    LabeledDataset,
    report_accuracy,
    with_predicted_label,
)
from aislekit.models.stacking import StackedModel
from aislekit.operators.labels import encode_labels, write_mapping
from aislekit.operators.sampling import StratifiedDataset
from aislekit.schemas import FEATURES, NoLabelsError
from aislekit.session import (
    cached,
    reliable_checkpoint,
    resolve_output_folder,
    run_concurrently,
)
from aislekit.sources import files
from aislekit.sources.tables import (
    create_local_dataframe,
    read_repartitioned,
    read_table,
    read_tables,
    write_table,
)

MIN_FEATURES = 6
MAX_ACCURACY_LOSS = 0.01


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save a random forest and write its feature importances. Needs far fewer passes than boosting."""
    folder = resolve_output_folder(spark, output_dir, "forest")
    dataset = LabeledDataset.split(read_repartitioned(spark, data_dir, "feature_rows"))
    passthrough_columns = ["row_id", "category", "split"]
    vectors = dataset.rows.select(
        *passthrough_columns,
        estimators.label(len(dataset.classes)),
        estimators.tree_vector(FEATURES),
    )
    with cached(vectors):
        model = estimators.forest(forest).fit(vectors.filter(col("split") == "train"))
        scored = with_predicted_label(
            estimators.predict(model, vectors), dataset.classes
        )
        importance_rows = estimators.get_feature_importances(model, FEATURES)
        importances = create_local_dataframe(
            spark, importance_rows, "feature_name string, importance double"
        )
        results, *_ = run_concurrently(
            spark,
            lambda: write_table(
                scored.select(*passthrough_columns, "predicted", "confidence"),
                folder,
                "predictions",
            ),
            lambda: write_table(importances.coalesce(1), folder, "feature_importance"),
            lambda: model.write().overwrite().save(f"{folder}/model"),
        )
    write_mapping(spark, dataset.classes, folder)
    report_accuracy(
        results, folder, {"test_accuracy": col("predicted") == col("category")}
    )
    return results


def train_l1_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit and save an L1 logistic regression. Non-zero coefficients mark each category's selected features."""
    folder = resolve_output_folder(spark, output_dir, "logistic")
    dataset = StratifiedDataset.of(
        read_repartitioned(spark, data_dir, "feature_rows"), "row_id"
    )
    if not dataset.sizes:
        raise NoLabelsError
    classes = list(dataset.sizes)
    scaler = StandardizationStats.fit(dataset.rows, FEATURES)
    columns = estimators.label(len(classes)), estimators.scaled_vector(spark, scaler)
    model = estimators.build_lasso_classifier(penalty).fit(
        encode_labels(dataset.rows, classes).select(*columns)
    )
    model.write().overwrite().save(f"{folder}/model")
    scaler.save(spark, folder)
    write_mapping(spark, classes, folder)
    # Spark ML reports an infinite intercept for a single category; any finite value is equivalent.
    intercepts = np.nan_to_num(model.interceptVector.toArray(), posinf=0.0)
    weights = np.column_stack([model.coefficientMatrix.toArray(), intercepts])
    coefficients = [
        (category, name, value, value != 0 and name != "intercept")
        for category, row in zip(classes, weights.tolist())
        for name, value in zip((*FEATURES, "intercept"), row)
    ]
    schema = (
        "category string, feature_name string, coefficient double, selected boolean"
    )
    return create_local_dataframe(spark, coefficients, schema)


def naive_bayes_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify new listings by title only, using a naive Bayes model trained on catalog titles."""
    model = TitleNaiveBayes.fit(
        read_table(spark, data_dir, "products"),
        resolve_output_folder(spark, output_dir, "bayes"),
    )
    return model.classify(read_table(spark, data_dir, "listings"), "listing_id")


def hierarchical_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the department, then predict the category with a department-specific model."""
    folder = resolve_output_folder(spark, output_dir, "hierarchy")
    labeled = StratifiedDataset.of(
        read_table(spark, data_dir, "feature_rows"), "row_id"
    ).split()
    feature_rows = with_department(
        labeled, read_table(spark, data_dir, "taxonomy"), "category", "row_id"
    )
    train = feature_rows.filter(col("split") == "train")
    model = TwoStageModel.fit(train, StandardizationStats.fit(train, FEATURES))
    model.save(spark, folder)
    columns = [
        "row_id",
        "category",
        "department",
        "split",
        "predicted_department",
        "predicted",
        "confidence",
    ]
    results = write_table(
        model.classify(feature_rows).select(*columns), folder, "predictions"
    )
    metric_conditions = {
        "department_test_accuracy": col("predicted_department") == col("department"),
        "test_accuracy": col("predicted") == col("category"),
    }
    report_accuracy(results, folder, metric_conditions)
    return results


def stacked_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(trees=20, depth=7),
    network: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train a stacked ensemble of a random forest and a neural network with a boosted-tree meta-learner."""
    folder = resolve_output_folder(spark, output_dir, "stack")
    dataset = LabeledDataset.split(read_repartitioned(spark, data_dir, "feature_rows"))
    model = StackedModel.fit(dataset, forest, network)
    results, _ = run_concurrently(
        spark,
        lambda: write_table(
            model.classify(dataset.rows, ["row_id", "category", "split"]),
            folder,
            "predictions",
        ),
        lambda: model.save(spark, folder),
    )
    prefixes = ("tree_", "neural_", "")
    metric_conditions = {
        f"{prefix}test_accuracy": col(f"{prefix}predicted") == col("category")
        for prefix in prefixes
    }
    report_accuracy(results, folder, metric_conditions)
    return results


def train_multimodal_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    network: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train a neural network on price, attributes and text embeddings from a frozen external encoder.

    Only labeled products with embeddings are used. All stages, including the feature transform,
    are fitted on the training split only and saved.
    """
    folder = resolve_output_folder(spark, output_dir, "network")
    passthrough_columns = ["product_id", "category", "split", "class_id"]
    products = with_stored_vectors(
        *read_tables(spark, data_dir, "products", "text_vectors")
    )
    dataset = LabeledDataset.split(
        reliable_checkpoint(products), "product_id", features=()
    )
    transform, train = FeatureTransform.fit_and_write(
        dataset.part("train"), passthrough_columns, folder, "train", StoredVectors()
    )
    scaler = StandardizationStats.fit(train, FEATURES)
    class_count = len(dataset.classes)
    vector = estimators.scaled_vector(spark, scaler)
    estimator = estimators.network(len(FEATURES), class_count, network)
    model = estimator.fit(train.select(estimators.label(class_count), vector))
    scored = estimators.predict(
        model,
        transform.apply(dataset.rows, passthrough_columns).select(
            *passthrough_columns, vector
        ),
    )
    predictions = with_predicted_label(scored, dataset.classes).select(
        "product_id", "category", "split", "predicted", "confidence"
    )
    results, *_ = run_concurrently(
        spark,
        lambda: write_table(predictions, folder, "predictions"),
        lambda: model.write().overwrite().save(f"{folder}/model"),
        lambda: transform.save(spark, f"{folder}/transform"),
    )
    scaler.save(spark, folder)
    write_mapping(spark, dataset.classes, folder)
    report_accuracy(
        results, folder, {"test_accuracy": col("predicted") == col("category")}
    )
    return results


def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop the weaker half of the features again and again, and save the fewest that keep the accuracy.

    The classifier is a linear discriminant, so all steps together read the train rows twice.
    """
    dataset = LabeledDataset.split(read_repartitioned(spark, data_dir, "feature_rows"))
    scaler = StandardizationStats.fit(dataset.part("train"), FEATURES)
    summary = ClassSummary.of(dataset.part("train"), scaler)
    subsets = summary.halved_features(MIN_FEATURES)
    accuracies = compute_accuracies(
        dataset.part("validation"),
        scaler,
        [summary.weights(subset) for subset in subsets],
    )
    results = [
        (sorted(FEATURES[index] for index in subset), accuracy)
        for subset, accuracy in zip(subsets, accuracies)
    ]
    selected_features = [
        names
        for names, accuracy in results
        if round(accuracies[0] - accuracy, 12) <= MAX_ACCURACY_LOSS
    ][-1]
    files.write_json(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'selection')}/chosen_features.json",
        selected_features,
    )
    schema = "feature_count int, feature_names array<string>, validation_accuracy double, chosen boolean"
    return create_local_dataframe(
        spark,
        [
            (len(names), names, accuracy, names == selected_features)
            for names, accuracy in results
        ],
        schema,
    )
