"""Spark ML classifiers for the engineered features: random forest, lasso and a small multilayer perceptron."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, transform

from aislekit.features.dense import StandardizationStats
from aislekit.operators.columns import as_array
from aislekit.schemas import SEED

# Spark ML trees do not support missing values. A single split can separate this sentinel from all real values.
MISSING_FOR_TREES = -1e30


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters: tree count, maximum depth and ``bins`` per feature.

    Training shuffles per-class counts for every candidate split, so by default each node evaluates few
    thresholds across many features.
    """

    trees: int = 40
    depth: int = 8
    bins: int = 8


@dataclass(frozen=True)
class NetworkSettings:
    """Hidden layer size and iteration limit for the neural network. Early stopping is its only regularization."""

    hidden_units: int = 96
    iterations: int = 20


def tree_vector(features: Sequence[str]) -> Column:
    """Assemble the feature vector for tree models, replacing nulls with ``MISSING_FOR_TREES``."""
    imputed = transform(
        as_array(features, "double"),
        lambda value: coalesce(value, lit(MISSING_FOR_TREES)),
    )
    return array_to_vector(imputed).alias("tree_vector")


def scaled_vector(spark: SparkSession, scaler: StandardizationStats) -> Column:
    """Assemble the standardized feature vector for linear models and neural networks."""
    return array_to_vector(scaler.column(spark)).alias("scaled_vector")


def label(class_count: int, class_id: Column | None = None) -> Column:
    """Build a label column whose metadata declares the class count, including classes with no training rows."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(class_count, 2)}}
    return (
        (col("class_id") if class_id is None else class_id)
        .cast("double")
        .alias("label", metadata=metadata)
    )


def predict(model: Transformer, df: DataFrame) -> DataFrame:
    """Add ``y_pred`` and ``y_proba``, matching the output schema of the boosted-tree model."""
    outputs = {
        "y_pred": col("prediction").cast("int"),
        "y_proba": vector_to_array(col("probability")),
    }
    return model.transform(df).withColumns(outputs).select(*df.columns, *outputs)


def forest(settings: ForestSettings) -> RandomForestClassifier:
    """Build a random forest classifier on ``tree_vector``."""
    return RandomForestClassifier(
        featuresCol="tree_vector",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        impurity="entropy",
        maxBins=settings.bins,
        featureSubsetStrategy="0.2",
        minInstancesPerNode=4,
        seed=SEED,
    )


def get_feature_importances(
    model: RandomForestClassificationModel, features: Sequence[str]
) -> list[tuple[str, float]]:
    """Return impurity-based feature importances in descending order; uniform if the model has no splits."""
    importances = model.featureImportances.toArray()
    importances = (
        importances if importances.any() else np.full(len(features), 1 / len(features))
    )
    return sorted(
        zip(features, importances.tolist()), key=lambda pair: (-pair[1], pair[0])
    )


def build_lasso_classifier(penalty: float) -> LogisticRegression:
    """Build an L1-regularized multinomial logistic regression on ``scaled_vector``, without restandardizing it."""
    return LogisticRegression(
        featuresCol="scaled_vector",
        family="multinomial",
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=500,
        tol=1e-5,
    )


def network(
    feature_count: int, class_count: int, settings: NetworkSettings
) -> MultilayerPerceptronClassifier:
    """Build a multilayer perceptron with one hidden layer on ``scaled_vector``."""
    layers = [feature_count, settings.hidden_units, max(class_count, 2)]
    return MultilayerPerceptronClassifier(
        featuresCol="scaled_vector",
        layers=layers,
        maxIter=settings.iterations,
        seed=SEED,
    )
