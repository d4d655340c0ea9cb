"""Stacking ensemble of a random forest and a neural network with a boosted-tree meta-learner."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aislekit.features.dense import StandardizationStats
from aislekit.functions.numbers import argmax
from aislekit.models import estimators
from aislekit.models.boosting import Booster, BoostSettings, Fit
from aislekit.models.ensemble import TreeEnsemble
from aislekit.models.estimators import ForestSettings, NetworkSettings
from aislekit.models.labeled import LabeledDataset, with_predicted_label
from aislekit.operators.columns import expand_array_columns
from aislekit.operators.labels import decode_label, read_label_mapping, write_mapping
from aislekit.operators.sampling import fold_sizes
from aislekit.session import cached, reliable_checkpoint, run_concurrently
from aislekit.sources.tables import read_table, write_table

FOLD_COUNT = 3
META_SETTINGS = BoostSettings(
    n_estimators=50,
    max_depth=3,
    learning_rate=0.08,
    min_child_weight=1,
    colsample_bytree=0.7,
)
BASE_MODELS = {
    "tree": RandomForestClassificationModel,
    "neural": MultilayerPerceptronClassificationModel,
}

BaseModels = dict[
    str, RandomForestClassificationModel | MultilayerPerceptronClassificationModel
]


@dataclass(frozen=True)
class StackedModel:
    """Two base models and a meta-learner trained on their class probabilities."""

    classes: list[str]
    scores: StandardizationStats
    bases: BaseModels
    meta: TreeEnsemble

    @classmethod
    def fit(
        cls,
        dataset: LabeledDataset,
        forest_settings: ForestSettings,
        network_settings: NetworkSettings,
    ) -> StackedModel:
        """Fit the base models and the meta-learner on the training split.

        Base models are overconfident on their own training data, so the meta-learner is trained only on
        out-of-fold predictions.
        """
        spark = dataset.rows.sparkSession
        class_count = len(dataset.classes)
        train = dataset.strata("train")
        folds = {
            str(index): sizes
            for index, sizes in enumerate(fold_sizes(train.sizes, FOLD_COUNT))
        }
        folds_df = LabeledDataset.deal(
            train, folds, dataset.features, dataset.classes, "stacking"
        ).rows
        scaler = StandardizationStats.fit(train.rows, dataset.features)
        keep_columns = [dataset.id_column, "class_id"]

        def fit_base_models(df: DataFrame) -> BaseModels:
            learners = estimators.forest(forest_settings), estimators.network(
                len(dataset.features), class_count, network_settings
            )
            return dict(
                zip(
                    BASE_MODELS,
                    run_concurrently(
                        spark, *[partial(learner.fit, df) for learner in learners]
                    ),
                )
            )

        with cached(
            _assemble_vectors(
                folds_df,
                [*keep_columns, "split", estimators.label(class_count)],
                scaler,
            )
        ) as train_df:
            fold_train_dfs = [train_df.filter(col("split") != fold) for fold in folds]
            base_models, *fold_models = run_concurrently(
                spark,
                *[partial(fit_base_models, df) for df in (train_df, *fold_train_dfs)],
            )
            holdout_dfs = [
                _with_base_probabilities(
                    train_df.filter(col("split") == fold), models
                ).select(*keep_columns, *BASE_MODELS)
                for fold, models in zip(folds, fold_models)
            ]
            out_of_fold_df = reliable_checkpoint(
                reduce(DataFrame.union, holdout_dfs)
            ).withColumn("split", lit("train"))
        meta_features_df = expand_array_columns(
            out_of_fold_df, dict.fromkeys(BASE_MODELS, class_count)
        )
        [meta_result] = Booster(
            meta_features_df,
            _meta_feature_names(class_count),
            class_count,
            dataset.id_column,
        ).train([Fit(META_SETTINGS)])
        return cls(dataset.classes, scaler, base_models, meta_result.model)

    def classify(self, df: DataFrame, keep_columns: list[str]) -> DataFrame:
        """Return ``keep_columns``, each base model's prediction, and the ensemble's prediction and confidence."""
        base_predictions = {
            f"{name}_predicted": decode_label(argmax(name), self.classes)
            for name in self.bases
        }
        base_scored_df = _with_base_probabilities(
            _assemble_vectors(df, keep_columns, self.scores), self.bases
        ).withColumns(base_predictions)
        scored_df = self.meta.score(
            expand_array_columns(
                base_scored_df, dict.fromkeys(self.bases, len(self.classes))
            )
        )
        return with_predicted_label(scored_df, self.classes).select(
            *keep_columns, *base_predictions, "predicted", "confidence"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write both base models and the meta-learner to ``folder``."""
        write_mapping(spark, self.classes, folder)
        self.scores.save(spark, folder)
        save_tasks = [
            partial(model.write().overwrite().save, f"{folder}/{name}")
            for name, model in self.bases.items()
        ]
        run_concurrently(
            spark,
            *save_tasks,
            lambda: write_table(self.meta.to_table(spark), folder, "meta_trees"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> StackedModel:
        """Load a model written by :meth:`save`."""
        classes = read_label_mapping(spark, folder)
        base_models = {
            name: model_cls.load(f"{folder}/{name}")
            for name, model_cls in BASE_MODELS.items()
        }
        meta_model = TreeEnsemble.from_table(
            read_table(spark, folder, "meta_trees"), _meta_feature_names(len(classes))
        )
        return cls(
            classes, StandardizationStats.load(spark, folder), base_models, meta_model
        )


def _meta_feature_names(class_count: int) -> list[str]:
    return [
        f"{name}_{class_id}" for name in BASE_MODELS for class_id in range(class_count)
    ]


def _assemble_vectors(
    df: DataFrame, keep_columns: list, scaler: StandardizationStats
) -> DataFrame:
    scaled_features = estimators.scaled_vector(df.sparkSession, scaler)
    return df.select(
        *keep_columns, estimators.tree_vector(scaler.features), scaled_features
    )


def _with_base_probabilities(df: DataFrame, models: BaseModels) -> DataFrame:
    for name, model in models.items():
        df = (
            estimators.predict(model, df)
            .drop("y_pred")
            .withColumnRenamed("y_proba", name)
        )
    return df
