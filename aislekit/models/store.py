"""Model store backed by a data folder's ``model_runs``, ``model_trees`` and ``holdout_predictions`` tables."""

from __future__ import annotations

import json
import logging
import threading
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from aislekit.models.ensemble import TreeEnsemble
from aislekit.operators.labels import decode_label, write_mapping
from aislekit.operators.registry import TIMESTAMP_FORMAT, has_timestamp_id
from aislekit.schemas import FEATURES, MAX_MODELS, TABLES
from aislekit.session import run_concurrently
from aislekit.sources import files
from aislekit.sources.tables import (
    collect_bounded,
    create_local_dataframe,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)

CURRENT_MODEL_FILE = "current_model.json"

# Concurrent writes to a table would share a staging directory, and the first to finish would delete it.
_append_lock = threading.Lock()


class NoModelError(FileNotFoundError):
    """Raised when the folder has no trained model or the requested version does not exist."""


@dataclass(frozen=True)
class StoredModel:
    """A model's timestamp ID, trees and class names. Class names may be missing or incomplete."""

    model_id: str
    trees: TreeEnsemble
    classes: list[str] | None

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``y_pred`` and ``y_proba``, and set ``category`` to the predicted label."""
        if len(self.classes or []) < self.trees.class_count:
            log.warning(
                "Model %s lacks class names; some results will have only a numeric class.",
                self.model_id,
            )
        return self.trees.score(df).withColumn(
            "category", decode_label("y_pred", self.classes)
        )


@dataclass(frozen=True)
class ModelStore:
    """An append-only store for the models in one folder. A model becomes visible once its run is recorded."""

    spark: SparkSession
    folder: str

    def table(self, table_name: str, model_id: str) -> DataFrame:
        """Read one of the store's three tables, filtered to ``model_id``."""
        return read_table(self.spark, self.folder, table_name).filter(
            col("model_id") == model_id
        )

    def artifacts(self, model_id: str) -> str:
        """Return the path of a model's artifact directory."""
        return f"{self.folder}/models/{model_id}"

    def transform_folder(self, model_id: str) -> str:
        """Return the path of the feature transform used to train a model."""
        return f"{self.artifacts(model_id)}/transform"

    def versions(self) -> list[str]:
        """Return the timestamp IDs of all runs, oldest first."""
        path = table_path(self.folder, "model_runs")
        if not files.exists(self.spark, path):
            return []
        model_ids_df = (
            self.spark.read.schema(TABLES["model_runs"])
            .parquet(path)
            .filter(has_timestamp_id())
            .select("model_id")
        )
        return sorted(
            row.model_id for row in collect_bounded(model_ids_df, MAX_MODELS, "models")
        )

    def latest_id(self) -> str:
        """Return the newest model ID, or the version pinned by :meth:`make_current` since that model was saved."""
        versions = self.versions()
        if not versions:
            raise NoModelError(f"There is no trained model in {self.folder}.")
        path = f"{self.folder}/{CURRENT_MODEL_FILE}"
        pinned = (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )
        return (
            pinned["model_id"] if pinned.get("newest") == versions[-1] else versions[-1]
        )

    def latest(self) -> StoredModel:
        """Load the model identified by :meth:`latest_id`."""
        return self.load(self.latest_id())

    def make_current(self, model_id: str) -> None:
        """Promote or roll back to a version, pinning it as the latest until a newer model is saved."""
        versions = self.versions()
        if model_id not in versions:
            raise NoModelError(f"There is no model {model_id} in {self.folder}.")
        files.write_json(
            self.spark,
            f"{self.folder}/{CURRENT_MODEL_FILE}",
            {"model_id": model_id, "newest": versions[-1]},
        )

    def classes(self, model_id: str) -> list[str] | None:
        """Return a model's category names, indexed by class ID."""
        return self.table("model_runs", model_id).first().class_names

    def load(self, model_id: str) -> StoredModel:
        """Load the model with the given ID."""
        trees, classes = run_concurrently(
            self.spark,
            lambda: TreeEnsemble.from_table(
                self.table("model_trees", model_id), FEATURES
            ),
            lambda: self.classes(model_id),
        )
        return StoredModel(model_id, trees, classes)

    def next_stamp(self) -> str:
        """Reserve the current UTC timestamp as a model ID, skipping seconds taken by any run, even an unfinished one."""
        timestamp = datetime.now(UTC)
        while files.exists(
            self.spark, self.artifacts(timestamp.strftime(TIMESTAMP_FORMAT))
        ):
            timestamp += timedelta(seconds=1)
        model_id = timestamp.strftime(TIMESTAMP_FORMAT)
        files.write_bytes(self.spark, f"{self.artifacts(model_id)}/_CLAIMED", b"")
        return model_id

    def save(
        self, model: StoredModel, summary: dict, predictions_df: DataFrame | None = None
    ) -> None:
        """Save a model with its tuning summary and optional test predictions."""
        folder = self.artifacts(model.model_id)
        model_id = lit(model.model_id).alias("model_id")
        metadata = summary | {"training_date": model.model_id}
        write_mapping(self.spark, model.classes, folder)
        files.write_json(
            self.spark, f"{folder}/best_params.json", summary["best_params"]
        )
        files.write_json(self.spark, f"{folder}/training_metadata.json", metadata)
        tree_id = xxhash64(model_id, "class_index", "boost_round").alias("tree_id")
        self._append(
            model.trees.to_table(self.spark).coalesce(1).select(tree_id, model_id, "*"),
            "model_trees",
        )
        if predictions_df is not None:
            holdout_df = predictions_df.select(
                "product_id", model_id, "y_test", "y_pred", "y_proba"
            )
            self._append(holdout_df, "holdout_predictions")
        run_rows = [(model.model_id, model.classes, json.dumps(metadata))]
        self._append(
            create_local_dataframe(self.spark, run_rows, TABLES["model_runs"]),
            "model_runs",
        )

    def _append(self, df: DataFrame, table_name: str) -> None:
        with _append_lock:
            df.write.mode("append").parquet(table_path(self.folder, table_name))
