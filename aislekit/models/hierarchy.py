"""Two-stage hierarchical classification: predict the department, then the category within it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from aislekit.features.dense import StandardizationStats
from aislekit.models.discriminant import ClassSummary, linear_margins
from aislekit.models.ensemble import softmax
from aislekit.operators.batches import make_arrow_udf, group_indices, with_batch_columns
from aislekit.operators.joins import join_lookup
from aislekit.sources import files
from aislekit.sources.tables import read_arrays, write_arrays

DEFAULT_DEPARTMENT = "Other"


def with_department(
    df: DataFrame, taxonomy_df: DataFrame, category_column: str, id_column: str
) -> DataFrame:
    """Add ``department`` by looking up ``category_column`` in the taxonomy, falling back to ``DEFAULT_DEPARTMENT``."""
    departments_df = taxonomy_df.select("category", "department").toDF(
        category_column, "department"
    )
    return join_lookup(df, departments_df, [category_column], id_column).fillna(
        DEFAULT_DEPARTMENT, ["department"]
    )


@dataclass(frozen=True)
class TwoStageModel:
    """A hierarchical linear discriminant classifier. ``tree`` maps each department to its categories.

    A department is a mixture of dissimilar categories, so the first stage scores every category with the
    ``general`` model and sums probabilities by department. ``specialists`` holds each department's second-stage model.
    """

    scores: StandardizationStats
    tree: dict[str, list[str]]
    general: np.ndarray
    specialists: list[np.ndarray]

    @classmethod
    def fit(cls, train_df: DataFrame, scaler: StandardizationStats) -> TwoStageModel:
        """Fit both stages in a single pass over rows labeled with ``department`` and ``category``."""
        summary = ClassSummary.of(train_df, scaler, "department")
        tree = {}
        for department, category in summary.classes:
            tree.setdefault(department, []).append(category)
        return cls(
            scaler,
            tree,
            summary.weights(),
            [summary.family_weights(department) for department in tree],
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_department``, ``predicted`` and ``confidence`` (the product of their probabilities)."""
        output_schema = {
            "predicted_department": "string",
            "predicted": "string",
            "confidence": "double",
        }
        return with_batch_columns(df, self._choose, self.scores.inputs(), output_schema)

    def _choose(self, vectors: pa.Array) -> list:
        matrix = self.scores.apply(vectors)
        offsets = np.cumsum([0, *map(len, self.tree.values())])[:-1]
        department_probs = np.add.reduceat(
            softmax(linear_margins(matrix, self.general)), offsets, axis=1
        )
        department_ids = department_probs.argmax(axis=1)
        confidence = department_probs.max(axis=1).clip(max=1)
        predictions = np.empty(len(matrix), object)
        for department_id, (categories, weights) in enumerate(
            zip(self.tree.values(), self.specialists)
        ):
            in_department = department_ids == department_id
            category_probs = softmax(linear_margins(matrix[in_department], weights))
            predictions[in_department] = np.array(categories, object)[
                category_probs.argmax(axis=1)
            ]
            confidence[in_department] *= category_probs.max(axis=1)
        return [
            pa.array(list(self.tree)).take(department_ids),
            pa.array(predictions, pa.string()),
            confidence,
        ]

    def specialist_choice(self, spark: SparkSession, department_column: str) -> Column:
        """Predict the category with the model for the department in ``department_column``; null if it has none."""

        def predict_category(departments: pa.Array, vectors: pa.Array) -> pa.Array:
            matrix = self.scores.apply(vectors)
            row_indices = group_indices(departments)
            predictions = np.full(len(matrix), None, object)
            for (department, categories), weights in zip(
                self.tree.items(), self.specialists
            ):
                if department in row_indices:
                    category_ids = linear_margins(
                        matrix[row_indices[department]], weights
                    ).argmax(axis=1)
                    predictions[row_indices[department]] = np.array(categories, object)[
                        category_ids
                    ]
            return pa.array(predictions, pa.string())

        return make_arrow_udf(spark, predict_category, "string")(
            department_column, self.scores.inputs()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write both stages and the standardization statistics to ``folder``."""
        self.scores.save(spark, folder)
        files.write_json(spark, f"{folder}/departments.json", self.tree)
        arrays = {
            str(index): weights
            for index, weights in enumerate([self.general, *self.specialists])
        }
        write_arrays(spark, arrays, folder, "weights")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TwoStageModel:
        """Load a model written by :meth:`save`."""
        arrays = read_arrays(spark, folder, "weights")
        tree = files.read_json(spark, f"{folder}/departments.json")
        general, *specialists = (arrays[str(index)] for index in range(len(arrays)))
        return cls(StandardizationStats.load(spark, folder), tree, general, specialists)
