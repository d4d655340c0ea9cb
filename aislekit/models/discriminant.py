"""Linear discriminant classifiers and recursive feature elimination.

The sufficient statistics are each category's row count and mean, plus the within-class scatter matrix.
These are aggregated in one distributed pass. Any number of classifiers can then be fitted on any subset of the
features or categories without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from aislekit.features.dense import StandardizationStats
from aislekit.operators.batches import group_indices, sum_batches
from aislekit.operators.moments import project
from aislekit.schemas import NoLabelsError
from aislekit.sources.tables import SizeLimitExceededError

# Each family has its own scatter matrix, which takes 320 kB for 201 features.
MAX_FAMILIES = 256
# A family's own covariance outweighs the pooled covariance above this many rows per feature (Friedman, 1989).
MIN_FAMILY_ROWS_PER_FEATURE = 10


@dataclass(frozen=True)
class ClassSummary:
    """Sorted (family, category) pairs with their row counts and means, and each family's within-class scatter."""

    classes: list[tuple[str, str]]
    sizes: np.ndarray
    means: np.ndarray
    scatter: dict[str, np.ndarray]

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        scaler: StandardizationStats,
        family: Column | str | None = None,
    ) -> ClassSummary:
        """Summarize the standardized features of labeled rows. ``family`` groups their categories."""

        def summarize(batch: pa.RecordBatch) -> dict[tuple, np.ndarray]:
            matrix, sums = scaler.apply(batch["vector"]), {}
            families = group_indices(batch["family"])
            if len(families) > MAX_FAMILIES:
                raise SizeLimitExceededError(
                    f"There are more than {MAX_FAMILIES} groups of categories."
                )
            for name, family_rows in families.items():
                vectors = matrix[family_rows]
                sums[name, None] = vectors.T @ vectors
                for category, rows in group_indices(
                    batch["category"].take(family_rows)
                ).items():
                    sums[name, category] = np.append(
                        len(rows), vectors[rows].sum(axis=0)
                    )
            return sums

        input_df = train_df.select(
            lit("") if family is None else family, "category", scaler.inputs()
        )
        sums = sum_batches(input_df.toDF("family", "category", "vector"), summarize)
        if not sums:
            raise NoLabelsError
        classes = sorted(key for key in sums if key[1] is not None)
        totals = np.stack([sums[key] for key in classes])
        sizes = totals[:, 0]
        means = totals[:, 1:] / totals[:, :1]
        scatter = {name: sums[name, None] for name, _ in classes}
        for (name, _), size, mean in zip(classes, sizes, means):
            scatter[name] = scatter[name] - size * np.outer(mean, mean)
        return cls(classes, sizes, means, scatter)

    @property
    def covariance(self) -> np.ndarray:
        """The pooled within-class covariance, shrunk toward its diagonal for small samples. It is never singular."""
        scatter = sum(self.scatter.values())
        count = self.sizes.sum()
        diagonal = np.diag((np.diag(scatter) + 1) / (count + 1))
        return (scatter + len(scatter) * diagonal) / (count + len(scatter))

    def weights(self, features: Sequence[int] | None = None) -> np.ndarray:
        """Return the (features + intercept, classes) weights for all categories, with 0 for excluded features."""
        width = self.means.shape[1]
        selected = np.arange(width) if features is None else np.asarray(features)
        weights = np.zeros((width + 1, len(self.classes)))
        weights[np.append(selected, width)] = _solve_discriminant_weights(
            self.covariance[np.ix_(selected, selected)],
            self.means[:, selected],
            self.sizes,
        )
        return weights

    def family_weights(self, family: str) -> np.ndarray:
        """Return the weights for one family's categories, using its covariance shrunk toward the pooled covariance."""
        in_family = [name == family for name, _ in self.classes]
        prior_count = MIN_FAMILY_ROWS_PER_FEATURE * self.means.shape[1]
        covariance = (self.scatter[family] + prior_count * self.covariance) / (
            self.sizes[in_family].sum() + prior_count
        )
        return _solve_discriminant_weights(
            covariance, self.means[in_family], self.sizes[in_family]
        )

    def halved_features(self, min_features: int) -> list[np.ndarray]:
        """All features, then again and again the half with the largest squared weights (Guyon et al., 2002)."""
        subsets = [np.arange(self.means.shape[1])]
        while len(selected := subsets[-1]) // 2 >= min_features:
            importance = np.square(self.weights(selected)[selected]) @ self.sizes
            subsets.append(
                np.sort(
                    selected[
                        np.argsort(-importance, kind="stable")[: len(selected) // 2]
                    ]
                )
            )
        return subsets


def _solve_discriminant_weights(
    covariance: np.ndarray, means: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    coefficients = np.linalg.solve(covariance, means.T)
    return np.vstack(
        [coefficients, np.log(sizes) - (coefficients * means.T).sum(axis=0) / 2]
    )


def linear_margins(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a (rows, classes) matrix of log odds."""
    return project(matrix, weights[:-1]) + weights[-1]


def compute_accuracies(
    df: DataFrame, scaler: StandardizationStats, classifiers: Sequence[np.ndarray]
) -> list[float]:
    """Compute each classifier's accuracy against ``class_id`` in a single pass, or 0 if ``df`` is empty."""

    def count_correct(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        matrix = scaler.apply(batch["vector"])
        labels = batch["class_id"].fill_null(-1).to_numpy()
        correct_counts = [
            (linear_margins(matrix, weights).argmax(axis=1) == labels).sum()
            for weights in classifiers
        ]
        return {"right": np.array(correct_counts), "rows": len(labels)}

    counts = sum_batches(
        df.select("class_id", scaler.inputs().alias("vector")), count_correct
    )
    return (
        (counts["right"] / counts["rows"]).tolist()
        if counts
        else [0.0] * len(classifiers)
    )
