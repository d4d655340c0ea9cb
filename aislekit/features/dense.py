"""Fitted linear transforms for dense vectors: standardization, PCA and truncated SVD."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from aislekit.operators.batches import (
    make_arrow_udf,
    sum_batches,
    to_list_array,
    to_matrix,
)
from aislekit.operators.columns import as_array
from aislekit.operators.moments import (
    Moments,
    ColumnStats,
    moments_by,
    project,
    svd_from_gram,
)
from aislekit.schemas import COMPONENTS
from aislekit.sources import files
from aislekit.sources.tables import create_local_dataframe, read_arrays, write_arrays

MIN_REPORTED_ENERGY_RATIO = 1e-6


@dataclass(frozen=True)
class StandardizationStats:
    """Mean and sample standard deviation of each feature. Constant features have a standard deviation of 0."""

    features: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> StandardizationStats:
        """Compute each feature's mean and standard deviation, ignoring nulls."""
        n_cols = len(features)

        def compute_batch_stats(batch: pa.RecordBatch) -> dict[str, ColumnStats]:
            return {"all": ColumnStats.of(to_matrix(batch.column(0), n_cols))}

        stats = sum_batches(df.select(as_array(features)), compute_batch_stats).get(
            "all", ColumnStats.of(np.zeros((0, n_cols)))
        )
        return cls(list(features), stats.mean.tolist(), stats.deviation.tolist())

    def inputs(self) -> Column:
        """Assemble the features into the array column that :meth:`apply` expects."""
        return as_array(self.features)

    def apply(self, vectors: pa.Array) -> np.ndarray:
        """Compute z-scores for one batch. Nulls and constant features map to 0."""
        centred = to_matrix(vectors, len(self.features)) - np.array(self.means)
        valid_mask = ~np.isnan(centred) & (np.array(self.deviations) > 0)
        return np.divide(
            centred, self.deviations, out=np.zeros_like(centred), where=valid_mask
        )

    def column(self, spark: SparkSession) -> Column:
        """Return an array column of each row's z-scores."""

        def standardize(vectors: pa.Array) -> pa.Array:
            return to_list_array(self.apply(vectors))

        return make_arrow_udf(spark, standardize, "array<double>")(self.inputs())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the statistics to ``folder``."""
        files.write_json(spark, f"{folder}/standard_scores.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> StandardizationStats:
        """Load the statistics written by :meth:`save`."""
        return cls(**files.read_json(spark, f"{folder}/standard_scores.json"))


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: the mean vector and a matrix with one principal component per column."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], n_components: int = COMPONENTS
    ) -> PrincipalComponents:
        """Compute the exact principal components. The features must not contain nulls."""
        moments = moments_by(df, lit(0), as_array(features)).get(
            0, Moments.empty(len(features))
        )
        scatter = moments.scatter * np.outer(moments.varies, moments.varies)
        return cls(moments.mean, svd_from_gram(scatter, n_components)[1])

    def column(self, spark: SparkSession, features: Sequence[str]) -> Column:
        """Project each row's features onto the principal components."""
        mean, components = self.mean, self.directions

        def project_batch(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                project(to_matrix(vectors, len(mean)) - mean, components)
            )

        return make_arrow_udf(spark, project_batch, "array<double>")(as_array(features))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the mean and components to ``folder``."""
        write_arrays(spark, asdict(self), folder, "principal_components")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PrincipalComponents:
        """Load the model written by :meth:`save`."""
        return cls(**read_arrays(spark, folder, "principal_components"))


@dataclass(frozen=True)
class FieldSVD:
    """A truncated SVD of each text field's uncentred embeddings."""

    directions: dict[str, np.ndarray]

    @classmethod
    def fit(cls, embeddings_df: DataFrame, n_components: int = COMPONENTS) -> FieldSVD:
        """Fit one SVD per ``text_field`` on the ``embedding`` column in a single pass."""
        field_moments = moments_by(embeddings_df, "text_field", "embedding")
        return cls(
            {
                field: svd_from_gram(moments.gram, n_components)[1]
                for field, moments in field_moments.items()
            }
        )

    def column(self, spark: SparkSession) -> Column:
        """Project ``embedding`` onto its field's components. Null embeddings and unknown fields yield null."""
        field_components = self.directions
        n_components = max(
            (components.shape[1] for components in field_components.values()), default=0
        )

        def project_batch(fields: pa.Array, vectors: pa.Array) -> pa.Array:
            projections = np.zeros((len(fields), n_components))
            is_projected = np.zeros(len(fields), bool)
            for field, components in field_components.items():
                field_mask = pc.and_(
                    pc.equal(fields, field), vectors.is_valid()
                ).to_numpy(zero_copy_only=False)
                projections[field_mask] = project(
                    to_matrix(vectors.filter(field_mask), len(components)), components
                )
                is_projected |= field_mask
            return to_list_array(projections).take(
                pa.array(np.arange(len(fields)), mask=~is_projected)
            )

        return make_arrow_udf(spark, project_batch, "array<double>")(
            "text_field", "embedding"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write each field's components to ``folder``."""
        write_arrays(spark, self.directions, folder, "field_directions")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FieldSVD:
        """Load the model written by :meth:`save`."""
        return cls(read_arrays(spark, folder, "field_directions"))


def singular_value_spectra(embeddings_df: DataFrame) -> DataFrame:
    """Return all singular values of each text field, with the cumulative energy ratio at each component."""
    rows = []
    for field, moments in moments_by(embeddings_df, "text_field", "embedding").items():
        spectrum = svd_from_gram(moments.gram, len(moments.mean))[0]
        cumulative_energy = np.cumsum(spectrum**2)
        spectrum[spectrum < MIN_REPORTED_ENERGY_RATIO * spectrum[0]] = 0
        energy_ratios = (
            cumulative_energy / cumulative_energy[-1]
            if cumulative_energy[-1]
            else [None] * len(spectrum)
        )
        rows += [
            (field, rank, *stats, moments.count)
            for rank, stats in enumerate(zip(spectrum, energy_ratios), 1)
        ]
    schema = "text_field string, component int, singular_value double, kept_share double, vector_count bigint"
    return create_local_dataframe(embeddings_df.sparkSession, rows, schema)
