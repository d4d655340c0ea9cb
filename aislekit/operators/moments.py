"""First and second moments of vectors, and projection onto components fitted from them.

One distributed pass reduces any number of rows to a width x width summary. Z-scores,
correlations, principal components and singular vectors are all derived from that summary.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from aislekit.operators.batches import group_indices, sum_batches, to_matrix
from aislekit.sources.tables import SizeLimitExceededError

MAX_WIDTH = 4096
MAX_GROUPS = 64
# Singular values below this fraction of the largest are rounding error from the Gram matrix.
RANK_TOLERANCE = 3e-7


@dataclass(frozen=True)
class Moments:
    """Count, mean, centred scatter matrix and range of a set of vectors. ``+`` merges two sets."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Moments:
        """Return the moments of an empty set of vectors."""
        return cls(
            0,
            np.zeros(width),
            np.zeros((width, width)),
            np.full(width, np.inf),
            np.full(width, -np.inf),
        )

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix's rows."""
        mean = matrix.mean(axis=0, dtype=np.float64)
        centred = matrix - mean
        return cls(
            len(matrix),
            mean,
            centred.T @ centred,
            matrix.min(axis=0),
            matrix.max(axis=0),
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge using the Chan-Golub-LeVeque pairwise update, which is numerically stable for large means."""
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / max(count, 1)
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * weight)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(count, self.mean + delta * weight, scatter, low, high)

    @property
    def gram(self) -> np.ndarray:
        """Gram matrix ``X.T @ X`` of the uncentred vectors."""
        return self.scatter + self.count * np.outer(self.mean, self.mean)

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant features."""
        return self.high > self.low

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix, with NaN for constant features."""
        norms = np.where(self.varies, np.sqrt(np.diag(self.scatter)), np.nan)
        return np.clip(self.scatter / np.outer(norms, norms), -1, 1)


@dataclass(frozen=True)
class ColumnStats:
    """Per-column count, mean, sum of squared deviations and range, ignoring NaN."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> ColumnStats:
        """Compute the statistics of a matrix's columns."""
        count = (~np.isnan(matrix)).sum(axis=0)
        mean = np.nansum(matrix, axis=0, dtype=np.float64) / np.maximum(count, 1)
        low = np.fmin.reduce(matrix, initial=np.inf)
        high = np.fmax.reduce(matrix, initial=-np.inf)
        return cls(count, mean, np.nansum(np.square(matrix - mean), axis=0), low, high)

    def __add__(self, other: ColumnStats) -> ColumnStats:
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / np.maximum(count, 1)
        sum_squares = (
            self.squares + other.squares + np.square(delta) * self.count * weight
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return ColumnStats(count, self.mean + delta * weight, sum_squares, low, high)

    @property
    def deviation(self) -> np.ndarray:
        """Sample standard deviations, exactly 0 for constant columns."""
        return np.sqrt(self.squares / np.maximum(self.count - 1, 1)) * (
            self.high > self.low
        )


def moments_by(
    df: DataFrame, group_column: Column | str, vector_column: Column | str
) -> dict[Any, Moments]:
    """Compute the moments of the non-null vectors per group. The grouping column must have low cardinality."""

    def summarize(batch: pa.RecordBatch) -> dict[Any, Moments]:
        groups = group_indices(batch["group"])
        summaries = {}
        for key, indices in groups.items():
            vectors = batch["vector"].take(indices)
            if len(groups) > MAX_GROUPS or len(vectors[0]) > MAX_WIDTH:
                raise SizeLimitExceededError(
                    f"Moments are kept for {MAX_GROUPS} groups of {MAX_WIDTH} coordinates at most."
                )
            summaries[key] = Moments.of(to_matrix(vectors, len(vectors[0])))
        return summaries

    return sum_batches(
        df.select(group_column, vector_column).toDF("group", "vector").dropna(),
        summarize,
    )


def svd_from_gram(gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top ``k`` singular values and right singular vectors (as columns) of X from ``X.T @ X``.

    Both are zero-padded beyond the rank. Each vector's largest entry is made positive for reproducibility.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    singular_values = np.sqrt(np.maximum(eigenvalues[::-1], 0))
    eigenvectors = eigenvectors[:, ::-1]
    rank = min(
        k,
        np.count_nonzero(
            singular_values > RANK_TOLERANCE * singular_values.max(initial=0)
        ),
    )
    top_values = np.zeros(k)
    components = np.zeros((len(gram), k))
    top_values[:rank], components[:, :rank] = (
        singular_values[:rank],
        eigenvectors[:, :rank],
    )
    return top_values, normalize_signs(components)


def normalize_signs(components: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry is positive, using the first entry on ties."""
    if not len(components):
        return components
    max_indices = np.abs(components).round(9).argmax(axis=0)
    return components * np.where(
        components[max_indices, np.arange(components.shape[1])] < 0, -1, 1
    )


def project(matrix: np.ndarray, components: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ components`` row by row, so rounding never depends on a row's position in its batch."""
    return np.matmul(matrix.astype(np.float64)[:, None, :], components)[:, 0, :]
