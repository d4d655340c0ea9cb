"""Feature binning: compute candidate split thresholds and encode feature values as one-byte bin indices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from aislekit.operators.order_statistics import exact_quantiles

BINS = 32
# Sized so that a chunk of bin indices fits in a core's L1 cache.
TRANSPOSE_CHUNK_CELLS = 48_000


@dataclass(frozen=True)
class Binning:
    """Maps each feature to a binned column in which nulls sort lowest.

    A feature that has nulls gets a second column in which nulls sort highest. By choosing between the
    two, a split learns the default direction for missing values.
    """

    features: list[str]
    feature: np.ndarray
    null_is_high: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], has_nulls: np.ndarray
    ) -> Binning:
        """Compute thresholds from exact quantiles of ``vector``, denser in the tails where rare classes occur."""
        probs = (1 - np.cos(np.pi * np.arange(1, BINS) / BINS)) / 2
        thresholds = np.nan_to_num(
            exact_quantiles(df, len(features), probs, lambda prob, n: floor(prob * n))
        )
        thresholds[has_nulls, 0] = np.finfo(np.float32).min
        feature = np.append(np.arange(len(features)), np.flatnonzero(has_nulls))
        return cls(
            list(features),
            feature,
            np.arange(len(feature)) >= len(features),
            thresholds[feature],
        )

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Return bin indices of shape (rows, columns). A value is below threshold ``t`` iff its bin is <= ``t``."""
        bins = np.empty((len(matrix), len(self.feature)), np.uint8)
        for column, (feature, null_is_high) in enumerate(
            zip(self.feature, self.null_is_high)
        ):
            values = np.where(
                np.isnan(matrix[:, feature]),
                np.inf if null_is_high else -np.inf,
                matrix[:, feature],
            )
            bins[:, column] = np.searchsorted(
                self.thresholds[column], values, side="right"
            )
        return bins


def transpose_bins(bins: np.ndarray) -> np.ndarray:
    """Transpose bin indices from (rows, columns) to (columns, rows) in cache-sized chunks."""
    transposed = np.empty(bins.shape[::-1], bins.dtype)
    chunk_rows = max(TRANSPOSE_CHUNK_CELLS // bins.shape[1], 1)
    for start in range(0, len(bins), chunk_rows):
        transposed[:, start : start + chunk_rows] = bins[start : start + chunk_rows].T
    return transposed
