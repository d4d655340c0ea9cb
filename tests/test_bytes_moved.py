"""Tests for shuffle and checkpoint sizes, using synthetic data."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import floor

from aislekit.models.boosting import Booster, BoostSettings, Fit
from aislekit.operators import lineage
from aislekit.operators.batches import to_list_array
from aislekit.operators.order_statistics import exact_quantiles

QUANTILE_PROBABILITIES = np.arange(1, 32) / 32


def measure_shuffle_bytes(spark, action: Callable) -> tuple:
    """Run ``action`` and return its result and the bytes of shuffle data it wrote to Spark's local directories."""
    local_dirs = [
        Path(str(local_dir))
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result = action()
    return result, sum(
        path.stat().st_size for path in list_shuffle_files() - existing_files
    )


def compute_quantiles(vectors_df, width: int) -> np.ndarray:
    return exact_quantiles(
        vectors_df,
        width,
        QUANTILE_PROBABILITIES,
        lambda probability, n: floor(probability * n),
    )


def test_high_cardinality_quantile_shuffle_is_smaller_than_input(spark):
    values = 1 + np.random.default_rng(0).random((40_000, 5), np.float32) / 8
    vectors_df = spark.createDataFrame(
        pa.table({"vector": to_list_array(values)})
    ).coalesce(4)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: compute_quantiles(vectors_df, 5)
    )
    np.testing.assert_array_equal(
        actual,
        np.sort(values, axis=0)[(QUANTILE_PROBABILITIES * len(values)).astype(int)].T,
    )
    assert 0 < shuffle_bytes < values.nbytes / 2


def test_quantiles_are_exact_with_many_batches_and_special_floats(spark, set_option):
    rng = np.random.default_rng(0)
    special_floats = rng.choice([-np.inf, -1e-45, -0.0, 0, 3e38, np.inf, np.nan], 900)
    values = np.float32([rng.normal(size=900), np.full(900, np.nan), special_floats]).T
    values[:24] = np.nan
    vectors_df = spark.createDataFrame(
        pa.table({"vector": to_list_array(values)})
    ).coalesce(2)
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    expected = [
        np.sort(column)[
            (QUANTILE_PROBABILITIES * np.count_nonzero(~np.isnan(column))).astype(int)
        ]
        for column in values.T
    ]
    np.testing.assert_array_equal(compute_quantiles(vectors_df, 3), expected)
    assert np.isnan(compute_quantiles(vectors_df.limit(0), 3)).all()


def test_checkpoint_is_smaller_than_raw_margins(spark, monkeypatch):
    row_count = 8000
    class_count = 8
    sizes = []
    original_discard = lineage.discard_checkpoint

    def record_size_and_discard(session, state_rdd):
        sizes.append(
            sum(
                path.stat().st_size
                for path in Path(urlparse(state_rdd.getCheckpointFile()).path).glob(
                    "part*"
                )
            )
        )
        original_discard(session, state_rdd)

    values, noise = (
        np.random.default_rng(0)
        .normal(size=(2, row_count, class_count))
        .astype(np.float32)
    )
    pdf = pd.DataFrame(values).add_prefix("x")
    labeled_pdf = pdf.assign(
        row_id=pdf.index, class_id=(values + noise).argmax(axis=1), split="train"
    )
    monkeypatch.setattr(lineage, "CHECKPOINT_INTERVAL", 14)
    monkeypatch.setattr(lineage, "discard_checkpoint", record_size_and_discard)
    Booster(spark.createDataFrame(labeled_pdf), list(pdf), class_count).train(
        [Fit(BoostSettings(10, 5))], partitions=2
    )
    [checkpoint_bytes] = sizes
    assert 0 < checkpoint_bytes < 0.9 * values.nbytes
