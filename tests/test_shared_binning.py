"""Tests for consecutive fits on a shared synthetic dataset that is binned only once."""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest

from aislekit.models.boosting import BoostSettings, Fit, training
from aislekit.models.labeled import LabeledDataset

ROWS, WIDTH = 600, 16
SETTINGS = BoostSettings(n_estimators=2, max_depth=2, learning_rate=0.4)


@pytest.fixture(scope="module")
def labeled(spark) -> LabeledDataset:
    features_pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(ROWS, WIDTH)).astype(np.float32)
    ).add_prefix("x")
    labeled_pdf = features_pdf.assign(
        row_id=features_pdf.index.astype(str),
        category=np.where(features_pdf.x0 > features_pdf.x9, "Cups", "Toys"),
    )
    return LabeledDataset.split(
        spark.createDataFrame(labeled_pdf), features=list(features_pdf.columns)
    )


def test_fit_on_reused_binned_data_matches_standalone_fit(labeled, monkeypatch):
    monkeypatch.setattr(training, "MIN_ROWS_FOR_TEAMS", 0)
    first_fit = Fit(BoostSettings(n_estimators=1, max_depth=1))
    second_fit = Fit(SETTINGS, patience=1)
    with labeled.booster.trainer([first_fit], partitions=4) as train:
        train([first_fit])
        [actual] = train([second_fit])
        with pytest.raises(ValueError, match="other parts"):
            train([Fit(SETTINGS, validation=("test",))])
    [expected] = labeled.booster.train([second_fit], partitions=2)
    np.testing.assert_equal(asdict(actual.model), asdict(expected.model))
    assert actual[1:] == expected[1:]
