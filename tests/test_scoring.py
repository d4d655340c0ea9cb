"""Tests for the clustering applied to low-confidence predictions during scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from aislekit.models import clusters
from aislekit.sources.tables import create_local_dataframe, read_table
from tests.support import load


@pytest.mark.parametrize("distinct", [0, 1, 3, 8, 9])
@pytest.mark.parametrize("width", [2, 200])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct, width):
    rows = [
        ([0.1 * i, 1.0] * (width // 2),)
        for i in range(distinct)
        for _ in range(200 if i == 0 else 1)
    ]
    assignments_df, centroids_df = clusters.cluster_points(
        create_local_dataframe(spark, rows, "point array<double>"), 8
    )
    assert {row.cluster for row in assignments_df.collect()} == set(
        range(min(distinct, 8))
    )
    assert assignments_df.select("point", "cluster").distinct().count() == distinct
    assert centroids_df.count() == min(distinct, 8)


def test_empty_kmeans_clusters_are_repopulated(spark, monkeypatch):
    original_kmeans = clusters.KMeans
    monkeypatch.setattr(
        clusters, "KMeans", lambda **kwargs: original_kmeans(**kwargs | {"k": 2})
    )
    points_df = create_local_dataframe(
        spark, [([float(i // 2) ** 2],) for i in range(12)], "point array<double>"
    )
    assignments_df, _ = clusters.cluster_points(points_df, 4)
    assert {row.cluster for row in assignments_df.collect()} == {0, 1, 2, 3}
    assert assignments_df.select("point", "cluster").distinct().count() == 6
