"""K-means clustering with exact centroids, distances and cluster sizes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    max_by,
    sqrt,
    when,
    zip_with,
)

from aislekit.schemas import SEED
from aislekit.sources.tables import create_local_dataframe

MAX_ITERATIONS = 200


def cluster_points(points_df: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Cluster the ``point`` arrays into ``count`` non-empty clusters, or one per distinct point if fewer.

    Returns the input rows with ``cluster``, ``distance`` and ``cluster_size`` added, and a DataFrame of centroids.
    ``points_df`` is read several times and should be materialized.
    """
    assigned_df = points_df.withColumn("vector", array_to_vector(col("point")))
    if points_df.isEmpty():
        assigned_df = assigned_df.withColumn("found", lit(0))
    else:
        column_params = {"featuresCol": "vector", "predictionCol": "found"}
        # The block solver, which Spark prefers for wide vectors, fails on fewer distinct points than clusters.
        kmeans = KMeans(
            k=count,
            maxIter=MAX_ITERATIONS,
            tol=0.0,
            solver="row",
            seed=SEED,
            **column_params,
        )
        assigned_df = kmeans.fit(assigned_df).transform(assigned_df)
    distances_df, centroids_df, cluster_count = _compute_centroid_distances(assigned_df)
    # K-means can leave clusters empty. Reseed each with the farthest point of any cluster with multiple distinct points.
    for cluster_id in range(count, 2 * count - cluster_count):
        splittable_df = (
            assigned_df.groupBy("found")
            .agg((F.min("point") != F.max("point")).alias("mixed"))
            .filter("mixed")
        )
        farthest_point = (
            distances_df.join(broadcast(splittable_df), "found")
            .agg(max_by("point", "distance"))
            .first()[0]
        )
        if farthest_point is None:
            break
        new_assignment = when(
            col("point") == lit(farthest_point), cluster_id
        ).otherwise(col("found"))
        assigned_df = assigned_df.withColumn("found", new_assignment)
        distances_df, centroids_df, cluster_count = _compute_centroid_distances(
            assigned_df
        )
    return distances_df.select(
        *points_df.columns, "cluster", "distance", "cluster_size"
    ), centroids_df.drop("found")


def _compute_centroid_distances(
    assigned_df: DataFrame,
) -> tuple[DataFrame, DataFrame, int]:
    cluster_stats = (
        assigned_df.groupBy("found")
        .agg(F.count("*"), vector_to_array(Summarizer.mean(col("vector"))))
        .collect()
    )
    rows = [(cluster_id, *row) for cluster_id, row in enumerate(sorted(cluster_stats))]
    centroids_df = create_local_dataframe(
        assigned_df.sparkSession,
        rows,
        "cluster int, found int, cluster_size bigint, mean array<double>",
    )
    squared_diffs = zip_with("point", "mean", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return (
        assigned_df.join(broadcast(centroids_df), "found").withColumn(
            "distance", distance
        ),
        centroids_df,
        len(rows),
    )
