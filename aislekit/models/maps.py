"""Neighbourhood-preserving 2D embedding using hierarchical t-SNE (van der Maaten and Hinton, 2008).

Identical points are deduplicated and share coordinates. K-means over all points partitions the space into
regions. Their centroids are embedded first, and each region gets a non-overlapping disc. A region too large
for one task is split recursively within its own disc until every subregion fits. Each leaf region is a tile:
a single task embeds all of its points together in a disc reserved for that tile.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from aislekit.operators.batches import group_indices, to_list_array, to_matrix
from aislekit.operators.joins import LookupTable, join_lookup
from aislekit.operators.moments import svd_from_gram
from aislekit.schemas import SEED
from aislekit.session import cached, reliable_checkpoint, ship_package
from aislekit.sources.tables import create_local_dataframe

ROWS_PER_REGION = 300
MAX_ROWS_PER_TILE = 1000
# Maximum fan-out of the top-level split and of each nested split. Larger inputs produce a deeper hierarchy.
# Each point is compared with every centroid in its split, so these limits bound the per-point work at each level.
MAX_REGIONS = 40
MAX_BRANCHES = 32
KMEANS_ITERATIONS = 5
PERPLEXITY = 15
STEPS, EXAGGERATED_STEPS = 300, 75
# A disc is stored as [centre x, centre y, radius].
DISC_SCHEMA = "region string, disc array<double>"
BRANCH_MEANS_SCHEMA = (
    "region string, branch bigint, centre array<double>, weight double"
)


def map_points(
    points_df: DataFrame, id_column: str, rows_per_sheet: int = MAX_ROWS_PER_TILE
) -> DataFrame:
    """Replace the float array column ``point`` with its embedding coordinates ``x`` and ``y``."""
    digest = concat_ws("/", xxhash64("point"), xxhash64(lit(SEED), "point"))
    hashed_df = reliable_checkpoint(points_df.withColumn("_digest", digest))
    if not (row_count := hashed_df.count()):
        return points_df.drop("point").withColumns({"x": lit(0.0), "y": lit(0.0)})
    ship_package(points_df.sparkSession)
    num_partitions = max(
        points_df.sparkSession.sparkContext.defaultParallelism,
        row_count // (16 * rows_per_sheet),
    )
    # K-means samples its initial centroids by row position, so the row order must be deterministic.
    distinct_df = (
        hashed_df.select("_digest", "point")
        .repartition(num_partitions, "_digest")
        .distinct()
        .sortWithinPartitions("_digest")
    )
    tiles_df = _partition_into_tiles(
        reliable_checkpoint(distinct_df), rows_per_sheet, num_partitions
    ).repartition(num_partitions, "region")
    coords_df = tiles_df.groupBy("region").applyInArrow(
        _embed_tile, "_digest string, x double, y double"
    )
    embedded_df = join_lookup(
        hashed_df.drop("point"), coords_df, ["_digest"], id_column
    )
    return embedded_df.select(*points_df.drop("point").columns, "x", "y")


def _partition_into_tiles(
    distinct_df: DataFrame, rows_per_sheet: int, num_partitions: int
) -> DataFrame:
    """Assign each point to a ``region`` of at most ``rows_per_sheet`` points and add that region's ``disc``."""
    points_df, discs_df = _build_initial_regions(distinct_df)
    fits_in_tile = col("count") <= rows_per_sheet
    tile_dfs = []
    while True:
        regions = LookupTable.of(
            points_df.groupBy("region").count().join(discs_df, "region")
        )
        joined_df = regions.join(points_df, ["region"], "_digest", "inner")
        tile_dfs.append(joined_df.where(fits_in_tile).drop("count"))
        if regions.table.where(~fits_in_tile).isEmpty():
            return reduce(DataFrame.unionByName, tile_dfs)
        points_df, discs_df = _split_regions(
            joined_df.where(~fits_in_tile),
            regions.table.where(~fits_in_tile),
            rows_per_sheet,
            num_partitions,
        )


def _build_initial_regions(distinct_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster all points into top-level regions. Return the points with their ``region``, and the region discs."""
    region_count = min(max(distinct_df.count() // ROWS_PER_REGION, 2), MAX_REGIONS)
    vectors_df = distinct_df.withColumn("vector", array_to_vector(col("point")))
    model = KMeans(
        k=region_count,
        featuresCol="vector",
        predictionCol="region",
        solver="row",
        seed=SEED,
    ).fit(vectors_df)
    discs = [
        (str(region), disc)
        for region, disc in enumerate(
            _pack_discs(np.array(model.clusterCenters())).tolist()
        )
    ]
    assigned_df = model.transform(vectors_df).select(
        col("region").cast("string"), "_digest", "point"
    )
    return assigned_df, create_local_dataframe(
        distinct_df.sparkSession, discs, DISC_SCHEMA
    )


def _split_regions(
    points_df: DataFrame,
    regions_df: DataFrame,
    rows_per_sheet: int,
    num_partitions: int,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means within each region in parallel. Return the points with their new ``region``, and the new discs.

    Each region's points are hashed into buckets (``lot``), and its centroids are replicated to every bucket.
    The initial centroids are distinct points and the squared error never increases, so the clusters cannot
    collapse into one. The points are shuffled once; each iteration shuffles only centroids and partial aggregates.
    """
    bucket_count = ceil(col("count") / rows_per_sheet)
    branch_count = least(
        ceil(col("count") / min(ROWS_PER_REGION, rows_per_sheet)), lit(MAX_BRANCHES)
    )
    hash_columns = {
        "lot": pmod(xxhash64("_digest"), bucket_count),
        "branch": pmod(xxhash64("region", "_digest"), branch_count),
    }
    bucketed_df = points_df.withColumns(hash_columns).select(
        "region", "lot", "_digest", "point", "branch"
    )
    bucketed_df = bucketed_df.repartition(
        num_partitions, "region", "lot"
    ).sortWithinPartitions("region", "lot", "_digest")
    bucket_keys_df = regions_df.select(
        "region", explode(sequence(lit(0), bucket_count - 1)).alias("lot")
    )

    def cogroup_with_centroids(centres: DataFrame) -> PandasCogroupedOps:
        replicated_df = bucket_keys_df.join(centres, "region").toDF(
            "to_region", "to_lot", "branch", "centre"
        )
        return bucketed_df.groupBy("region", "lot").cogroup(
            replicated_df.groupBy("to_region", "to_lot")
        )

    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector(col("centre")), col("weight"))
    ).alias("centre")
    with cached(bucketed_df):
        centroids_df = reliable_checkpoint(
            bucketed_df.groupBy("region", "branch").agg(
                min_by("point", "_digest").alias("centre")
            )
        )
        for _ in range(KMEANS_ITERATIONS):
            partial_means_df = cogroup_with_centroids(centroids_df).applyInArrow(
                _compute_branch_means, BRANCH_MEANS_SCHEMA
            )
            centroids_df = reliable_checkpoint(
                partial_means_df.groupBy("region", "branch").agg(weighted_mean)
            )
        assigned_df = cogroup_with_centroids(centroids_df).applyInArrow(
            _assign_nearest_centroid, bucketed_df.schema
        )
        split_df = reliable_checkpoint(
            assigned_df.select(
                concat_ws("/", "region", "branch").alias("region"), "_digest", "point"
            )
        )
    return split_df, centroids_df.join(regions_df, "region").groupBy(
        "region"
    ).applyInArrow(_compute_child_discs, DISC_SCHEMA)


def _assign_nearest_centroid(lot: pa.Table, centres: pa.Table) -> pa.Table:
    if not lot.num_rows:
        return lot
    points, centres = _to_float64_matrix(lot["point"]), centres.sort_by("branch")
    diffs = np.empty_like(points)
    distances = [
        np.square(np.subtract(points, centre, out=diffs), out=diffs).sum(axis=1)
        for centre in _to_float64_matrix(centres["centre"])
    ]
    return lot.drop_columns("branch").append_column(
        "branch", centres["branch"].take(np.argmin(distances, axis=0))
    )


def _compute_branch_means(lot: pa.Table, centres: pa.Table) -> pa.Table:
    """Compute the mean and count of one bucket's points, grouped by nearest centroid."""
    if not lot.num_rows:
        return pa.table({})
    points = _to_float64_matrix(lot["point"])
    groups = group_indices(
        _assign_nearest_centroid(lot, centres)["branch"].combine_chunks()
    )
    return pa.table(
        {
            "region": lot["region"][: len(groups)],
            "branch": list(groups),
            "centre": to_list_array(
                np.array([points[indices].mean(axis=0) for indices in groups.values()])
            ),
            "weight": [float(len(indices)) for indices in groups.values()],
        }
    )


def _compute_child_discs(centres: pa.Table) -> pa.Table:
    centres, (x, y, radius) = centres.sort_by("branch"), centres["disc"][0].as_py()
    region_ids = [
        f"{centres['region'][0].as_py()}/{branch}"
        for branch in centres["branch"].to_pylist()
    ]
    return pa.table(
        {
            "region": region_ids,
            "disc": to_list_array(
                radius * _pack_discs(_to_float64_matrix(centres["centre"])) + [x, y, 0]
            ),
        }
    )


def _pack_discs(centres: np.ndarray) -> np.ndarray:
    """Return one non-overlapping disc per centroid, all within the unit disc."""
    coords = compute_tsne(centres)
    radii = (
        np.sqrt(_squared_distances(coords) + np.diag(np.full(len(coords), 4))).min(
            axis=1
        )
        / 2
    )
    return (
        np.column_stack([coords, radii])
        / (np.linalg.norm(coords, axis=1) + radii).max()
    )


def _embed_tile(sheet: pa.Table) -> pa.Table:
    sheet, (*centre, radius) = sheet.sort_by("_digest"), sheet["disc"][0].as_py()
    x, y = (radius * compute_tsne(_to_float64_matrix(sheet["point"])) + centre).T
    return pa.table({"_digest": sheet["_digest"], "x": x, "y": y})


def _to_float64_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return to_matrix(vectors.combine_chunks(), len(vectors[0])).astype(np.float64)


def compute_tsne(matrix: np.ndarray) -> np.ndarray:
    """Run exact t-SNE with PCA initialization on a bounded number of rows, scaling the result to the unit disc."""
    centred = matrix.astype(np.float64) - matrix.mean(axis=0, dtype=np.float64)
    components = svd_from_gram(centred.T @ centred, 2)[1]
    if not (centred @ components).any():
        return np.zeros((len(matrix), 2))
    affinities = _compute_affinities(_squared_distances(centred)).astype(np.float32)
    coords = (1e-2 * _scale_to_unit_disc(centred @ components)).astype(np.float32)
    velocity = np.zeros_like(coords)
    # Reuse the same two buffers across iterations so that they stay in the CPU cache.
    kernel = np.empty_like(affinities)
    forces = np.empty_like(affinities)
    scaled_affinities = {4: 4 * affinities, 1: affinities}
    for step in range(STEPS):
        exaggeration = 4 if step < EXAGGERATED_STEPS else 1
        squared_norms = np.square(coords).sum(axis=1)
        np.add(squared_norms, squared_norms[:, None], out=kernel)
        kernel -= np.matmul(2 * coords, coords.T, out=forces)
        np.maximum(kernel, 0, out=kernel)
        kernel += 1
        np.reciprocal(kernel, out=kernel)
        np.fill_diagonal(kernel, 0)
        np.divide(kernel, -kernel.sum(), out=forces)
        forces += scaled_affinities[exaggeration]
        forces *= kernel
        velocity = 0.8 * velocity + len(matrix) / exaggeration * (
            forces @ coords - forces.sum(axis=1, keepdims=True) * coords
        )
        coords += velocity
    return _scale_to_unit_disc(coords.astype(np.float64))


def _scale_to_unit_disc(coords: np.ndarray) -> np.ndarray:
    centred = coords - coords.mean(axis=0)
    return centred / (np.linalg.norm(centred, axis=1).max() or 1)


def _squared_distances(matrix: np.ndarray) -> np.ndarray:
    squared_norms = np.square(matrix).sum(axis=1)
    return np.maximum(squared_norms + squared_norms[:, None] - 2 * matrix @ matrix.T, 0)


def _compute_affinities(distances: np.ndarray) -> np.ndarray:
    """Compute symmetric neighbour probabilities, bisecting each row's kernel bandwidth to match ``PERPLEXITY``."""
    off_diagonal = ~np.eye(len(distances), dtype=bool)
    min_distances = distances.min(
        axis=1, where=off_diagonal, initial=np.inf, keepdims=True
    )
    scaled_distances = off_diagonal * (distances - min_distances) / distances.max()
    log_precision = np.zeros((len(distances), 1))
    step = 16.0
    while step > 1e-3:
        weights = off_diagonal * np.exp(-np.exp(log_precision) * scaled_distances)
        probs = weights / weights.sum(axis=1, keepdims=True)
        entropy = -(probs * np.log(probs + 1e-30)).sum(axis=1, keepdims=True)
        log_precision = log_precision + np.where(
            entropy > math.log(PERPLEXITY), step, -step
        )
        step = step / 2
    return (probs + probs.T) / (2 * len(probs))
