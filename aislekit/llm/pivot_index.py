"""Find near-duplicate embeddings with a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2013).

Each vector is represented by its ranked nearest pivots and added to their posting lists. Vectors that share
enough pivots are candidates, which are verified by cosine similarity in double precision. Each pair is
processed only in the posting list of its lowest shared pivot id, so matches are counted locally and the full
set of pairs is never materialized.

A posting list that is too large for one task is split by a second shared pivot. Lists that are still too large
are compared in tiles. Neither step drops any candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aislekit.llm.components import connected_components, local_roots
from aislekit.llm.rows import long_id, map_groups, materialize
from aislekit.operators.batches import (
    make_arrow_udf,
    group_indices,
    to_list_array,
    to_matrix,
)
from aislekit.operators.joins import join_lookup

ROWS_PER_MATMUL = 512
NO_PIVOT = -1
POSTING_LIST_KEYS = ["width", "first", "second"]


@dataclass(frozen=True)
class IndexSettings:
    """Pivots are chosen from a sample of ``8 * sqrt(n)`` vectors, capped at ``max_pivots``; all rows are indexed.

    Each vector is represented by its ``nearest`` pivots, and candidates must share at least ``min_shared`` of them.
    """

    threshold: float = 0.95
    max_pivots: int = 1 << 14
    nearest: int = 8
    min_shared: int = 2
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 1 <= self.min_shared <= self.nearest < 256):
            raise ValueError(
                "The threshold must be in (0, 1], and min_shared from 1 to nearest, which is below 256."
            )


def find_near_duplicates(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` counts the other rows found with cosine similarity at or above the threshold. ``component_id`` is
    the smallest id in the row's connected component, and ``kept`` is true if it equals the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match. Vectors of different
    dimensions never match each other. Rows with a null id never match and are kept with a null component.
    Repeated rows count as duplicates, other columns are ignored, and empty input produces empty output.
    """
    vector = col("embedding")
    fingerprint = struct(
        xxhash64(vector).alias("low"), xxhash64(size(vector), vector).alias("high")
    )
    is_valid = col("vec_id").isNotNull() & _is_finite_nonzero(vector)
    rows = embeddings.select(
        long_id("vec_id"), "embedding", when(is_valid, fingerprint).alias("fingerprint")
    )
    aggs = F.min("vec_id").alias("member"), count("*").alias("copies")
    vectors = materialize(
        rows.dropna(subset="fingerprint")
        .groupBy("fingerprint", "embedding")
        .agg(*aggs),
        "vectors",
    )

    pivots = choose_pivots(vectors, settings)
    index = materialize(
        assign_nearest_pivots(vectors, pivots, settings.nearest), "index"
    )
    matches = materialize(_search_index(index, len(pivots), settings), "found")
    duplicate_counts = vectors.select(
        "fingerprint", "member", (col("copies") - 1).alias("n_links")
    )
    totals = (
        duplicate_counts.union(matches.drop("root"))
        .groupBy("fingerprint", "member")
        .agg(F.sum("n_links").alias("n_links"))
    )
    matched_vectors = totals.filter("n_links > 0").join(
        connected_components(matches), "member", "left"
    )
    component_id = coalesce("root", "member", "vec_id")
    return join_lookup(rows, matched_vectors, ["fingerprint"], "vec_id").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def choose_pivots(vectors: DataFrame, settings: IndexSettings) -> np.ndarray:
    """Select unit-length pivots from a hash-based sample, separated by more than twice the threshold angle.

    Near-duplicates would rank multiple pivots from their own cluster randomly, and so share too few of them.
    """
    sample_size = min(math.ceil(8 * math.sqrt(vectors.count())), settings.max_pivots)
    sample = (
        vectors.orderBy("fingerprint")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    if not len(sample):
        return np.ones((1, 1), np.float32)
    dim = max(len(vector) for vector in sample)
    candidates = _normalize_rows(
        np.array(
            [np.resize(vector.values.to_numpy(), dim) for vector in sample], np.float64
        )
    )
    max_similarity = math.cos(2 * math.acos(settings.threshold))
    pivots = np.empty(candidates.shape, np.float32)
    num_pivots = 0
    for candidate in candidates.astype(np.float32):
        if (pivots[:num_pivots] @ candidate < max_similarity).all():
            pivots[num_pivots], num_pivots = candidate, num_pivots + 1
    return pivots[:num_pivots]


def assign_nearest_pivots(vectors: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """Add a ``pivots`` column with the ids of the ``k`` pivots nearest to each ``embedding``, nearest first."""
    broadcast_pivots, k = vectors.sparkSession.sparkContext.broadcast(pivots), min(
        k, len(pivots)
    )

    def rank_pivots(embeddings: pa.Array) -> pa.Array:
        ranking = np.empty((len(embeddings), k), np.int32)
        for dim, indices in group_indices(embeddings.value_lengths()).items():
            pivot_matrix = broadcast_pivots.value.take(
                np.arange(dim), axis=1, mode="wrap"
            )
            for rows in np.array_split(
                indices, math.ceil(len(indices) / ROWS_PER_MATMUL)
            ):
                distances = (
                    -_unit_vectors(embeddings.take(rows), dim).astype(np.float32)
                    @ pivot_matrix.T
                )
                top_k = distances.argpartition(k - 1)[:, :k]
                order = np.take_along_axis(distances, top_k, axis=1).argsort(
                    kind="stable"
                )
                ranking[rows] = np.take_along_axis(top_k, order, axis=1)
        return to_list_array(ranking)

    return vectors.withColumn(
        "pivots",
        make_arrow_udf(vectors.sparkSession, rank_pivots, "array<int>")("embedding"),
    )


def _unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    return _normalize_rows(to_matrix(embeddings, dim).astype(np.float64))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _search_index(
    index: DataFrame, num_pivots: int, settings: IndexSettings
) -> DataFrame:
    """Return each vector's matching row count and local component ``root`` for every tile in which it has matches."""
    min_shared = min(settings.min_shared, num_pivots)
    postings = _build_postings(index, min_shared, settings.tile_rows)
    part_counts = postings.groupBy(*POSTING_LIST_KEYS).agg(
        ceil(count("*") / settings.tile_rows).alias("parts")
    )
    num_parts = coalesce("parts", lit(1))
    tiled = (
        join_lookup(
            postings, part_counts.filter("parts > 1"), POSTING_LIST_KEYS, "member"
        )
        .withColumn("part", pmod("fingerprint.high", num_parts))
        .withColumn("other", explode(sequence(lit(0), num_parts - 1)))
        .withColumns(
            {"low_part": least("part", "other"), "high_part": greatest("part", "other")}
        )
        .drop("parts", "other")
    )

    def search_tiles(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, end in pairwise(offsets):
            if end - start > 1:
                yield _search_tile(
                    batch.slice(start, end - start), min_shared, settings.threshold
                )

    schema = "fingerprint struct<low: long, high: long>, member long, n_links long, root long"
    return map_groups(
        tiled, [*POSTING_LIST_KEYS, "low_part", "high_part"], search_tiles, schema
    )


def _build_postings(index: DataFrame, min_shared: int, tile_rows: int) -> DataFrame:
    """Return one row per vector and posting list, skipping pivot ids too high to be a pair's lowest shared pivot."""
    with_sorted_pivots = index.withColumns(
        {"pivots": sort_array("pivots"), "width": size("embedding")}
    )
    postings = with_sorted_pivots.withColumn(
        "first", explode(F.slice("pivots", 1, size("pivots") - min_shared + 1))
    )
    if min_shared < 2:
        return postings.withColumn("second", lit(NO_PIVOT))
    # Safe to broadcast: there is at most one row per pivot.
    large_lists = broadcast(
        postings.groupBy("first").count().filter(col("count") > tile_rows)
    )
    higher_pivots = F.filter("pivots", lambda pivot: pivot > col("first"))
    second_pivots = when(col("count").isNull(), lit([NO_PIVOT])).otherwise(
        higher_pivots
    )
    return (
        postings.join(large_lists, "first", "left")
        .withColumn("second", explode(second_pivots))
        .drop("count")
    )


def _search_tile(
    tile: pa.RecordBatch, min_shared: int, threshold: float
) -> pa.RecordBatch:
    dim, first, second, low, high = (
        tile[name][0].as_py() for name in [*POSTING_LIST_KEYS, "low_part", "high_part"]
    )
    pivots = to_matrix(tile["pivots"], len(tile["pivots"][0]))
    parts = tile["part"].to_numpy()
    left = np.flatnonzero(parts == low)
    right = np.flatnonzero(parts == high)

    pivot_ids, inverse = np.unique(pivots, return_inverse=True)
    membership = np.zeros((len(pivot_ids), len(right)), np.uint8)
    membership[inverse[right], np.arange(len(right))[:, None]] = 1
    earlier_membership = (
        membership * ((pivot_ids < max(first, second)) & (pivot_ids != first))[:, None]
    )
    shared_counts = membership[inverse[left]].sum(axis=1, dtype=np.uint8)
    is_candidate = (shared_counts >= min_shared) & ~earlier_membership[
        inverse[left]
    ].any(axis=1)
    if low == high:
        is_candidate = np.triu(is_candidate, 1)

    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    vectors = _unit_vectors(tile["embedding"], dim)
    rows, columns = np.nonzero(
        is_candidate[left_mask][:, right_mask]
        & (vectors[left] @ vectors[right].T >= threshold)
    )
    left = left[rows]
    right = right[columns]
    counts = tile["copies"].to_numpy()
    n_links = np.bincount(left, counts[right], len(counts)) + np.bincount(
        right, counts[left], len(counts)
    )
    roots = tile["member"].take(local_roots(len(counts), left, right))
    result = {
        "fingerprint": tile["fingerprint"],
        "member": tile["member"],
        "n_links": n_links.astype(np.int64),
    }
    return pa.record_batch(result | {"root": roots}).filter(n_links > 0)
