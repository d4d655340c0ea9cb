"""Tests of embedding near-duplicate detection against a brute-force comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from aislekit.llm.pivot_index import IndexSettings, find_near_duplicates
from aislekit.llm.queries import deduplicate_embeddings
from aislekit.sources.tables import create_local_dataframe
from tests.llm import plain
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns
from tests.support import load

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def rotate_vectors(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Normalize each vector and rotate it in a random direction to the given cosine similarity with the original."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(seed).normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def brute_force_components(vectors: np.ndarray) -> list[tuple]:
    edges = plain.find_similar_vector_pairs(vectors, 0.95)
    degrees = Counter(node for edge in edges for node in edge)
    roots = plain.components(range(len(vectors)), edges)
    return [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in sorted(roots.items())
    ]


def test_finds_nearly_all_pairs_just_above_threshold_and_none_below(spark):
    centres = np.random.default_rng(0).normal(size=(3000, 64))
    vectors = np.vstack(
        [
            centres,
            rotate_vectors(centres[:2000], 0.9501, 1),
            rotate_vectors(centres[2000:], 0.9499, 2),
        ]
    )
    actual = sorted(
        find_near_duplicates(
            create_local_dataframe(
                spark, enumerate(np.float32(vectors)), EMBEDDINGS_SCHEMA
            )
        ).collect()
    )
    assert (
        sum(row.component_id == row.vec_id - 3000 for row in actual[3000:5000])
        >= 0.99 * 2000
    )
    assert not any(row.n_links for row in actual[5000:])


@pytest.mark.parametrize(
    "settings",
    [
        IndexSettings(),
        IndexSettings(tile_rows=40),
        IndexSettings(tile_rows=40, min_shared=1),
    ],
    ids=["whole lists", "split lists and tiles", "tiles only"],
)
def test_counts_each_edge_once_in_dense_clusters(spark, small_batches, settings):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(100, 32))
    chain = [rng.normal(size=(1, 32))]
    for step in range(15):
        chain.append(rotate_vectors(chain[-1], 0.97, step))
    clusters = [
        rotate_vectors(centres[:1].repeat(150, axis=0), 0.995, 1),
        rotate_vectors(centres[1:2].repeat(40, axis=0), 0.975, 2),
    ]
    vectors = rng.permutation(
        np.float32(
            np.vstack([centres, *chain, *clusters, centres[:2].repeat(20, axis=0)])
        )
    )
    assert sorted(
        find_near_duplicates(
            create_local_dataframe(spark, enumerate(vectors), EMBEDDINGS_SCHEMA),
            settings,
        ).collect()
    ) == (brute_force_components(vectors))


def test_edge_case_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    unmatched_rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 1.0, 1.0]),
        (21, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    matched_rows = [
        (30, [3e38, 3e38]),
        (31, [1e-40, 1e-40]),
        (32, [1.0, 1.0]),
        (32, [1.0, 1.0]),
    ]
    actual = find_near_duplicates(
        with_conflicting_columns(
            create_local_dataframe(
                spark, [*unmatched_rows, *matched_rows], EMBEDDINGS_SCHEMA
            )
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in unmatched_rows] + [
        (n, 3, 30, n == 30) for n, _ in matched_rows
    ]
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert find_near_duplicates(
        create_local_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
    ).collect() == [(1, 0, 1, True)] * len(rows)


def test_deduplicate_embeddings_matches_brute_force(spark, data_dir):
    vectors = np.array(
        load(data_dir, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    assert sorted(
        deduplicate_embeddings(spark, data_dir).collect()
    ) == brute_force_components(vectors)
