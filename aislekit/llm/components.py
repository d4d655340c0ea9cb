"""Connected components, computed with NumPy within a task and with joins across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from aislekit.llm.rows import materialize
from aislekit.operators.joins import LookupTable

EDGE_SCHEMA = "member long, root long"


def local_roots(num_vertices: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest vertex index in each vertex's component, given edges between ``left`` and ``right``."""
    roots = np.arange(num_vertices)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def spanning_edges(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce edges, given as index pairs into ``ids``, to at most one edge per id while preserving connectivity."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    roots = unique_ids[local_roots(len(unique_ids), inverse[left], inverse[right])]
    return pa.record_batch(
        {"member": unique_ids[roots != unique_ids], "root": roots[roots != unique_ids]}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each id in the (``member``, ``root``) edges to the smallest id in its component, omitting self-mappings.

    Each vertex takes its smallest neighbour as its parent, and edges are redirected to the parents until they
    form stars (Liu and Tarjan, 2019). Path lengths halve in each iteration, the edge count never grows, and
    adjacency lists are never collected. Each iteration is materialized, so losing an executor only reruns its tasks.
    """
    edges = materialize(_orient_edges(edges).distinct(), "links")
    while True:
        parents = LookupTable.of(
            edges.groupBy(col("member").alias("child")).agg(
                F.min("root").alias("parent")
            )
        )
        with_parents = parents.renamed("member", "member_parent").join(
            edges, ["member"], "root"
        )
        with_parents = parents.renamed("root", "root_parent").join(
            with_parents, ["root"], "member"
        )
        is_parent_edge = col("root") == col("member_parent")
        if with_parents.filter(
            ~is_parent_edge | col("root_parent").isNotNull()
        ).isEmpty():
            return edges
        updated_edges = with_parents.select(
            when(is_parent_edge, col("member"))
            .otherwise(col("member_parent"))
            .alias("member"),
            coalesce("root_parent", "root").alias("root"),
        )
        edges = materialize(_orient_edges(updated_edges).distinct(), "links")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("member", "root").alias("member"), least(
        "member", "root"
    ).alias("root")
    return edges.filter("member != root").select(*endpoints)
