"""Near-duplicate detection using a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Each tree node samples positions of the MinHash signature and splits its documents by the hash values at
   those positions. Small nodes are compared pairwise using sketches; oversized nodes are split again.
   The number of trees is chosen to reach the target recall.
3. Each connected component of the candidate graph is a neighbourhood. Its edges are verified against the full
   shingle sets, in blocks of bounded size. Only the texts of candidate documents are re-read or shuffled.

Tasks emit spanning edges instead of all pairs, so the row count stays linear in the size of a duplicate cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from aislekit.llm import shingles
from aislekit.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from aislekit.llm.rows import (
    task_salt,
    with_row_key,
    map_groups,
    row_key,
    materialize,
    drop_rejected,
)
from aislekit.llm.words import map_texts, text_chunks, text_or_empty
from aislekit.operators.joins import LookupTable, deduplicate_by_key, join_lookup


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings for the join.

    ``recall`` is the probability that a pair exactly at the threshold shares a node at the maximum depth in
    at least one tree. Most pairs are compared in a small node much earlier and are far less likely to be missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    small_node_docs: int = 256
    levels_per_pass: int = 4
    passes: int = 2
    block_docs: int = 2048
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1."
            )

    @property
    def second_branch_rate(self) -> float:
        """Probability of sampling a second position, set so a pair at the threshold shares one child on average."""
        return 1 / self.threshold - 1

    @property
    def trees(self) -> int:
        """Number of trees required to reach the target recall.

        All trees use the same signature, so they are only conditionally independent given a pair's number of
        matching hashes. The miss probability is averaged over the binomial distribution of that number.
        """
        num_hashes = shingles.MINHASHES
        match_counts = np.arange(shingles.MINHASHES + 1)
        binomial_coeffs = np.array(
            [math.comb(num_hashes, k) for k in match_counts], float
        )
        pmf = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (num_hashes - match_counts)
        )
        collision_prob = np.ones(num_hashes + 1)
        for _ in range(self.levels_per_pass * self.passes):
            branch_prob = match_counts / num_hashes * collision_prob
            collision_prob = 1 - (1 - branch_prob) * (
                1 - self.second_branch_rate * branch_prob
            )
        return next(
            num_trees
            for num_trees in count(1)
            if pmf @ (1 - collision_prob) ** num_trees <= 1 - self.recall
        )


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each (``doc_id``, ``text``) row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals the
    row's own id. The similarity threshold is inclusive.

    Texts that are null or contain no words never match. Rows with a null id never match either, and are kept
    with a null component. Rows that share an id are evaluated on their own texts, and duplicate rows get the
    same result. Other columns are ignored, and empty input produces empty output.
    """
    signatures = materialize(_compute_signatures(docs, settings), "signatures")
    is_valid = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    rows = signatures.withColumn("doc_id", col("row_key.doc_id"))
    groups = (
        rows.filter(is_valid)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    labelled = join_lookup(
        rows, groups.filter("n > 1").drop("n"), ["fingerprint"], task_salt()
    )
    labelled = labelled.withColumn(
        "member", when(is_valid, coalesce("first", "doc_id"))
    )
    canonical_docs = labelled.filter("member = doc_id").select(
        "member", "row_key", "signature", "sketch"
    )
    representatives = materialize(
        deduplicate_by_key(canonical_docs, "row_key", signatures), "representatives"
    )

    candidate_edges, centrality = _grow_trees(representatives, settings)
    candidate_docs = _join_candidate_texts(
        representatives, connected_components(candidate_edges), centrality, docs
    )
    components = connected_components(_verify_candidates(candidate_docs, settings))
    component_id = coalesce("root", "member", "doc_id")
    return join_lookup(labelled, components, ["member"], task_salt()).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each duplicate cluster, preserving all columns."""
    dedup_results = find_near_duplicates(docs, settings)
    retained_docs = drop_rejected(with_row_key(docs, row_key("text")), dedup_results)
    return deduplicate_by_key(
        retained_docs, "row_key", dedup_results.filter("kept")
    ).select("row.*")


def _compute_signatures(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = shingles.shingle_sets(batch["text"], settings.shingle_words)
        signatures = shingles.signatures(shingle_sets)
        return pa.record_batch(
            {
                "row_key": batch["row_key"],
                "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
                "fingerprint": [
                    xxh3_128_digest(shingle_set.tobytes())
                    for shingle_set in shingle_sets
                ],
                "signature": [signature.tobytes() for signature in signatures],
                "sketch": [
                    sketch.tobytes() for sketch in shingles.build_sketches(signatures)
                ],
            }
        )

    texts = docs.select(row_key("text"), text_or_empty())
    key_type = texts.schema["row_key"].dataType.simpleString()
    schema = f"row_key {key_type}, n_shingles long, fingerprint binary, signature binary, sketch binary"
    return map_texts(texts, hash_batch, schema)


def _assign_root_nodes(df: DataFrame, settings: JoinSettings) -> DataFrame:
    return df.withColumn(
        "node", explode(sequence(lit(1).cast("long"), lit(settings.trees)))
    )


def _descend(df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Move rows down ``levels_per_pass`` levels. A node id is the hash of its path and seeds its position sampling."""
    has_second_branch = pmod(
        xxhash64("node"), lit(1 << 20)
    ) < settings.second_branch_rate * (1 << 20)
    branches = when(has_second_branch, lit([0, 1])).otherwise(lit([0]))
    position = pmod(xxhash64("node", "branch"), lit(shingles.MINHASHES)).cast("int")
    child = xxhash64("node", "branch", substring("signature", 2 * position + 1, 2))
    for _ in range(settings.levels_per_pass):
        df = df.withColumn("branch", explode_outer(branches)).withColumn("node", child)
    return df.drop("branch")


def _grow_trees(
    representatives: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return candidate edges and a centrality score (``crowding``) for each member of an oversized node."""
    frontier = _assign_root_nodes(representatives.drop("row_key"), settings)
    small_node_dfs = []
    large_node_dfs = []
    for _ in range(settings.passes):
        frontier = _descend(frontier.drop("size", "root"), settings)
        node_stats = frontier.groupBy("node").agg(
            F.count("*").alias("size"), F.min("member").alias("root")
        )
        large_nodes = LookupTable.of(
            node_stats.filter(col("size") > settings.small_node_docs)
        )
        with_sizes = large_nodes.join(frontier, ["node"], "member")
        small_node_dfs.append(
            with_sizes.filter("size IS NULL").select("node", "member", "sketch")
        )
        is_last_pass = large_nodes.table.isEmpty()
        frontier = (
            with_sizes.limit(0)
            if is_last_pass
            else materialize(with_sizes.filter("size IS NOT NULL"), "crowds")
        )
        large_node_dfs.append(frontier)
        if is_last_pass:
            break
    max_distance = shingles.max_sketch_distance(settings.threshold)
    sketch_edges = map_groups(
        reduce(DataFrame.union, small_node_dfs),
        ["node"],
        lambda batch, offsets: [_compare_node_pairs(batch, offsets, max_distance)],
        EDGE_SCHEMA,
    )
    # Documents still in an oversized node at this depth are similar enough to skip the sketch comparison.
    candidate_edges = sketch_edges.union(frontier.select("member", "root"))
    return candidate_edges, large_node_dfs[0].groupBy("member").agg(
        F.sum("size").alias("crowding")
    )


def _compare_node_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs of sketches within each node, vectorized over rows at lag 1, then lag 2, and so on."""
    sizes = np.diff(offsets)
    batch = batch.filter(np.repeat(sizes > 1, sizes))
    sizes = sizes[sizes > 1]
    sketches = shingles.read_sketches(batch["sketch"])
    indices = np.arange(batch.num_rows)
    rows_after = np.repeat(sizes.cumsum(), sizes) - indices - 1
    pairs = [np.empty((2, 0), np.int64)]
    for lag in range(1, sizes.max(initial=0)):
        indices = indices[rows_after[indices] >= lag]
        matches = indices[
            shingles.sketch_distances(sketches[indices], sketches[indices + lag])
            <= max_distance
        ]
        pairs.append(np.stack([matches, matches + lag]))
    return spanning_edges(batch["member"].to_numpy(), *np.concatenate(pairs, axis=1))


def _join_candidate_texts(
    representatives: DataFrame,
    components: DataFrame,
    centrality: DataFrame,
    docs: DataFrame,
) -> DataFrame:
    """Return the representatives that have at least one candidate, with their ``neighbourhood`` and ``text``."""
    roots = components.select(col("root").alias("member"), "root").distinct()
    members = (
        components.union(roots)
        .toDF("member", "neighbourhood")
        .join(centrality, "member", "left")
    )
    candidates = join_lookup(representatives, members, ["member"], "row_key", "inner")
    texts = join_lookup(
        docs.select(row_key("text"), text_or_empty()),
        candidates,
        ["row_key"],
        task_salt(),
        "inner",
    )
    return materialize(texts.distinct(), "neighbours")


def _blocks_needed(settings: JoinSettings) -> Column:
    return ceil(
        greatest(
            F.count("*") / settings.block_docs,
            F.sum(octet_length("text")) / settings.block_bytes,
        )
    )


def _verify_candidates(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return exact edges. Split large neighbourhoods into blocks, replicating the most central document to each."""
    anchor = F.min(struct(-coalesce("crowding", lit(0)), "member"))["member"]
    plans = candidates.groupBy("neighbourhood").agg(
        _blocks_needed(settings).alias("blocks"), anchor.alias("anchor")
    )
    large_neighbourhoods = LookupTable.of(plans.filter("blocks > 1"))
    block_id = coalesce(pmod(xxhash64("member"), "blocks"), lit(0))
    block_docs = large_neighbourhoods.join(
        candidates, ["neighbourhood"], "member"
    ).withColumn("block", block_id)
    block_ids = when(col("member") == col("anchor"), _below("blocks")).otherwise(
        array("block")
    )
    edges = _find_exact_edges(
        block_docs.withColumn("block", explode(block_ids)),
        ["neighbourhood", "block"],
        settings,
    )
    if large_neighbourhoods.table.isEmpty():
        return edges
    edges = materialize(edges, "block-links")
    return edges.union(
        _link_across_blocks(
            block_docs.filter("blocks > 1"), connected_components(edges), settings
        )
    )


def _link_across_blocks(
    block_docs: DataFrame, components: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find cross-block edges, which are only needed for documents not yet connected to the anchor.

    Each such document is replicated to every other block containing a document that shares a tree node with it.
    """
    roots = LookupTable.of(components)
    labelled = roots.join(block_docs, ["member"], "row_key")
    labelled = roots.renamed("anchor", "anchor_root").join(
        labelled, ["anchor"], "member"
    )
    unmatched = labelled.filter(
        coalesce("root", "member") != coalesce("anchor_root", "anchor")
    )
    block_nodes = _descend(_assign_root_nodes(block_docs, settings), settings).select(
        "neighbourhood", "node", col("block").alias("host")
    )
    unmatched_nodes = _descend(
        _assign_root_nodes(unmatched, settings), settings
    ).select("neighbourhood", "node", "member", "block")
    collisions = join_lookup(
        unmatched_nodes,
        block_nodes.distinct(),
        ["neighbourhood", "node"],
        "member",
        "inner",
    ).filter("host != block")
    target_blocks = collisions.select("member", col("host").alias("block")).distinct()
    probes = join_lookup(
        unmatched.drop("block"), target_blocks, ["member"], "row_key", "inner"
    )

    keys = ["neighbourhood", "block"]
    salt_counts = LookupTable.of(
        probes.groupBy(*keys).agg(_blocks_needed(settings).alias("visits"))
    )
    salted_probes = salt_counts.join(probes, keys, "member").withColumn(
        "visit", pmod(F.hash("member"), "visits")
    )
    replicas = salt_counts.join(block_docs, keys, "member", "inner").withColumn(
        "visit", explode(_below("visits"))
    )
    return _find_exact_edges(
        salted_probes.unionByName(replicas, allowMissingColumns=True),
        [*keys, "visit"],
        settings,
    )


def _below(column_name: str) -> Column:
    return sequence(lit(0), col(column_name) - 1)


def _find_exact_edges(
    df: DataFrame, keys: list[str], settings: JoinSettings
) -> DataFrame:
    threshold = Fraction(settings.threshold).limit_denominator(1_000_000)
    max_distance = shingles.max_sketch_distance(settings.threshold)

    def verify_blocks(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        sets_by_chunk = (
            shingles.shingle_sets(chunk["text"], settings.shingle_words)
            for chunk in text_chunks(batch)
        )
        shingle_sets = [s for sets in sets_by_chunk for s in sets]
        sketches = shingles.read_sketches(batch["sketch"])
        roots = [
            start
            + shingles.exact_roots(
                shingle_sets[start:end], sketches[start:end], threshold, max_distance
            )
            for start, end in pairwise(offsets)
        ]
        yield spanning_edges(
            batch["member"].to_numpy(), np.arange(batch.num_rows), np.concatenate(roots)
        )

    return map_groups(
        df.select(*keys, "member", "sketch", "text"), keys, verify_blocks, EDGE_SCHEMA
    )
