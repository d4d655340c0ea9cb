"""Tests that near-duplicate clusters match a brute-force comparison, even when nodes and blocks overflow."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from aislekit.llm import chosen_path, shingles
from aislekit.llm.components import EDGE_SCHEMA, connected_components
from aislekit.llm.queries import NEAR_DUPLICATE_SETTINGS, deduplicate_documents
from aislekit.operators import joins
from aislekit.sources.tables import create_local_dataframe
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import load


def get_component_ids(
    spark, texts: list[str | None], settings: chosen_path.JoinSettings
) -> dict[int, int]:
    rows = chosen_path.find_near_duplicates(
        documents(spark, enumerate(texts)), settings
    ).collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    shingle_counts = [
        len(plain.shingles(text, settings.shingle_words)) for text in texts
    ]
    assert [row.n_shingles for row in sorted(rows)] == shingle_counts
    return {row.doc_id: row.component_id for row in rows}


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    edges = [
        *((n, n + 1) for n in range(-20, 20)),
        *((999, n) for n in range(100, 300)),
        (7, 7),
        (50, 50),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    expected = plain.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA)
    ).collect()
    assert sorted(actual) == sorted(
        (member, root) for member, root in expected.items() if member != root
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    doc_words = [[f"d{doc}w{word}" for word in range(100)] for doc in range(100)]
    text_arrays = [
        pa.array(" ".join(words[start : start + 90]) for words in doc_words)
        for start in (0, 10)
    ]
    agreement = np.equal(
        *(shingles.signatures(shingles.shingle_sets(texts, 1)) for texts in text_arrays)
    ).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.015)
    assert agreement.std() == pytest.approx(
        (0.8 * 0.2 / shingles.MINHASHES) ** 0.5, rel=0.25
    )


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair in range(400):
        words = [f"p{pair}w{word}" for word in range(102)]
        texts += [" ".join(words), " ".join(words[: 87 - pair % 2]).upper()]
    assert get_component_ids(spark, texts, NEAR_DUPLICATE_SETTINGS) == {
        n: n - (n % 4 == 1) for n in range(800)
    }


@pytest.mark.parametrize(
    "limits",
    [{}, {"small_node_docs": 8, "block_docs": 16}],
    ids=["roomy", "crowded nodes and many blocks"],
)
def test_near_duplicate_clusters_and_chains_match_brute_force(
    spark, small_batches, limits
):
    original = generate_text(1, 200, vocabulary=5000)
    chain = [generate_text(2, 200, vocabulary=5000)]
    for step in range(40):
        chain.append(replace_random_words(chain[-1], 4, step))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *[original] * 30,
        *(replace_random_words(original, n % 9, n) for n in range(150)),
    ]
    texts += [f"{original[:400]} {generate_text(seed, 100)}" for seed in range(50)]
    random.Random(0).shuffle(texts)
    actual = get_component_ids(spark, texts, replace(NEAR_DUPLICATE_SETTINGS, **limits))
    assert actual == plain.text_components(dict(enumerate(texts)), 3, 85)


def test_keeps_one_row_per_cluster(spark):
    rows = make_edge_case_rows(10)
    near_duplicates = [
        (500, EDGE_CASE_TEXTS[-1] + " more", "en", "web"),
        (501, "two words", None, None),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, *near_duplicates]))
    deduplicated = chosen_path.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(
        row[:4] for row in deduplicated.collect()
    ) == to_sorted_tuples(set(rows))


def test_empty_input_returns_no_rows(spark):
    assert chosen_path.drop_near_duplicates(documents(spark, [])).collect() == []


def test_higher_recall_requires_more_trees():
    assert (
        replace(NEAR_DUPLICATE_SETTINGS, threshold=1).trees
        == 1
        < replace(NEAR_DUPLICATE_SETTINGS, recall=0.9).trees
        < NEAR_DUPLICATE_SETTINGS.trees
    )
    with pytest.raises(ValueError, match="recall"):
        chosen_path.JoinSettings(recall=1)


@pytest.mark.parametrize(
    "settings",
    [NEAR_DUPLICATE_SETTINGS, chosen_path.JoinSettings()],
    ids=["0.85", "0.8"],
)
def test_trees_with_shared_signature_meet_target_recall(settings):
    rng, n_pairs = np.random.default_rng(0), 1_000_000
    agreement = (
        rng.binomial(shingles.MINHASHES, settings.threshold, n_pairs)
        / shingles.MINHASHES
    )
    shared_nodes = np.full(n_pairs, settings.trees)
    for _ in range(settings.levels_per_pass * settings.passes):
        shared_nodes = rng.binomial(
            shared_nodes + rng.binomial(shared_nodes, settings.second_branch_rate),
            agreement,
        )
    assert (shared_nodes > 0).mean() >= settings.recall


def test_deduplicate_documents_matches_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in load(data_dir, "documents").to_pylist()
    }
    actual = {
        row.doc_id: row.component_id
        for row in deduplicate_documents(spark, data_dir).collect()
    }
    assert actual == plain.text_components(texts, 3, 85)
