"""Tests that sources meet their targets and the splitting tree assigns each block to exactly one shard."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from aislekit.llm import mixing
from aislekit.llm.queries import mix_sources, source_weights
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import load

SMALL_SHARD_SETTINGS = mixing.MixSettings(budget=1.5, shard_words=3_000, block_words=40)


@pytest.mark.parametrize(
    ("sizes", "weights", "budget", "targets"),
    [
        ([100, 100], [1, 1], 1.5, [150, 150]),
        ([10, 1000, 190], [3, 1, 2], 1.5, [20, 1400, 380]),
        ([0, 100, 100], [3, 1, 0], 0.25, [0, 50, 0]),
        ([10, 20], [1, 1], 5, [20, 40]),
        ([], [], 1, []),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(
    sizes, weights, budget, targets
):
    assert mixing.allocate_budget(sizes, weights, budget, max_epochs=2) == targets


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = np.array([360, 0, 1, 97])
    rows = mixing.assign_blocks_to_shards(spark, quotas, shards, seed=3).collect()
    expected_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[:2] for row in rows) == expected_blocks
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        len(shard_sizes) == shards
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_shard_composition_matches_global_shuffle_distribution():
    samples = np.array(
        [
            mixing.shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0]
            for seed in range(3000)
        ]
    )
    assert samples.mean() == pytest.approx(200 * 0.3, abs=0.4)
    assert samples.var() == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_mix_matches_plan_and_is_independent_of_partitioning(spark, many_partitions):
    sources = ["big", "big", "big", "Small", None]
    rows = [
        (1000 + n, generate_text(n, 5 + n % 30), "en", sources[n % 5])
        for n in range(600)
    ]
    rows += [row for row in make_edge_case_rows() if len(row[1] or "") < 1000] + [
        (7000, "again and again", "en", "big")
    ] * 200
    docs = with_conflicting_columns(documents(spark, rows))
    mix = mixing.plan_mix(docs, source_weights, SMALL_SHARD_SETTINGS)
    planned = mix.documents.collect()
    mixed = mix.apply(docs, "shard").collect()

    expected_sizes = [
        (doc_id, source, len(plain.words(text))) for doc_id, text, _, source in rows
    ]
    assert to_sorted_tuples(row[:3] for row in planned) == to_sorted_tuples(
        expected_sizes
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in planned)
    for source, target in {row.source: row.target for row in planned}.items():
        n_sampled_words = sum(row.taken for row in planned if row.source == source)
        assert (
            abs(n_sampled_words - target)
            <= max(row.size for row in planned if row.source == source) / 2
        )
        assert n_sampled_words == sum(
            len(plain.words(row.text)) for row in mixed if row.source == source
        )

    assert list(mixed[0].asDict()) == docs.columns and mixed[0].row_key == "my row_key"
    first_shard = [row for row in mixed if row.shard == 0]
    assert (
        len({row.shard for row in mixed}) > 4
        and len({row.source for row in first_shard[:30]}) > 1
    )
    repartitioned_mix = mixing.plan_mix(
        docs.orderBy("text").repartition(3), source_weights, SMALL_SHARD_SETTINGS
    )
    assert to_sorted_tuples(repartitioned_mix.draws.collect()) == to_sorted_tuples(
        mix.draws.collect()
    )


def test_excludes_unweighted_sources_and_does_not_truncate_long_texts(spark):
    docs = documents(spark, make_edge_case_rows())
    mixed = mixing.plan_mix(docs, {"web": 1}, mixing.MixSettings(max_epochs=1)).apply(
        docs
    )
    assert to_sorted_tuples(mixed.collect()) == to_sorted_tuples(
        row for row in make_edge_case_rows() if row[3] and plain.words(row[1])
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    mix = mixing.plan_mix(documents(spark, rows), source_weights)
    assert [row.taken for row in mix.documents.collect()] == [0] * len(rows)
    assert mix.apply(documents(spark, rows)).collect() == []


def test_mix_sources_allocates_150_percent_of_corpus_size(spark, data_dir):
    report = mix_sources(spark, data_dir).toPandas()
    texts = load(data_dir, "documents").to_pandas().set_index("doc_id").text
    assert report["size"].tolist() == [
        len(plain.words(text)) for text in texts[report.doc_id]
    ]
    sources = report.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert sources.source_size.equals(sources["size"])
    assert sources.target.sum() == pytest.approx(1.5 * report["size"].sum())
    target_per_weight = sources.target / source_weights(list(sources.index))
    is_capped = sources.target == 2 * sources["size"]
    assert (
        np.ptp(target_per_weight[~is_capped]) < 1e-6
        and target_per_weight[is_capped].max() <= target_per_weight[~is_capped].min()
    )
    assert np.allclose(sources.taken, sources.target, rtol=0.1)
    assert report.first_shard.notna().equals(report.taken > 0)
