"""Tests for topic modeling of product descriptions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest

from aislekit.models.topics import TopicSettings
from aislekit.plans.text import description_topics
from tests.support import load, write_tables


def tokenize_description(description: list | None) -> list[str]:
    text = " ".join(entry for entry in description or [] if entry).lower()
    return ["".join(chars) for is_word, chars in groupby(text, str.isalpha) if is_word]


def test_every_product_with_tokens_gets_a_topic_distribution(spark, any_dir, tmp_path):
    rows = description_topics(spark, any_dir, str(tmp_path)).collect()
    tokens_by_product = {
        row["product_id"]: tokenize_description(row["description"])
        for row in load(any_dir, "products").to_pylist()
    }
    topics = {topic["topic"]: topic for topic in load(tmp_path, "topics").to_pylist()}
    assert sorted(row.product_id for row in rows) == sorted(tokens_by_product)
    for row in rows:
        assert row.word_count == len(tokens_by_product[row.product_id])
        if row.word_count:
            assert len(row.topic_weights) == 10 and sum(
                row.topic_weights
            ) == pytest.approx(1)
            assert row.main_topic == row.topic_weights.index(max(row.topic_weights))
            assert row.top_words == topics[row.main_topic]["words"]
        else:
            assert row[2:] == (None, None, None)
    vocabulary = set().union(*tokens_by_product.values()) - {"the", "and", "of"}
    for topic in topics.values():
        assert len(set(topic["words"]) & vocabulary) == 10
        assert topic["weights"] == sorted(topic["weights"], reverse=True)
    assert len({tuple(row.top_words) for row in rows if row.word_count}) >= 3


def test_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(0)
    topic_vocabularies = [
        [stem + letter for letter in "abcdefghijkl"]
        for stem in ("pot", "car", "toy", "pen")
    ]
    products = [
        {"product_id": i, "description": rng.choices(topic_vocabularies[i % 4], k=15)}
        for i in range(400)
    ]
    rows = description_topics(
        spark, write_tables(tmp_path, products=products)
    ).collect()
    label_counts_by_topic = {
        topic: Counter(row.product_id % 4 for row in rows if row.main_topic == topic)
        for topic in range(10)
    }
    assert sum(
        max(counts.values(), default=0) for counts in label_counts_by_topic.values()
    ) > 0.95 * len(rows)


def test_hashed_terms_contribute_to_topics_and_top_words(spark, tmp_path):
    texts = ["apple pear plum grape"] * 40 + ["drill hammer wrench drill"] * 20
    input_dir = write_tables(
        tmp_path,
        products=[
            {"product_id": i, "description": [text]} for i, text in enumerate(texts)
        ],
    )
    settings = TopicSettings(topics=2, own_columns=4, shared_columns=64)
    fruit_row, *_, tools_row = sorted(
        description_topics(spark, input_dir, settings=settings).collect()
    )
    assert (
        tools_row.main_topic != fruit_row.main_topic
        and max(tools_row.topic_weights) > 0.8
    )
    assert tools_row.top_words[0] == "drill" and set(tools_row.top_words[1:3]) == {
        "hammer",
        "wrench",
    }


def test_stop_word_only_description_gets_uniform_distribution(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        products=[{"product_id": 1, "description": ["The and", None, "of 42"]}],
    )
    assert description_topics(spark, input_dir).collect() == [(1, 3, [0.1] * 10, 0, [])]
