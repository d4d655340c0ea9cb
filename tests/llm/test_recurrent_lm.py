"""Test the GRU against finite differences and a per-token reference, and the language model on held-out text."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from aislekit.llm import gru
from aislekit.llm.queries import score_with_recurrent_model
from aislekit.llm.recurrent_lm import (
    RARE_UNIT,
    ModelSettings,
    RecurrentModel,
    assign_word_units,
)
from aislekit.llm.words import lengths_to_offsets
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import load


@pytest.fixture
def weights() -> gru.Weights:
    rng = np.random.default_rng(0)
    return {
        name: rng.normal(0, 0.7, param.shape)
        for name, param in gru.init_weights(np.ones((3, 4)), 5, 0).items()
    }


def reference_score(weights: gru.Weights, units: list[int]) -> float:
    def softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp(logits) / np.exp(logits).sum()

    class_size = weights["unit_bias"].shape[1]
    state = np.zeros(weights["embedding"].shape[1])
    log_prob = 0.0
    for prev_unit, unit in zip([gru.END_UNIT, *units], units):
        embedded = (
            weights["embedding"][prev_unit]
            + weights["class_embedding"][prev_unit // class_size]
        )
        input_proj = embedded @ weights["input"] + weights["bias"][:, 0]
        hidden_proj = state @ weights["recurrent"]
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, unit_offset = divmod(unit, class_size)
        log_prob += np.log10(
            softmax(state @ weights["class_output"] + weights["class_bias"])[class_id]
        )
        log_prob += np.log10(
            softmax(
                state @ weights["unit_output"][class_id]
                + weights["unit_bias"][class_id]
            )[unit_offset]
        )
    return log_prob


@pytest.mark.parametrize("window", [1, 7, 10**6])
def test_hidden_state_carries_across_scoring_windows(weights, monkeypatch, window):
    monkeypatch.setattr(gru, "SCORING_WINDOW_TOKENS", window)
    sequences = [
        [*np.random.default_rng(length).integers(1, 12, length), gru.END_UNIT]
        for length in (3, 0, 40, 3, 11)
    ]
    actual = gru.score(
        weights,
        np.concatenate(sequences),
        lengths_to_offsets([len(seq) for seq in sequences]),
    )
    assert actual == pytest.approx([reference_score(weights, seq) for seq in sequences])


def test_gradients_match_finite_differences(weights):
    sequences = [[3, 7, 0], [11, 0], [5, 5, 9, 2, 0]]
    targets = np.array([sequences[0] + sequences[1], sequences[2]]).T
    gradients, _ = gru.gradients(
        weights, np.ones((2, 5)), np.roll(targets, 1, axis=0), targets
    )

    def compute_loss(name: str, delta: np.ndarray) -> float:
        return -np.log(10) * sum(
            reference_score(weights | {name: weights[name] + delta}, seq)
            for seq in sequences
        )

    for name, gradient in gradients.items():
        delta = np.random.default_rng(1).normal(0, 1e-6, gradient.shape)
        assert (gradient * delta).sum() == pytest.approx(
            (compute_loss(name, delta) - compute_loss(name, -delta)) / 2, rel=1e-5
        )


def test_frequent_words_get_dedicated_units_and_rare_words_share_units():
    units = assign_word_units(np.array([10**6, 5000, *[10] * 800]), 10)
    assert np.bincount(units).tolist() == [1, 1, *[100] * 8]


@pytest.mark.parametrize("max_frequent_words", [0, 25, 10**6])
def test_scores_match_reference_for_any_frequent_word_limit(
    spark, small_batches, max_frequent_words
):
    train_texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_text(i, 40, "W") for i in range(100)),
    ]
    eval_texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_text(-i, 30, vocabulary=400) for i in range(20)),
    ]
    settings = ModelSettings(
        classes=4, class_size=5, max_frequent_words=max_frequent_words, pass_shares=(1,)
    )
    model = RecurrentModel.fit(documents(spark, enumerate(train_texts)), settings)
    scored_rows = sorted(model.score(documents(spark, enumerate(eval_texts))).collect())
    np.testing.assert_allclose(
        [row[1:4] for row in scored_rows],
        plain.unigram_scores(train_texts, eval_texts),
        rtol=1e-12,
    )

    lexicon = model.lexicon.value
    train_words = [word for text in train_texts for word in plain.lower_words(text)]
    word_to_unit = dict.fromkeys([*train_words, "unseen"], RARE_UNIT) | dict(
        zip(lexicon.words.to_pylist(), lexicon.units)
    )
    unit_totals = np.bincount(
        list(word_to_unit.values()),
        [train_words.count(word) + 0.5 for word in word_to_unit],
    )
    for row, words in zip(scored_rows, map(plain.lower_words, eval_texts)):
        units = [word_to_unit.get(word, RARE_UNIT) for word in words]
        within_unit_log_prob = np.log10(
            [
                (train_words.count(word) + 0.5) / unit_totals[unit]
                for word, unit in zip(words, units)
            ]
        ).sum()
        assert row.score == pytest.approx(
            reference_score(model.weights, [*units, gru.END_UNIT])
            + within_unit_log_prob,
            rel=1e-5,
        )


def test_model_learns_word_order(spark):
    model = RecurrentModel.fit(
        documents(
            spark, ((i, generate_text(i, 300, vocabulary=40)) for i in range(500))
        ).coalesce(2)
    )
    text = generate_text(-1, 2000, vocabulary=40)
    docs_df = documents(spark, [(1, text), (2, " ".join(reversed(text.split())))])
    original_row, reversed_row = sorted(model.score(docs_df).collect())
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score + 100 > reversed_row.score + 100


def test_returns_one_score_per_edge_case_row(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    model = RecurrentModel.fit(docs_df)
    scored_rows = model.score(docs_df).collect()
    assert to_sorted_tuples(row[:2] for row in scored_rows) == to_sorted_tuples(
        (row[0], len(plain.words(row[1])) + 1) for row in make_edge_case_rows()
    )
    assert all(
        row.n_known == row.n_tokens and -np.inf < row.score < 0 for row in scored_rows
    )
    assert model.score(docs_df.limit(0)).collect() == []


def test_model_fit_on_empty_input_has_no_known_tokens(spark):
    [row] = (
        RecurrentModel.fit(documents(spark, []))
        .score(documents(spark, [(1, "new words")]))
        .collect()
    )
    assert row[1:4] == (3, 0, pytest.approx(0)) and np.isfinite(row.score)


def test_report_scores_beat_unigram_baseline_on_held_out_documents(spark, data_dir):
    report = (
        score_with_recurrent_model(spark, data_dir).toPandas().sort_values("doc_id")
    )
    docs = load(data_dir, "documents").sort_by("doc_id").to_pandas()
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in docs.doc_id]
    )
    expected = plain.unigram_scores(list(docs.text[~is_held_out]), list(docs.text))
    np.testing.assert_allclose(
        report[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-12
    )
    assert (report.held_out == is_held_out).all() and set(report.train_tokens) == {
        report.n_tokens[~is_held_out].sum()
    }
    assert report.score[is_held_out].sum() > 0.96 * report.base_score[is_held_out].sum()
