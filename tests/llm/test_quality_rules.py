"""Tests for heuristic rule counts and the likelihood ratio filter, using reference results and synthetic junk text."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from aislekit.llm import quality_rules, trusted
from aislekit.llm.queries import apply_quality_rules
from aislekit.sources.tables import create_local_dataframe
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import load

pytestmark = pytest.mark.usefixtures("no_python_in_tasks")

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_applies_only_hard_rules_without_trusted_documents(spark):
    rng = random.Random(0)
    filler = [f"f{i}" for i in range(40)]
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], k=length))
        for length in range(60)
    ]
    boundary_text = " ".join(["a b c d e", *filler, "a b c d e"])
    texts += [
        " ".join(filler[:9]),
        " ".join(filler[:10]),
        boundary_text,
        boundary_text.replace("f7 ", ""),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 1000)]
    quality_df = quality_rules.evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), spark.range(0).toDF("doc_id")
    )

    expected_counts = [(doc_id, *plain.rule_counts(text)) for doc_id, text, *_ in rows]
    expected = [
        (*row, row[1] >= 10 and 100 * row[5] <= 20 * row[1], None)
        for row in expected_counts
    ]
    assert to_sorted_tuples(
        quality_df.select("doc_id", *COUNT_COLUMNS, "kept", "threshold").collect()
    ) == to_sorted_tuples(expected)
    assert [row[6] for row in expected[-4:]] == [False, True, True, False]


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    texts = [generate_text(i, 12, "wx"[i % 3 == 0], vocabulary=4) for i in range(30)]
    docs_df = documents(spark, enumerate(texts))
    trusted_ids_df = spark.range(30).where("id % 3 > 0").toDF("doc_id")
    settings = quality_rules.RuleSettings(prior_per_bucket=0.001)

    def extract_ngrams(text: str) -> list:
        return [*text.split(), *pairwise(text.split())]

    corpus_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    trusted_counts = Counter(
        ngram
        for (text,) in trusted.select_training_texts(
            docs_df, trusted_ids_df, 100
        ).collect()
        for ngram in extract_ngrams(text)
    )

    def compute_log_ratio(ngram: object) -> float:
        expected_count = (
            trusted_counts.total() * corpus_counts[ngram] / corpus_counts.total()
        )
        return math.log((trusted_counts[ngram] + 0.001) / (expected_count + 0.001))

    actual = [
        row.log_ratio
        for row in sorted(
            quality_rules.evaluate_quality(docs_df, trusted_ids_df, settings).collect()
        )
    ]
    assert actual == pytest.approx(
        [sum(map(compute_log_ratio, extract_ngrams(text))) / 23 for text in texts],
        abs=1e-4,
    )


def test_drops_out_of_distribution_text_and_preserves_other_rows(
    spark, many_partitions
):
    clean_rows = [(i, generate_text(i, 300)) for i in range(300)]
    junk_rows = [
        (i, generate_text(i, 300).upper().replace(" ", "!! ")) for i in range(300, 330)
    ]
    valid_rows = [*clean_rows, clean_rows[0], (None, generate_text(-1, 300))]
    docs_df = with_conflicting_columns(
        documents(spark, [*valid_rows, *junk_rows, (5, None)])
    )
    filtered_df = quality_rules.keep_passing(docs_df, spark.range(200).toDF("doc_id"))
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(
        filtered_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(valid_rows)


@pytest.mark.parametrize("trusted_copies", [0, 200])
def test_keeps_heavily_duplicated_text_and_still_drops_junk(
    spark, many_partitions, trusted_copies
):
    clean_rows = [(i, generate_text(i, 300)) for i in range(300)]
    duplicate_rows = [(-i, generate_text(-1, 300)) for i in range(1, 301)]
    junk_rows = [
        (i, generate_text(i, 300).upper().replace(" ", "!! ")) for i in range(300, 330)
    ]
    trusted_ids_df = spark.range(-trusted_copies, 200).toDF("doc_id")
    filtered_df = quality_rules.keep_passing(
        documents(spark, [*clean_rows, *duplicate_rows, *junk_rows]), trusted_ids_df
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(-300, 300))


def test_duplicates_do_not_change_log_ratios_in_large_corpus(spark):
    rows = [(i, generate_text(i, 10)) for i in range(20_000)]
    duplicate_rows = [
        *rows[:500],
        *((-doc_id, text) for doc_id, text in rows[500:1000]),
    ]

    def compute_log_ratios(corpus: list[tuple]) -> dict[int, float]:
        quality_df = quality_rules.evaluate_quality(
            documents(spark, corpus).repartition(4), spark.range(100).toDF("doc_id")
        )
        return dict(
            quality_df.where("doc_id BETWEEN 0 AND 99")
            .select("doc_id", "log_ratio")
            .collect()
        )

    assert compute_log_ratios([*rows, *duplicate_rows]) == compute_log_ratios(rows)


def test_ngrams_missing_from_sample_are_penalized_only_if_common():
    shared_ratio, rare_ratio, common_ratio = quality_rules.log_ratios(
        [900, 0, 0], [900_000, 1, 100_000], 4
    )
    assert (
        shared_ratio > 0
        and rare_ratio == pytest.approx(0, abs=1e-3)
        and common_ratio < -3
    )


def test_keeps_short_clean_text_and_drops_short_junk(spark):
    clean_rows = [(i, generate_text(i, 400 if i < 300 else 10)) for i in range(600)]
    junk_rows = [
        (i, generate_text(i, 400 if i < 630 else 10).upper()) for i in range(600, 660)
    ]
    filtered_df = quality_rules.keep_passing(
        documents(spark, [*clean_rows, *junk_rows]), spark.range(300).toDF("doc_id")
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(600))


def test_outlier_fence_exceeds_quantile_and_tied_values(spark):
    rows = [("spread", float(value)) for value in range(101)] + [("tied", 2.0)] * 5
    scores_df = create_local_dataframe(spark, rows, "lang string, score double")
    upper_fences = trusted.compute_outlier_fences(
        scores_df, scores_df.score, 0.95, 1.0, ["lang"]
    ).collect()
    assert sorted(upper_fences) == [
        ("spread", 101, pytest.approx(140.001)),
        ("tied", 5, pytest.approx(2.001)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        quality_rules.keep_passing(
            documents(spark, []), spark.range(9).toDF("doc_id")
        ).collect()
        == []
    )


def test_report_matches_reference_counts_and_quality_labels(spark, large_dir):
    report = apply_quality_rules(spark, large_dir).toPandas().set_index("doc_id")
    texts = load(large_dir, "documents").to_pandas().set_index("doc_id").text
    assert list(report.loc[texts.index, COUNT_COLUMNS].itertuples(index=False)) == list(
        map(plain.rule_counts, texts)
    )
    labeled_report = report[~report.base_failed].join(
        load(large_dir, "labels").to_pandas().set_index("doc_id")
    )
    pass_rates = labeled_report.groupby("quality").kept.mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
