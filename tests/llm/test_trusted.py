"""Tests for selecting the held-out trusted documents used to calibrate thresholds."""

from __future__ import annotations

from aislekit.llm import trusted
from tests.llm.corpus import documents, replace_random_words, generate_text


def get_voter_and_holdout_ids(spark, texts: list[str]) -> tuple[set[int], set[int]]:
    docs_df = documents(spark, enumerate(texts))
    trusted_ids_df = spark.range(len(texts)).toDF("doc_id")
    train_texts = {
        row.text
        for row in trusted.select_training_texts(
            docs_df, trusted_ids_df, len(texts)
        ).collect()
    }
    calibration_ids = {
        row.doc_id
        for row in trusted.held_out_rows(docs_df, docs_df, trusted_ids_df).collect()
    }
    return calibration_ids, {
        doc_id for doc_id, text in enumerate(texts) if text not in train_texts
    }


def test_calibration_keeps_documents_sharing_a_passage_and_drops_near_duplicates(
    spark, no_python_in_tasks
):
    # The texts and their edits are synthetic.
    shared_passage = " ".join(f"p{i}" for i in range(40))
    unrelated_texts = [
        f"{generate_text(i, 160, f'u{i}w')} {shared_passage}" for i in range(100)
    ]
    near_duplicate_pairs = [
        replace_random_words(generate_text(i // 2, 200, vocabulary=5000), 2, i)
        for i in range(100, 200)
    ]
    near_duplicate_cluster = [
        replace_random_words(generate_text(-1, 200, vocabulary=5000), 3, i)
        for i in range(200, 500)
    ]
    calibration_ids, holdout_ids = get_voter_and_holdout_ids(
        spark, [*unrelated_texts, *near_duplicate_pairs, *near_duplicate_cluster]
    )
    holdout_pair_ids = {
        doc_id for doc_id in range(100, 200, 2) if {doc_id, doc_id + 1} <= holdout_ids
    }
    assert (
        holdout_pair_ids
        and calibration_ids == (holdout_ids & set(range(100))) | holdout_pair_ids
    )
