"""Test that the Arrow and Spark word splitters both match the reference implementation."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aislekit.llm.words import chunks, split_words, text_or_empty, word_array
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(" \t\n\x0b\x0c\r\x1c\x85\u00a0abé", max_size=12), min_size=1, max_size=6
    )
)
def test_arrow_splits_sliced_arrays_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["cut off", *texts])[1:])
    actual = [
        words.distinct.take(words.codes[start:end]).to_pylist()
        for start, end in pairwise(words.offsets)
    ]
    assert actual == [plain.words(text) for text in texts]


def test_spark_word_splitting_matches_reference(spark):
    actual = (
        documents(spark, enumerate(EDGE_CASE_TEXTS))
        .orderBy("doc_id")
        .select(word_array(text_or_empty()))
        .collect()
    )
    assert [words for (words,) in actual] == [
        plain.words(text) for text in EDGE_CASE_TEXTS
    ]


def test_chunks_cover_all_rows_and_exceed_limit_by_at_most_one_row():
    sizes = np.array([0, 3, 50, 4, 4, 4, 0, 9, 1])
    sizes_by_chunk = [
        chunk["size"].to_pylist()
        for chunk in chunks(pa.record_batch({"size": sizes}), sizes, 10)
    ]
    assert sum(sizes_by_chunk, []) == sizes.tolist()
    assert all(sum(row_sizes[:-1]) <= 10 for row_sizes in sizes_by_chunk)
