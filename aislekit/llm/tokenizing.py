"""Tokenizer loading, and a word-level cache that avoids re-encoding repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aislekit.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
WORDS_PER_CALL = 4096
ID_LISTS = pa.list_(pa.int32())

BatchEncoder = Callable[[list[str]], list[list[int]]]
TextEncoder = Callable[[pa.Array], pa.ListArray]


def read_definition(path: str | None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the word tokenizer in ``$TOKENIZER_DIR``."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a Hugging Face tokenizer from a JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def text_encoder(
    tokenizer: Tokenizer, encode: BatchEncoder, cache_bytes: int
) -> TextEncoder:
    """Wrap ``encode`` for Arrow arrays: cache per word if that yields the same ids, otherwise encode whole texts."""
    if _ignores_white_space(tokenizer, encode):
        return WordCache(encode, cache_bytes).encode
    return lambda texts: pa.array(encode(texts.to_pylist()), ID_LISTS)


def _ignores_white_space(tokenizer: Tokenizer, encode: BatchEncoder) -> bool:
    probe = " of the  1\n\n, \u0301x\t's\x0b\x0c\r.\n"
    text_ids, *ids_per_word = encode([probe, *probe.split()])
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return text_ids == sum(ids_per_word, []) and all(
        [content] == content.split() for content in added_tokens
    )


class WordCache:
    """A size-bounded cache of token ids per word, stored in Arrow tables that are concatenated without copying."""

    def __init__(self, encode_words: BatchEncoder, capacity_bytes: int) -> None:
        self._encode_words = encode_words
        self._capacity_bytes = capacity_bytes
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], ID_LISTS)}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the concatenated token ids of each text's words."""
        words = split_words(texts)
        ids_per_word = self._ids_of(words.distinct.cast(pa.string())).take(words.codes)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._known["word"], value_set=words)
        hits = match_indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        # Sort the cache misses so that words with common prefixes are encoded in the same batch.
        misses = misses[pc.sort_indices(words.take(misses))]
        batches = [
            words.take(misses[start : start + WORDS_PER_CALL])
            for start in range(0, len(misses), WORDS_PER_CALL)
        ]
        encoded = [
            pa.array(self._encode_words(batch.to_pylist()), ID_LISTS)
            for batch in batches
        ]
        new_entries = pa.table(
            [words.take(misses), pa.chunked_array(encoded, ID_LISTS).combine_chunks()],
            ["word", "ids"],
        )
        # Frequent words are seen early, so a full cache stops adding entries instead of evicting.
        if self._known.nbytes < self._capacity_bytes:
            self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks]).take(
            np.append(hits, misses).argsort()
        )
