"""Byte-pair encoding (BPE) and decoding. Encoding uses a depth-first traversal of a trie of distinct words.

Dropping the last token of an encoding leaves the encoding of the remaining prefix (Berglund and van der
Merwe, 2023). Each trie node therefore needs only its last token, which can be derived from its ancestors:
it is the unique token that ends at the node and is compatible with the last token of the preceding prefix.
A prefix shared by several words is encoded only once.

The ``tokenizers`` library only normalizes and pre-tokenizes the text; its own merge loop is not used.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from aislekit.llm.tokenizing import (
    TextEncoder,
    load_tokenizer,
    read_definition,
    text_encoder,
)
from aislekit.llm.words import chunks, map_texts, lengths_to_offsets, text_or_empty
from aislekit.operators.batches import map_batches

NO_TOKEN = -1
CACHE_BYTES = 24 << 20
MEMO_ENTRIES = 1 << 16
ENCODE_CHUNK_BYTES = 1 << 20
DECODE_CHUNK_IDS = 1 << 19
# Code point offset that marks a word-final byte. The whole byte-level alphabet is below this value.
WORD_END_SHIFT = 0x200


class MergeTable:
    """A byte-level BPE model, indexed for incremental encoding one symbol at a time."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._word_end = {
            byte: chr(ord(byte) + WORD_END_SHIFT * bool(suffix))
            for byte in ByteLevel.alphabet()
        }
        id_to_symbols = {vocab[byte]: byte for byte in self._word_end}
        id_to_symbols |= {
            vocab[byte + suffix]: symbol for byte, symbol in self._word_end.items()
        }
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = dict.fromkeys(id_to_symbols, (-1, NO_TOKEN, NO_TOKEN))
        for rank, merge in enumerate(model["merges"]):
            left_text, right_text = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left = vocab[left_text]
            right = vocab[right_text]
            merged = vocab[left_text + right_text]
            # Skip unreachable merges, whose tokens are never adjacent after the earlier merges.
            if (
                left in id_to_symbols
                and right in id_to_symbols
                and self._stay_apart(left, right)
            ):
                self._ranks[left, right] = rank
                self._origins[merged] = (rank, left, right)
                id_to_symbols[merged] = id_to_symbols[left] + id_to_symbols[right]
        self._prefixes = {
            symbols[:end]: NO_TOKEN
            for symbols in id_to_symbols.values()
            for end in range(1, len(symbols))
        }
        self._prefixes |= {symbols: token for token, symbols in id_to_symbols.items()}
        self._lengths = [
            len(id_to_symbols.get(token, "")) for token in range(max(id_to_symbols) + 1)
        ]

    @cached_property
    def _memoized(self) -> tuple[Callable, Callable]:
        return lru_cache(MEMO_ENTRIES)(self._endings), lru_cache(MEMO_ENTRIES)(
            self._stay_apart
        )

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids of each distinct word.

        Inserting sorted words into a trie visits its nodes depth first, so only the current path is kept in
        memory. Each node stores its active suffix, its last token and the depth at which that token starts.
        """
        symbols_to_word = {word[:-1] + self._word_end[word[-1]]: word for word in words}
        match_suffixes, is_compatible = self._memoized
        path = [("", NO_TOKEN, 0)]
        previous = ""
        encodings = {}
        for symbols in sorted(symbols_to_word):
            prefix_length = _common_prefix_length(previous, symbols)
            del path[prefix_length + 1 :]
            for depth, symbol in enumerate(symbols[prefix_length:], prefix_length + 1):
                active_suffix, candidates = match_suffixes(path[-1][0] + symbol)
                for token in candidates:
                    start = depth - self._lengths[token]
                    if not start or is_compatible(path[start][1], token):
                        path.append((active_suffix, token, start))
                        break
            ids, depth = [], len(symbols)
            while depth:
                _, token, depth = path[depth]
                ids.append(token)
            encodings[symbols_to_word[symbols]], previous = ids[::-1], symbols
        return encodings

    def _endings(self, symbols: str) -> tuple[str, tuple[int, ...]]:
        """Return the longest suffix that is a token prefix, and all tokens that match a suffix, longest first."""
        suffixes = [
            symbols[start:]
            for start in range(len(symbols))
            if symbols[start:] in self._prefixes
        ]
        return suffixes[0], tuple(
            token for token in map(self._prefixes.get, suffixes) if token != NO_TOKEN
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible, i.e. their concatenation encodes to the same two tokens.

        Their merges are undone in reverse rank order. The check fails if any pair across the boundary would merge
        before either side is consumed by another merge. Ties in rank go to the leftmost pair.
        """
        rank_limit = float("inf")
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


def _common_prefix_length(left: str, right: str) -> int:
    length = 0
    for left_char, right_char in zip(left, right):
        if left_char != right_char:
            break
        length += 1
    return length


class TrieTokenizer:
    """A byte-level BPE tokenizer for Arrow arrays, built from a JSON tokenizer definition."""

    def __init__(self, definition: str) -> None:
        config = parse_tokenizer_definition(definition)
        self._merges = MergeTable(config["model"])
        # Load the library tokenizer with an empty vocabulary, since preprocessing does not need one.
        self._library = load_tokenizer(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer, self._pre_tokenizer = (
            self._library.normalizer,
            self._library.pre_tokenizer,
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (config["model"]["vocab"] | self._added).items()
        }
        self._strings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

    @cached_property
    def encode(self) -> TextEncoder:
        """The encoder that maps an array of texts to token ids. Its cache is created lazily on the worker."""
        return text_encoder(self._library, self._encode_strings, CACHE_BYTES)

    def _encode_strings(self, texts: list[str]) -> list[list[int]]:
        pre_tokenized = [self._split(text) for text in texts]
        piece_ids = self._merges.encode(
            {
                piece
                for pieces in pre_tokenized
                for piece in pieces
                if isinstance(piece, str)
            }
        )
        piece_ids |= {token_id: [token_id] for token_id in self._added.values()}
        return [
            [token_id for piece in pieces for token_id in piece_ids[piece]]
            for pieces in pre_tokenized
        ]

    def _split(self, text: str) -> list[str | int]:
        """Pre-tokenize text into words, interleaved with the ids of any added tokens."""
        pieces = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                pieces.append(self._added[part])
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                pieces += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pieces

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping nulls and out-of-vocabulary ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._strings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._strings)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if self._library.decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            map(self._library.decoder.decode, token_lists.to_pylist()), pa.string()
        )


def parse_tokenizer_definition(definition: str) -> dict:
    """Parse a JSON tokenizer definition, raising ``ValueError`` if it uses unsupported options."""
    config = json.loads(definition)
    model = config["model"]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported_options.append(token["normalized"] and config["normalizer"])
    if (
        "merges" not in model
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
    return config


def encode(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and the token ``ids`` of each row's full ``text``, without a shuffle.

    Special tokens are not inserted, but any that appear in the text map to their ids. Null or empty text yields
    no tokens. ``round_trip`` adds the ``decoded`` text in the same pass. Document ids may be null or duplicated,
    and a result column replaces any ``keep`` column with the same name.
    """
    tokenizer = _broadcast_tokenizer(docs_df, tokenizer_path)
    keep, schema = _resolve_output_schema(
        docs_df, keep, "ids array<int>" + ", decoded string" * round_trip
    )

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids = tokenizer.value.encode(chunk["text"])
        results = [ids, tokenizer.value.decode(ids)] if round_trip else [ids]
        return pa.record_batch([*chunk.columns[1:], *results], schema.names)

    passthrough_columns = [col(name).alias(f"kept_{name}") for name in keep]
    return map_texts(
        docs_df.select(text_or_empty(), *passthrough_columns),
        encode_chunk,
        schema,
        ENCODE_CHUNK_BYTES,
    )


def decode(
    encoded_df: DataFrame,
    tokenizer_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``decoded`` text of each row's ``ids``, including special tokens.

    A null or empty list decodes to an empty string. Null or unknown ids are skipped.
    """
    tokenizer = _broadcast_tokenizer(encoded_df, tokenizer_path)
    keep, schema = _resolve_output_schema(encoded_df, keep, "decoded string")

    def decode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(
            batch,
            batch["ids"].value_lengths().fill_null(0).to_numpy(),
            DECODE_CHUNK_IDS,
        ):
            yield pa.record_batch(
                [*chunk.columns[1:], tokenizer.value.decode(chunk["ids"])], schema.names
            )

    passthrough_columns = [col(name).alias(f"kept_{name}") for name in keep]
    return map_batches(
        encoded_df.select("ids", *passthrough_columns), decode_batch, schema
    )


def _broadcast_tokenizer(df: DataFrame, path: str | None) -> Broadcast[TrieTokenizer]:
    """Broadcast the tokenizer so workers reuse it and its caches across tasks, then release it after the stage."""
    return df.sparkSession.sparkContext.broadcast(TrieTokenizer(read_definition(path)))


def _resolve_output_schema(
    df: DataFrame, keep: Sequence[str], result_ddl: str
) -> tuple[list[str], StructType]:
    result_schema = StructType.fromDDL(result_ddl)
    keep = [name for name in keep if name.lower() not in result_schema.names]
    return keep, StructType([*df.select(*keep).schema, *result_schema])
