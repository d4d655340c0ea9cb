"""Tests for pretrained text embeddings, using a synthetic ONNX model and tokenizer."""

from __future__ import annotations

import numpy as np
import pytest
from aislekit.plans.features import engineer_features
from aislekit.plans.text import embed_text_pretrained
from aislekit.sources.tables import create_local_dataframe, read_table
from tests.support import load

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

VOCABULARY = ["[CLS]", "[UNK]", "toy", "word", "rubber", "kettle"]
WORD_VECTORS = (
    np.random.default_rng(0).integers(-3, 4, (len(VOCABULARY), 8)).astype(np.float32)
)


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        value = value.encode() if isinstance(value, str) else value
        is_varint = isinstance(value, int)
        encoded += encode_varint(field_number << 3 | 2 * (not is_varint))
        encoded += (
            encode_varint(value) if is_varint else encode_varint(len(value)) + value
        )
    return encoded


def build_toy_model() -> bytes:
    """Build an ONNX model whose hidden states are the reverse cumulative sum of the word vectors."""
    float_type, int64_type = 1, 7
    reverse_attr = encode_protobuf_message((1, "reverse"), (3, 1), (20, 2))
    graph = encode_protobuf_message(
        (
            1,
            encode_protobuf_message(
                (1, "vectors"), (1, "input_ids"), (2, "looked_up"), (4, "Gather")
            ),
        ),
        (
            1,
            encode_protobuf_message(
                (1, "looked_up"),
                (1, "axis"),
                (2, "states"),
                (4, "CumSum"),
                (5, reverse_attr),
            ),
        ),
        (2, "toy"),
        (
            5,
            encode_protobuf_message(
                (1, len(VOCABULARY)),
                (1, 8),
                (2, float_type),
                (8, "vectors"),
                (9, WORD_VECTORS.tobytes()),
            ),
        ),
        (
            5,
            encode_protobuf_message(
                (2, int64_type), (8, "axis"), (9, np.int64(1).tobytes())
            ),
        ),
        (
            11,
            encode_protobuf_message(
                (1, "input_ids"),
                (
                    2,
                    encode_protobuf_message(
                        (1, encode_protobuf_message((1, int64_type)))
                    ),
                ),
            ),
        ),
        (
            12,
            encode_protobuf_message(
                (1, "states"),
                (
                    2,
                    encode_protobuf_message(
                        (1, encode_protobuf_message((1, float_type)))
                    ),
                ),
            ),
        ),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 14)))
    )


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    encoder_dir = tmp_path_factory.mktemp("encoder")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {word: i for i, word in enumerate(VOCABULARY)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    template = tokenizers.processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 0)]
    )
    tokenizer.post_processor = template
    tokenizer.save(str(encoder_dir / "tokenizer.json"))
    (encoder_dir / "model.onnx").write_bytes(build_toy_model())
    return str(encoder_dir)


def test_embeds_every_text_field_of_every_product(spark, odd_dir, model_dir):
    embeddings_df = embed_text_pretrained(spark, odd_dir, model_dir)
    assert embeddings_df.dtypes == read_table(spark, odd_dir, "text_vectors").dtypes
    assert (
        embeddings_df.filter("size(embedding) = 8").count()
        == 3 * load(odd_dir, "products").num_rows
    )


def test_missing_model_fails_fast(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="model.onnx"):
        embed_text_pretrained(spark, odd_dir, str(tmp_path))
