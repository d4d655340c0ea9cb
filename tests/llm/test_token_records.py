"""Tests for token record round trips, shuffled reads and corruption detection."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest

from aislekit.llm import task_files, token_records
from aislekit.llm.queries import store_token_records
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import load


def test_encoded_record_matches_documented_layout():
    def compute_masked_crc(data: bytes) -> bytes:
        bits = f"{zlib.crc32(data):032b}"
        return ((int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32).to_bytes(
            4, "little"
        )

    payload = struct.pack("<qBB3H", -5, 1, 2, 7, 65535, 1)
    length = struct.pack("<Q", 16)
    record = token_records.encode_record(-5, np.array([7, 65535, 1], "<u2"))
    assert record == length + compute_masked_crc(length) + payload + compute_masked_crc(
        payload
    )


def test_detects_bit_flip_or_truncation_at_any_offset():
    # The corruption is synthetic.
    record = token_records.encode_record(3, np.arange(5, dtype="<u4"))
    for offset in range(len(record)):
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(token_records.CorruptRecordError):
                token_records.unframe(corrupted)


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_are_written_in_id_order_and_support_shuffled_reads(
    spark, small_batches, tmp_path, name, end_id
):
    rows = [
        *make_edge_case_rows(-20),
        *((i, generate_text(i, 9), "en", "web") for i in range(600, 200, -1)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    output_path = tmp_path / "with space"
    records_dir = token_records.write_records(
        docs_df, end_id, str(output_path), plain.tokenizer_path(name)
    )

    shuffled_rows = token_records.read_records(
        token_records.read_index(spark, records_dir, shuffle_seed=1), records_dir
    ).collect()
    sorted_rows = sorted(shuffled_rows, key=lambda row: row.start)
    assert shuffled_rows != sorted_rows
    expected = [
        (doc_id, [*plain.token_ids(text, name), end_id]) for doc_id, text, *_ in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in sorted_rows
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in sorted_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(row.n_tokens for row in sorted_rows[:-1]),
    ]

    files = sorted(output_path.glob("*.records"))
    data = b"".join(file.read_bytes() for file in files)
    scanned_token_ids = []
    while data:
        record_size = 16 + int.from_bytes(data[:8], "little")
        scanned_token_ids.append(token_records.unframe(data[:record_size])[1].tolist())
        data = data[record_size:]
    assert len(files) > 1 and scanned_token_ids == [row.ids for row in sorted_rows]


def test_empty_input_writes_empty_index_and_overwrite_is_rejected(spark, tmp_path):
    records_dir = token_records.write_records(documents(spark, []), 1, str(tmp_path))
    assert (
        token_records.read_records(
            token_records.read_index(spark, records_dir), records_dir
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        token_records.write_records(documents(spark, []), 1, str(tmp_path))


def test_publish_is_atomic_on_failure_and_idempotent_on_retry(tmp_path):
    with pytest.raises(InterruptedError), task_files.publish(
        tmp_path.as_uri(), "part"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with task_files.publish(tmp_path.as_uri(), "part") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]


def test_report_checksums_match_reference_token_ids(spark, tiny_dir):
    rows = load(tiny_dir, "documents").sort_by("doc_id").to_pylist()
    token_ids = [np.array([*plain.token_ids(row["text"]), 1], "<u4") for row in rows]
    offsets = [0, *accumulate(map(len, token_ids))]
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    assert sorted(store_token_records(spark, tiny_dir).collect()) == expected
