"""Test that WARC archives round-trip and that each record is read exactly once for any split size.

All pages and file corruption are synthetic.
"""

from __future__ import annotations

import gzip
import hashlib
import random
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aislekit.jobs import get_reference_sql
from aislekit.llm import warc
from aislekit.llm.queries import archive_pages
from aislekit.llm.warc_format import ArchiveReader, CorruptArchiveError
from aislekit.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, load

PAGES_SCHEMA = "page_id long, url string, html string"


def member(payload: bytes, level: int = 6) -> bytes:
    """Build a gzip member containing one WARC record, as a third-party tool might write it."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\ncontent-length:{len(payload)}\r\n\r\n"
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def read_in_splits(data: bytes, split_bytes: int) -> list[tuple[int, bytes]]:
    return [
        (offset, record.payload)
        for start in range(0, len(data), split_bytes)
        for offset, record in ArchiveReader(pa.BufferReader(data)).records(
            start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 100, 10_000])
def test_splits_read_each_record_once_despite_magic_bytes_in_payloads(split_bytes):
    nested_archive = member(b"inner one") + member(b"inner two")
    payloads = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"not a record"),
        nested_archive,
        b"\r\n\r\nWARC/1.1\r\n",
    ]
    members = [member(payload, level=0) for payload in payloads]
    assert read_in_splits(b"".join(members), split_bytes) == list(
        zip([0, *accumulate(map(len, members))], payloads)
    )


def test_records_can_span_many_splits_and_contain_large_nested_archives():
    random_bytes = random.Random(0).randbytes
    payloads = [
        random_bytes(3_000_000),
        b"".join(member(random_bytes(900)) for _ in range(200)),
        b"last",
    ]
    actual = read_in_splits(
        b"".join(member(payload, level=0) for payload in payloads), 50_000
    )
    assert [payload for _, payload in actual] == payloads


@pytest.mark.parametrize("split_bytes", [1_000, 70_000, 10**6])
def test_detects_corruption_anywhere_in_archive(split_bytes):
    valid_archive = b"".join(
        member(random.Random(seed).randbytes(3_000)) for seed in range(60)
    )
    overwritten = [
        valid_archive[:start] + bytes(30) + valid_archive[start + 30 :]
        for start in (0, 70_100, 100_000, len(valid_archive) - 40)
    ]
    for corrupted in [*overwritten, valid_archive[:-5], valid_archive + b"rubbish"]:
        with pytest.raises(CorruptArchiveError):
            read_in_splits(corrupted, split_bytes)


def test_edge_case_pages_and_revisit_records_round_trip(spark, small_batches, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (i, f"http://example.com/{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, None, large_html),
        (None, None, large_html),
        (22, None, large_html),
        (22, None, large_html),
        (23, None, small_html),
    ]
    rows += [
        (24, None, small_html),
        *((i, None, generate_text(i % 3, 400)) for i in range(100, 400)),
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, PAGES_SCHEMA)
    )
    records_df = warc.read_archives(
        spark,
        warc.write_archives(pages_df, str(tmp_path / "with space")),
        split_bytes=20_000,
    )

    revisits = {
        (row.page_id, row.refers_to)
        for row in records_df.filter("record_type = 'revisit'").collect()
    }
    assert revisits == {
        (20, 22),
        (None, 22),
        *((i, 397 + (i - 1) % 3) for i in range(100, 397)),
    }
    assert records_df.filter(
        "record_type = 'revisit' AND payload IS NOT NULL"
    ).isEmpty()
    restored_df = warc.restore_payloads(records_df).select(
        "page_id", "url", "payload", "payload_bytes", "payload_digest"
    )
    payloads = [(page_id, url, (html or "").encode()) for page_id, url, html in rows]
    expected = [
        (*row, len(row[2]), hashlib.sha1(row[2]).hexdigest()) for row in payloads
    ]
    assert to_sorted_tuples(restored_df.collect()) == to_sorted_tuples(expected)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.rglob("*.warc.gz")
    )


def test_url_is_escaped_to_prevent_header_injection(spark):
    pages_df = create_local_dataframe(
        spark, [(1, "http://example.com/a b\r\nPage-ID: 2", "text")], PAGES_SCHEMA
    )
    [record] = warc.read_archives(spark, warc.write_archives(pages_df)).collect()
    assert (record.page_id, record.url) == (
        1,
        "http://example.com/a%20b%0D%0APage-ID:%202",
    )


def test_empty_input_returns_no_records(spark):
    assert (
        warc.read_archives(
            spark, warc.write_archives(create_local_dataframe(spark, [], PAGES_SCHEMA))
        ).collect()
        == []
    )


def test_report_matches_reference_sql(spark, tiny_dir, tmp_path):
    source_rows = load(tiny_dir, "pages").to_pylist()
    pages = pa.Table.from_pylist(
        [
            *source_rows,
            *(row | {"page_id": 1000 - row["page_id"]} for row in source_rows[::3]),
        ]
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    expected = (
        duckdb.from_arrow(pages)
        .query("pages", get_reference_sql(archive_pages))
        .to_arrow_table()
    )
    assert_tables_equal(archive_pages(spark, str(tmp_path)), expected)
