"""Tests for WARC round trips and for reading hand-built files, some of which are deliberately corrupted."""

from __future__ import annotations

import gzip
import random
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sunledger.llm.warc import WarcSizeLimits, read_warc, resolve_revisits, write_warc
from sunledger.llm.warc_records import (
    FormatError,
    build_chunked_response,
    extract_http_payload,
)
from sunledger.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_visible_files

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS
    + b"4;name=value\r\nWiki\r\nA\r\npedia\r\n0\r\n\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"Wikipedia\r\n0\r\n"


@given(st.binary(max_size=200), st.integers(1, 50))
def test_chunked_encoding_round_trip(payload, chunk_bytes):
    assert extract_http_payload(build_chunked_response(payload, chunk_bytes)) == payload


def test_strips_chunk_extensions_and_trailers_and_preserves_unchunked_bodies():
    assert extract_http_payload(CHUNKED_RESPONSE) == PAYLOAD
    assert (
        extract_http_payload(b"HTTP/1.1 200 OK\r\nX-Note: chunked\r\n\r\n4\r\nWiki")
        == b"4\r\nWiki"
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nWiki\r\n0\r\n\r\n", b"4\r\nWiki\r\n", b"-4\r\nWiki\r\n0\r\n\r\n"],
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(FormatError):
        extract_http_payload(HTTP_HEADERS + body)


def test_round_trip_with_segments_spanning_files(spark, tmp_path):
    rng = random.Random(17)
    duplicate_html = random_text(rng, 400) + "é" * 500
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
    pages = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate([*EDGE_CASE_TEXTS, warc_like_text * 30])
    ]
    pages += [
        (page_id, None, html)
        for page_id, html in zip(range(20, 24), ["y" * 99] * 2 + ["é" * 50] * 2)
    ]
    pages += [
        (page_id, "http://example.org/a b\r\nWARC-Type: x", duplicate_html)
        for page_id in (None, *range(300, 100, -1))
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", pages * 2),
        "payload",
        "digest",
    )
    size_limits = WarcSizeLimits(chunk_bytes=97, segment_bytes=501, file_bytes=2000)
    options = {"layout": size_limits, "captured_at": datetime(2020, 1, 2)}
    files_df = write_warc(pages_df, str(tmp_path), **options)

    written_files = read_visible_files(tmp_path)
    assert dict(collect_sorted_rows(files_df)) == {
        name: len(content) for name, content in written_files.items()
    }
    assert any(
        gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: continuation")
        for content in written_files.values()
    )
    records_df = resolve_revisits(materialize(read_warc(spark, str(tmp_path))))
    first_copy_refs = {23: 22} | dict.fromkeys([None, *range(102, 301)], 101)
    second_copy_refs = {
        page_id: page_id
        for page_id, _, html in pages
        if len((html or "").encode()) >= 100
    } | first_copy_refs
    columns = ("page_id", "url", "record_type", "refers_to", "status", "payload")
    assert collect_sorted_rows(records_df, *columns) == [
        (
            page_id,
            url and url.replace(" ", "%20").replace("\r\n", "%0D%0A"),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
            "ok",
            (html or "").encode(),
        )
        for page_id, url, html in sorted(
            pages, key=lambda page: (page[0] is not None, page[0])
        )
        for refers_to in (first_copy_refs, second_copy_refs)
    ]

    write_warc(pages_df, str(tmp_path), **options)
    assert read_visible_files(tmp_path) == written_files


def test_duplicate_rows_get_distinct_records(spark, tmp_path):
    pages = (
        [(1, "http://example.org/", "z" * 100)] * 2500
        + [(2, None, "short")] * 3
        + [(None, None, None)] * 2
    )
    write_warc(
        make_df(spark, "page_id long, url string, html string", pages), str(tmp_path)
    )
    records = resolve_revisits(materialize(read_warc(spark, str(tmp_path)))).collect()
    assert len({row.record_id for row in records}) == len(pages)
    assert Counter(
        (row.page_id, row.record_type, row.refers_to, bytes(row.payload))
        for row in records
    ) == {
        (1, "response", None, b"z" * 100): 1,
        (1, "revisit", 1, b"z" * 100): 2499,
        (2, "response", None, b"short"): 3,
        (None, "response", None, b""): 2,
    }


def build_warc_record(block: bytes, **fields: object) -> bytes:
    field_lines = "".join(
        f"warc-{name.replace('_', '-')}:  {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def build_segment_records(
    record_id: str, message: bytes = CHUNKED_RESPONSE, surplus: int = 0
) -> list[bytes]:
    """Split a message into 12 segment records, so that numeric and lexicographic segment order differ."""
    blocks = [message[i * 5 : i * 5 + 5] for i in range(11)]
    continuation_fields = {"type": "continuation", "segment_origin_id": record_id}
    return [
        build_warc_record(
            blocks[0], type="response", record_id=record_id, segment_number=1
        ),
        *(
            build_warc_record(block, **continuation_fields, segment_number=number)
            for number, block in enumerate(blocks[1:], 2)
        ),
        build_warc_record(
            message[55:],
            **continuation_fields,
            segment_number=12,
            segment_total_length=len(message) + surplus,
        ),
    ]


def test_reassembles_and_validates_shuffled_segments_across_files(spark, tmp_path):
    records = [
        *build_segment_records("whole"),
        *build_segment_records("twice") * 2,
        *build_segment_records("headless")[1:],
        *build_segment_records("endless")[:-1],
    ]
    records += [
        *build_segment_records("gap")[:4],
        *build_segment_records("gap")[5:],
        *build_segment_records("long", surplus=1),
    ]
    records += [
        *build_segment_records("torn", CHUNKED_RESPONSE[:-30]),
        *build_segment_records("clash"),
        build_segment_records("clash", CHUNKED_RESPONSE[::-1])[3],
    ]
    records += [
        build_warc_record(
            CHUNKED_RESPONSE,
            type="response",
            record_id="altered",
            payload_digest="sha256:" + "0" * 64,
        )
    ]
    records += [
        build_warc_record(
            HTTP_HEADERS,
            type="revisit",
            record_id=f"of_{original_id}",
            refers_to=original_id,
        )
        for original_id in ("whole", "gap")
    ]
    random.Random(18).shuffle(records)
    (tmp_path / "_old").mkdir()
    (tmp_path / "_old" / "a.warc").write_bytes(
        b"".join(records[::2]) + build_warc_record(CHUNKED_RESPONSE)[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    (tmp_path / "c.warc.gz").write_bytes(b"not gzip")
    (tmp_path / "notes.txt").write_bytes(b"not read")

    result_df = resolve_revisits(materialize(read_warc(spark, str(tmp_path))))
    assert collect_sorted_rows(result_df, "record_id", "status", "payload") == [
        *[(None, "damaged_file", None)] * 2,
        ("altered", "digest_mismatch", None),
        ("clash", "conflicting_segments", None),
        ("endless", "missing_segment", None),
        ("gap", "missing_segment", None),
        ("headless", "missing_origin", None),
        ("long", "length_mismatch", None),
        ("of_gap", "missing_original", None),
        ("of_whole", "ok", PAYLOAD),
        ("torn", "bad_framing", None),
        ("twice", "ok", PAYLOAD),
        ("whole", "ok", PAYLOAD),
    ]
