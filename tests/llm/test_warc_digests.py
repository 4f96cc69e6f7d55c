"""Tests for payload digest formats used by other crawlers. Records are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import base64
import hashlib

from sunledger.llm.warc import read_warc
from sunledger.llm.warc_records import (
    HTTP_RESPONSE_HEADER,
    build_chunked_response,
    serialize_record,
)

PAYLOAD = b"<p>One short page.</p>"
BLOCK = build_chunked_response(PAYLOAD, 5)


def base32_sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_verifies_common_digests_and_ignores_unknown_algorithms(spark, tmp_path):
    expected = {
        base32_sha1(PAYLOAD): "ok",
        base32_sha1(BLOCK.removeprefix(HTTP_RESPONSE_HEADER)): "ok",
        base32_sha1(b"another page"): "digest_mismatch",
        f"SHA-512:{hashlib.sha512(PAYLOAD).hexdigest().upper()}": "ok",
        f"md5:{hashlib.md5(b'another page').hexdigest()}": "digest_mismatch",
        f"sha256:{base64.b64encode(hashlib.sha256(PAYLOAD).digest()).decode()}": "ok",
        "unknown:1234": "ok",
    }
    fields = {
        "WARC-Type": "response",
        "Content-Type": "application/http;msgtype=response",
    }
    records = [
        serialize_record(
            fields | {"WARC-Record-ID": digest, "WARC-Payload-Digest": digest}, BLOCK
        )
        for digest in expected
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    rows = read_warc(spark, str(tmp_path)).collect()
    assert {row.record_id: row.status for row in rows} == expected
    assert all(row.payload == (PAYLOAD if row.status == "ok" else None) for row in rows)
