"""Serialize and parse WARC 1.1 records (ISO 28500) and the chunked HTTP messages they contain."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_MAX_LINE_BYTES = 1 << 24
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"\r\ntransfer-encoding:[^\r\n]*\bchunked[ \t]*(?:\r\n|\Z)", re.IGNORECASE
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


class FormatError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for the payload using chunked transfer encoding."""
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return HTTP_RESPONSE_HEADER + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message with chunk framing, chunk extensions and trailers removed."""
    header, separator, body = message.partition(_LINE_END * 2)
    if not separator:
        raise FormatError("The HTTP header does not end")
    if not _CHUNKED_HEADER_PATTERN.search(header):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != _LINE_END:
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    raise FormatError("The chunks do not match their sizes")


def is_digest_mismatch(declared_digest: str | None, data: bytes) -> bool:
    """Return True if a hex or Base32 digest (e.g. ``sha1:...``) does not match the data; False for other formats."""
    algorithm, _, expected = (declared_digest or "").lower().rstrip("=").partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data, usedforsecurity=False).digest()
    if len(expected) == 2 * len(digest):
        return expected != digest.hex()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return len(expected) == len(base32_digest) and expected != base32_digest


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, block) for each record in the stream, with field names lowercased."""
    while version_line := stream.readline(_MAX_LINE_BYTES):
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise FormatError("No record starts here")
        fields, name = {}, ""
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t" and fields:
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        if not fields.get("content-length", "").isdecimal():
            raise FormatError("A record has no length")
        chunks = []
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes and (
            chunk := stream.read(min(remaining_bytes, _MAX_LINE_BYTES))
        ):
            chunks.append(chunk)
            remaining_bytes -= len(chunk)
        if remaining_bytes:
            raise FormatError("A record is cut short")
        yield fields, b"".join(chunks)
