"""Write pages as WARC files and read WARC files, including segmented records.

Tasks stream the files one record at a time. Unsegmented records are decoded without a shuffle.
Only segments are shuffled: they are grouped by origin record across files, sorted, validated
against the declared total length, and then decoded like any other record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.functions.sql import exprs, comma_join, over
from sunledger.llm.warc_records import (
    HTTP_RESPONSE_HEADER,
    FormatError,
    build_chunked_response,
    is_digest_mismatch,
    extract_http_payload,
    read_records,
    serialize_record,
)
from sunledger.operators.skew import salted_join
from sunledger.sources.file_tasks import resolve_file_system, write_file_atomically
from sunledger.sources.folders import Folder
from sunledger.sources.named_files import list_files
from sunledger.workspace import materialize, task_count, drop_size_estimate

MIN_REVISIT_BYTES = 100
BATCH_BYTES = 4 << 20
TASK_BYTES = 128 << 20
# Duplicates of a single row are distributed across tasks in chunks of this size.
COPIES_PER_CHUNK = 1024

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_URL_ESCAPES = {code: quote(chr(code)) for code in (*range(33), 127)}
_GZIP_LEVEL, _GZIP_WINDOW = 1, 31

_HEADER_FIELDS = {
    "file_name": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "page_id": pa.string(),
    "url": pa.string(),
    "refers_to_record": pa.string(),
    "content_type": pa.string(),
    "declared_digest": pa.string(),
}
_CONTENT_FIELDS = {"status": pa.string(), "payload": pa.binary()}
_SEGMENT_FIELDS = {
    "origin_id": pa.string(),
    "number": pa.string(),
    "total_length": pa.string(),
    "block": pa.binary(),
}
_RECORDS = pa.schema(_HEADER_FIELDS | _CONTENT_FIELDS)
_SEGMENTS = pa.schema(_HEADER_FIELDS | _SEGMENT_FIELDS)


class WarcSizeLimits(NamedTuple):
    """Maximum HTTP chunk size, maximum record block size and file rollover threshold, in bytes."""

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 64 << 20


def _build_page_records(
    page: dict, date: str, layout: WarcSizeLimits
) -> Iterator[bytes]:
    """Yield a revisit record, or a response record followed by its continuation records."""
    url = (
        _PLACEHOLDER_URL if page["url"] is None else page["url"].translate(_URL_ESCAPES)
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
    } | common_fields
    fields |= {
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"]:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["original"],
        }
        yield serialize_record(fields | revisit_fields, HTTP_RESPONSE_HEADER)
        return
    block = build_chunked_response(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            segment_id = uuid.uuid5(
                uuid.NAMESPACE_URL, f"{page['record_id']}{segment_number}"
            )
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{segment_id.urn}>",
            } | common_fields
            fields["WARC-Segment-Origin-ID"] = page["record_id"]
            fields["WARC-Segment-Total-Length"] = (
                len(block) if segment_number == len(offsets) else None
            )
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield serialize_record(fields, block[offset : offset + layout.segment_bytes])


def _write_files(
    batches: Iterable[pa.RecordBatch], uri: str, date: str, layout: WarcSizeLimits
) -> Iterator[pa.RecordBatch]:
    """Write a task's pages as WARC files, with one gzip member per record.

    Each file is named after a hash of its first record, so a retried task overwrites its earlier output.
    """
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch[i : i + 256].to_pylist()
    )
    records = (
        record for page in pages for record in _build_page_records(page, date, layout)
    )
    members = (zlib.compress(record, _GZIP_LEVEL, _GZIP_WINDOW) for record in records)

    def iter_file_members(member: bytes) -> Iterator[bytes]:
        n_bytes = 0
        while member:
            yield member
            n_bytes += len(member)
            member = next(members, b"") if n_bytes < layout.file_bytes else b""

    file_system, root = resolve_file_system(uri)
    for first_member in members:
        file_name = f"pages-{hashlib.sha256(first_member).hexdigest()[:32]}.warc.gz"
        n_bytes = write_file_atomically(
            file_system, f"{root}/{file_name}", iter_file_members(first_member), False
        )
        yield pa.RecordBatch.from_pydict(
            {"location": [file_name], "stored_bytes": [n_bytes]}
        )


def _record_id_sql(*columns: str) -> str:
    """Return SQL for a deterministic UUID derived from the given columns."""
    uuid_regexp_args = (
        "'(.{8})(.{4}).(.{3}).(.{3})(.{12})', '<urn:uuid:$1-$2-3$3-8$4-$5>'"
    )
    return f"regexp_replace(md5(to_json(struct({comma_join(columns)}))), {uuid_regexp_args})"


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each record with a duplicate payload to the ID of the ``original`` record that stores it."""
    original_sql = (
        "min(struct(page_id IS NULL, page_id, record_id)).record_id AS original"
    )
    duplicates = materialize(
        captures.groupBy("digest")
        .agg(*exprs(original_sql, "count(*) AS n_rows"))
        .where("n_rows > 1")
    )
    joined = salted_join(
        captures, duplicates, ["digest"], "inner", ["record_id"], counts=duplicates
    )
    return (
        joined.where("record_id != original").select("record_id", "original").distinct()
    )


def _expand_duplicate_rows(captures: DataFrame, revisits: DataFrame) -> DataFrame:
    """Return a record for each copy of a row after the first, deriving its ID from the copy number."""
    duplicates = (
        captures.groupBy(captures.columns)
        .agg(F.count("*").alias("n_copies"))
        .where("n_copies > 1")
    )
    joined = duplicates.join(revisits, "record_id", "left")
    chunks = joined.selectExpr(
        "*", f"explode(sequence(2L, n_copies, {COPIES_PER_CHUNK}L)) AS run"
    )
    copy_number_sql = (
        f"explode(sequence(run, least(run + {COPIES_PER_CHUNK - 1}, n_copies))) AS copy"
    )
    copies = chunks.repartition("record_id", "run").selectExpr("*", copy_number_sql)
    return copies.selectExpr(
        *("page_id", "url", "payload", "digest"),
        "IF(payload IS NULL, coalesce(original, record_id), NULL) AS original",
        f"{_record_id_sql('record_id', 'copy')} AS record_id",
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: WarcSizeLimits = WarcSizeLimits(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write pages (page_id, url, html) as ``.warc.gz`` files and return each file's location and stored_bytes.

    The payload is the UTF-8 html with chunked transfer encoding. Identical payloads of at least
    ``MIN_REVISIT_BYTES`` are deduplicated: the lowest page_id is written as a response and the rest as
    revisits of it. Blocks larger than ``layout.segment_bytes`` are split into continuation records,
    which may extend into the next file.

    Null html is written as an empty payload, and very long html uses more segments. A null url
    round-trips as null, and a null page_id sorts last when choosing the response. Spaces and control
    characters in a url are percent-encoded. Rows identical in all three columns each get a record with
    a unique ID. Other columns are ignored, and empty input produces no files.
    """
    output_folder = Folder(pages.sparkSession, folder)
    output_folder.create()
    payloads = pages.selectExpr(
        "page_id", "string(url) AS url", "binary(coalesce(html, '')) AS payload"
    )
    hashed = payloads.selectExpr("*", "sha2(payload, 256) AS digest")
    hashed = hashed.selectExpr(
        "*", f"{_record_id_sql('page_id', 'url', 'digest')} AS record_id"
    )
    # Materialize only the payloads that are too short to be written as revisits.
    captures = materialize(
        hashed.withColumn(
            "payload",
            F.expr(f"IF(length(payload) < {MIN_REVISIT_BYTES}, payload, NULL)"),
        )
    )
    revisits = materialize(
        _find_revisits(
            captures.where("payload IS NULL").select("page_id", "record_id", "digest")
        )
    )
    deduplicated = hashed.selectExpr(
        "*", f"row_number() {over(['record_id'], 'page_id')} AS copy"
    ).where("copy = 1")
    first_copies = deduplicated.drop("copy").join(revisits, "record_id", "left")
    records = first_copies.unionByName(
        _expand_duplicate_rows(captures, revisits)
    ).sortWithinPartitions("record_id")
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_files, uri=output_folder.uri, date=date, layout=layout
    )
    return materialize(
        records.mapInArrow(write_partition, "location string, stored_bytes long")
    )


def _decode_block(row: dict, block: bytes) -> dict:
    """Decode a complete block and return the row with its status and, if valid, its payload."""
    if row["record_type"] == "revisit":
        return row | {"status": "ok"}
    is_http = (row["content_type"] or "").startswith("application/http")
    try:
        payload = extract_http_payload(block) if is_http else block
    except FormatError:
        return row | {"status": "bad_framing"}
    # Some crawlers compute the digest over the raw body, including its chunk framing.
    is_mismatch = partial(is_digest_mismatch, row["declared_digest"])
    if is_mismatch(payload) and (
        not is_http or is_mismatch(block.partition(b"\r\n\r\n")[2])
    ):
        return row | {"status": "digest_mismatch"}
    return row | {"status": "ok", "payload": payload}


def _read_file_rows(uri: str, file_name: str, segments: bool) -> Iterator[dict]:
    """Yield either a file's segments, or its unsegmented records plus an error row if corruption stops the read."""
    file_system, root = resolve_file_system(uri)
    with io.BufferedReader(
        file_system.open_input_file(f"{root}/{file_name}"), 1 << 20
    ) as stream:
        try:
            for fields, block in read_records(
                gzip.open(stream) if file_name.endswith(".gz") else stream
            ):
                if ("warc-segment-number" in fields) != segments:
                    continue
                row = {
                    "file_name": file_name,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "page_id": fields.get("warc-page-id"),
                    "url": fields.get("warc-target-uri"),
                    "refers_to_record": fields.get("warc-refers-to"),
                    "content_type": fields.get("content-type"),
                    "declared_digest": fields.get("warc-payload-digest"),
                }
                if segments:
                    yield row | {
                        "origin_id": fields.get(
                            "warc-segment-origin-id", row["record_id"]
                        ),
                        "number": fields["warc-segment-number"],
                        "total_length": fields.get("warc-segment-total-length"),
                        "block": block,
                    }
                else:
                    yield _decode_block(row, block)
        except (FormatError, EOFError, gzip.BadGzipFile, zlib.error):
            if not segments:
                yield {"file_name": file_name, "status": "damaged_file"}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += 512 + len(row.get("payload") or row.get("block") or b"")
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _scan_files(files: DataFrame, uri: str, segments: bool) -> DataFrame:
    schema = _SEGMENTS if segments else _RECORDS

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_names = (
            name for batch in batches for name in batch["location"].to_pylist()
        )
        return _to_record_batches(
            (
                row
                for name in file_names
                for row in _read_file_rows(uri, name, segments)
            ),
            schema,
        )

    return files.mapInArrow(scan_partition, from_arrow_schema(schema))


def _decode_reassembled_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for i in range(0, len(batch), 64)
        for row in batch[i : i + 64].to_pylist()
    )
    decoded = (
        row if row["status"] else _decode_block(row, b"".join(row["blocks"]))
        for row in rows
    )
    return _to_record_batches(decoded, _RECORDS)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into one record per origin ID, dropping duplicate segments."""
    typed = segments.withColumns(
        {name: F.col(name).try_cast("long") for name in ("number", "total_length")}
    )
    grouped = typed.groupBy("origin_id").agg(
        *exprs(
            f"min_by(struct({', '.join(_HEADER_FIELDS)}), struct(number, file_name)) AS head",
            "sort_array(array_distinct(collect_set(struct(coalesce(number, 0) AS number, block)))) AS parts",
            "collect_set(total_length) AS totals",
        )
    )
    error_status_sql = """CASE
        WHEN parts[0].number != 1 THEN 'missing_origin'
        WHEN size(array_distinct(parts.number)) < size(parts) OR size(totals) > 1 THEN 'conflicting_segments'
        WHEN array_max(parts.number) > size(parts) OR size(totals) = 0 THEN 'missing_segment'
        WHEN aggregate(parts, 0L, (n, part) -> n + length(part.block)) != totals[0] THEN 'length_mismatch'
    END"""
    validated = grouped.selectExpr(
        "origin_id", "head.*", f"{error_status_sql} AS status", "parts.block AS blocks"
    )
    validated = validated.withColumn("record_id", F.col("origin_id"))
    return validated.mapInArrow(
        _decode_reassembled_batches, from_arrow_schema(_RECORDS)
    )


def read_warc(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> DataFrame:
    """Read records from all ``.warc`` and ``.warc.gz`` files under a folder, or from the given ``files``.

    Rows have file_name, record_id, record_type, page_id, url, refers_to_record, status and payload. The
    payload is null for revisits and for any status other than ok: missing_origin, missing_segment,
    conflicting_segments, length_mismatch, bad_framing or digest_mismatch. A corrupt or truncated file
    yields the records read before the error, plus one row with status damaged_file.
    """
    if files is None:
        files = materialize(
            list_files(spark, folder).where(r"location RLIKE '\\.warc(\\.gz)?$'")
        )
    n_files, n_bytes = files.selectExpr(
        "count(*)", "zeroifnull(sum(stored_bytes))"
    ).first()
    n_tasks = max(min(n_files, max(task_count(spark), n_bytes // TASK_BYTES)), 1)
    partitioned = drop_size_estimate(
        files.select("location").repartitionByRange(n_tasks, "location")
    )
    uri = Folder(spark, folder).uri
    records = _scan_files(partitioned, uri, segments=False).union(
        _reassemble_segments(_scan_files(partitioned, uri, segments=True))
    )
    typed_columns = {
        "page_id": F.col("page_id").try_cast("long"),
        "url": F.nullif("url", F.lit(_PLACEHOLDER_URL)),
    }
    return records.withColumns(typed_columns).drop("content_type", "declared_digest")


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_columns`` from its original response, whose page_id is added as ``refers_to``.

    A revisit whose response is missing or corrupt gets nulls and the status missing_original.
    ``records`` is scanned multiple times.
    """
    is_revisit = "record_type <=> 'revisit'"
    revisits = records.where(is_revisit).drop(*inherited_columns)
    revisit_counts = revisits.groupBy("refers_to_record").agg(
        F.count("*").alias("n_rows")
    )
    valid_records = records.where(f"NOT {is_revisit} AND status = 'ok'")
    valid_records = valid_records.selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "true AS found",
        *inherited_columns,
    )
    originals = valid_records.join(
        revisit_counts, "refers_to_record", "semi"
    ).dropDuplicates(["refers_to_record"])
    joined = salted_join(
        revisits,
        originals,
        ["refers_to_record"],
        "left",
        ["record_id"],
        counts=revisit_counts,
    )
    resolved = joined.withColumn(
        "status", F.expr("IF(found, status, 'missing_original')")
    ).drop("found")
    return records.where(f"NOT {is_revisit}").unionByName(
        resolved, allowMissingColumns=True
    )
