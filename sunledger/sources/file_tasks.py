"""File I/O that runs inside Spark tasks via ``mapInArrow``.

Spark's writers choose their own file names, and its readers skip empty and hidden files. Renaming
or listing millions of files from one process would bottleneck a job, so this work runs in tasks.
The module is pickled by value for the executors and therefore imports nothing from the package.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import nullcontext
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

WRITE_RESULT_SCHEMA = pa.schema({"file_name": pa.string(), "n_bytes": pa.int64()})
DIGEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "n_lines": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "stored_bytes": pa.int64(),
    }
)
DIR_ENTRY_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "is_folder": pa.bool_(),
        "stored_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
FILE_SIZE_SCHEMA = pa.schema({"file_path": pa.string(), "stored_bytes": pa.int64()})
FILE_TEXT_SCHEMA = pa.schema({"file_path": pa.string(), "text": pa.binary()})
LINE_END_COUNT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "start": pa.int64(),
        "n_lf": pa.int64(),
        "n_cr": pa.int64(),
    }
)
SPLIT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "lines_before": pa.int64(),
        "first_line": pa.binary(),
        "text": pa.binary(),
    }
)

_READ_CHUNK_BYTES = 1 << 20
_LINE_CHUNK_BYTES = 1 << 14
_GZIP_LEVEL = 6


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder URI to its file system and its path within that file system."""
    file_system, root = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return file_system, root.rstrip("/")


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def _wrap_gzip(stream: pa.NativeFile, mode: str, compressed: bool):
    """Wrap a stream in gzip if ``compressed``. No file name or mtime is stored, so the output is deterministic."""
    if not compressed:
        return nullcontext(stream)
    return gzip.GzipFile("", mode, _GZIP_LEVEL, stream, mtime=0)


def _iter_chunks(source: pa.NativeFile | gzip.GzipFile) -> Iterator[bytes]:
    while chunk := source.read(_READ_CHUNK_BYTES):
        yield chunk


def _concat_texts_by_file(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate the text of consecutive rows that have the same file name."""
    for batch in batches:
        encoded_names = pc.run_end_encode(batch["file_name"])
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), encoded_names.run_ends])
        texts = batch["text"]
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays(offsets, texts), pa.scalar("", texts.type)
        )
        for name, text in zip(encoded_names.values, concatenated):
            yield name.as_py(), text.as_buffer()


def write_file_atomically(
    file_system: fs.FileSystem,
    path: str,
    chunks: Iterable[pa.Buffer | bytes],
    compressed: bool,
) -> int:
    """Write to a hidden temporary file unique to this attempt, then move it to ``path``."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    file_system.create_dir(folder)
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream, _wrap_gzip(stream, "wb", compressed) as sink:
            n_bytes = sum(sink.write(chunk) for chunk in chunks)
        file_system.move(temp_path, path)
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    return n_bytes


def write_files(
    batches: Batches,
    uri: str,
    compressed: bool,
    receipts: tuple[str, dict] | None = None,
) -> Batches:
    """Stream (file_name, text) rows, sorted by file, into files under ``uri``.

    ``receipts`` is a (log folder URI, metadata) pair. As soon as a file is committed, its name and size
    are logged to that folder as JSON, together with the metadata.
    """
    file_system, root = resolve_file_system(uri)
    log_fs, log_root = resolve_file_system(receipts[0]) if receipts else (None, None)
    results = []
    for name, group in groupby(_concat_texts_by_file(batches), key=itemgetter(0)):
        n_bytes = write_file_atomically(
            file_system, f"{root}/{name}", map(itemgetter(1), group), compressed
        )
        if receipts:
            log_entry = json.dumps(
                {"file_name": name, "n_bytes": n_bytes} | receipts[1]
            )
            write_file_atomically(
                log_fs, f"{log_root}/{name}.json", [log_entry.encode()], False
            )
        results.append((name, n_bytes))
    yield _to_record_batch(results, WRITE_RESULT_SCHEMA)


def compress_files(batches: Batches, uri: str, target_uri: str) -> Batches:
    """Stream each input file into a gzip copy under ``target_uri``."""
    (source_fs, source_root), (target_fs, target_root) = resolve_file_system(
        uri
    ), resolve_file_system(target_uri)
    for batch in batches:
        results = []
        for name in batch["file_name"].to_pylist():
            with source_fs.open_input_file(f"{source_root}/{name}") as source:
                n_bytes = write_file_atomically(
                    target_fs, f"{target_root}/{name}.gz", _iter_chunks(source), True
                )
            results.append((f"{name}.gz", n_bytes))
        yield _to_record_batch(results, WRITE_RESULT_SCHEMA)


def _compute_digest(
    file_system: fs.FileSystem, path: str, compressed: bool
) -> tuple[int, int, str, int]:
    digest, n_lines, n_bytes = hashlib.sha256(), 0, 0
    with file_system.open_input_file(path) as stream, _wrap_gzip(
        stream, "rb", compressed
    ) as source:
        for chunk in _iter_chunks(source):
            digest.update(chunk)
            n_lines += chunk.count(b"\n")
            n_bytes += len(chunk)
        return n_lines, n_bytes, digest.hexdigest(), stream.size()


def digest_files(batches: Batches, uri: str, compressed: bool) -> Batches:
    """Stream each input file to compute its line count, byte count, SHA-256 checksum and stored size."""
    file_system, root = resolve_file_system(uri)
    for batch in batches:
        names = batch["file_name"].to_pylist()
        rows = [
            (name, *_compute_digest(file_system, f"{root}/{name}", compressed))
            for name in names
        ]
        yield _to_record_batch(rows, DIGEST_SCHEMA)


def expand_folders(batches: Batches, uri: str, recursive: bool) -> Batches:
    """Replace each folder entry with its contents. File entries pass through unchanged."""
    file_system, root = resolve_file_system(uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(DIR_ENTRY_SCHEMA)
        for folder in batch.filter(batch["is_folder"])["location"].to_pylist():
            selector = fs.FileSelector(f"{root}/{folder}", recursive=recursive)
            entries = [
                (
                    info.path[len(root) + 1 :],
                    info.type == fs.FileType.Directory,
                    info.size,
                    info.mtime,
                )
                for info in file_system.get_file_info(selector)
            ]
            yield _to_record_batch(entries, DIR_ENTRY_SCHEMA)


def _iter_existing_files(
    batches: Batches, file_system: fs.FileSystem, root: str
) -> Iterator[tuple[str, int]]:
    for batch in batches:
        names = batch["file_path"].to_pylist()
        infos = file_system.get_file_info([f"{root}/{name}" for name in names])
        yield from (
            (name, info.size) for name, info in zip(names, infos) if info.is_file
        )


def get_file_sizes(batches: Batches, uri: str) -> Batches:
    """Get the size of each input file, skipping missing files."""
    yield _to_record_batch(
        _iter_existing_files(batches, *resolve_file_system(uri)), FILE_SIZE_SCHEMA
    )


def _batch_text_rows(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows into size-bounded record batches. The last field of each row must be its text."""
    buffered_rows, n_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        n_bytes += len(row[-1])
        if n_bytes >= _READ_CHUNK_BYTES:
            yield _to_record_batch(buffered_rows, schema)
            buffered_rows, n_bytes = [], 0
    yield _to_record_batch(buffered_rows, schema)


def read_files(batches: Batches, uri: str) -> Batches:
    """Read the full content of each input file, skipping missing files."""
    file_system, root = resolve_file_system(uri)

    def read_bytes(name: str) -> bytes:
        with file_system.open_input_file(f"{root}/{name}") as source:
            return source.read()

    return _batch_text_rows(
        (
            (name, read_bytes(name))
            for name, _ in _iter_existing_files(batches, file_system, root)
        ),
        FILE_TEXT_SCHEMA,
    )


def append_text_column(batches: Batches, uri: str, path_column: str) -> Batches:
    """Append the content of the small file in ``path_column``, or null. Each file is read once per batch."""
    for batch in batches:
        paths = batch[path_column].cast(pa.string())
        distinct_paths = pa.record_batch({"file_path": paths.drop_null().unique()})
        contents = pa.Table.from_batches(read_files([distinct_paths], uri))
        texts = (
            contents["text"]
            .combine_chunks()
            .take(pc.index_in(paths, contents["file_path"].combine_chunks()))
        )
        yield batch.append_column("content", texts)


def _open_splits(
    batches: Batches, uri: str
) -> Iterator[tuple[dict, pa.NativeFile, bytes]]:
    file_system, root = resolve_file_system(uri)
    for split in (row for batch in batches for row in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{split['file_path']}") as source:
            yield split, source, source.read_at(
                min(split["length"], source.size() - split["start"]), split["start"]
            )


def count_line_ends(batches: Batches, uri: str) -> Batches:
    """Count the LF and CR bytes in each split."""
    counts = (
        (split["file_path"], split["start"], data.count(b"\n"), data.count(b"\r"))
        for split, _, data in _open_splits(batches, uri)
    )
    yield _to_record_batch(counts, LINE_END_COUNT_SCHEMA)


def _read_to_line_end(source: pa.NativeFile, offset: int, line_end: bytes) -> bytes:
    """Read from ``offset`` up to and including the next line terminator, or to EOF."""
    chunks = []
    for start in range(offset, source.size(), _LINE_CHUNK_BYTES):
        chunk, terminator, _ = source.read_at(_LINE_CHUNK_BYTES, start).partition(
            line_end
        )
        chunks += [chunk, terminator]
        if terminator:
            break
    return b"".join(chunks)


def read_splits(batches: Batches, uri: str, accept_cr_only: bool) -> Batches:
    """Read the complete lines of each split, joined by LF.

    A line belongs to the split that contains the preceding line terminator.
    """

    def iter_rows() -> Iterator[tuple]:
        for split, source, data in _open_splits(batches, uri):
            use_lf = not accept_cr_only or split.get("has_lf") or b"\n" in data
            line_end = b"\n" if use_lf else b"\r"
            lines_before = 0
            if split["start"]:
                _, terminator, data = data.partition(line_end)
                if not terminator:
                    continue
                lines_before = split["n_lf_before" if use_lf else "n_cr_before"] + 1
            if text := data + _read_to_line_end(
                source, split["start"] + split["length"], line_end
            ):
                first_line = (
                    _read_to_line_end(source, 0, line_end) if lines_before else text
                ).partition(line_end)[0]
                yield split["file_path"], lines_before, first_line, text.removesuffix(
                    line_end
                ).replace(line_end, b"\n")

    return _batch_text_rows(iter_rows(), SPLIT_SCHEMA)
