"""Render archive text: the populated header template, followed by two lines per minute."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.functions.clock import MINUTE_OF_MONTH, MONTH_MINUTES
from sunledger.functions.names import ARCHIVE_NAME
from sunledger.functions.sql import over
from sunledger.layout import MONTH_KEY
from sunledger.operators.grid import on_grid
from sunledger.operators.records import (
    empty_record_sql,
    record_lines,
    with_record_lines,
)
from sunledger.operators.templates import header_lines
from sunledger.sources.named_files import (
    WriteLog,
    repartition_by_file,
    write_file_parts,
)

# Approximate number of lines per archive.
ARCHIVE_LINES = 90_000


def render_archive_chunks(
    jobs: DataFrame, minutes: DataFrame, suffix: str = "", n_lines: int = 0
) -> DataFrame:
    """Render each job's archive as ordered text chunks: (file_name, piece_no, text).

    ``minutes`` must contain exactly the measured minutes of these jobs. Only those are shuffled:
    gap-filling records are generated after the shuffle and prepended to the chunk that follows the
    gap. A file has at most 44,642 chunks, which bounds partition skew.
    """
    records = with_record_lines(minutes).selectExpr(
        f"{ARCHIVE_NAME} || '{suffix}' AS file_name",
        f"bigint({MINUTE_OF_MONTH}) AS piece_no",
        r"concat(first_line, '\n', second_line, '\n') AS text",
    )
    header_and_sentinel = jobs.selectExpr(
        f"file_name || '{suffix}' AS file_name",
        rf"stack(2, -1L, array_join(header, '\n') || '\n', {MONTH_MINUTES}, '') AS (piece_no, text)",
    )
    chunks = repartition_by_file(
        records.union(header_and_sentinel), n_lines
    ).selectExpr(
        "*", f"lag(piece_no) {over(['file_name'], 'piece_no')} + 1 AS expected"
    )
    gap_fill_sql = f"array_join(transform(sequence(expected, piece_no - 1), at -> {empty_record_sql('at')}), '')"
    return chunks.selectExpr(
        "file_name",
        "piece_no",
        f"IF(expected < piece_no, {gap_fill_sql} || text, text) AS text",
    )


def write_archives(
    jobs: DataFrame,
    minutes: DataFrame,
    folder: str,
    compressed: bool = False,
    receipts: WriteLog | None = None,
    n_jobs: int | None = None,
) -> DataFrame:
    """Write each job's archive to its file_name, appending ``.gz`` if ``compressed``.

    Returns (file_name, n_bytes) for each file. Triggers a count of ``jobs`` unless ``n_jobs`` is given.
    """
    n_lines = (jobs.count() if n_jobs is None else n_jobs) * ARCHIVE_LINES
    chunks = render_archive_chunks(jobs, minutes, ".gz" if compressed else "", n_lines)
    return write_file_parts(chunks, folder, compressed, n_lines, receipts)


def render_body_lines(jobs: DataFrame, minutes: DataFrame) -> DataFrame:
    """Render archive bodies as (file_name, line_no, line) rows, with line_no offset by each job's header length."""
    lines = record_lines(on_grid(jobs, minutes)).selectExpr(
        "*", "year(ts) AS file_year", "month(ts) AS file_month"
    )
    offsets = jobs.selectExpr(*MONTH_KEY, "file_name", "size(header) AS header_lines")
    return lines.join(offsets.hint("shuffle_hash"), list(MONTH_KEY)).selectExpr(
        "file_name", "header_lines + body_line_no AS line_no", "line"
    )


def archive_lines(jobs: DataFrame, minutes: DataFrame) -> DataFrame:
    """Render complete archives as (file_name, line_no, line) rows, for output to a table instead of files."""
    headers = header_lines(jobs).select("file_name", "line_no", "line")
    return headers.union(render_body_lines(jobs, minutes))
