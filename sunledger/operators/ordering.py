"""Ordered operations on a file or a station's time series that avoid a single-task sort.

Each window partition covers one bounded block of lines or one time bucket. Values that cross block
boundaries are resolved from a summary of one or two rows per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunledger.functions.clock import MINUTES_PER_DAY, to_epoch_minutes
from sunledger.functions.sql import PRECEDING_ROWS_FRAME, exprs, over
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import StagedTable, checkpoint_with_metrics

# Line numbers are unique within a file, so a block has at most 2 * 8192 lines.
LINE_BLOCK = "(line_no DIV 8192)"

TIME_BUCKET_MINUTES = 7 * MINUTES_PER_DAY
TIME_BUCKET_KEY = ("station", "stretch")


def get_first_lines(
    lines: DataFrame, selected_files: DataFrame | None = None
) -> DataFrame:
    """Return first_line_no, first_line and n_lines per file_path, optionally limited to ``selected_files``.

    Line numbers are aggregated without reading any text. The text scan is then filtered to lines at or
    before the largest first line number.
    """
    file_stats = lines.groupBy("file_path").agg(
        *exprs("min(line_no) AS line_no", "count(*) AS n_lines")
    )
    selected_stats = (
        file_stats
        if selected_files is None
        else file_stats.join(selected_files, "file_path", "semi")
    )
    selected_stats, (max_first_line_no, n_bytes) = checkpoint_with_metrics(
        selected_stats, "max(line_no)", "sum(octet_length(file_path) + 40)"
    )
    candidates = lines.where(lines.line_no <= max_first_line_no)
    first_lines = skew_aware_join(
        candidates,
        StagedTable(selected_stats, n_bytes),
        ["file_path", "line_no"],
        n_rows="1",
    )
    return first_lines.selectExpr(
        "file_path", "line_no AS first_line_no", "line AS first_line", "n_lines"
    )


def has_line_number_gaps(lines: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any file's ``line_no`` values are not consecutive from 1."""
    files = lines.groupBy(*keys).agg(
        *exprs("min(line_no) = 1 AND max(line_no) = count(*) AS dense")
    )
    return not files.where("NOT dense").isEmpty()


def with_position(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``position``, the consecutive 1-based row number within each file, ordered by ``line_no``."""
    if not has_line_number_gaps(lines, keys):
        return lines.selectExpr("*", "line_no AS position")
    block_key = [*keys, "block"]
    with_block = lines.selectExpr("*", f"{LINE_BLOCK} AS block")
    block_sizes = with_block.groupBy(*block_key).agg(*exprs("count(*) AS n"))
    block_offsets = block_sizes.selectExpr(
        *block_key, f"sum(n) {over(keys, 'block')} - n AS earlier"
    )
    return with_block.join(block_offsets.hint("merge"), block_key).selectExpr(
        *lines.columns,
        f"earlier + row_number() {over(block_key, 'line_no')} AS position",
    )


def with_running_max(
    lines: DataFrame, keys: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the running maximum of ``value_expr`` per file, including the current line."""
    block_key = [*keys, "block"]
    with_block = lines.selectExpr("*", f"{LINE_BLOCK} AS block")
    block_maxima = with_block.groupBy(*block_key).agg(
        *exprs(f"max({value_expr}) AS peak")
    )
    preceding_maxima = block_maxima.selectExpr(
        *block_key, f"max(peak) {over(keys, 'block', PRECEDING_ROWS_FRAME)} AS carried"
    )
    block_window = over(block_key, "line_no")
    return with_block.join(preceding_maxima.hint("merge"), block_key).selectExpr(
        *lines.columns,
        f"greatest(carried, max({value_expr}) {block_window}) AS {output_col}",
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], value_col: str, order_by: str, block_expr: str
) -> DataFrame:
    """Return ``keys``, ``value_col`` and ``previous``, the lag of ``value_col`` ordered by ``order_by``.

    ``value_col`` must be non-null, ``order_by`` must be unique per key, and ``block_expr`` must be
    non-decreasing in ``order_by``.
    """
    projected = df.selectExpr(
        *keys, value_col, f"{order_by} AS place", f"{block_expr} AS block"
    )
    block_window = over([*keys, "block"], "place")
    with_neighbors = projected.selectExpr(
        "*",
        f"lag({value_col}) {block_window} AS previous",
        f"lead({value_col}) {block_window} AS following",
    )
    boundary_rows = with_neighbors.where(
        "previous IS NULL OR following IS NULL"
    ).selectExpr("*", f"lag({value_col}) {over(keys, 'place')} AS across")
    block_first_rows = boundary_rows.where("previous IS NULL").selectExpr(
        *keys, value_col, "across AS previous"
    )
    return (
        with_neighbors.where("previous IS NOT NULL")
        .select(*keys, value_col, "previous")
        .union(block_first_rows)
    )


def split_into_time_buckets(
    minutes: DataFrame, look_back: int, look_ahead: int = 0
) -> DataFrame:
    """Split each station's minutes into overlapping weekly buckets, for windows over ``TIME_BUCKET_KEY``.

    Rows near a boundary are replicated into the adjacent bucket with ``own`` set to false. For each
    row with ``own`` true, its bucket then has all rows from ``look_back`` minutes before it to
    ``look_ahead`` minutes after it.
    """
    epoch_minute = to_epoch_minutes("ts")
    first_bucket = f"({epoch_minute} - {look_ahead}) DIV {TIME_BUCKET_MINUTES}"
    last_bucket = f"({epoch_minute} + {look_back}) DIV {TIME_BUCKET_MINUTES}"
    replicated = minutes.selectExpr(
        "*", f"explode(sequence({first_bucket}, {last_bucket})) AS stretch"
    )
    return replicated.selectExpr(
        "*", f"stretch = {epoch_minute} DIV {TIME_BUCKET_MINUTES} AS own"
    )
