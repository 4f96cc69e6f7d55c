"""Read directory trees of text files as numbered lines.

Paths and byte ranges are passed to the tasks as rows, and the tasks open the files. This reads exactly the
requested files, regardless of their number or names, and splits lines the same way for any file size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sunledger.functions.sql import any_of, string_literal, over
from sunledger.sources import file_tasks
from sunledger.sources.folders import Folder
from sunledger.sources.named_files import run_file_task, list_files
from sunledger.workspace import (
    checkpoint_with_metrics,
    stage_table,
    task_count,
    drop_size_estimate,
)

# Approximate input size per task; a full month of one-minute data is about 6 MB.
SPLIT_BYTES = 16 << 20

FileMetadataTransform = Callable[[DataFrame], DataFrame]


def relative_path_expr(spark: SparkSession, folder: str, uri: str) -> str:
    """Build a SQL expression for the URL-decoded path of the file at ``uri``, relative to ``folder``."""
    prefix_pattern = (
        rf"^[^/]*+(?://[^/]*+)?(?:/[^/]++){{{Folder(spark, folder).depth}}}/"
    )
    return f"url_decode(replace(regexp_replace({uri}, r'{prefix_pattern}', ''), '+', '%2B'))"


def _select_input_files(
    spark: SparkSession,
    folder: str,
    endings: Sequence[str],
    only: DataFrame | None,
    spread_levels: int = 0,
) -> DataFrame:
    """Return the distinct input files, repartitioned across tasks, with stored_bytes if known."""
    has_suffix = any_of(
        f"endswith(file_path, {string_literal(suffix)})" for suffix in endings
    )
    if only is None:
        files = list_files(spark, folder, spread_levels).selectExpr(
            "location AS file_path", "stored_bytes"
        )
        return files.where(has_suffix).repartition(task_count(spark))
    files = only.select(
        *(name for name in file_tasks.FILE_SIZE_SCHEMA.names if name in only.columns)
    )
    return (
        files.where(has_suffix)
        .repartition(task_count(spark), "file_path")
        .dropDuplicates(["file_path"])
    )


def _plan_splits(files: DataFrame, uri: str) -> DataFrame:
    """Split files into byte ranges, with the number of tasks based on their total size.

    If a file has multiple splits, each one includes the number of lines that precede it.
    """
    if "stored_bytes" not in files.columns:
        files = run_file_task(
            files, file_tasks.get_file_sizes, file_tasks.FILE_SIZE_SCHEMA, uri=uri
        )
    files, (total_bytes, max_file_bytes) = checkpoint_with_metrics(
        files, "sum(stored_bytes)", "max(stored_bytes)"
    )
    n_tasks = task_count(files.sparkSession, total_bytes / SPLIT_BYTES)
    start_expr = f"explode(sequence(0, stored_bytes - 1, {SPLIT_BYTES})) AS start"
    splits = files.where("stored_bytes > 0").selectExpr(
        "*", start_expr, f"{SPLIT_BYTES}L AS length"
    )
    if max_file_bytes > SPLIT_BYTES:
        large_file_splits = splits.where("stored_bytes > length").repartition(
            n_tasks, "file_path", "start"
        )
        counts = run_file_task(
            large_file_splits,
            file_tasks.count_line_ends,
            file_tasks.LINE_END_COUNT_SCHEMA,
            uri=uri,
        ).selectExpr(
            "file_path",
            "start",
            f"sum(n_lf) {over(['file_path'])} > 0 AS has_lf",
            *(
                f"sum({column}) {over(['file_path'], 'start')} - {column} AS {column}_before"
                for column in ("n_lf", "n_cr")
            ),
        )
        splits = splits.join(stage_table(counts).rows, ["file_path", "start"], "left")
    is_balanced = max_file_bytes <= SPLIT_BYTES and n_tasks == task_count(
        files.sparkSession
    )
    return drop_size_estimate(splits if is_balanced else splits.repartition(n_tasks))


def read_lines(
    spark: SparkSession,
    folder: str,
    endings: Sequence[str] = ("",),
    only: DataFrame | None = None,
    describe: FileMetadataTransform | None = None,
    accept_cr_only: bool = False,
    spread_levels: int = 0,
) -> DataFrame:
    """Read the files under ``folder`` with a suffix in ``endings`` as (file_path, line_no, line) rows.

    Lines are split on LF only, so CRs and byte-order marks are preserved. With ``accept_cr_only``, a file
    that contains no LF is split on CR. The last line needs no terminator. Paths are relative to the folder.

    If ``only`` is given, the paths in its ``file_path`` column are read without listing the folder, and missing
    files produce no rows. If it also has ``stored_bytes``, the size lookup is skipped and the files must exist
    with those sizes. Without ``only``, subfolders in the first ``spread_levels`` levels are listed in parallel.
    ``describe`` receives rows with each file's file_path, first_line_no and first_line. It may filter out files
    and add columns, which are propagated to every line of the file.
    """
    uri = Folder(spark, folder).uri
    splits = _plan_splits(
        _select_input_files(spark, folder, endings, only, spread_levels), uri
    )
    texts = run_file_task(
        splits,
        file_tasks.read_splits,
        file_tasks.SPLIT_SCHEMA,
        uri=uri,
        accept_cr_only=accept_cr_only,
    )
    if describe:
        first_line_exprs = "1L AS first_line_no", "string(first_line) AS first_line"
        texts = describe(
            texts.selectExpr("file_path", "lines_before", "text", *first_line_exprs)
        )
    lines = texts.drop("first_line").selectExpr(
        "*", r"posexplode(split(string(text), '\n')) AS (index, line)"
    )
    return lines.selectExpr(
        "* EXCEPT (text, lines_before, index)", "lines_before + index + 1 AS line_no"
    )


def read_texts(
    spark: SparkSession,
    folder: str,
    endings: Sequence[str] = ("",),
    only: DataFrame | None = None,
) -> DataFrame:
    """Read small files such as templates as (file_path, text) rows, including empty files."""
    paths = drop_size_estimate(_select_input_files(spark, folder, endings, only))
    texts = run_file_task(
        paths,
        file_tasks.read_files,
        file_tasks.FILE_TEXT_SCHEMA,
        uri=Folder(spark, folder).uri,
    )
    return texts.selectExpr("file_path", "string(text) AS text")


def with_file_text(
    rows: DataFrame, folder: str, path_column: str, name: str
) -> DataFrame:
    """Add column ``name`` with the text of the small file in ``path_column``, or null, without a shuffle."""
    task = partial(
        file_tasks.append_text_column,
        uri=Folder(rows.sparkSession, folder).uri,
        path_column=path_column,
    )
    with_content = rows.mapInArrow(
        task, rows.selectExpr("*", "binary(NULL) AS content").schema
    )
    return with_content.selectExpr(*rows.columns, f"string(content) AS {name}")
