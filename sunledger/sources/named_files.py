"""Write, checksum and list files by their exact names."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.functions.sql import comma_join
from sunledger.operators.ordering import LINE_BLOCK
from sunledger.operators.skew import skew_aware_join
from sunledger.sources import file_tasks
from sunledger.sources.folders import Folder
from sunledger.workspace import (
    StagedTable,
    checkpoint_with_metrics,
    stage_table,
    task_count,
)

# Maximum lines per file that a single task sorts; a full archive has about 90,000.
TASK_LINES = 250_000
# Approximate total number of lines written per task.
LINES_PER_TASK = 1_000_000


class WriteLog(NamedTuple):
    """A folder where each file is logged as JSON as soon as it is written, with ``facts`` as extra metadata."""

    folder: str
    facts: dict


def run_file_task(
    rows: DataFrame, task: Callable, schema: pa.Schema, **arguments
) -> DataFrame:
    """Run a function from :mod:`sunledger.sources.file_tasks` on every partition."""
    spark_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
    return rows.mapInArrow(partial(task, **arguments), spark_schema)


def repartition_by_file(df: DataFrame, n_lines: int = 0) -> DataFrame:
    """Repartition by file name to match :func:`write_file_parts`, so that it needs no extra shuffle."""
    return df.repartition(
        task_count(df.sparkSession, n_lines / LINES_PER_TASK), "file_name"
    )


def write_texts(
    texts: DataFrame,
    folder: str,
    compressed: bool = False,
    receipts: WriteLog | None = None,
) -> DataFrame:
    """Write (file_name, text) rows as files without a shuffle, and return (file_name, n_bytes) for each file.

    The rows of a file must be consecutive within one partition. Each write is atomic and overwrites
    only a file of the same name. Writes are idempotent: a task retried after an executor failure
    writes the same bytes again.
    """
    spark = texts.sparkSession
    target = Folder(spark, folder)
    target.create()
    write_results = run_file_task(
        texts.select("file_name", "text"),
        file_tasks.write_files,
        file_tasks.WRITE_RESULT_SCHEMA,
        uri=target.uri,
        compressed=compressed,
        receipts=receipts and (Folder(spark, receipts.folder).uri, receipts.facts),
    )
    return stage_table(write_results).rows


def write_file_parts(
    parts: DataFrame,
    folder: str,
    compressed: bool = False,
    n_lines: int = 0,
    receipts: WriteLog | None = None,
) -> DataFrame:
    """Write files like :func:`write_texts`, from arbitrarily partitioned (file_name, piece_no, text) rows.

    ``n_lines`` is the approximate line count across all files and determines the number of tasks.
    """
    sorted_parts = repartition_by_file(parts, n_lines).sortWithinPartitions(
        "file_name", "piece_no"
    )
    return write_texts(sorted_parts, folder, compressed, receipts)


def _concat_line_blocks(lines: DataFrame, order: Sequence[str]) -> DataFrame:
    if list(order) != ["line_no"]:
        # Range partitioning spreads even one oversized file, or one heavily duplicated minute, across many tasks.
        lines = lines.orderBy("file_name", *order).withColumn(
            "line_no", F.monotonically_increasing_id()
        )
    text_expr = r"concat_ws('\n', sort_array(collect_list(struct(line_no, line))).line) || '\n' AS text"
    return lines.groupBy("file_name", F.expr(f"{LINE_BLOCK} AS block")).agg(
        F.expr(text_expr)
    )


def write_lines(
    lines: DataFrame, folder: str, order: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Write each ``line`` to its ``file_name``, terminated by LF. ``order`` must be unique within a file.

    For a file too large to sort in one task, blocks of lines are first sorted and concatenated in parallel,
    so the task that writes the file only copies finished blocks. All other files are shuffled once.
    """
    is_large = f"count > {TASK_LINES}"
    line_counts, (n_lines, large_name_bytes) = checkpoint_with_metrics(
        lines.groupBy("file_name").count(),
        "sum(count)",
        f"sum(IF({is_large}, octet_length(file_name) + 32, 0))",
    )
    large_files = StagedTable(line_counts.where(is_large), large_name_bytes)
    join_large_files = partial(
        skew_aware_join,
        lines,
        large_files,
        ["file_name"],
        salt_by=order,
        n_rows="count",
    )
    small_file_lines = join_large_files("anti") if large_name_bytes else lines
    parts = small_file_lines.selectExpr(
        "file_name", f"struct({comma_join(order)}) AS piece_no", r"line || '\n' AS text"
    )
    if large_name_bytes:
        combined = parts.unionByName(
            _concat_line_blocks(join_large_files("semi"), order),
            allowMissingColumns=True,
        )
        parts = combined.selectExpr(
            "file_name", "struct(block, piece_no) AS piece_no", "text"
        )
    return write_file_parts(parts, folder, n_lines=n_lines)


def compress_files(files: DataFrame, folder: str, target_folder: str) -> DataFrame:
    """Write a gzip copy of each file in ``file_name``, and return (file_name, n_bytes) for each copy."""
    spark = files.sparkSession
    write_results = run_file_task(
        repartition_by_file(files.select("file_name")),
        file_tasks.compress_files,
        file_tasks.WRITE_RESULT_SCHEMA,
        uri=Folder(spark, folder).uri,
        target_uri=Folder(spark, target_folder).uri,
    )
    return stage_table(write_results).rows


def digest_files(files: DataFrame, folder: str, compressed: bool = False) -> DataFrame:
    """Eagerly compute n_lines, n_bytes, sha256 and stored_bytes for each file in ``file_name``.

    The first three describe the text, after decompression if the files are ``compressed``.
    """
    digests = run_file_task(
        repartition_by_file(files.select("file_name")),
        file_tasks.digest_files,
        file_tasks.DIGEST_SCHEMA,
        uri=Folder(files.sparkSession, folder).uri,
        compressed=compressed,
    )
    return stage_table(digests).rows


def list_files(spark: SparkSession, folder: str, spread_levels: int = 0) -> DataFrame:
    """List all files under ``folder``, including empty ones, with location, stored_bytes and modified_at (UTC).

    ``location`` is relative to the folder. The subfolders in the first ``spread_levels`` levels
    are distributed across the executors and listed in parallel.
    """
    root = Folder(spark, folder)
    root.require()
    walk = partial(
        run_file_task,
        task=file_tasks.expand_folders,
        schema=file_tasks.DIR_ENTRY_SCHEMA,
        uri=root.uri,
    )
    entries = spark.sql(
        "SELECT '' AS location, true AS is_folder, bigint(NULL) AS stored_bytes,"
        " CAST(NULL AS TIMESTAMP_NTZ) AS modified_at"
    )
    for _ in range(spread_levels):
        entries = walk(entries, recursive=False).repartition(
            task_count(spark), "location"
        )
    return stage_table(
        walk(entries, recursive=True).where("NOT is_folder").drop("is_folder")
    ).rows
