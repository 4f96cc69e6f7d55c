"""Restore text stored in warehouse tables to the files that the jobs read.

The content is written unchanged. File names and line numbers that cannot be preserved on disk are mapped
back in a job's result by :func:`with_source_names` and :func:`with_source_line_numbers`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.names import feed_path
from sunledger.functions.text import matches
from sunledger.operators.jobs import filter_lines_for_jobs
from sunledger.operators.ordering import has_line_number_gaps, with_position
from sunledger.operators.skew import skew_aware_join
from sunledger.sources.named_files import write_lines, write_texts

_SAFE_NAME_PATTERN = r"[A-Za-z0-9][\w-]{0,99}+"
_LOGGER_LOCATION = "concat('shelf_', pmod(file_id, 40), '/file_', file_id, '.dat')"


def _safe_file_name_expr(extension: str) -> str:
    """Build SQL that returns file_name, or its hash if it could escape the folder, be hidden or be too long."""
    is_safe = matches("file_name", rf"{_SAFE_NAME_PATTERN}\.{extension}")
    return f"IF({is_safe}, file_name, sha2(file_name, 256) || '.{extension}')"


def restore_feed_tree(feed_lines: DataFrame, root: str) -> DataFrame:
    """Write the CSV tree and return its files. Unsafe paths, which are never valid feed files, are skipped."""
    is_safe = matches(
        "file_path",
        rf"(?:{_SAFE_NAME_PATTERN}/){{0,8}}{_SAFE_NAME_PATTERN}(?:\.\w{{1,9}}){{1,3}}",
    )
    return write_lines(
        feed_lines.where(is_safe).withColumnRenamed("file_path", "file_name"), root
    )


def restore_job_feeds(feed_lines: DataFrame, jobs: DataFrame, root: str) -> DataFrame:
    """Write and return only the CSV files needed by ``jobs``. Their paths are always safe."""
    return write_lines(
        filter_lines_for_jobs(feed_lines, jobs).withColumnRenamed(
            "file_path", "file_name"
        ),
        root,
    )


def restore_templates(templates: DataFrame, folder: str) -> None:
    write_texts(
        templates.selectExpr(
            f"{_safe_file_name_expr('txt')} AS file_name", "template_text AS text"
        ),
        folder,
    )


def restore_archives(lines: DataFrame, folder: str) -> None:
    write_lines(
        lines.withColumn("file_name", F.expr(_safe_file_name_expr("dat"))), folder
    )


def restore_logger_files(listing: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Write each logger file to a path derived from its ID, and return the listing with that ``location``.

    The listed paths are not used on disk, because two of them may resolve to the same file.
    """
    write_lines(
        lines.selectExpr(f"{_LOGGER_LOCATION} AS file_name", "line_no", "line"), root
    )
    return listing.selectExpr("*", f"{_LOGGER_LOCATION} AS location")


def with_source_names(df: DataFrame, source_df: DataFrame, extension: str) -> DataFrame:
    """Map file_name in rows read from restored files back to its original value in ``source_df``."""
    name_mapping = (
        source_df.select("file_name")
        .distinct()
        .selectExpr(
            "file_name AS source_name",
            f"{_safe_file_name_expr(extension)} AS file_name",
        )
    )
    joined = skew_aware_join(
        df,
        name_mapping.where("source_name != file_name"),
        ["file_name"],
        "left",
        df.columns,
    )
    return joined.withColumn(
        "file_name", F.coalesce("source_name", "file_name")
    ).select(df.columns)


def with_source_line_numbers(
    df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Map line_no in rows read from restored files back to its original value in ``source_df``."""
    if not has_line_number_gaps(source_df, [key]):
        return df
    line_mapping = with_position(source_df.select(key, "line_no"), [key]).toDF(
        key, "source_no", "line_no"
    )
    joined = df.join(line_mapping, [key, "line_no"], "left")
    return joined.withColumn("line_no", F.coalesce("source_no", "line_no")).select(
        df.columns
    )


def with_feed_line_numbers(
    df: DataFrame, feed_lines: DataFrame, feed: str = "feed"
) -> DataFrame:
    """Restore the original line_no of typed rows from the CSV tree. ``feed`` is null for rows from other sources."""
    df_with_path = df.selectExpr("*", f"{feed_path(feed)} AS file_path")
    return with_source_line_numbers(df_with_path, feed_lines, "file_path").drop(
        "file_path"
    )
