"""File I/O for the network's four text file types: feeds, templates, archives and logger files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from sunledger.functions.names import TEMPLATE_NAME, feed_suffixes
from sunledger.functions.sql import string_literal
from sunledger.layout import FEED_FOLDERS, FEED_MEASURES
from sunledger.operators.archive_reading import Archives
from sunledger.operators.feeds import (
    STANDARD_DIALECT,
    Dialect,
    render_csv_lines,
    describe_feed_files,
)
from sunledger.operators.templates import with_header
from sunledger.sources.folders import Folder
from sunledger.sources.named_files import list_files, write_lines
from sunledger.sources.text_files import read_lines, read_texts, with_file_text
from sunledger.workspace import stage_table


def read_feed_tree(
    spark: SparkSession,
    root: str,
    feeds: Sequence[str] = tuple(FEED_FOLDERS),
    only: DataFrame | None = None,
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Read the lines of the monthly CSV files for ``feeds``, each with its file's header metadata."""
    describe = partial(describe_feed_files, dialect=dialect)
    return read_lines(
        spark,
        root,
        feed_suffixes(*feeds),
        only,
        describe,
        accept_cr_only=True,
        spread_levels=1,
    )


def write_feed_tree(
    df: DataFrame,
    root: str,
    order_by: Sequence[str] = ("line_no",),
    feeds: Mapping[str, Sequence[str]] = FEED_MEASURES,
) -> DataFrame:
    """Write rows to the monthly CSV files of their ``feeds``, and return (file_name, n_bytes) for each file."""
    return write_lines(render_csv_lines(df, order_by, feeds), root, order_by)


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read all templates as (file_name, template_text) rows."""
    return read_texts(spark, folder, [".txt"]).toDF("file_name", "template_text")


def with_template_file(requests: DataFrame, folder: str) -> DataFrame:
    """Add headers to distinct requests from the templates in ``folder``. Templates are read only for valid jobs."""
    with_template_name = requests.selectExpr(
        "*", f"IF(file_name IS NULL, NULL, {TEMPLATE_NAME}) AS template_name"
    )
    return with_header(
        with_file_text(with_template_name, folder, "template_name", "template_text")
    )


def read_archive_lines(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> DataFrame:
    """Read ``.dat`` files as (file_name, line_no, line) rows.

    If given, ``only`` lists the files to read as (file_name, n_bytes) rows.
    """
    paths = (
        None
        if only is None
        else only.selectExpr("file_name AS file_path", "n_bytes AS stored_bytes")
    )
    lines = read_lines(spark, folder, [".dat"], paths)
    return lines.selectExpr("file_path AS file_name", "line_no", "line")


def read_archives(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> Archives:
    """Read archive lines and split them into header and body."""
    lines = read_archive_lines(spark, folder, only)
    return Archives.from_lines(lines.selectExpr("*", "line_no AS position"))


def list_logger_files(
    spark: SparkSession, root: str, spread_levels: int = 3
) -> DataFrame:
    """List the files on a collection server's disk as (file_id, file_path, modified_at, location) rows.

    file_path is absolute and location is relative to ``root``. file_id is a hash of the
    location, so it is stable across scans.
    """
    prefix = unquote(urlparse(Folder(spark, root).uri).path).rstrip("/") + "/"
    return list_files(spark, root, spread_levels).selectExpr(
        "xxhash64(location) AS file_id",
        f"{string_literal(prefix)} || location AS file_path",
        "modified_at",
        "location",
    )


def read_logger_lines(files: DataFrame, root: str) -> DataFrame:
    """Read the listed ``files`` from their locations as (file_id, line_no, line) rows."""
    input_files = stage_table(files.selectExpr("location AS file_path", "file_id")).rows
    add_file_id = partial(input_files.join, on="file_path")
    lines = read_lines(
        files.sparkSession,
        root,
        only=input_files,
        describe=add_file_id,
        accept_cr_only=True,
    )
    return lines.select("file_id", "line_no", "line")
