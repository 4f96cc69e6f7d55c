"""Queries that catalog, format and diagnose the raw logger files in a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.analysis.file_types import classify_files
from sunledger.layout import MEASURES, WIND_MEASURES
from sunledger.operators import catalog as paths
from sunledger.operators import logger_copies, loggers
from sunledger.operators.catalog import catalog
from sunledger.operators.jobs import get_requested_jobs
from sunledger.operators.skew import rebalance_lines
from sunledger.plans import chain, intake
from sunledger.plans.site import Site
from sunledger.queries.archives import get_job_templates
from sunledger.queries.feeds import read_feed_tree_rows
from sunledger.sources.restore import restore_logger_files, restore_templates
from sunledger.sources.tables import Warehouse


def load_logger_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the file catalog, logger lines and header layouts from the warehouse."""
    tables = Warehouse(spark, data_dir)
    layouts = loggers.detect_header_layouts(tables.logger_lines, tables.aliases)
    return catalog(tables.logger_files), rebalance_lines(tables.logger_lines), layouts


def catalog_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON index of all raw files by station, feed and year, then read it back."""
    index_df = intake.write_catalog(
        Warehouse(spark, data_dir).logger_files, Site.in_scratch(spark)
    )
    return index_df.drop("modified_at")


def format_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw files to monthly CSV feeds and return the rows written."""
    tables = Warehouse(spark, data_dir)
    site = Site.in_scratch(spark)
    listing_df = restore_logger_files(
        tables.logger_files, tables.logger_lines, site.raw
    )
    index_df = intake.write_catalog(listing_df, site)
    intake.format_logger_files(index_df, tables.aliases, tables.limits, site)
    return read_feed_tree_rows(spark, site)


def format_wind_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw files with wind columns to monthly WD feeds and return the rows written."""
    tables = Warehouse(spark, data_dir)
    site = Site.in_scratch(spark)
    listing_df = restore_logger_files(
        tables.logger_files, tables.logger_lines, site.raw
    )
    intake.format_wind_files(
        intake.write_catalog(listing_df, site), tables.aliases, site
    )
    return read_feed_tree_rows(spark, site, WIND_MEASURES)


def logger_files_to_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw files to compressed uploads and return one row per archive."""
    tables = Warehouse(spark, data_dir)
    site = Site.in_scratch(spark)
    listing_df = restore_logger_files(
        tables.logger_files, tables.logger_lines, site.raw
    )
    restore_templates(
        get_job_templates(tables, get_requested_jobs(tables.requests)), site.templates
    )
    return chain.logger_files_to_archives(
        listing_df, tables.aliases, tables.limits, tables.requests, site
    )


def normalize_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw files of all dialects into one typed table with standard column names."""
    return loggers.parse_logger_records(*load_logger_inputs(spark, data_dir)).select(
        "file_id", "line_no", "station", "ts", *MEASURES, "n_garbled", "ragged"
    )


def compare_station_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the station assigned to each file by the legacy lenient rule and the strict rule."""
    return paths.compare_station_rules(Warehouse(spark, data_dir).logger_files)


def headerless_logger_files(
    spark: SparkSession, data_dir: str, fail: bool = False
) -> DataFrame:
    """Return raw files that have no header and cannot be formatted; if ``fail`` is set, raise on any."""
    return loggers.find_headerless_files(
        *load_logger_inputs(spark, data_dir), fail=fail
    )


def recover_headerless_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from headerless files using the header of another file from the same station."""
    return loggers.recover_records(*load_logger_inputs(spark, data_dir))


def unmapped_logger_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logger columns missing from the alias table, with file, station and value counts."""
    tables = Warehouse(spark, data_dir)
    lines_df = rebalance_lines(tables.logger_lines)
    return loggers.find_unmapped_columns(
        catalog(tables.logger_files), lines_df, tables.aliases
    )


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw files by station, feed and year, with subtotals."""
    tables = Warehouse(spark, data_dir)
    return paths.summarize_catalog(catalog(tables.logger_files), tables.logger_lines)


def duplicate_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate logger files and identify the copy to keep."""
    tables = Warehouse(spark, data_dir)
    return logger_copies.find_duplicate_files(tables.logger_files, tables.logger_lines)


def overlapping_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files from the same station and feed with overlapping time ranges."""
    files_df, lines_df, layouts = load_logger_inputs(spark, data_dir)
    return logger_copies.find_overlapping_files(
        loggers.parse_logger_records(
            paths.filter_identified_files(files_df), lines_df, layouts
        )
    )


def logger_file_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw files by shared data lines so misplaced files can be traced to their station."""
    tables = Warehouse(spark, data_dir)
    return logger_copies.cluster_files_by_shared_lines(
        catalog(tables.logger_files), rebalance_lines(tables.logger_lines)
    )


def classify_untyped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each raw file's feed from its content, training on files whose name identifies the feed."""
    tables = Warehouse(spark, data_dir)
    return classify_files(
        catalog(tables.logger_files), rebalance_lines(tables.logger_lines)
    )
