"""Queries that build archives from a warehouse and expose the intermediate tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sunledger.layout import MEASURES, SOLAR_MEASURES
from sunledger.operators import grid, records
from sunledger.operators import jobs as job_rules
from sunledger.operators.feeds import (
    ParsedFeeds,
    feed_files,
    summarize_feed_files,
    with_headers,
)
from sunledger.operators.readings import MINUTE_KEY, deduplicate_readings, merge_feeds
from sunledger.operators.templates import (
    header_lines,
    with_template,
    with_template_name,
)
from sunledger.plans import backfill, build
from sunledger.plans.site import Site
from sunledger.sources.named_files import digest_files
from sunledger.sources.restore import restore_job_feeds, restore_templates
from sunledger.sources.tables import Warehouse
from sunledger.sources.trees import read_archive_lines
from sunledger.workspace import checkpoint, stage_table


def get_stored_jobs(warehouse: Warehouse) -> DataFrame:
    """Return the requested jobs that can be built from the solar and weather tables."""
    jobs_df = job_rules.jobs_from_stored_files(
        warehouse.requests, warehouse.readings, warehouse.templates
    )
    return stage_table(jobs_df).rows


def get_job_templates(warehouse: Warehouse, jobs_df: DataFrame) -> DataFrame:
    """Return the templates for the stations in ``jobs_df``."""
    template_names_df = with_template_name(jobs_df).selectExpr(
        "template_name AS file_name"
    )
    return warehouse.templates.join(template_names_df, "file_name", "semi")


def _requested_feed_lines(warehouse: Warehouse) -> DataFrame:
    paths_df = job_rules.get_feed_paths(
        job_rules.get_requested_jobs(warehouse.requests)
    )
    return with_headers(
        warehouse.feed_lines, feed_files(warehouse.feed_lines, paths_df)
    )


def build_in_scratch(warehouse: Warehouse) -> tuple[Site, build.BuildResult]:
    """Restore the requested CSV files and templates to a new scratch site and build all requests there."""
    site = Site.in_scratch(warehouse.spark)
    requests_df = checkpoint(job_rules.deduplicate_requests(warehouse.requests))
    jobs_df = requests_df.where("file_name IS NOT NULL")
    with ThreadPoolExecutor(1) as pool:
        restore_fn = inheritable_thread_target(warehouse.spark)(restore_templates)
        templates_future = pool.submit(
            restore_fn, get_job_templates(warehouse, jobs_df), site.templates
        )
        restore_job_feeds(warehouse.feed_lines, jobs_df, site.feeds)
        templates_future.result()
    return site, build.build_distinct_requests(requests_df, site)


def build_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every requested archive from the CSV tree; return the lines of the written files."""
    site, build_result = build_in_scratch(Warehouse(spark, data_dir))
    return read_archive_lines(spark, site.archives, only=build_result.written)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct request's input paths and status: ready, or the reason it cannot be built."""
    warehouse = Warehouse(spark, data_dir)
    files_df = summarize_feed_files(_requested_feed_lines(warehouse))
    requests_df = with_template(
        job_rules.deduplicate_requests(warehouse.requests, counted=True),
        warehouse.templates,
    )
    return job_rules.build_request_report(
        job_rules.with_request_status(requests_df, files_df)
    )


def stamp_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the header of each requested archive, for review before a build."""
    warehouse = Warehouse(spark, data_dir)
    return header_lines(
        with_template(
            job_rules.get_requested_jobs(warehouse.requests), warehouse.templates
        )
    )


def align_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each requested month's two CSV files to a complete minute grid, without filling or rounding."""
    warehouse = Warehouse(spark, data_dir)
    value_columns = (*MEASURES, "rain")
    overlapping_columns = ("acronym", "day")
    parsed = ParsedFeeds.from_lines(
        _requested_feed_lines(warehouse), value_columns + overlapping_columns
    )
    jobs_df = stage_table(grid.months_with_both_files(parsed)).rows
    aligned_df = grid.on_grid(
        jobs_df,
        grid.merge_feed_files(jobs_df, parsed.rows, value_columns, overlapping_columns),
    )
    return grid.with_calendar_fields(aligned_df).select(
        *MINUTE_KEY,
        "grid_year",
        "day_of_year",
        "minute_of_day",
        "acronym_sd",
        "day_sd",
        *value_columns,
    )


def carry_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-measure fields retained when each requested month's two CSV files are merged."""
    warehouse = Warehouse(spark, data_dir)
    site = Site.in_scratch(spark)
    restore_job_feeds(
        warehouse.feed_lines,
        job_rules.get_requested_jobs(warehouse.requests),
        site.feeds,
    )
    return build.merge_months(warehouse.requests, site).cells()


def dedup_solar_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each stored solar file by timestamp, keeping the first row and counting its copies."""
    solar_df = Warehouse(spark, data_dir).solar
    return deduplicate_readings(solar_df, SOLAR_MEASURES).select(
        *solar_df.drop("received_at").columns, "n_copies"
    )


def fill_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested, stored month as a dense table of rounded values and missing-value codes."""
    warehouse = Warehouse(spark, data_dir)
    jobs_df = stage_table(
        job_rules.get_jobs_with_both_feeds(warehouse.requests, warehouse.readings)
    ).rows
    minutes_df = merge_feeds(job_rules.join_rows_to_jobs(warehouse.readings, jobs_df))
    return records.fill_missing_codes(grid.on_grid(jobs_df, minutes_df))


def format_minute_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the two fixed-width lines for every station-minute present in either stored feed."""
    return records.record_lines(merge_feeds(Warehouse(spark, data_dir).readings))


def rebuild_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each archive as of its latest request, then rebuild those with late-arriving rows.

    Returns each file's digest before and after the rebuild, and the number of late rows.
    """
    warehouse = Warehouse(spark, data_dir)
    site = Site.in_scratch(spark)
    jobs_df = get_stored_jobs(warehouse)
    written_df = backfill.build_as_requested(jobs_df, warehouse.readings, site)
    initial_digests_df = digest_files(written_df, site.archives).selectExpr(
        "file_name", "sha256 AS first_sha256"
    )
    late_counts_df = backfill.refresh_late_months(jobs_df, warehouse.readings, site)
    final_digests_df = digest_files(written_df, site.archives).selectExpr(
        "file_name", "sha256 AS final_sha256"
    )
    return (
        initial_digests_df.join(final_digests_df, "file_name")
        .join(late_counts_df, "file_name", "left")
        .selectExpr(
            "file_name",
            "coalesce(late_rows, 0) AS late_rows",
            "late_rows IS NOT NULL AS rebuilt",
            "first_sha256",
            "final_sha256",
        )
    )


def resume_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half of the requested archives, stop, then resume the rest in a second run.

    Returns each file's size and digest, and the run that wrote it.
    """
    warehouse = Warehouse(spark, data_dir)
    site = Site.in_scratch(spark)
    jobs_df = get_stored_jobs(warehouse)
    backfill.backfill_archives(
        jobs_df, warehouse.readings, site, stop_after=(jobs_df.count() + 1) // 2
    )
    backfill.backfill_archives(jobs_df, warehouse.readings, site)
    ledger_df = backfill.read_ledger(spark, site).select("file_name", "run_no")
    return (
        digest_files(ledger_df, site.archives)
        .drop("stored_bytes")
        .join(ledger_df, "file_name")
    )
