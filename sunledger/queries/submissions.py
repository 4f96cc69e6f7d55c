"""Validation, packaging and metadata queries for a warehouse's submitted archives and header templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.analysis import draft_headers, header_checks, instruments, submissions
from sunledger.operators import archive_reading, templates
from sunledger.operators.archive_reading import Archives
from sunledger.plans import submission
from sunledger.plans.site import Site
from sunledger.sources import restore
from sunledger.sources.tables import Warehouse
from sunledger.sources.trees import read_archives, read_templates


def submitted(spark: SparkSession, data_dir: str) -> Archives:
    """Load the submitted archives from the lines stored in the warehouse."""
    return Archives.from_lines(Warehouse(spark, data_dir).submitted_lines)


def _restore_and_read_archives(lines: DataFrame) -> tuple[Archives, Site]:
    """Restore the archives to a new scratch site and read them back."""
    site = Site.in_scratch(lines.sparkSession)
    restore.restore_archives(lines, site.archives)
    return read_archives(lines.sparkSession, site.archives), site


def check_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate line length, characters and format, and return a summary for each archive file."""
    lines = Warehouse(spark, data_dir).submitted_lines
    return restore.with_source_names(
        submission.check_archives(*_restore_and_read_archives(lines)), lines, "dat"
    )


def archive_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive line that fails a check, with the location of the violation."""
    return archive_reading.find_violations(submitted(spark, data_dir))


def package_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the archives that pass validation and return the manifest of gzip files."""
    archives, site = _restore_and_read_archives(
        Warehouse(spark, data_dir).submitted_lines
    )
    return submission.package_archives(submission.check_archives(archives, site), site)


def parse_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width archive files into a typed table of minute records."""
    lines = Warehouse(spark, data_dir).submitted_lines
    parsed_records = restore.with_source_names(
        submission.parse_archives(*_restore_and_read_archives(lines)), lines, "dat"
    )
    return restore.with_source_line_numbers(parsed_records, lines, "file_name")


def audit_archive_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archive is named correctly and has every minute of its month exactly once, in order."""
    return submissions.audit_minutes(submitted(spark, data_dir))


def reconcile_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile submitted archives with the current stored solar readings to identify what to resubmit."""
    return submissions.reconcile(
        submitted(spark, data_dir), Warehouse(spark, data_dir).solar
    )


def unsafe_archive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored readings that would overflow their archive field or collide with a missing-value sentinel."""
    return submissions.find_unsafe_values(Warehouse(spark, data_dir).readings)


def submission_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission status of each stored station-month, including any blocker."""
    warehouse = Warehouse(spark, data_dir)
    return submissions.build_submission_backlog(
        warehouse.readings,
        warehouse.submitted_lines,
        warehouse.requests,
        warehouse.templates,
    )


def check_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the template files for errors that would break a build or fail archive validation."""
    source_templates = Warehouse(spark, data_dir).templates
    site = Site.in_scratch(spark)
    restore.restore_templates(source_templates, site.templates)
    validation_results = templates.check_templates(
        read_templates(spark, site.templates)
    )
    return restore.with_source_names(validation_results, source_templates, "txt")


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract station metadata, including coordinates and horizon obstruction, from the templates."""
    return templates.station_sites(Warehouse(spark, data_dir).templates)


def instrument_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the instrument and calibration history of each quantity from the submitted headers."""
    return instruments.build_instrument_history(submitted(spark, data_dir))


def check_header_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid field, section and code in the submitted headers and the templates."""
    return header_checks.check_headers(
        submitted(spark, data_dir), Warehouse(spark, data_dir).templates
    )


def check_draft_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the headers awaiting submission against the network's rule tables and return all violations."""
    warehouse = Warehouse(spark, data_dir)
    return draft_headers.check_drafts(warehouse.drafts, *warehouse.header_rules)
