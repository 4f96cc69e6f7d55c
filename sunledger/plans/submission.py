"""Validate built archives, compress them for upload and parse them back into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.functions.names import ARCHIVE_NAME_PATTERN
from sunledger.functions.text import matches
from sunledger.operators import archive_reading
from sunledger.operators.archive_reading import Archives
from sunledger.plans.site import Site
from sunledger.sources.datasets import new_run_folder, write_parquet
from sunledger.sources.named_files import compress_files, digest_files
from sunledger.workspace import checkpoint

_HAS_VALID_NAME = matches("file_name", ARCHIVE_NAME_PATTERN)


def check_archives(archives: Archives, site: Site) -> DataFrame:
    """Report every line that fails the length, character or format check; return per-file results."""
    violations_df = site.report(
        "archive_violations", archive_reading.find_violations(archives)
    )
    return archive_reading.summarize_violations(archives, violations_df)


def package_archives(check_results_df: DataFrame, site: Site) -> DataFrame:
    """Write a gzip copy of each archive that passed its checks and has a valid name; report the rest.

    Returns a manifest computed from the written files: gz_name, gz_bytes, and the n_lines, n_bytes
    and sha256 of the uncompressed content.
    """
    is_uploadable = f"passed AND {_HAS_VALID_NAME}"
    reason_expr = "IF(passed, 'bad_name', 'failed_checks') AS reason"
    site.report(
        "held_back_archives",
        check_results_df.where(f"NOT ({is_uploadable})").selectExpr("*", reason_expr),
    )

    written_df = compress_files(
        check_results_df.where(is_uploadable), site.archives, site.uploads
    )
    return digest_files(written_df, site.uploads, compressed=True).selectExpr(
        "file_name AS gz_name",
        "n_lines",
        "n_bytes",
        "sha256",
        "stored_bytes AS gz_bytes",
    )


def parse_archives(archives: Archives, site: Site) -> DataFrame:
    """Write the archives' valid records to a typed table and quarantine all other body lines."""
    paired_df = checkpoint(archive_reading.pair_body_lines(archives))
    site.set_aside("archive_lines", archive_reading.get_rejected_body_lines(paired_df))
    records_df = archive_reading.parse_valid_records(paired_df).drop("header_month")
    return write_parquet(records_df, new_run_folder(f"{site.datasets}/archive_minutes"))
