"""End-to-end pipeline from raw logger files to compressed uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.operators.rules import Limits
from sunledger.plans.build import build_archives
from sunledger.plans.intake import format_logger_files, write_catalog
from sunledger.plans.site import Site
from sunledger.plans.submission import check_archives, package_archives
from sunledger.sources.named_files import digest_files
from sunledger.sources.trees import read_archives


def logger_files_to_archives(
    listing: DataFrame,
    aliases: DataFrame,
    limits: Limits,
    requests: DataFrame,
    site: Site,
) -> DataFrame:
    """Run the catalog, format, build, validate and compress steps. Each reads the previous step's files.

    Returns one row per archive built, with minutes covered per feed, size, checksum and validation result.
    """
    format_logger_files(write_catalog(listing, site), aliases, limits, site)
    build_result = build_archives(requests, site)
    archives = read_archives(
        listing.sparkSession, site.archives, only=build_result.written
    )
    validation_results = check_archives(archives, site)
    package_archives(validation_results, site)
    archive_metadata = build_result.coverage.join(
        digest_files(build_result.written, site.archives), "file_name"
    )
    return archive_metadata.join(validation_results, "file_name").select(
        "file_name", "sd_minutes", "md_minutes", "n_bytes", "sha256", "passed"
    )
