"""Build monthly archives from the CSV feed directory tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sunledger.errors import InputError, require_empty
from sunledger.functions.sql import exprs
from sunledger.layout import MONTH_KEY
from sunledger.operators import jobs as job_rules
from sunledger.operators.archive_text import write_archives
from sunledger.operators.feeds import (
    STANDARD_DIALECT,
    Dialect,
    ParsedFeeds,
    summarize_feed_files,
)
from sunledger.operators.grid import merge_feed_files
from sunledger.operators.merged_months import MergedMonths
from sunledger.operators.readings import get_archivable_rows
from sunledger.plans.site import Site
from sunledger.sources.trees import read_feed_tree, with_template_file
from sunledger.workspace import StagedTable, checkpoint, checkpoint_with_metrics

_IS_READY = f"status = '{job_rules.READY}'"
# Upper bound on the size of a row with a three-letter code and three integers.
_MONTH_BYTES = 64


@dataclass(frozen=True)
class BuildResult:
    """The result of a build.

    ``written`` has file_name and n_bytes for each archive, and ``refused`` has each rejected request
    with its status. ``coverage`` is evaluated lazily and has sd_minutes and md_minutes per file_name.
    """

    written: DataFrame
    refused: DataFrame
    coverage: DataFrame


def _read_input_lines(
    distinct_requests: DataFrame, site: Site, dialect: Dialect
) -> DataFrame:
    """Read the lines of only those CSV files that the deduplicated requests refer to."""
    paths = job_rules.get_feed_paths(distinct_requests.where("file_name IS NOT NULL"))
    return read_feed_tree(
        distinct_requests.sparkSession, site.feeds, only=paths, dialect=dialect
    )


def _compute_coverage(jobs: DataFrame, readings: DataFrame) -> DataFrame:
    minute_counts = (
        get_archivable_rows(readings, by=["feed"])
        .groupBy(*MONTH_KEY)
        .agg(
            *exprs(
                "count_if(feed = 'SD') AS sd_minutes",
                "count_if(feed = 'MD') AS md_minutes",
            )
        )
    )
    jobs_with_counts = jobs.join(minute_counts, list(MONTH_KEY), "left")
    return jobs_with_counts.select("file_name", "sd_minutes", "md_minutes").fillna(0)


def validate_requests(
    requests: DataFrame, site: Site, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Report which requests a build would accept and why it would reject the rest, without writing archives."""
    distinct_requests = checkpoint(
        job_rules.deduplicate_requests(requests, counted=True)
    )
    file_summaries = summarize_feed_files(
        _read_input_lines(distinct_requests, site, dialect), dialect
    )
    return job_rules.build_request_report(
        job_rules.with_request_status(
            with_template_file(distinct_requests, site.templates), file_summaries
        )
    )


def build_archives(
    requests: DataFrame,
    site: Site,
    dialect: Dialect = STANDARD_DIALECT,
    strict: bool = False,
) -> BuildResult:
    """Write an archive for every valid request and report the rejected ones.

    Inputs are validated before anything is written, so a rejected job leaves no file. With ``strict``,
    any rejection raises :class:`InputError` and nothing is built.
    """
    return build_distinct_requests(
        checkpoint(job_rules.deduplicate_requests(requests)), site, dialect, strict
    )


def build_distinct_requests(
    distinct_requests: DataFrame,
    site: Site,
    dialect: Dialect = STANDARD_DIALECT,
    strict: bool = False,
) -> BuildResult:
    """Like :func:`build_archives`, for the materialized result of :func:`sunledger.operators.jobs.deduplicate_requests`."""
    feeds = ParsedFeeds.from_lines(
        _read_input_lines(distinct_requests, site, dialect), dialect=dialect
    )
    with_status = job_rules.with_request_status(
        with_template_file(distinct_requests, site.templates), feeds.files
    )
    with_status, (n_requests, n_ready) = checkpoint_with_metrics(
        with_status, "count(*)", f"count_if({_IS_READY})"
    )
    not_ready = with_status.where(f"NOT {_IS_READY}").select(*MONTH_KEY, "status")
    rejected = site.report("refused_requests", not_ready, n_requests - n_ready)
    if strict:
        require_empty(rejected, "Archives that cannot be built")
    ready_jobs = with_status.where(_IS_READY)
    months = StagedTable(
        ready_jobs.select(*MONTH_KEY, "sd_named"), n_ready * _MONTH_BYTES
    )
    written = write_archives(
        ready_jobs, merge_feed_files(months, feeds.rows), site.archives, n_jobs=n_ready
    )
    return BuildResult(written, rejected, _compute_coverage(ready_jobs, feeds.rows))


def build_archive(
    spark: SparkSession,
    site: Site,
    station: str,
    year: int,
    month: int,
    dialect: Dialect = STANDARD_DIALECT,
) -> BuildResult:
    """Build one station's archive for one month, or raise :class:`InputError` with the reason."""
    return build_archives(
        job_rules.create_single_request(spark, station, year, month),
        site,
        dialect,
        strict=True,
    )


def merge_months(
    requests: DataFrame, site: Site, dialect: Dialect = STANDARD_DIALECT
) -> MergedMonths:
    """Merge the two CSV files of every requested job, keeping all columns. No other file is read."""
    return MergedMonths.from_lines(
        _read_input_lines(job_rules.get_requested_jobs(requests), site, dialect),
        dialect,
    )


def build_merged_table(
    spark: SparkSession,
    site: Site,
    station: str,
    year: int,
    month: int,
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Return one row per minute of a station-month, with calendar fields, measures and all extra columns."""
    merged = merge_months(
        job_rules.create_single_request(spark, station, year, month), site, dialect
    )
    table = merged.wide_table(station, year, month)
    if table is None:
        raise InputError(
            f"No readable solar and weather file for {station} {year} {month}"
        )
    return table
